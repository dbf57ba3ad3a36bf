"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Quality filtering runs first to reduce the input to later stages. Boilerplate is removed before
near-duplicate detection, because it makes distinct pages look similar and duplicates look different.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from viewtide import build_session
from viewtide.llm import stages

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("line_dedup", stages.drop_boilerplate),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.decontaminate),
    ("best_fit_packing", stages.pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the position of each packed chunk."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir, resume)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that finished in that folder",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume)
