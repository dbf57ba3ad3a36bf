"""What makes a function a job."""

from collections.abc import Callable
from functools import partial, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.sizes import scale_partitions_for
from viewtide.schemas import Dataset
from viewtide.sources.logs import read_available_data
from viewtide.sources.workspace import run_with_cleanup

Parameters = ParamSpec("Parameters")

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[Parameters, DataFrame]) -> Callable[Parameters, DataFrame]:
    """Offer a function on the command line, and free its intermediate files when it returns."""

    @wraps(function)
    def run(*arguments: Parameters.args, **options: Parameters.kwargs) -> DataFrame:
        return run_with_cleanup(partial(function, *arguments, **options))

    JOBS[function.__name__] = run
    return run


def scale_partitions_by(
    dataset: Dataset,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Divide a job's work by the size of a dataset, so that a task's memory doesn't grow with it.

    This covers what the job computes before it returns, so a job stores a result that is costly to compute.
    """

    def decorate(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(function)
        def run(spark: SparkSession, data_dir: str, *arguments, **options) -> DataFrame:
            with scale_partitions_for(read_available_data(spark, data_dir, dataset)):
                return function(spark, data_dir, *arguments, **options)

        return run

    return decorate
