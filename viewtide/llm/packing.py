"""Pack documents into fixed-capacity training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Pieces are hash-partitioned into shards of a few thousand, each a representative sample
of the corpus, and the shards are packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from viewtide.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, piece long, token_start long, n_tokens long, source string, cluster string"
_PLACEMENT_SCHEMA = "bin_id long, bin_offset long"
_PIECE_SORT_KEYS = [
    ("n_tokens", "descending"),
    *((key, "ascending") for key in ("doc_id", "piece", "source", "cluster")),
]


def pack_documents(
    docs: DataFrame,
    source: Column | None,
    cluster: Column | None,
    capacity: int = 2048,
    shard_pieces: int = 8192,
    per_source: int = 1,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Pack documents, each given by an integer ``doc_id`` and ``n_tokens``, into bins of ``capacity`` tokens.

    No bin holds two pieces with the same ``source`` or the same duplicate ``cluster``. Pass None to
    disable either constraint; null values never conflict. In descending order of size, each piece goes
    to the fullest bin that has enough capacity and no conflict.

    A source needs one bin per piece, so a large source of short texts leaves bins underfilled.
    Raising ``per_source`` allows that many pieces from each source in a bin, which improves utilization.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``token_start`` in the document, its
    ``n_tokens``, ``source`` and ``cluster`` as strings, and its ``bin_id`` and ``bin_offset``. A long document
    is split into full pieces and a remainder. A document with a zero or null token count yields one empty
    piece with no bin. Duplicate rows and null ids are packed like any others, and other columns are ignored.
    Ties between equally sized pieces are broken by id, and ties between equally full bins go to the older bin.

    The string columns named in ``tags`` are passed through to each piece to distinguish rows that share an id.
    """
    if min(capacity, shard_pieces, per_source) < 1:
        raise ValueError("capacity, shard_pieces and per_source must be positive")
    conflict_keys = {"source": source, "cluster": cluster}
    doc_lengths = docs.select(
        col("doc_id").cast("long"),
        greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
        *(
            (lit(None) if key is None else key).cast("string").alias(name)
            for name, key in conflict_keys.items()
        ),
        *tags,
    )
    starts = sequence(
        lit(0).cast("long"), greatest(col("length") - 1, lit(0)), lit(capacity)
    )
    pieces = (
        materialize(doc_lengths)
        .select("*", posexplode(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .select(
            "doc_id",
            col("piece").cast("long"),
            "token_start",
            "n_tokens",
            "source",
            "cluster",
            *tags,
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [*_PIECE_SORT_KEYS, *((tag, "ascending") for tag in tags)]
        )
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        placements = pack_best_fit(*columns, capacity, per_source)
        first_bin_id = shard["shard"][0].as_py() << 32
        bin_ids = pa.array(
            [placement and first_bin_id + placement[0] for placement in placements],
            pa.int64(),
        )
        offsets = pa.array(
            [placement and placement[1] for placement in placements], pa.int64()
        )
        return (
            shard.drop_columns("shard")
            .append_column("bin_id", bin_ids)
            .append_column("bin_offset", offsets)
        )

    schema = ", ".join(
        [_PIECE_SCHEMA, *(f"{tag} string" for tag in tags), _PLACEMENT_SCHEMA]
    )
    return (
        _assign_shards(pieces, shard_pieces)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    per_source: int = 1,
) -> list[tuple[int, int] | None]:
    """Pack pieces in the given order and return each one's bin and offset, or None for an empty piece."""
    # Non-full bins, sorted by remaining capacity: (remaining capacity, bin id, source bitmap, cluster bitmap).
    open_bins: list[tuple[int, int, int, int]] = []
    placements, num_bins = [], 0
    for size, source_mask, cluster_mask in zip(
        sizes,
        _build_constraint_masks(sources, per_source),
        _build_constraint_masks(clusters, 1),
    ):
        if not size:
            placements.append(None)
            continue
        # A source's bits are set from lowest to highest, so the highest means the bin is at its limit for that source.
        source_limit_bit = source_mask & ~(source_mask >> 1)
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[index]
            if not (bin_sources & source_limit_bit or bin_clusters & cluster_mask):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            bin_sources = 0
            bin_clusters = 0
            num_bins += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            free_bits = source_mask & ~bin_sources
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | (free_bits & -free_bits),
                    bin_clusters | cluster_mask,
                ),
            )
    return placements


def _build_constraint_masks(values: Sequence[Hashable], max_per_bin: int) -> list[int]:
    """Return a mask of ``max_per_bin`` contiguous bits per value, or 0 if it is null or can't exceed the limit."""
    constrained = [
        value
        for value, count in Counter(values).most_common()
        if count > max_per_bin and value is not None
    ]
    masks = {
        value: ((1 << max_per_bin) - 1) << (index * max_per_bin)
        for index, value in enumerate(constrained)
    }
    return [masks.get(value, 0) for value in values]


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Add a deterministic ``shard`` column, salting duplicate rows with a copy number to spread them across shards."""
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    row_counts = pieces.groupBy(*pieces.columns).count()
    # Explode in two stages to keep the arrays short, however many duplicates there are.
    runs = row_counts.withColumn(
        "run", explode(sequence(lit(1).cast("long"), "count", lit(shard_pieces)))
    )
    copies = runs.withColumn(
        "copy", explode(sequence("run", least(col("run") + shard_pieces - 1, "count")))
    )
    return copies.select(
        *pieces.columns,
        pmod(xxhash64(*pieces.columns, "copy"), lit(num_shards)).alias("shard"),
    )
