"""Cluster near-duplicate texts with an exact Jaccard join on word shingles, using count-vector R-trees.

A single tree over the whole corpus would not fit in a task and would prune poorly, so documents are
first bucketed into cells such that any two similar documents share at least one cell:

1. Prefix filtering. With shingles sorted rarest first, two similar sets must share a shingle in roughly
   the first fifth of each. That shingle's cell is keyed by the minimum id of the documents that index it,
   so all the shingles of a duplicate cluster map to only a few cells.
2. Pruning and verification. Within each cell, an R-tree of count vectors gives an upper bound on overlap.
   Text is fetched only for documents in a candidate pair, and those pairs are verified on their shingles.
3. Skew handling. A cell too large for one task is split into blocks that are searched separately. The
   cross-block pass then skips pairs within the cell's largest component, which avoids a quadratic
   self-join on heavily duplicated documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sha1,
    shiftright,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from viewtide.llm.batches import iter_text_chunks
from viewtide.llm.components import LINKS_SCHEMA, connected_components
from viewtide.llm.count_tree import GROUPS
from viewtide.llm.frames import (
    join_lookup,
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
)
from viewtide.llm.shingle_comparer import (
    MAX_LEVEL,
    PAIR_COLUMNS,
    NUM_SLOTS,
    ShingleComparer,
)
from viewtide.operators.lookup import HotKeys
from viewtide.sources.workspace import materialize

# One in this many documents of a large cell is replicated to a second block to connect the blocks.
_BRIDGE_RATE = 32


class SimilarTexts(NamedTuple):
    """All similar pairs in a corpus, with exact duplicates collapsed into the document with the minimum id.

    ``members`` maps each ``doc_id`` to that ``representative`` and the number of ``copies`` it represents.
    ``pairs`` has one row per linked pair of representatives: ids ``one`` < ``other``, their ``one_copies``
    and ``other_copies``, the shingle counts ``n_shared`` and ``n_union``, and the ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` to other documents per ``doc_id``. Pairs are pre-aggregated map-side."""
        endpoints = stack(lit(2), "one", "other_copies", "other", "one_copies").alias(
            "representative", "partners"
        )
        totals = (
            self.pairs.select(endpoints)
            .groupBy("representative")
            .agg(F.sum("partners").alias("partners"))
        )
        joined = join_lookup(
            self.members, materialize(totals), "representative", "doc_id"
        )
        return joined.select(
            "doc_id",
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join linking texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text with fewer than ``width`` words
    forms a single shingle. Shingles are compared by 58-bit hash. A task compares two blocks of about
    ``block_shingles`` shingles at a time; this setting does not affect results.
    """

    threshold: float = 0.8
    width: int = 5
    block_shingles: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                f"expected a threshold above 0, up to 1, and a positive width: {self}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's integer ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

        The threshold is inclusive. Null or blank texts have no shingles and are never linked. Rows that
        share an id are treated as one document, which can be linked through any of its texts. Rows with
        a null id are never linked and have a null component. Other columns are ignored.
        """
        texts = docs.select(col("doc_id").cast("long"), "text")
        sketches = materialize(
            with_struct_fields(texts, self._sketch(texts)).drop("text")
        )
        members = materialize(
            self._cells(sketches.filter(col("doc_id").isNotNull() & (col("size") > 0)))
        )
        large_cells = members.groupBy("cell").agg(
            self._blocks(F.sum(_document_weight())).alias("blocks")
        )
        large_cells = materialize(large_cells.filter(col("blocks") > 1))
        members = join_lookup(members, large_cells, "cell", "doc_id")

        roots = connected_components(
            self._links(_build_intra_block_tiles(members), texts)
        )
        if not large_cells.isEmpty():
            tiles = self._across_blocks(
                members.filter(col("blocks").isNotNull()), roots
            )
            cross_block_links = materialize(self._links(tiles, texts))
            if not cross_block_links.isEmpty():
                roots = connected_components(roots.union(cross_block_links))
        grouped = join_lookup(
            sketches.select("doc_id", "size"),
            roots.toDF("doc_id", "root"),
            "doc_id",
            "size",
        )
        component = coalesce("root", "doc_id").alias("component_id")
        return grouped.select("doc_id", col("size").alias("n_shingles"), component)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, preserving all columns.

        Rows with the same id and text are reduced to one. Rows with a null id are all kept.
        """
        by_id = self.groups(docs).dropna().groupBy("doc_id")
        duplicates = by_id.agg(
            (F.min("component_id") < col("doc_id")).alias("goes"),
            count("*").alias("rows"),
        )
        duplicates = materialize(duplicates.filter(col("goes") | (col("rows") > 1)))

        def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
            join_key = unique_column_name()
            ids = broadcast_if_small(ids.select(col("doc_id").alias(join_key)))
            return docs.join(ids, col("doc_id") == col(join_key), how)

        unique_docs = filter_by_ids(duplicates, "left_anti")
        repeated_ids = duplicates.filter(~col("goes"))
        if repeated_ids.isEmpty():
            return unique_docs
        return unique_docs.union(
            filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
        )

    def similar_texts(self, docs: DataFrame) -> SimilarTexts:
        """Return all linked pairs with their similarity, to audit a threshold or weight documents by duplicate count.

        Unlike ``groups``, this must score every pair of near-duplicates. Tile size is bounded, but total
        work is quadratic in cluster size. Exact duplicates add no cost.

        Rows with a null id or no words are excluded. If several texts share an id, the one with
        the greatest SHA-1 digest is used.
        """
        texts = docs.select(
            col("doc_id").cast("long"), "text", unhex(sha1("text")).alias("digest")
        )
        texts = texts.filter(col("doc_id").isNotNull() & col("text").rlike(r"\S"))
        digests = materialize(
            texts.groupBy("doc_id").agg(F.max("digest").alias("digest"))
        )
        by_digest = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        by_digest = materialize(by_digest)
        representatives = broadcast_if_small(
            by_digest.withColumnRenamed("representative", "doc_id")
        )
        texts = materialize(
            texts.join(representatives, ["doc_id", "digest"], "left_semi").drop(
                "digest"
            )
        )

        sketches = materialize(
            with_struct_fields(texts, self._sketch(texts)).drop("text")
        )
        tiles = self._all_tiles(materialize(self._cells(sketches)))
        metadata = tiles.join(representatives, "doc_id").select(
            "tile", "label", "elsewhere", "copies"
        )
        candidates = _partition_by_tile(
            self._candidates(tiles, texts).join(metadata, ["tile", "label"])
        )
        pairs = candidates.mapInArrow(
            self._comparer.measure, ", ".join(f"{name} long" for name in PAIR_COLUMNS)
        )
        return SimilarTexts(
            join_lookup(digests, by_digest, "digest", "doc_id").drop("digest"),
            pairs.withColumn("jaccard", col("n_shared") / col("n_union")),
        )

    @property
    def _comparer(self) -> ShingleComparer:
        return ShingleComparer(
            self.width, Fraction(self.threshold).limit_denominator(1_000_000)
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_shingles)

    def _commonness(self, texts: DataFrame) -> np.ndarray:
        """Return each hash slot's log-scaled count of within-chunk shingle repeats, summed over the corpus."""
        repeat_counts = texts.select("text").mapInArrow(
            self._comparer.recurring, "slot int, repeats long"
        )
        level = least(log2(F.sum("repeats")) + 1, lit(MAX_LEVEL)).cast("byte")
        slot_levels = repeat_counts.groupBy("slot").agg(level.alias("level")).toArrow()
        levels = np.zeros(NUM_SLOTS, np.int8)
        levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        return levels

    def _sketch(self, texts: DataFrame) -> Column:
        comparer = self._comparer
        levels = texts.sparkSession.sparkContext.broadcast(self._commonness(texts))

        @arrow_udf("size long, point binary, prefix array<long>, indexed int")
        def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_text_chunks(batches):
                yield comparer.sketches(chunk, levels.value)

        return compute_sketches("text")

    @staticmethod
    def _cells(sketches: DataFrame) -> DataFrame:
        """Return each document's ``size`` and ``point``, once per ``cell`` it shares with another document."""
        indexed = sketches.select(
            "doc_id", explode(F.slice("prefix", 1, "indexed")).alias("shingle")
        )
        probes = sketches.select("doc_id", explode("prefix").alias("shingle"))
        non_self_matches = _assign_cells(probes, indexed).filter(
            col("cell") != col("doc_id")
        )
        members = non_self_matches.select(
            "cell", explode(array("cell", "doc_id")).alias("doc_id")
        ).distinct()
        return members.join(
            sketches.select("doc_id", "size", "point").distinct(), "doc_id"
        )

    def _across_blocks(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Build tiles comparing documents outside a cell's largest component with each other and with it."""
        members = join_lookup(members, roots.toDF("doc_id", "root"), "doc_id", "cell")
        members = materialize(members.withColumn("label", coalesce("root", "doc_id")))
        component_weights = members.groupBy("cell", "label").agg(
            F.sum(_document_weight()).alias("weight")
        )
        layouts = component_weights.groupBy("cell").agg(
            F.max(struct("weight", "label"))["label"].alias("main"),
            self._blocks(F.max("weight")).alias("main_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("rest_blocks"),
        )
        members = join_lookup(members, materialize(layouts), "cell", "doc_id").filter(
            col("rest_blocks") > 0
        )
        is_main = col("label") == col("main")
        row_hash = xxhash64("cell", "doc_id")
        # Blocks of the largest component have negative ids.
        block = when(is_main, -1 - pmod(row_hash, "main_blocks")).otherwise(
            pmod(row_hash, "rest_blocks")
        )
        partner_blocks = sequence(
            when(is_main, 0).otherwise(-col("main_blocks")), col("rest_blocks") - 1
        )
        paired = members.withColumn("block", block).withColumn(
            "partner", explode(partner_blocks)
        )
        tile = xxhash64("cell", least("block", "partner"), greatest("block", "partner"))
        return paired.withColumn("tile", tile)

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a cell, with exclusion tags so each pair is scored only once.

        A pair is scored in the lowest cell it shares, so each row is tagged with its lower cell ids. In
        cross-block tiles it is also tagged with its own block, since intra-block pairs have their own tile.
        """
        block_counts = materialize(
            members.groupBy("cell").agg(
                self._blocks(F.sum(_document_weight())).alias("blocks")
            )
        )
        cells_by_doc = members.groupBy("doc_id").agg(
            collect_list("cell").alias("cells")
        )
        assignments = join_lookup(members, block_counts, "cell", "doc_id").join(
            cells_by_doc, "doc_id"
        )
        assignments = assignments.withColumn(
            "block", pmod(xxhash64("cell", "doc_id"), col("blocks"))
        )
        assignments = assignments.withColumn(
            "partner", explode(sequence(lit(0), col("blocks") - 1))
        )
        lower_cells = F.filter("cells", lambda cell: cell < col("cell")).cast(
            "array<string>"
        )
        block_tag = when(
            col("block") != col("partner"), format_string("block %d", "block")
        )
        return assignments.select(
            xxhash64(
                "cell", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            "doc_id",
            col("doc_id").alias("label"),
            "size",
            "point",
            array_compact(array_append(lower_cells, block_tag)).alias("elsewhere"),
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough links between labels to connect all similar documents within each tile."""
        return _partition_by_tile(self._candidates(tiles, texts)).mapInArrow(
            self._comparer.verify, LINKS_SCHEMA
        )

    def _candidates(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``tile``, ``label`` and ``text`` for documents that pass the count-vector filter in that tile."""
        points = _partition_by_tile(
            tiles.select("tile", "doc_id", "label", "size", "point")
        )
        candidates = materialize(
            points.mapInArrow(
                self._comparer.screen, "tile long, doc_id long, label long"
            )
        )
        n_rows = candidates.count()
        matched = texts.join(
            broadcast_if_small(candidates.select("doc_id"), n_rows),
            "doc_id",
            "left_semi",
        ).distinct()
        return matched.join(broadcast_if_small(candidates, n_rows), "doc_id").select(
            "tile", "label", "text"
        )


def _document_weight() -> Column:
    """Return a document's memory footprint in a task, measured in shingles."""
    return col("size") + GROUPS


def _assign_cells(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    """Join probes to the index on ``shingle``, setting ``cell`` to the minimum ``doc_id`` that indexes it."""

    def get_shingle_cells(df: DataFrame) -> DataFrame:
        return df.groupBy("shingle").agg(F.min("doc_id").alias("cell"))

    is_hot = HotKeys(probes, ["shingle"], "doc_id").is_hot
    # Most shingles are rare, so partial aggregation would save little. The groupBy and join share one shuffle.
    rare = probes.filter(~is_hot).join(
        get_shingle_cells(indexed.filter(~is_hot).repartition("shingle")), "shingle"
    )
    # There are at most about a thousand hot shingles, so broadcast their cells instead.
    return rare.union(
        probes.filter(is_hot).join(
            broadcast(get_shingle_cells(indexed.filter(is_hot))), "shingle"
        )
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a cell. Most cells have a single block."""
    block = pmod(xxhash64("cell", "doc_id"), coalesce("blocks", lit(1)))
    is_bridge = (block > 0) & (pmod(F.hash("doc_id"), lit(_BRIDGE_RATE)) == 0)
    blocks = when(is_bridge, array(block, shiftright(block, 1))).otherwise(array(block))
    assignments = members.withColumn("block", explode(blocks))
    return assignments.withColumns(
        {"tile": xxhash64("cell", "block"), "label": col("doc_id")}
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "label")
