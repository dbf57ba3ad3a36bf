import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftright

from tests.helpers import collect_row_counts
from tests.llm.corpus import create_dataframe, with_conflicting_columns
from viewtide.llm.packing import pack_best_fit, pack_documents

DOCUMENTS_SCHEMA = "doc_id long, n_tokens long, source string, family int"
LABEL_STRATEGY = st.none() | st.integers(0, 4)


def run_packing(docs_df, **options):
    return pack_documents(
        with_conflicting_columns(docs_df), col("source"), col("family"), **options
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(pieces, per_source):
    bins, expected = [], []
    for size, source, cluster in pieces:
        bins.append([])
        candidates = [
            (-used, bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if (used := sum(piece[0] for piece in bin_pieces)) + size <= 10
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        used, bin_id = min(candidates)
        bins[bin_id].append((size, source, cluster))
        bins = [bin_pieces for bin_pieces in bins if bin_pieces]
        expected.append((bin_id, -used))
    assert pack_best_fit(*zip(*pieces), 10, per_source) == expected


def test_packs_every_token_once_with_high_utilization_and_no_conflicts(spark):
    rng = random.Random(6)
    rows = [
        (
            doc_id,
            rng.randrange(1, 250),
            f"s{max(rng.randrange(-8, 20), 0)}",
            rng.choice([0, doc_id, doc_id, None]),
        )
        for doc_id in range(3_000)
    ]
    docs_df = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    pieces = (
        run_packing(docs_df, capacity=100, shard_pieces=1_500)
        .orderBy("bin_offset", "token_start")
        .collect()
    )
    bins, doc_lengths = defaultdict(list), Counter()
    for piece in pieces:
        bins[piece.bin_id].append(piece)
        assert piece.token_start == doc_lengths[piece.doc_id] == 100 * piece.piece
        doc_lengths[piece.doc_id] += piece.n_tokens
    assert doc_lengths == {doc_id: n_tokens for doc_id, n_tokens, *_ in rows}
    for bin_pieces in bins.values():
        *offsets, used = accumulate([0, *(piece.n_tokens for piece in bin_pieces)])
        clusters = [piece.cluster for piece in bin_pieces if piece.cluster is not None]
        assert [piece.bin_offset for piece in bin_pieces] == offsets and used <= 100
        assert len({piece.source for piece in bin_pieces}) == len(bin_pieces) and len(
            set(clusters)
        ) == len(clusters)
    assert doc_lengths.total() > 0.97 * 100 * len(bins)
    assert collect_row_counts(
        run_packing(docs_df.repartition(5), capacity=100, shard_pieces=1_500)
    ) == Counter(map(tuple, pieces))


def test_higher_per_source_limit_fills_bins_for_skewed_source(spark):
    docs_df = create_dataframe(
        spark,
        [(n, 10, f"s{n % 20}" if n % 3 else "large", n) for n in range(900)],
        DOCUMENTS_SCHEMA,
    )
    for per_source, expected_bins in [(1, 300), (4, 90)]:
        piece_counts = collect_row_counts(
            run_packing(docs_df, capacity=100, per_source=per_source),
            "bin_id",
            "source",
        )
        assert (
            max(piece_counts.values()),
            len({bin_id for bin_id, _ in piece_counts}),
        ) == (per_source, expected_bins)


def test_handles_empty_null_and_duplicate_documents(spark):
    rows = [
        (1, 0, "s", 1),
        (2, None, "s", 1),
        (None, 3, None, None),
        (None, 3, None, None),
        *[(3, 2, "s", 1)] * 2,
    ]
    assert collect_row_counts(
        run_packing(create_dataframe(spark, rows, DOCUMENTS_SCHEMA), capacity=10),
        "doc_id",
        "n_tokens",
        "bin_id",
        "bin_offset",
    ) == {
        (1, 0, None, None): 1,
        (2, 0, None, None): 1,
        (None, 3, 0, 0): 1,
        (None, 3, 0, 3): 1,
        (3, 2, 0, 6): 1,
        (3, 2, 1, 0): 1,
    }
    assert run_packing(create_dataframe(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_identical_rows_spread_across_shards_and_pack_densely_without_constraints(
    spark,
):
    packed_df = pack_documents(
        create_dataframe(spark, [(1, 5, "s", 1)] * 1_000, DOCUMENTS_SCHEMA),
        None,
        None,
        capacity=10,
        shard_pieces=100,
    )
    shard_sizes = collect_row_counts(packed_df, shiftright("bin_id", 32))
    assert (
        shard_sizes.total() == 1_000
        and max(shard_sizes.values()) < 150
        and len(collect_row_counts(packed_df, "bin_id")) <= 505
    )
