import random

import numpy as np
import pytest

from tests.helpers import run_query, collect_row_counts
from viewtide.operators.graph import (
    find_connected_components,
    compute_bfs_depths,
    importance,
)
from viewtide.plans._sql import IDENTIFIED_VIEWS
from viewtide.plans.navigation import page_importance
from viewtide.plans.navigation_sql import PAGE_TRANSITION_COUNTS
from viewtide.sources import tables
from viewtide.sources.workspace import materialize


def create_graph(spark, pages, edges):
    return (
        materialize(
            spark.createDataFrame([(page,) for page in pages], "pageid string")
        ),
        materialize(
            spark.createDataFrame(
                edges, "from_page string, to_page string, share double"
            )
        ),
    )


def assert_stationary_distribution(scores_df, pages, edges):
    page_index = {page: index for index, page in enumerate(pages)}
    transitions = np.zeros((len(pages), len(pages)))
    for source, target, probability in edges:
        transitions[page_index[target], page_index[source]] = probability
    transitions[:, transitions.sum(axis=0) == 0] = 1 / len(pages)
    expected = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transitions, np.full(len(pages), 0.15 / len(pages))
    )
    scores = dict(scores_df.collect())
    assert scores == pytest.approx(dict(zip(pages, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, rel=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_pagerank_matches_stationary_distribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = [
        page
        for (page,) in run_query(
            data_dir, f"SELECT DISTINCT pageid FROM ({IDENTIFIED_VIEWS})"
        )
    ]
    edges = run_query(
        data_dir, f"SELECT from_page, to_page, share FROM ({PAGE_TRANSITION_COUNTS})"
    )
    assert_stationary_distribution(page_importance(spark, data_dir), pages, edges)


def test_pagerank_handles_closed_cycle_dangling_node_and_isolated_node(spark):
    edges = [("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 0.5), ("c", "d", 0.5)]
    assert_stationary_distribution(
        importance(*create_graph(spark, "abcde", edges)), "abcde", edges
    )


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = [f"p{index:03d}" for index in range(300)]
    random.Random(1).shuffle(chain)
    edges = [(a, b, 1.0) for a, b in zip(chain, chain[1:])] + [
        ("x", "z", 1.0),
        ("z", "x", 1.0),
        ("y", "z", 1.0),
    ]
    components = find_connected_components(
        *create_graph(spark, [*chain, "x", "y", "z", ""], edges)
    )
    assert collect_row_counts(components, "group_page", "group_size") == {
        ("p000", 300): 300,
        ("x", 3): 3,
        ("", 1): 1,
    }


def test_bfs_depth_respects_edge_direction(spark, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    pages, edges = create_graph(
        spark,
        "abcdef",
        [(*edge, 1.0) for edge in ("ac", "ab", "cd", "bd", "de", "ea", "fa")],
    )
    assert sorted(
        collect_row_counts(
            compute_bfs_depths(pages, edges, pages.filter("pageid = 'a'"))
        ).elements()
    ) == [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
        ("e", 3, "d"),
        ("f", None, None),
    ]
