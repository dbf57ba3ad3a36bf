from pyspark.sql.functions import col

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_dataframe,
    with_conflicting_columns,
)
from viewtide.llm.line_dedup import drop_boilerplate_lines, extract_host

PAGES_SCHEMA = "doc_id long, source string, text string"


def run_line_dedup(spark, rows, **options):
    return drop_boilerplate_lines(
        with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA)),
        col("source"),
        **options,
    )


def test_line_frequency_threshold_applies_per_site(spark, without_broadcasts):
    big_site_texts = [
        f"menu\nown {n}\n\n menu\r"
        + "\nat the ratio" * (n < 100)
        + "\nabove" * (n <= 100)
        for n in range(400)
    ]
    rows = [(n, "big", text) for n, text in enumerate(big_site_texts)] + [
        (400 + n, "small", "at the ratio") for n in range(4)
    ]
    rows += [(500 + n, "tiny", "menu\nmenu") for n in range(3)]
    actual = collect_by_id(run_line_dedup(spark, rows, ratio=0.25))
    assert [
        (actual[n].text, actual[n].n_lines, actual[n].n_dropped)
        for n in (0, 399, 400, 500)
    ] == [
        ("own 0\n\nat the ratio", 6, 3),
        ("own 399\n", 4, 2),
        ("", 1, 1),
        ("menu\nmenu", 2, 0),
    ]


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [(None, None, "sign\nfirst")] * 2 + [
        (1, None, f"{long_text}\nsign"),
        (1, None, "sign\nsecond"),
    ]
    rows += [(2, "odd", text) for text in EDGE_CASE_TEXTS]
    expected = {
        (None, "first", "mine"): 2,
        (1, long_text, "mine"): 1,
        (1, "second", "mine"): 1,
    }
    expected |= {(2, text, "mine"): 1 for text in EDGE_CASE_TEXTS}
    assert (
        collect_row_counts(run_line_dedup(spark, rows), "doc_id", "text", "site")
        == expected
    )
    assert run_line_dedup(spark, []).count() == 0


def test_copies_once_preserves_duplicate_documents_and_drops_boilerplate(
    spark, without_broadcasts
):
    rows = [(n, "site", "story\nits end") for n in range(300)]
    rows += [(300 + n, "site", f"menu\nown {n}") for n in range(8)] + [
        (400, "site", None),
        (401, "site", ""),
    ]
    texts = {
        copies_once: [
            row.text
            for _, row in sorted(
                collect_by_id(
                    run_line_dedup(spark, rows, copies_once=copies_once)
                ).items()
            )
        ]
        for copies_once in (False, True)
    }
    assert texts[False] == [""] * 300 + [f"menu\nown {n}" for n in range(8)] + [
        None,
        "",
    ]
    assert texts[True] == ["story\nits end"] * 300 + [f"own {n}" for n in range(8)] + [
        None,
        "",
    ]


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://WWW.Example.org:8080/a@b": "example.org",
        "http://me@news.example.org?x=1": "news.example.org",
        "//example.net#top": "example.net",
        "not an address": None,
        None: None,
    }
    urls_df = create_dataframe(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", extract_host(col("url"))).collect())
        == expected_hosts
    )
