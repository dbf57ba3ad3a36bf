import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_row_counts
from viewtide.functions.text import delimited_distinct_count, words
from viewtide.functions.time import floor_div
from viewtide.operators.records import rekey_by_fields


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_words_extracts_lowercase_ascii_tokens_by_default(spark):
    assert evaluate_column(spark, words(lit(" Hello, hello World_1 café!"))) == [
        "hello",
        "hello",
        "world_1",
        "caf",
    ]
    assert evaluate_column(spark, words(lit("Café!"), r"\p{L}+")) == ["café"]


@pytest.mark.parametrize(
    "text, count", [("u1|u2|u1", 2), ("|a||b|", 2), ("a| a", 2), ("", 0), (None, None)]
)
def test_counts_distinct_tokens_in_delimited_string(spark, text, count):
    assert evaluate_column(spark, delimited_distinct_count(lit(text))) == count


@pytest.mark.parametrize("number", [-11, -10, 0, 9, 2**63 - 1])
def test_floor_div_rounds_down_without_precision_loss(spark, number):
    assert evaluate_column(spark, floor_div(lit(number), 10)) == number // 10


def test_composite_keys_never_collide(spark):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        (None, "x"),
        ("null", "x"),
        ("x", None),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    keyed_df = rekey_by_fields(
        spark.createDataFrame(pairs, "gender string, pageid string"),
        ["gender", "pageid"],
    )
    assert len(collect_row_counts(keyed_df, "msg_key")) == len(pairs)
