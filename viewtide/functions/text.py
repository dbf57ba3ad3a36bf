"""Column expressions for tokenizing text and splitting delimited strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    lit,
    lower,
    regexp_extract_all,
    split,
)

# Words consist of ASCII letters, digits and underscores; any other character is a separator.
WORD_PATTERN = "[a-z0-9_]+"
ID_SEPARATOR = "|"


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def split_non_empty(text: Column | str, separator: str = ID_SEPARATOR) -> Column:
    """Split a delimited string and drop empty values. The separator is a literal, not a regex."""
    return array_remove(split(text, rf"\Q{separator}\E"), "")


def delimited_distinct_count(
    text: Column | str, separator: str = ID_SEPARATOR
) -> Column:
    """Count the distinct non-empty values in a delimited string."""
    return array_size(array_distinct(split_non_empty(text, separator)))
