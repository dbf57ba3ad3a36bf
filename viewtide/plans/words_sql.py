"""DuckDB SQL equivalents of the ``words`` jobs."""

from viewtide.plans._sql import explode_windows, top_ten


def _words(column: str) -> str:
    # Unicode lowercases a dotted capital I to an i and a combining dot; DuckDB would drop the dot.
    return f"regexp_extract_all(lower(replace({column}, 'İ', 'i ')), '[a-z0-9_]+')"


TOKENIZE_WORDS = f"""
    SELECT log_partition, log_offset, generate_subscripts(words, 1)::INTEGER AS position, unnest(words) AS word
    FROM (SELECT DISTINCT log_partition, log_offset, {_words("line_text")} AS words FROM text_lines)
"""

WORD_COUNT = f"""
    SELECT word, count(*) AS count FROM (SELECT unnest({_words("text")}) AS word FROM documents) GROUP BY word
"""

_LINE_WORDS = f"SELECT ts, unnest({_words('line_text')}) AS word FROM text_lines"

WORD_COUNT_STREAM = f"SELECT word, count(*) AS count FROM ({_LINE_WORDS}) GROUP BY word"

TOP_WORDS_STREAM = top_ten(
    f"""
    SELECT window_start, window_end, word, count(*) AS count FROM ({explode_windows(_LINE_WORDS)})
    WHERE window_end <= (SELECT max(ts) FROM text_lines) GROUP BY ALL
    """,
    "window_start",
    "count DESC, word",
)
