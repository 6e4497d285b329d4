"""Compute per-row text statistics using only built-in functions.

Words are runs of characters other than ASCII whitespace. No explode or shuffle is needed: repeats
are detected by sorting within each row, so the cost per text is O(n log n).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    get,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from silverreel.llm.corpus import null_to_empty

REPEAT_WINDOW = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Interpretable metrics for use in rules, defined as SQL expressions over the counts.
MEASURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at the sorted ``starts``."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _find_repeated_starts(windows: Column) -> Column:
    """Return the sorted start positions of windows that occur more than once."""

    def select_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda entry, i: (entry["window"] == get(sorted_windows, i - 1)["window"])
            | (entry["window"] == get(sorted_windows, i + 1)["window"]),
        )

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    return sort_array(
        _evaluate_once(sort_array(indexed_windows), select_duplicates)["start"]
    )


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            _evaluate_once(_find_repeated_starts(windows), _count_covered_words),
        ).otherwise(0)

    def build_window(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(windows, count_from_windows)
    ).otherwise(0)


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each document's ``passthrough_cols`` followed by counts over its full text. Null text yields zeros.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words)
    - ``n_symbols`` (characters in ``#*$%&|<>``) and ``n_capitals`` (uppercase letters)
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    - ``n_repeat_words`` (words covered by repeated 5-grams, including the first occurrence)
    """
    text = null_to_empty("text")

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    tokenized = struct(
        array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "").alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    # Use a generator so the counts are computed once per row, however many downstream expressions reference them.
    return docs.select(
        *passthrough_cols, inline_outer(transform(array(tokenized), compute_counts))
    )
