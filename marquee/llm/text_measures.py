"""Text quality metrics implemented as native column expressions.

Each runs in time linear in the text length, or O(n log n) if it sorts the words. Inputs must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marquee.llm.frames import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Each step combines a hash with the one this many words ahead, doubling the window. Three steps cover eight words.
_HASH_DOUBLING_STEPS = (1, 2, 4)
WINDOW_WORDS = sum(_HASH_DOUBLING_STEPS) + 1


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single literal character avoids a regex match per word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return length(array_join(words, "")).cast("bigint")


def count_chars(text: Column, char_class: str) -> Column:
    """Count the code points matching a regex character class, given without its enclosing brackets."""
    return (length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))).cast(
        "bigint"
    )


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(values, lambda arr: size(arr) - size(array_distinct(arr))).cast(
        "bigint"
    )


def count_consecutive_duplicates(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return bind(
        words, lambda arr: size(F.filter(arr, lambda word, i: word == get(arr, i - 1)))
    ).cast("bigint")


def count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by any 8-gram that occurs more than once. N-grams are compared by 64-bit hash."""

    def count_from_hashes(ngram_hashes: Column) -> Column:
        by_hash = sort_array(
            transform(
                ngram_hashes,
                lambda value, i: struct(value.alias("value"), i.alias("at")),
            )
        )
        starts = bind(by_hash, _repeated_window_starts)
        return when(
            count_duplicates(ngram_hashes) > 0, bind(starts, _count_covered_words)
        ).otherwise(0)

    return bind(bind(words, _window_hashes), count_from_hashes).cast("bigint")


def _window_hashes(words: Column) -> Column:
    def double_window(hashes: Column, offset: Column) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, offset + 1, size(hashes)),
            lambda left, right: xxhash64(left, right),
        )

    hashes = aggregate(
        lit(list(_HASH_DOUBLING_STEPS)),
        transform(words, lambda word: xxhash64(word)),
        double_window,
    )
    return F.slice(hashes, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _repeated_window_starts(by_hash: Column) -> Column:
    def has_equal_neighbour(window: Column, i: Column) -> Column:
        return window["value"].isin(
            get(by_hash, i - 1)["value"], get(by_hash, i + 1)["value"]
        )

    return sort_array(F.filter(by_hash, has_equal_neighbour)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
