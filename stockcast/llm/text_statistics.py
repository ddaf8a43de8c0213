"""Text statistics as Spark column expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.llm.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_MAX_SEARCHED_HASHES = 32


def split_words(text: Column) -> Column:
    """Split text into words. Equivalent to extracting ``WORD_PATTERN`` matches, but faster than using the regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def compute_text_counts(text: Column, words: Column) -> dict[str, Column]:
    """Build the ``COUNT_COLUMNS`` expressions from non-null text and its words.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters matching ``SYMBOL_PATTERN``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any occurrence of a repeated word 5-gram.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, let(words, _count_repeated_words)
        ).otherwise(0),
        "n_lines": F.size(non_blank_lines),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashes act as a cheap prefilter, so only candidate n-grams are compared as strings. Most texts have none.
    """

    def hash_ngrams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return F.transform(starts, lambda start: F.xxhash64(*_window(hashes, start)))

    def count_covered(hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, _count_covered_words(words, _find_candidate_starts(hashes))
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_covered,
    )


def _window(items: Column, start: Column) -> list[Column]:
    return [
        items[start],
        *(items[start + offset] for offset in range(1, REPEAT_WINDOW)),
    ]


def _find_candidate_starts(hashes: Column) -> Column:
    """Return the positions of duplicate hashes, or all positions if there are too many duplicates to search for."""

    def select_starts(duplicate_hashes: Column) -> Column:
        all_starts = F.sequence(F.lit(0), F.size(hashes) - 1)
        matching_starts = F.filter(
            all_starts, lambda start: F.array_contains(duplicate_hashes, hashes[start])
        )
        return F.when(
            F.size(duplicate_hashes) > _MAX_SEARCHED_HASHES, all_starts
        ).otherwise(matching_starts)

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.array_distinct(
            F.filter(
                sorted_hashes,
                lambda value, index: value == F.get(sorted_hashes, index - 1),
            )
        )

    return let(let(F.sort_array(hashes), find_duplicates), select_starts)


def _count_covered_words(words: Column, starts: Column) -> Column:
    """Count the words covered by the duplicate n-grams among those beginning at ``starts``.

    Sorting makes equal n-grams adjacent. Their coverage is then summed in text order, counting overlaps once.
    """

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window(words, start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def sum_coverage(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, index: F.least(
                start - F.get(sorted_starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        sum_coverage,
    )
