"""An interpretable quality classifier built from a sparse rule ensemble over text statistics.

It is fitted on a bounded sample of labelled documents. Its rules compile to one Spark expression, so
scoring a corpus is a single scan with no Python UDFs or shuffle.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import let, text_or_empty
from stockcast.llm.lookups import bounded_sample
from stockcast.llm.rule_fitting import Condition, Path, fit_rules
from stockcast.llm.text_statistics import (
    compute_text_counts,
    ratio_or_zero,
    split_words,
)

# Maps each statistic to its (numerator, denominator) counts.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}
STATISTICS = ("n_words", *_RATIOS)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: dict[Path, float]

    def score(self, features: Column) -> Column:
        """Return the probability of good quality, given a struct of ``STATISTICS``."""

        def build_predicate(condition: Condition) -> Column:
            value = features[STATISTICS[condition.statistic]]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = [
            weight * reduce(operator.and_, map(build_predicate, path)).cast("int")
            for path, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""

        def format_condition(condition: Condition) -> str:
            return f"{STATISTICS[condition.statistic]} {'>' if condition.above else '<='} {condition.threshold:.4g}"

        sorted_rules = sorted(self.rules.items(), key=lambda rule: -abs(rule[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, path))}"
            for path, weight in sorted_rules
        ]


def fit_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels_df``.

    Other labels and null ids are ignored. Rows are deduplicated; an id with both labels counts once per label.
    Unless both classes are present, the ensemble has no rules and returns a constant score.

    Args:
        max_rows: the maximum number of labelled rows, sampled by hash, whose statistics are collected for fitting.
        penalty: the lasso penalty; larger values select fewer rules.
    """
    valid_labels_df = labels_df.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    valid_labels_df = valid_labels_df.distinct()
    sampled_labels_df = bounded_sample(
        valid_labels_df,
        F.struct("doc_id", "quality"),
        valid_labels_df.count(),
        max_rows,
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    training_df = labelled_df.select(
        "doc_id",
        "quality",
        compute_text_statistics(text_or_empty()).alias("statistics"),
    ).distinct()
    # The join can fan out when an id has multiple texts, so reapply the limit.
    sample = (
        training_df.orderBy(F.xxhash64(*training_df.columns)).limit(max_rows).collect()
    )
    features = np.array([row.statistics for row in sample], float).reshape(
        -1, len(STATISTICS)
    )
    labels = np.array([row.quality for row in sample], float)
    return RuleEnsemble(*fit_rules(features, labels, n_trees, depth, penalty))


def score_documents(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text. All statistics are 0 for null or empty text."""
    return docs.withColumn(
        "score", let(compute_text_statistics(text_or_empty()), ensemble.score)
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a non-null text column."""

    def build_counts(words: Column, stripped: Column) -> Column:
        counts = compute_text_counts(text, words) | {
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(stripped, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(stripped, F.lit(r"\p{Nd}")),
            "n_stops": F.regexp_count(stripped, F.lit(r"[.!?]")),
        }
        return F.struct(*(count.alias(name) for name, count in counts.items()))

    def compute_ratios(counts: Column) -> Column:
        ratios = (
            ratio_or_zero(counts[numerator], counts[denominator]).alias(name)
            for name, (numerator, denominator) in _RATIOS.items()
        )
        return F.struct(counts["n_words"].cast("double").alias("n_words"), *ratios)

    # Strip spaces and lowercase ASCII letters first so the three regex counts scan a much shorter string.
    stripped_text = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        let(
            split_words(text),
            lambda words: let(
                stripped_text, lambda stripped: build_counts(words, stripped)
            ),
        ),
        compute_ratios,
    )
