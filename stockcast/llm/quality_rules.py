"""Document-level and host-level quality rules. Runs entirely in Spark SQL.

A high failure rate on a host suggests low quality even for its pages that pass the rules, so failures are
aggregated per domain. Raw rates are noisy for hosts with few pages, so each rate is shrunk towards
a beta prior fitted to all hosts by the method of moments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import any_of
from stockcast.llm.columns import (
    wrap_documents,
    document_key,
    text_or_empty,
    unwrap_documents,
)
from stockcast.llm.lookups import digest, join_lookup
from stockcast.llm.text_statistics import (
    COUNT_COLUMNS,
    compute_text_counts,
    ratio_or_zero,
    split_words,
)
from stockcast.runtime import stage_to_parquet

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Length and repetition are the base rules, which apply to any kind of text."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.2
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        too_many_symbols = (
            ratio_or_zero("n_symbols", "n_words") > self.max_symbols_per_word
        )
        too_many_dup_lines = (
            ratio_or_zero("n_dup_lines", "n_lines") > self.max_dup_line_share
        )
        return any_of([self.base_failed(), too_many_symbols, too_many_dup_lines])


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, defined by its mean and its effective sample size in documents."""

    mean: float
    strength: float

    def shrunk_rate(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's text counts, document-level and host-level rule results, and ``kept`` flag.

    A document is kept if it passes every rule and its host isn't rejected. A host is rejected if both its raw
    and shrunk failure rates exceed the threshold. Null or empty text has no words and fails. Rows without a
    host skip the host check and have a null ``host_failure_rate``. Duplicate rows each count towards their host.

    Args:
        host_col: the name of a column containing URLs or host names.

    Returns:
        ``doc_id``, the counts from :func:`~stockcast.llm.text_statistics.compute_text_counts`, ``base_failed``,
        ``rule_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``.
    """
    return _apply_rules(docs, rules, host_col).drop("key")


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the input rows that :func:`evaluate_quality_rules` flags as ``kept``, unchanged."""
    rejected_df = stage_to_parquet(
        _apply_rules(docs, rules, host_col)
        .filter(~F.col("kept"))
        .select("key", "kept")
        .distinct(),
        "rejected",
    )
    keyed_df = wrap_documents(docs, _row_key(host_col))
    return unwrap_documents(
        join_lookup(keyed_df, rejected_df, "key").filter(F.col("kept").isNull()), {}
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without userinfo, port or ``www.``; null if empty."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/:?#]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source.cast("string"))), pattern, 1), F.lit("")
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``n_docs`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. Only variance in excess of
    sampling noise (overdispersion) is attributed to real differences between hosts.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling_noise = hosts_df.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if mean is None or not 0 < mean < 1 or sampling_noise >= 1:
        return BetaPrior(mean or 0.0, min_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        ),
    )


def _row_key(host_col: str) -> Column:
    return digest(document_key(), F.col(host_col))


def _apply_rules(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    id_columns = [
        "doc_id",
        _row_key(host_col).alias("key"),
        extract_host(F.col(host_col)).alias("domain"),
    ]
    words_df = docs.select(
        *id_columns,
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )
    counts_df = stage_to_parquet(
        words_df.withColumns(compute_text_counts(F.col("text"), F.col("words"))).drop(
            "text", "words"
        ),
        "counts",
    )
    evaluated_df = counts_df.withColumns(
        {"host": digest("domain"), "rule_failed": rules.failed()}
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return join_lookup(
        evaluated_df, _evaluate_hosts(evaluated_df, rules), "host"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        rules.base_failed().alias("base_failed"),
        "rule_failed",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~F.col("rule_failed") & ~host_rejected).alias("kept"),
        "key",
    )


def _evaluate_hosts(evaluated_df: DataFrame, rules: QualityRules) -> DataFrame:
    with_host_df = evaluated_df.filter(F.col("domain").isNotNull())
    totals_df = with_host_df.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if("rule_failed").alias("n_failed")
    )
    hosts_df = stage_to_parquet(totals_df, "hosts")
    shrunk_rate = fit_prior(hosts_df).shrunk_rate(F.col("n_failed"), F.col("n_docs"))
    is_rejected = (
        F.least(shrunk_rate, ratio_or_zero("n_failed", "n_docs"))
        > rules.max_host_failure_rate
    )
    return hosts_df.select(
        "host",
        shrunk_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )
