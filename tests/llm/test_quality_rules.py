import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from stockcast.llm.lookups import MAX_BROADCAST_BYTES
from stockcast.llm.quality_rules import (
    fit_prior,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from stockcast.llm.queries import quality_rule_results
from stockcast.llm.queries_sql import QUALITY_RULE_RESULTS
from tests.builders import collect_sorted, nulls_last, get_query_plan, setting
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    nonblank_lines = [
        line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, capsys):
    rng = random.Random(1)
    text_specs = [
        (size, alphabet)
        for size in (4, 5, 6, 7, 11, 40, 400)
        for alphabet in ("a", "ab", "abc", "abcd#é")
    ]
    texts = [
        "".join(rng.choice(alphabet) + rng.choice("   \n\t") for _ in range(size))
        for size, alphabet in text_specs
    ]
    text_at_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    rows = [*build_edge_case_rows(), *enumerate([*texts, text_at_threshold], start=100)]
    evaluated_df = evaluate_quality_rules(
        with_colliding_columns(
            create_documents_df(spark, rows), "n_words", "kept", "host"
        )
    )
    assert collect_sorted(evaluated_df.select(COLUMNS)) == sorted(
        ((row[0], *reference_quality_counts(row[1])) for row in rows), key=nulls_last
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(evaluated_df, capsys))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_drops_all_pages_of_spam_host_but_keeps_clean_pages_of_small_host(
    spark, broadcast_bytes
):
    def build_pages(source, n_clean, n_low_quality):
        return [(generate_text((source, page)), source) for page in range(n_clean)] + [
            ("too short", source)
        ] * n_low_quality

    spam_pages = build_pages("https://www.Spam.example:8080/a", 3, 25) + build_pages(
        "spam.example", 3, 25
    )
    good_host_pages = [
        page
        for host_index in range(12)
        for page in build_pages(f"fine{host_index}.example", 18, 2)
    ]
    pages = [
        *spam_pages,
        *good_host_pages,
        *build_pages("tiny.example", 1, 2),
        *build_pages(None, 1, 30),
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        filtered_rows = filter_by_quality_rules(
            with_colliding_columns(create_documents_df(spark, rows), "kept")
        ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        row[0] for row in rows[len(spam_pages) :] if row[1] != "too short"
    ]
    assert_colliding_columns_preserved(filtered_rows)
    assert {row.kept for row in filtered_rows} == {"own kept"}


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    symbol_heavy_text = " | ".join(generate_text(3).split())
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, symbol_heavy_text),
        (None, generate_text(2)),
        (None, None),
        (2, generate_text(4)),
    ]
    filtered_df = filter_by_quality_rules(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted(filtered_df) == [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(4)),
        (None, generate_text(2)),
    ]


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_prior(spark.createDataFrame(host_stats, "n_docs long, n_failed long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_empty_table(spark):
    assert evaluate_quality_rules(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        assert_same_rows(
            quality_rule_results(spark, medium_dir),
            connection.sql(QUALITY_RULE_RESULTS).to_arrow_table(),
        )
