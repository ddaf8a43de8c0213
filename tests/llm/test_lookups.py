import pytest
from pyspark.sql import functions as F

from stockcast.llm.lookups import (
    MAX_BROADCAST_BYTES,
    digest,
    join_lookup,
    with_bloom_filter_match,
)
from stockcast.runtime import stage_to_parquet
from tests.builders import collect_sorted, setting

N_ROWS = 20_000


def get_ids_passing_filter(spark, n_keys, max_bytes):
    """Return the IDs that match a Bloom filter built from the first ``n_keys``. Key types differ (int vs. long)."""
    df = spark.range(N_ROWS).select(F.col("id").cast("int"))
    flagged_df = with_bloom_filter_match(
        df, spark.range(n_keys), "id", n_keys, max_bytes
    )
    assert flagged_df.columns == ["id", "may_match"]
    return {row.id for row in flagged_df.filter("may_match").collect()}


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "needless_share"),
    [(2000, 1 << 20, 0.02), (2000, 0, 0.7), (0, 0, 0)],
)
def test_bloom_filter_matches_all_keys_with_bounded_false_positives(
    spark, n_keys, max_bytes, needless_share
):
    matched_ids = get_ids_passing_filter(spark, n_keys, max_bytes)
    assert matched_ids >= set(range(n_keys))
    assert len(matched_ids) - n_keys <= needless_share * (N_ROWS - n_keys)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_lookup_matches_left_join_at_any_broadcast_threshold(spark, broadcast_bytes):
    # Skew the join: a third of the rows share a matched key, and another third share an unmatched key.
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -1 ELSE id END AS number"
    )
    lookup_df = stage_to_parquet(
        spark.range(0, 4000, 7).select(
            digest("id").alias("key"), (-F.col("id")).alias("value")
        ),
        "table",
    )
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        joined_df = join_lookup(
            skewed_df.withColumn("key", digest("number")), lookup_df, "key"
        )
    assert joined_df.columns == ["key", "id", "number", "value"]
    expected = [
        (row_id, number, None if number % 7 else -number)
        for row_id, number in collect_sorted(skewed_df)
    ]
    assert collect_sorted(joined_df.drop("key")) == expected
