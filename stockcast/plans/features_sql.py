"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.features`."""

from stockcast.plans.shared_sql import (
    ATTRIBUTES,
    CELL,
    FEATURES,
    FEEDS,
    IS_TRAINING,
    LEDGER,
    MERGED_LEDGER,
    features_cte,
    log1p_sql,
)
from stockcast.schemas import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

ENRICH_DISTRIBUTOR = f"""
WITH {LEDGER}
SELECT productsku, retailer, retailer_name, retailer_type, calendar_year, calendar_month,
       max_allocation, inventory_requested, mtd_consumption, {ATTRIBUTES}
FROM ledger LEFT JOIN product ON productsku = product_id LEFT JOIN retailer_dim ON retailer = retail_id"""

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM features"

PRIOR_MONTH_FEATURES = f"""
WITH {LEDGER}, {FEEDS},
next_month AS (
    SELECT * REPLACE (calendar_year + calendar_month // 12 AS calendar_year,
                      calendar_month % 12 + 1 AS calendar_month)
    FROM feeds WHERE calendar_month BETWEEN 1 AND 12),
{features_cte(feeds="next_month")}
SELECT * FROM features"""

REFRESH_FEATURES = f"WITH {MERGED_LEDGER}, {FEEDS}, {features_cte(ledger='merged')} SELECT * FROM features"

_LAGS = ", ".join(
    f"{log1p_sql(f'coalesce(lag({column}, {offset}) OVER year, 0)')} AS {column}_lag_{offset}"
    for column in ("mtd_consumption", "inventory_requested")
    for offset in (1, 2, 3)
)
WINDOW_LAG_FEATURES = f"""
WITH {LEDGER}
SELECT {CELL}, mtd_consumption, inventory_requested, {_LAGS} FROM ledger
WINDOW year AS (PARTITION BY retailer, productsku, calendar_year
                ORDER BY calendar_month, mtd_consumption, inventory_requested)"""

RUNNING_SALES_MEAN = f"""
WITH {FEEDS}
SELECT {CELL}, sales, count(sales) OVER so_far AS n_values,
       {log1p_sql("coalesce(avg(sales) OVER so_far, 0)")} AS sales_avg
FROM feeds WHERE list_count([{CELL}]) = 4
WINDOW so_far AS (PARTITION BY retailer, productsku ORDER BY calendar_year, calendar_month, sales
                  ROWS UNBOUNDED PRECEDING)"""

SPLIT_FEATURES = f"""
WITH {FEATURES},
sets AS (
    SELECT if(calendar_year = 2020 AND calendar_month IN (10, 11, 12), 'holdout', 'training') AS set_name, *
    FROM features
    UNION ALL SELECT 'pending', * FROM features WHERE inventory_requested IS NULL)
SELECT set_name, calendar_year, calendar_month, count(*) AS n_rows, count(mtd_consumption) AS n_labelled,
       avg(mtd_consumption) AS mean_label, avg(mtd_consumption_lag_1) AS mean_lag
FROM sets GROUP BY ALL"""

CATEGORY_LEVELS = f"WITH {FEATURES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name}::VARCHAR AS category, row_number() OVER (ORDER BY {name}) - 1 AS code,
               count(*) AS n_rows, count(*) FILTER ({IS_TRAINING}) AS n_training
        FROM features WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_INPUTS
)

_TRAINING_LEVELS = ", ".join(
    f"""{name}_levels AS (
        SELECT {name} AS level, row_number() OVER (ORDER BY {name}) - 1 AS code
        FROM features WHERE {IS_TRAINING} AND {name} IS NOT NULL GROUP BY {name})"""
    for name in CATEGORICAL_INPUTS
)
_CODES = {
    name: f"coalesce((SELECT code FROM {name}_levels WHERE level = {name}), (SELECT count(*) FROM {name}_levels))"
    for name in CATEGORICAL_INPUTS
}

ENCODE_CATEGORIES = f"""
WITH {FEATURES}, {_TRAINING_LEVELS}
SELECT {CELL}, {", ".join(f"{code} AS {name}_code" for name, code in _CODES.items())} FROM features"""

ASSEMBLE_FEATURES = f"""
WITH {FEATURES}, {_TRAINING_LEVELS}
SELECT {CELL}, mtd_consumption AS label,
       [{", ".join(_CODES.get(name, f"coalesce({name}, -1)") for name in MODEL_INPUTS)}]::DOUBLE[] AS inputs
FROM features"""

TARGET_ENCODE_PRODUCTS = f"""
WITH {FEATURES},
training AS (SELECT * FROM features WHERE {IS_TRAINING}),
months AS (SELECT DISTINCT productsku, calendar_year, calendar_month FROM features)
SELECT m.productsku, m.calendar_year, m.calendar_month, count(t.mtd_consumption) AS n_earlier,
       (coalesce(sum(t.mtd_consumption), 0) + 20 * (SELECT avg(mtd_consumption) FROM training))
           / (count(t.mtd_consumption) + 20) AS encoding
FROM months m LEFT JOIN training t
  ON t.productsku = m.productsku AND (t.calendar_year, t.calendar_month) < (m.calendar_year, m.calendar_month)
GROUP BY 1, 2, 3"""

_BUCKETS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {f"floor(2 * {name}) + 0" if name in NUMERIC_INPUTS else name} IS NULL AS is_null,
               count(*) FILTER ({IS_TRAINING}) AS trained, count(*) FILTER (inventory_requested IS NULL) AS due
        FROM features GROUP BY {f"floor(2 * {name}) + 0" if name in NUMERIC_INPUTS else name}"""
    for name in MODEL_INPUTS
)
FEATURE_DRIFT = f"""
WITH {FEATURES},
shares AS (
    SELECT feature, is_null, trained / nullif(sum(trained) OVER (PARTITION BY feature), 0) AS trained,
           due / nullif(sum(due) OVER (PARTITION BY feature), 0) AS due
    FROM ({_BUCKETS}))
SELECT feature, sum(abs(trained - due)) / 2 AS distance,
       sum(due * (trained = 0)::INT) AS unseen_share, sum(due * is_null::INT + 0 * trained) AS null_share
FROM unnest({MODEL_INPUTS}) AS inputs(feature) LEFT JOIN shares USING (feature) GROUP BY 1"""
