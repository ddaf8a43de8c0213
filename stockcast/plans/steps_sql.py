"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.steps`."""

from stockcast.plans.shared_sql import (
    ATTRIBUTES,
    CELL,
    FEATURES,
    FEEDS,
    IS_HOLDOUT,
    LEDGER,
    PREDICTIONS,
)

JOIN_PRODUCT = f"""
WITH {LEDGER} SELECT * EXCLUDE (product_id) FROM ledger LEFT JOIN product ON productsku = product_id"""

JOIN_RETAILER = f"""
WITH {LEDGER}
SELECT retailer, * EXCLUDE (retailer, retail_id) FROM ledger LEFT JOIN retailer_dim ON retailer = retail_id"""

DERIVE_PREVIOUS_MONTH = f"""
SELECT {CELL}, calendar_month - 1 AS previous_mo,
       CASE WHEN calendar_month = 1 THEN calendar_year - 1
            WHEN calendar_month BETWEEN 2 AND 12 THEN calendar_year END AS previous_year,
       CASE WHEN calendar_month = 1 THEN 12
            WHEN calendar_month BETWEEN 2 AND 12 THEN calendar_month - 1 END AS previous_month
FROM distributor"""

JOIN_FEEDS = f"""
WITH {LEDGER}, {FEEDS}
SELECT productsku, retailer, calendar_year, calendar_month, max_allocation, inventory_requested,
       mtd_consumption, feed, inventory, sales
FROM ledger JOIN feeds USING ({CELL})"""

RENAME_COLUMNS = f"SELECT * RENAME (inventory AS last_mo_inventory, sales AS last_mo_sales) FROM ({JOIN_FEEDS})"

FILL_NULL_ZERO = f"WITH {LEDGER} SELECT {CELL}, coalesce(mtd_consumption, 0) AS mtd_consumption FROM ledger"

WINDOW_LAG = f"WITH {FEATURES} SELECT {CELL}, mtd_consumption, mtd_consumption_lag_1 FROM features"

WINDOW_RUNNING_MEAN = (
    f"WITH {FEATURES} SELECT {CELL}, last_mo_sales, last_mo_sales_avg FROM features"
)

LOG_TRANSFORM = f"""
WITH {FEATURES} SELECT {CELL}, last_mo_inventory, last_mo_sales, max_allocation, mtd_consumption FROM features"""

FILTER_HOLDOUT = f"WITH {FEATURES} SELECT * FROM features WHERE {IS_HOLDOUT}"

FILTER_TRAINING = f"WITH {FEATURES} SELECT * FROM features WHERE NOT {IS_HOLDOUT}"

FILTER_PENDING = (
    f"WITH {FEATURES} SELECT * FROM features WHERE inventory_requested IS NULL"
)

DROP_COLUMNS = f"""
WITH {FEATURES}
SELECT productsku, retailer, retailer_type, calendar_year, calendar_month, last_mo_inventory, last_mo_sales,
       last_mo_sales_avg, mtd_consumption_lag_1, max_allocation, {ATTRIBUTES}
FROM features"""

PROJECT_COLUMNS = f"WITH {FEATURES} SELECT {CELL}, mtd_consumption FROM features"

INVERSE_LOG = f"WITH {FEATURES} SELECT {CELL}, exp(mtd_consumption) - 1 AS mtd_consumption FROM features"

FLOOR_ZERO = f"""
WITH {PREDICTIONS}
SELECT * REPLACE (if(prediction < 0, 0, prediction::DOUBLE) AS prediction) FROM predictions"""

WINDOW_ROW_ID = f"""
WITH {PREDICTIONS} SELECT row_number() OVER (ORDER BY {CELL}, id) - 1 AS row_id, * FROM predictions"""
