"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.inputs`."""

from stockcast.plans.shared_sql import (
    CELL,
    CELLS,
    FEEDS,
    LEDGER,
    MERGED_LEDGER,
    NUMBER_PATTERN,
    ORDERS,
)

SCAN_VIEW = f"WITH {LEDGER} SELECT * FROM ledger"

UNION_FEEDS = f"WITH {FEEDS} SELECT * FROM feeds"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_INTEGER_PATTERN = r"'[+-]?\d+(\.0*)?'"


def _uploaded_lines_cte(view_name: str, header: str) -> str:
    """Build the ``lines`` CTE of unquoted CSV fields, dropping lines whose field count differs from the header's."""
    num_fields = len(header.split(","))
    record_pattern = f"^{','.join([_FIELD_PATTERN] * num_fields)}$"
    fields = ", ".join(
        f"regexp_extract(line, '{record_pattern}', {group})"
        for group in range(1, num_fields + 1)
    )
    return rf"""
files AS (
    SELECT file_id, string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS parts
    FROM upload_files WHERE view_name = '{view_name}'),
lines AS (
    SELECT file_id, list_transform([{fields}], lambda text:
        if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)) AS field
    FROM (SELECT file_id, unnest(parts[2:]) AS line FROM files WHERE lower(parts[1]) = '{header}')
    WHERE regexp_matches(line, '{record_pattern}'))"""


SCAN_CSV = f"""
WITH {_uploaded_lines_cte("retailer_dim", "retailid,retailer,type")}
SELECT file_id, try_cast(trim(field[1]) AS BIGINT) AS retail_id,
       nullif(field[2], '') AS retailer_name, nullif(field[3], '') AS retailer_type
FROM lines WHERE regexp_full_match(trim(field[1]), {_INTEGER_PATTERN}) AND retail_id IS NOT NULL"""

LOAD_FEED_FILES = f"""
WITH {_uploaded_lines_cte("feed", "productsku,calendar_year,calendar_month,inventory,sales,retailer")},
trimmed AS (SELECT file_id, list_transform(field, lambda text: trim(text)) AS f FROM lines)
SELECT file_id, try_cast(f[1] AS BIGINT) AS productsku, try_cast(f[2] AS INT) AS calendar_year,
       try_cast(f[3] AS INT) AS calendar_month, try_cast(nullif(f[4], 'NaN') AS DOUBLE) AS inventory,
       try_cast(nullif(f[5], 'NaN') AS DOUBLE) AS sales, try_cast(f[6] AS BIGINT) AS retailer
FROM trimmed
WHERE list_bool_and([regexp_full_match(text, {_INTEGER_PATTERN}) FOR text IN [f[1], f[2], f[3], f[6]]])
  AND list_bool_and([text IN ('', 'NaN') OR regexp_full_match(text, {NUMBER_PATTERN}) FOR text IN f[4:5]])
  AND list_count([{CELL}]) = 4"""

VALIDATE_INPUTS = f"""
WITH {LEDGER}, {FEEDS},
facts AS (
    SELECT 'distributor' AS name, {CELL}, [max_allocation, inventory_requested, mtd_consumption] AS measures
    FROM ledger
    UNION ALL SELECT feed, {CELL}, [inventory, sales] FROM feeds),
flags AS (
    SELECT name, CASE WHEN list_count([{CELL}]) = 4 THEN [{CELL}] END AS key,
           calendar_month NOT BETWEEN 1 AND 12 AS bad_month,
           list_count(measures) < len(measures) AS missing, list_min(measures) < 0 AS negative,
           productsku IS NOT NULL AND productsku NOT IN (SELECT product_id FROM product) AS no_product,
           retailer IS NOT NULL AND retailer NOT IN (SELECT retail_id FROM retailer_dim) AS no_retailer
    FROM facts
    UNION ALL BY NAME
    SELECT 'product' AS name, [product_id] AS key,
           list_count([color, collection, style, season, demographic, fit, material]) < 7 AS missing
    FROM product
    UNION ALL BY NAME
    SELECT 'retailer_dim' AS name, [retail_id] AS key, list_count([retailer_name, retailer_type]) < 2 AS missing
    FROM retailer_dim)
SELECT table_name, count(name) AS n_rows, count(key) - count(DISTINCT key) AS surplus_rows,
       count(name) - count(key) AS null_key_rows, count(*) FILTER (bad_month) AS bad_month_rows,
       count(*) FILTER (missing) AS missing_value_rows, count(*) FILTER (negative) AS negative_rows,
       count(*) FILTER (no_product) AS unknown_product_rows,
       count(*) FILTER (no_retailer) AS unknown_retailer_rows
FROM unnest(['distributor', 'product', 'retailer_dim', 'feed1', 'feed2', 'feed3']) AS names(table_name)
LEFT JOIN flags ON name = table_name GROUP BY 1"""

FEED_COVERAGE = f"""
WITH {LEDGER}, {FEEDS},
booked AS (SELECT {CELL}, bool_or(inventory_requested IS NULL) AS pending FROM ledger GROUP BY ALL),
reported AS (SELECT DISTINCT {CELL}, true AS seen FROM feeds WHERE list_count([{CELL}]) = 4)
SELECT retailer, calendar_year, calendar_month,
       count(*) FILTER (seen AND pending IS NOT NULL) AS n_matched,
       count(*) FILTER (seen IS NULL) AS n_ledger_only,
       count(*) FILTER (pending IS NULL) AS n_feed_only,
       count(*) FILTER (seen IS NULL AND pending) AS n_pending_lost,
       n_matched / nullif(n_matched + n_ledger_only, 0) AS coverage
FROM booked FULL JOIN reported USING ({CELL}) GROUP BY 1, 2, 3"""

REPEATED_CELLS = f"""
WITH {FEEDS}
SELECT {CELL}, ledger_rows, feed_rows,
       (SELECT count(*) FROM product WHERE product_id = productsku) AS product_rows,
       (SELECT count(*) FROM retailer_dim WHERE retail_id = retailer) AS retailer_rows, feature_rows
FROM (SELECT {CELL}, count(*) AS feature_rows FROM distributor JOIN feeds USING ({CELL})
      LEFT JOIN product ON productsku = product_id LEFT JOIN retailer_dim ON retailer = retail_id GROUP BY ALL)
JOIN (SELECT {CELL}, count(*) AS ledger_rows FROM distributor GROUP BY ALL) USING ({CELL})
JOIN (SELECT {CELL}, count(*) AS feed_rows FROM feeds GROUP BY ALL) USING ({CELL})
WHERE feature_rows > 1"""

RECONCILE_LIVE_CONSUMPTION = f"""
WITH {CELLS}, {ORDERS},
live AS (SELECT {CELL}, sum(quantity) AS live_units FROM counted GROUP BY ALL),
booked AS (SELECT * FROM cells SEMI JOIN live USING (retailer, calendar_year, calendar_month))
SELECT {CELL}, live_units, units AS ledger_units, coalesce(live_units, 0) - coalesce(units, 0) AS difference,
       CASE WHEN units IS NULL THEN 'live_only' WHEN live_units IS NULL THEN 'ledger_only'
            ELSE 'differs' END AS finding
FROM live FULL JOIN booked USING ({CELL}) WHERE coalesce(abs(live_units - units) > 0.001, true)"""

SUSPECT_BOOKINGS = f"""
WITH {CELLS},
months AS (SELECT * FROM cells WHERE calendar_month BETWEEN 1 AND 12),
series AS (SELECT retailer, productsku, count(*) AS n_months, median(units) AS typical FROM months GROUP BY ALL)
SELECT {CELL}, units AS consumption, n_months, typical, units / greatest(typical, 1) AS multiple
FROM months JOIN series USING (retailer, productsku) WHERE n_months >= 6 AND multiple >= 10"""

ORDER_DELAYS = """
WITH delays AS (
    SELECT DISTINCT event_id, retailer, (epoch_us(sent_at) - epoch_us(event_time)) / 3600e6 AS delay,
           count(*) OVER (PARTITION BY event_id) AS copies
    FROM live_consumption)
SELECT retailer, count(*) AS n_orders, count(*) FILTER (copies > 1) AS n_repeated,
       count(*) FILTER (delay > 72) AS n_late, count(*) FILTER (delay < 0) AS n_sent_early,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM delays GROUP BY 1"""

MERGE_DISTRIBUTOR_UPDATES = f"WITH {MERGED_LEDGER} SELECT * FROM merged"

SORT_PANEL = f"""
WITH {LEDGER}
SELECT row_number() OVER (ORDER BY {CELL}, mtd_consumption, max_allocation, inventory_requested) - 1 AS id, *
FROM ledger"""
