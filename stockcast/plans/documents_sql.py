"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.documents`."""

from stockcast.documents.layout import REQUEST_KEYS
from stockcast.plans.shared_sql import (
    ATTRIBUTES,
    CELL,
    NUMBER_PATTERN,
    RESULTS,
    features_cte,
)
from stockcast.schemas import TABLES

_LAYOUT = ", ".join(
    f"('{table}', {position}, '{field.name}', '{field.dataType.simpleString()}')"
    for table in REQUEST_KEYS
    for position, field in enumerate(TABLES[table])
)
_ARRAYS = ", ".join(
    f"('{table}', '{key}', {len(TABLES[table])})" for table, key in REQUEST_KEYS.items()
)
_MEASURES = ", ".join(
    f"max(number) FILTER (name = '{name}') AS {name}"
    for name in (
        "max_allocation",
        "inventory_requested",
        "mtd_consumption",
        "inventory",
        "sales",
    )
)
_TEXTS = ", ".join(
    f"max(text) FILTER (name = '{name}') AS {name}"
    for name in (*ATTRIBUTES.split(", "), "retailer_name", "retailer_type")
)

_UNPACKED = f"""
arrays AS (
    SELECT request_id, table_name, width, (CASE WHEN json_valid(payload) THEN payload::JSON END) -> key AS items
    FROM scoring_requests, (VALUES {_ARRAYS}) AS expected(table_name, key, width)),
items AS (
    SELECT request_id, table_name, width,
           generate_subscripts(items::JSON[], 1) - 1 AS row_no, unnest(items::JSON[]) AS item
    FROM arrays WHERE json_type(items) = 'ARRAY'),
request_cells AS (
    SELECT request_id, table_name, row_no, name, kind,
           CASE WHEN (item -> place)::VARCHAR <> 'NaN' THEN item ->> place END AS text,
           CASE WHEN regexp_full_match(text, {NUMBER_PATTERN}) THEN text::DOUBLE END AS number
    FROM items JOIN (VALUES {_LAYOUT}) AS layout(table_name, place, name, kind) USING (table_name)),
bad AS (
    SELECT request_id FROM arrays WHERE json_type(items) IS DISTINCT FROM 'ARRAY'
    UNION SELECT request_id FROM items WHERE json_array_length(item) IS DISTINCT FROM width
    UNION SELECT request_id FROM request_cells
    WHERE kind <> 'string' AND text <> 'NaN' AND (number IS NULL OR kind <> 'double' AND number % 1 <> 0
        OR kind = 'int' AND try_cast(number AS INT) IS NULL
        OR kind = 'bigint' AND try_cast(number AS BIGINT) IS NULL)),
unpacked AS MATERIALIZED (
    SELECT request_id, table_name, row_no::INT AS row_no,
           (max(number) FILTER (name IN ('productsku', 'product_id')))::BIGINT AS productsku,
           (max(number) FILTER (name IN ('retailer', 'retail_id')))::BIGINT AS retailer,
           (max(number) FILTER (name = 'calendar_year'))::INT AS calendar_year,
           (max(number) FILTER (name = 'calendar_month'))::INT AS calendar_month,
           {_MEASURES}, {_TEXTS}
    FROM request_cells ANTI JOIN bad USING (request_id) GROUP BY 1, 2, 3)"""

REQUEST_UNPACK = f"WITH {_UNPACKED} SELECT * FROM unpacked"

REQUEST_FEATURES = f"""
WITH {_UNPACKED},
own_ledger AS (
    SELECT request_id, {CELL}, max_allocation, inventory_requested, mtd_consumption
    FROM unpacked WHERE table_name = 'distributor'),
own_feeds AS (SELECT request_id, {CELL}, inventory, sales FROM unpacked WHERE table_name LIKE 'feed%'),
own_products AS (
    SELECT request_id, productsku AS product_id, {ATTRIBUTES} FROM unpacked WHERE table_name = 'product'),
own_retailers AS (
    SELECT request_id, retailer AS retail_id, retailer_name, retailer_type
    FROM unpacked WHERE table_name = 'retailer_dim'),
{features_cte("own_ledger", "own_feeds", "own_products", "own_retailers", scope="request_id,")}
SELECT * FROM features"""

RESPONSE_UNPACK = (
    f"WITH {RESULTS} SELECT response_id, row_no, {CELL}, prediction FROM results"
)

CAST_KEYS = f"WITH {RESULTS} SELECT response_id, row_no, {CELL} FROM results"

COUNT_SCORED = f"""
WITH {RESULTS},
counts AS (
    SELECT response_id, count(row_no) AS n_scored, count(row_no) - count(prediction) AS n_missing
    FROM usable LEFT JOIN results USING (response_id) GROUP BY 1)
SELECT response_id,
       CASE WHEN counts.n_scored IS NOT NULL THEN 'ok'
            WHEN json_type(document, '$.error') = 'VARCHAR' THEN 'error' ELSE 'unusable' END AS status,
       coalesce(n_scored, 0) AS n_scored, coalesce(n_missing, 0) AS n_missing,
       CASE WHEN status = 'error' THEN document ->> '$.error' END AS message
FROM parsed LEFT JOIN counts USING (response_id)"""
