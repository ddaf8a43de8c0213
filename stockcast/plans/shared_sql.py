"""DuckDB SQL for intermediate tables shared by multiple queries.

Input tables must be registered as views with the same names. Each table constant is a list of common table
expressions (CTEs), to be placed after ``WITH``.
"""

CELL = "retailer, productsku, calendar_year, calendar_month"
MONTH_INDEX = "(calendar_year::BIGINT * 12 + calendar_month - 1)"
IS_VALID_CELL = (
    "retailer IS NOT NULL AND productsku IS NOT NULL AND calendar_year IS NOT NULL"
    " AND calendar_month BETWEEN 1 AND 12"
)
ATTRIBUTES = "color, collection, style, season, demographic, fit, material"
IS_HOLDOUT = "(calendar_year = 2020 AND calendar_month IN (10, 11, 12))"
IS_TRAINING = f"(NOT {IS_HOLDOUT} AND mtd_consumption IS NOT NULL)"
NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def nan_to_null_sql(*measures: str) -> str:
    """Build a select list of all columns, replacing NaN with null in ``measures``."""
    return f"* REPLACE ({', '.join(f'if(isnan({name}), NULL, {name}) AS {name}' for name in measures)})"


def log1p_sql(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END"


LEDGER = f"""
ledger AS (SELECT {nan_to_null_sql("max_allocation", "inventory_requested", "mtd_consumption")} FROM distributor)"""

FEEDS = f"""
feeds AS (
    SELECT {nan_to_null_sql("inventory", "sales")} FROM (
        SELECT 'feed1' AS feed, * FROM feed1
        UNION ALL BY NAME SELECT 'feed2' AS feed, * FROM feed2
        UNION ALL BY NAME SELECT 'feed3' AS feed, * FROM feed3))"""

CELLS = f"""{LEDGER},
cells AS (
    SELECT {CELL}, max(mtd_consumption) AS units FROM ledger
    WHERE mtd_consumption IS NOT NULL GROUP BY ALL)"""

CHANNELS = """
channels AS (SELECT retail_id AS retailer, min(retailer_type) AS retailer_type FROM retailer_dim GROUP BY 1)"""

PREDICTIONS = f"""
predictions AS (SELECT {nan_to_null_sql("prediction")} FROM past_predictions),
latest AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY {CELL} ORDER BY id DESC) = 1)"""

ORDERS = f"""
deliveries AS (
    SELECT DISTINCT {nan_to_null_sql("quantity")},
           year(make_timestamp(epoch_us(event_time)))::INT AS calendar_year,
           month(make_timestamp(epoch_us(event_time)))::INT AS calendar_month
    FROM live_consumption),
counted AS (
    SELECT * FROM deliveries WHERE event_time IS NOT NULL AND productsku IS NOT NULL AND quantity IS NOT NULL)"""

MERGED_LEDGER = f"""{LEDGER},
deciding AS (
    SELECT {nan_to_null_sql("max_allocation", "inventory_requested", "mtd_consumption")} FROM distributor_updates
    QUALIFY row_number() OVER (PARTITION BY {CELL} ORDER BY changed_at DESC, update_id DESC) = 1),
merged AS (
    SELECT * FROM ledger ANTI JOIN deciding USING ({CELL})
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, withdrawn) FROM deciding WHERE NOT withdrawn)"""


def features_cte(
    ledger: str = "ledger",
    feeds: str = "feeds",
    products: str = "product",
    retailers: str = "retailer_dim",
    scope: str = "",
) -> str:
    """Build the ``features`` CTE from the given tables.

    ``scope`` is either empty or a column name followed by a comma, prepended to the join and partition keys.
    """
    return f"""
panel AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY retailer, calendar_month, mtd_consumption, sales, inventory, max_allocation,
                 inventory_requested, retailer_name, retailer_type, {ATTRIBUTES}) AS place
    FROM {ledger} JOIN {feeds} USING ({scope} {CELL})
    LEFT JOIN (SELECT * RENAME (product_id AS productsku) FROM {products}) USING ({scope} productsku)
    LEFT JOIN (SELECT * RENAME (retail_id AS retailer) FROM {retailers}) USING ({scope} retailer)),
history AS (
    SELECT *,
        coalesce(lag(mtd_consumption) OVER (
            PARTITION BY {scope} retailer, productsku, calendar_year ORDER BY place), 0) AS previous,
        coalesce(avg(sales) OVER (
            PARTITION BY {scope} productsku, calendar_year, calendar_month ORDER BY place), 0) AS mean_so_far
    FROM panel),
features AS (
    SELECT {scope} productsku, retailer, retailer_name, retailer_type, calendar_year, calendar_month,
           {log1p_sql("inventory")} AS last_mo_inventory,
           {log1p_sql("sales")} AS last_mo_sales,
           {log1p_sql("mean_so_far")} AS last_mo_sales_avg,
           {log1p_sql("previous")} AS mtd_consumption_lag_1,
           {log1p_sql("max_allocation")} AS max_allocation,
           inventory_requested,
           {log1p_sql("mtd_consumption")} AS mtd_consumption,
           {ATTRIBUTES}
    FROM history)"""


FEATURES = f"{LEDGER}, {FEEDS}, {features_cte()}"

RESULTS = f"""
parsed AS (
    SELECT response_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM scoring_responses),
listed AS (SELECT *, (document -> '$.result')::JSON[] AS items FROM parsed
           WHERE json_type(document, '$.result') = 'ARRAY'),
items AS (
    SELECT response_id, received_at, generate_subscripts(items, 1) - 1 AS row_no, unnest(items) AS item
    FROM listed),
numbers AS (
    SELECT *, list_transform(item ->> '$[*]', lambda text:
        CASE WHEN regexp_full_match(text, {NUMBER_PATTERN}) THEN text::DOUBLE END) AS cell
    FROM items),
typed AS (
    SELECT response_id, received_at, row_no::INT AS row_no,
           try_cast(trunc(cell[1]) AS BIGINT) AS retailer, try_cast(trunc(cell[2]) AS BIGINT) AS productsku,
           try_cast(trunc(cell[3]) AS INT) AS calendar_year, try_cast(trunc(cell[4]) AS INT) AS calendar_month,
           cell[5] AS prediction,
           len(cell) = 5 AND (cell[5] IS NOT NULL OR coalesce(item ->> 4, 'NaN') = 'NaN') AS is_whole
    FROM numbers),
usable AS (
    SELECT response_id FROM listed
    EXCEPT SELECT response_id FROM typed
    WHERE is_whole IS NOT TRUE OR retailer IS NULL OR productsku IS NULL
       OR calendar_year IS NULL OR calendar_month IS NULL),
results AS (SELECT * EXCLUDE (is_whole) FROM typed SEMI JOIN usable USING (response_id)),
winners AS (
    SELECT {CELL}, prediction::FLOAT AS prediction, response_id,
           count(*) OVER (PARTITION BY {CELL}) AS n_versions
    FROM results WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {CELL} ORDER BY received_at DESC, response_id DESC, row_no DESC) = 1)"""
