"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.reports`."""

from stockcast.plans.shared_sql import (
    CELL,
    CELLS,
    CHANNELS,
    FEEDS,
    LEDGER,
    MONTH_INDEX,
    IS_VALID_CELL,
    ORDERS,
    PREDICTIONS,
)

_MAX_PER_CELL = f"""{LEDGER},
largest AS (
    SELECT {CELL}, max(max_allocation) AS max_allocation, max(inventory_requested) AS inventory_requested,
           max(mtd_consumption) AS mtd_consumption
    FROM ledger GROUP BY ALL)"""

_TIMELINE = f"{CELLS}, timeline AS (SELECT *, {MONTH_INDEX} AS month FROM cells WHERE {IS_VALID_CELL})"

_REPORTS = f"""{FEEDS},
reports AS (
    SELECT {CELL}, {MONTH_INDEX} AS month, max(inventory) AS inventory, max(sales) AS sales
    FROM feeds WHERE {IS_VALID_CELL} GROUP BY ALL)"""

_LISTINGS = """
listings AS (
    SELECT product_id AS productsku, min(collection) AS collection, min(season) AS season FROM product GROUP BY 1)"""

FORECAST_VS_ACTUAL = f"""
WITH {CELLS}, {PREDICTIONS}
SELECT id, {CELL}, prediction::DOUBLE AS prediction, units AS actual, prediction::DOUBLE - units AS difference,
       prediction::DOUBLE / nullif(units, 0) AS ratio,
       CASE sign(difference) WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'equal'
            ELSE 'unknown' END AS outcome
FROM predictions LEFT JOIN cells USING ({CELL})"""

FORECAST_ACCURACY = f"""
WITH {CELLS}, {PREDICTIONS},
errors AS (SELECT *, prediction::DOUBLE - units AS miss FROM latest JOIN cells USING ({CELL}))
SELECT CASE grouping(retailer, calendar_year) WHEN 0 THEN 'month' WHEN 1 THEN 'retailer' ELSE 'total' END AS scope,
       retailer, calendar_year, calendar_month, count(*) AS n_cells, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, avg(miss) AS bias, sum(abs(miss)) / nullif(sum(abs(units)), 0) AS wape
FROM errors WHERE miss IS NOT NULL
GROUP BY GROUPING SETS ((retailer, calendar_year, calendar_month), (retailer), ()) HAVING count(*) > 0"""

BASELINE_COMPARISON = f"""
WITH {_TIMELINE}, {PREDICTIONS},
rules AS (
    SELECT now.retailer, now.productsku, now.calendar_year, now.calendar_month, now.units,
           max(past.units) FILTER (past.month = now.month - 1) AS last_month,
           max(past.units) FILTER (past.month = now.month - 12) AS last_year,
           avg(past.units) FILTER (past.month BETWEEN now.month - 3 AND now.month - 1) AS mean_3
    FROM timeline now JOIN timeline past USING (retailer, productsku) GROUP BY ALL),
covered AS (
    SELECT calendar_year, calendar_month, units, prediction::DOUBLE AS stored, last_month, last_year, mean_3
    FROM rules JOIN latest USING ({CELL}) WHERE stored + last_month + last_year + mean_3 IS NOT NULL),
errors AS (
    SELECT calendar_year, calendar_month, method, count(*) AS n_cells, avg(abs(forecast - units)) AS mae,
           sqrt(avg((forecast - units) ** 2)) AS rmse
    FROM covered UNPIVOT (forecast FOR method IN (stored, last_month, last_year, mean_3)) GROUP BY ALL)
SELECT *, mae / nullif(
    max(mae) FILTER (method = 'last_month') OVER (PARTITION BY calendar_year, calendar_month), 0) AS relative_mae
FROM errors"""

FORECAST_REVISIONS = f"""
WITH {CELLS}, {PREDICTIONS},
revised AS (
    SELECT {CELL}, list(abs(prediction::DOUBLE - units) ORDER BY id) AS misses
    FROM predictions JOIN cells USING ({CELL}) WHERE prediction IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT calendar_year, calendar_month, count(*) AS n_revised,
       count(*) FILTER (misses[-1] < misses[1]) AS n_improved, count(*) FILTER (misses[-1] > misses[1]) AS n_worsened,
       avg(misses[1]) AS first_mae, avg(misses[-1]) AS last_mae
FROM revised GROUP BY ALL"""

CAP_ALLOCATION = f"""
WITH {_MAX_PER_CELL}, {PREDICTIONS},
floored AS (SELECT *, if(prediction < 0, 0, prediction::DOUBLE) AS wanted FROM predictions)
SELECT id, {CELL}, max_allocation, if(wanted >= max_allocation, max_allocation, wanted) AS reserved,
       coalesce(wanted >= max_allocation, false) AS capped
FROM floored LEFT JOIN largest USING ({CELL})"""

ALLOCATION_USAGE = f"""
WITH {_MAX_PER_CELL}
SELECT retailer, calendar_year, calendar_month, count(*) AS n_cells,
       count(*) FILTER (inventory_requested > max_allocation) AS n_over_requested,
       sum(max_allocation) AS allocated, sum(inventory_requested) AS requested, sum(mtd_consumption) AS consumed,
       sum(greatest(inventory_requested - max_allocation, 0)) AS unmet,
       sum(greatest(max_allocation - mtd_consumption, 0)) AS unused,
       consumed / nullif(allocated, 0) AS utilisation
FROM largest WHERE max_allocation >= 0 AND inventory_requested IS NOT NULL AND mtd_consumption IS NOT NULL
GROUP BY 1, 2, 3"""

SHARE_UNUSED_ALLOCATION = f"""
WITH RECURSIVE {_MAX_PER_CELL},
sharing AS (
    SELECT 0 AS pass, {CELL}, max_allocation, inventory_requested,
           least(max_allocation, inventory_requested) AS granted
    FROM largest WHERE max_allocation >= 0 AND inventory_requested >= 0
    UNION ALL
    SELECT pass + 1, {CELL}, max_allocation, inventory_requested,
           least(inventory_requested, granted + pool / n_short)
    FROM (SELECT *, sum(max_allocation - granted) OVER market AS pool,
                 count(*) FILTER (granted < inventory_requested) OVER market AS n_short
          FROM sharing WINDOW market AS (PARTITION BY productsku, calendar_year, calendar_month))
    WHERE pool > 1e-9 AND n_short > 0)
SELECT * EXCLUDE (pass) FROM sharing QUALIFY pass = max(pass) OVER (PARTITION BY {CELL})"""

CONSUMPTION_BY_RETAILER = f"""
WITH {CELLS}, {CHANNELS},
monthly AS (
    SELECT retailer, calendar_year, calendar_month, retailer_type, count(*) AS n_products, sum(units) AS consumption
    FROM cells LEFT JOIN channels USING (retailer) GROUP BY ALL)
SELECT *, consumption / nullif(sum(consumption) OVER month, 0) AS share_of_month,
       consumption / nullif(sum(consumption) OVER channel, 0) AS share_of_channel,
       sum(consumption) OVER channel / nullif(sum(consumption) OVER month, 0) AS channel_share
FROM monthly
WINDOW month AS (PARTITION BY calendar_year, calendar_month),
       channel AS (PARTITION BY calendar_year, calendar_month, retailer_type)"""

CONSUMPTION_CUBE = f"""
WITH {CELLS}, {CHANNELS}, {_LISTINGS}
SELECT grouping(retailer_type, collection, season, calendar_year)::INT AS rolled_up,
       retailer_type, collection, season, calendar_year,
       count(*) AS n_cells, count(DISTINCT productsku) AS n_products, sum(units) AS consumption
FROM cells LEFT JOIN channels USING (retailer) LEFT JOIN listings USING (productsku)
GROUP BY CUBE (retailer_type, collection, season, calendar_year) HAVING count(*) > 0"""

CONSUMPTION_GROWTH = f"""
WITH {CELLS},
earlier AS (
    SELECT retailer, productsku, calendar_year + 1 AS calendar_year, calendar_month, units AS was FROM cells)
SELECT retailer, calendar_year, calendar_month, sum(units) AS consumption, coalesce(sum(was), 0) AS last_year,
       coalesce(sum(units - was), 0) AS continuing_change,
       coalesce(sum(units) FILTER (was IS NULL), 0) AS new_units,
       coalesce(sum(was) FILTER (units IS NULL), 0) AS dropped_units,
       CASE WHEN sum(was) FILTER (units IS NOT NULL) > 0
            THEN sum(units - was) / sum(was) FILTER (units IS NOT NULL) END AS like_for_like
FROM cells FULL JOIN earlier USING ({CELL}) GROUP BY 1, 2, 3 HAVING count(units) > 0"""

TOP_PRODUCTS_BY_RETAILER = f"""
WITH {CELLS},
own AS (
    SELECT retailer, calendar_year, productsku, sum(units) AS consumption,
           row_number() OVER (PARTITION BY retailer, calendar_year ORDER BY sum(units) DESC, productsku) AS place
    FROM cells GROUP BY 1, 2, 3),
overall AS (
    SELECT calendar_year, productsku, sum(units) AS total,
           row_number() OVER (PARTITION BY calendar_year ORDER BY sum(units) DESC, productsku) AS overall_rank
    FROM cells GROUP BY 1, 2)
SELECT retailer, calendar_year, place::INT AS retailer_rank, productsku, consumption, overall_rank,
       consumption / nullif(total, 0) AS share_of_product
FROM own JOIN overall USING (calendar_year, productsku) WHERE place <= 10"""

PRODUCT_ABC_CLASSES = f"""
WITH {CELLS},
yearly AS (
    SELECT calendar_year, productsku, sum(units) AS consumption FROM cells GROUP BY ALL HAVING sum(units) > 0),
running AS (
    SELECT *, sum(consumption) OVER (PARTITION BY calendar_year) AS total,
           sum(consumption) OVER (PARTITION BY calendar_year ORDER BY consumption DESC, productsku) AS so_far
    FROM yearly)
SELECT calendar_year, productsku, consumption, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - consumption) < 80 * total THEN 'A'
            WHEN 100 * (so_far - consumption) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running"""

SEASONAL_PROFILE = f"""
WITH {_TIMELINE}, {CHANNELS}, {_LISTINGS},
full_years AS (
    SELECT retailer, productsku, calendar_year, avg(units) AS mean FROM timeline
    GROUP BY ALL HAVING count(*) = 12 AND sum(units) > 0)
SELECT season, retailer_type, calendar_month, count(*) AS n_series, avg(units / mean) AS seasonal_index
FROM timeline JOIN full_years USING (retailer, productsku, calendar_year)
LEFT JOIN channels USING (retailer) LEFT JOIN listings USING (productsku) GROUP BY ALL"""

RETAILER_SIMILARITY = f"""
WITH {CELLS},
entries AS (SELECT retailer, productsku, sum(units) AS units FROM cells GROUP BY ALL HAVING sum(units) > 0),
unit_vectors AS (
    SELECT retailer, productsku, units / sqrt(sum(units * units) OVER (PARTITION BY retailer)) AS weight
    FROM entries),
cosines AS (
    SELECT own.retailer, other.retailer AS peer, count(*) AS n_shared, sum(own.weight * other.weight) AS similarity
    FROM unit_vectors own JOIN unit_vectors other USING (productsku)
    WHERE own.retailer <> other.retailer GROUP BY ALL)
SELECT retailer,
       (row_number() OVER (PARTITION BY retailer ORDER BY round(similarity, 9) DESC, peer))::INT AS peer_rank,
       peer, n_shared, similarity
FROM cosines QUALIFY peer_rank <= 5"""

RETAILER_EFFECTS = f"""
WITH RECURSIVE {CELLS},
logged AS (SELECT {CELL}, ln(1 + units) AS y FROM cells WHERE units >= 0),
effects AS (
    SELECT DISTINCT 0 AS sweep, retailer, 0::DOUBLE AS effect FROM logged
    UNION ALL
    SELECT sweep + 1, retailer, avg(y - level) FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY productsku, calendar_year, calendar_month) AS level
        FROM logged JOIN effects USING (retailer) WHERE sweep < 10)
    GROUP BY sweep, retailer)
SELECT retailer, count(*) AS n_cells, exp(avg(y) - (SELECT avg(y) FROM logged)) AS raw_index,
       exp(max(effect)) AS adjusted_index
FROM logged JOIN effects USING (retailer) WHERE sweep = 10 GROUP BY retailer"""

FILL_MONTH_GAPS = f"""
WITH {_TIMELINE},
calendar AS (
    SELECT retailer, productsku, unnest(generate_series(min(month), max(month))) AS month
    FROM timeline GROUP BY retailer, productsku)
SELECT retailer, productsku, (month // 12)::INT AS calendar_year, (month % 12 + 1)::INT AS calendar_month,
       coalesce(units, 0) AS consumption, units IS NULL AS filled,
       lag(coalesce(units, 0), 1) OVER series AS last_month, lag(coalesce(units, 0), 12) OVER series AS last_year
FROM calendar LEFT JOIN timeline USING (retailer, productsku, month)
WINDOW series AS (PARTITION BY retailer, productsku ORDER BY month)"""

SMOOTHED_DEMAND_FORECAST = f"""
WITH RECURSIVE {_TIMELINE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY retailer, productsku ORDER BY month) AS step FROM timeline),
smoothing AS (
    SELECT {CELL}, step, units AS level, 0::DOUBLE AS trend FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.retailer, n.productsku, n.calendar_year, n.calendar_month, n.step,
           0.3 * units + 0.7 * (level + trend), 0.1 * (0.3 * units + 0.7 * (level + trend) - level) + 0.9 * trend
    FROM smoothing s
    JOIN numbered n ON n.retailer = s.retailer AND n.productsku = s.productsku AND n.step = s.step + 1)
SELECT retailer, productsku, step::INT AS n_months, calendar_year AS latest_year,
       calendar_month AS latest_month, greatest(level + trend, 0) AS forecast
FROM smoothing QUALIFY step = max(step) OVER (PARTITION BY retailer, productsku)"""

FALLBACK_FORECAST = f"""
WITH {_TIMELINE}, {FEEDS},
skipped AS (
    SELECT {CELL}, {MONTH_INDEX} AS month, max(max_allocation) AS cap FROM ledger ANTI JOIN feeds USING ({CELL})
    WHERE {IS_VALID_CELL} GROUP BY ALL HAVING count(inventory_requested) = 0)
SELECT s.retailer, s.productsku, s.calendar_year, s.calendar_month, count(units) AS n_months,
       CASE WHEN count(units) > 0 THEN least(greatest(avg(units), 0), max(cap)) END AS prediction
FROM skipped s LEFT JOIN timeline t
  ON t.retailer = s.retailer AND t.productsku = s.productsku AND s.month - t.month BETWEEN 1 AND 6
GROUP BY 1, 2, 3, 4"""

STOCK_COVER = f"""
WITH {_REPORTS},
recent AS (
    SELECT now.*, avg(past.sales) AS recent_sales FROM reports now JOIN reports past USING (retailer, productsku)
    WHERE past.month BETWEEN now.month - 2 AND now.month GROUP BY ALL)
SELECT {CELL}, inventory, sales, recent_sales,
       CASE WHEN recent_sales > 0 THEN inventory / recent_sales END AS months_of_cover,
       CASE WHEN sales + inventory > 0 THEN sales / (sales + inventory) END AS sell_through
FROM recent"""

STOCKOUT_SPELLS = f"""
WITH {_REPORTS},
sold_out AS (SELECT * FROM reports WHERE inventory <= 0),
starts AS (
    SELECT * FROM sold_out ANTI JOIN (SELECT * REPLACE (month + 1 AS month) FROM sold_out)
    USING (retailer, productsku, month)),
ends AS (
    SELECT * FROM sold_out ANTI JOIN (SELECT * REPLACE (month - 1 AS month) FROM sold_out)
    USING (retailer, productsku, month))
SELECT s.retailer, s.productsku, s.calendar_year AS start_year, s.calendar_month AS start_month,
       (e.month - s.month + 1)::INT AS n_months, coalesce(r.inventory > 0, false) AS restocked
FROM starts s
ASOF JOIN ends e ON s.retailer = e.retailer AND s.productsku = e.productsku AND s.month <= e.month
LEFT JOIN reports r ON r.retailer = e.retailer AND r.productsku = e.productsku AND r.month = e.month + 1"""

SALES_LEAD_CORRELATION = f"""
WITH {_TIMELINE}, {_REPORTS}
SELECT retailer, (timeline.month - reports.month)::INT AS lead_months, count(*) AS n_pairs,
       CASE WHEN count(*) >= 10 AND count(DISTINCT units) > 1 AND count(DISTINCT sales) > 1
            THEN corr(ln(1 + units), ln(1 + sales)) END AS correlation
FROM timeline JOIN reports USING (retailer, productsku)
WHERE units >= 0 AND sales >= 0 AND timeline.month - reports.month BETWEEN 0 AND 3 GROUP BY 1, 2"""

APPROX_HEAVY_PRODUCTS = f"""
WITH {ORDERS}
SELECT calendar_year, calendar_month, productsku, count(*) AS n_events,
       (sum(count(*)) OVER (PARTITION BY calendar_year, calendar_month))::BIGINT AS n_month
FROM deliveries WHERE event_time IS NOT NULL AND productsku IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY 500 * n_events >= n_month"""
