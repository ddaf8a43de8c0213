"""DuckDB SQL batch queries equivalent to the final output of the jobs in :mod:`stockcast.plans.streams`."""

from stockcast.plans.shared_sql import (
    CELL,
    CHANNELS,
    LEDGER,
    MERGED_LEDGER,
    ORDERS,
    PREDICTIONS,
    RESULTS,
)

STREAM_MONTH_TO_DATE = f"""
WITH {ORDERS}
SELECT {CELL}, count(*) AS n_events, sum(quantity) AS mtd_consumption, max(event_time) AS last_event_time
FROM counted GROUP BY ALL"""

STREAM_FORECAST_VS_LIVE = f"""
WITH {PREDICTIONS}, live AS ({STREAM_MONTH_TO_DATE})
SELECT retailer, calendar_year, calendar_month, coalesce(sum(prediction::DOUBLE), 0) AS predicted,
       coalesce(sum(mtd_consumption) FILTER (prediction IS NOT NULL), 0) AS consumed,
       coalesce(sum(mtd_consumption) FILTER (prediction IS NULL), 0) AS unplanned,
       count(*) FILTER (mtd_consumption > prediction::DOUBLE) AS n_exceeded,
       consumed / nullif(predicted, 0) AS used_share
FROM live FULL JOIN latest USING ({CELL}) GROUP BY 1, 2, 3 HAVING count(n_events) > 0"""

STREAM_ALLOCATION_ALERTS = f"""
WITH {ORDERS}, {LEDGER},
limits AS (SELECT {CELL}, max(max_allocation) AS max_allocation FROM ledger GROUP BY ALL),
running AS (
    SELECT *, sum(quantity) OVER (PARTITION BY {CELL} ORDER BY event_time, event_id) AS running_total FROM counted)
SELECT {CELL}, max_allocation, event_id, event_time, running_total
FROM running JOIN limits USING ({CELL}) WHERE running_total > max_allocation
QUALIFY row_number() OVER (PARTITION BY {CELL} ORDER BY event_time, event_id) = 1"""

STREAM_CHANNEL_WINDOWS = f"""
WITH {ORDERS}, {CHANNELS},
timely AS (
    SELECT *, floor(epoch(event_time) / 86400) - unnest(range(7)) AS first_day FROM deliveries
    WHERE quantity IS NOT NULL AND epoch_us(sent_at) - epoch_us(event_time) <= 72 * 3600e6)
SELECT to_timestamp(first_day * 86400) AS window_start, retailer_type, count(*) AS n_events,
       sum(greatest(quantity, 0)) AS ordered, sum(greatest(-quantity, 0)) AS returned
FROM timely LEFT JOIN channels USING (retailer) GROUP BY ALL"""

STREAM_PENDING_CELLS = f"""
WITH {MERGED_LEDGER}
SELECT {CELL}, max(merged.max_allocation) AS max_allocation, max(update_id) AS update_id
FROM merged LEFT JOIN deciding USING ({CELL}) WHERE merged.inventory_requested IS NULL GROUP BY ALL"""

STREAM_PUBLISH_RESPONSES = f"WITH {RESULTS} SELECT * FROM winners"
