"""DuckDB SQL equivalents of the queries in :mod:`stockcast.plans.publishing`."""

from stockcast.plans.shared_sql import CELL, PREDICTIONS, RESULTS

_NEXT_ID = "(SELECT coalesce(max(id) + 1, 0) FROM predictions)"

PUBLISH_RESPONSES = f"""
WITH {RESULTS}
SELECT row_number() OVER (ORDER BY response_id, row_no) - 1 AS id, {CELL}, prediction::FLOAT AS prediction
FROM results"""

SINK_CREATE_TABLE = f"WITH {PREDICTIONS} SELECT * FROM predictions"

SINK_JDBC = SINK_CREATE_TABLE

SINK_APPEND = f"""
WITH {PREDICTIONS}
SELECT * FROM predictions UNION ALL SELECT * REPLACE (id + {_NEXT_ID} AS id) FROM ({PUBLISH_RESPONSES})"""

UPSERT_PREDICTIONS = f"""
WITH {PREDICTIONS}, {RESULTS}
SELECT id, {CELL}, coalesce(winners.prediction, latest.prediction) AS prediction,
       if(response_id IS NULL, 'kept', 'updated') AS change_type
FROM latest LEFT JOIN winners USING ({CELL})
UNION ALL
SELECT {_NEXT_ID} + row_number() OVER (ORDER BY {CELL}) - 1, {CELL}, prediction, 'inserted'
FROM winners ANTI JOIN latest USING ({CELL})"""

LIMIT_PREVIEW = f"""
WITH {PREDICTIONS}
SELECT (row_number() OVER (ORDER BY {CELL}, id) - 1)::INT AS row_no, * FROM predictions QUALIFY row_no < 10"""
