"""DuckDB queries for the streaming jobs' output tables after all available input has been processed."""

from termtrail.queries.serving_sql import REQUEST_VALIDATION
from termtrail.queries.trajectories_sql import TRAJECTORIES
from termtrail.queries.transitions_sql import ARCHIVED_PAIRS, full_matrix_sql
from termtrail.queries.uploads_sql import INGEST_UPLOADS, UPLOAD_VALIDATION

STREAM_INGEST_UPLOADS = f"""
WITH ledger AS (
    SELECT upload_id, path, status,
           CASE WHEN status <> 'ok' THEN 'quarantined'
                WHEN row_number() OVER (PARTITION BY path, status ORDER BY arrived_at DESC, upload_id DESC) = 1
                    THEN 'published'
                ELSE 'superseded'
           END AS disposition
    FROM uploads JOIN ({UPLOAD_VALIDATION}) USING (upload_id)
)
SELECT ledger.*, count(line_no) AS n_rows, count(DISTINCT id) AS n_students,
       count(DISTINCT id) FILTER (automata_estado_math = 'Exclusión') AS n_excluded
FROM ledger LEFT JOIN ({INGEST_UPLOADS}) AS held ON held.upload_id = ledger.upload_id AND disposition = 'published'
GROUP BY ALL
"""

STREAM_STUDENT_STATES = f"""
SELECT id, step AS n_records, periodo, programa, ppp, ppa, state AS automata_estado_math, symbol AS transicion_math
FROM ({TRAJECTORIES})
WHERE is_last
"""

STREAM_TRANSITION_COUNTS = (
    f"SELECT * FROM ({full_matrix_sql(ARCHIVED_PAIRS)}) WHERE n > 0"
)

STREAM_REQUEST_OUTCOMES = f"""
SELECT received_at::DATE AS day, hour(received_at)::INT AS hour, outcome,
       count(DISTINCT request_id) AS n_requests, count(*) AS n_deliveries
FROM score_requests JOIN ({REQUEST_VALIDATION}) USING (request_id)
GROUP BY ALL
"""
