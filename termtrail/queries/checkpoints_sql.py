"""DuckDB reference queries for the checkpoint file reports."""

from termtrail.queries.records_sql import null_if_missing

CHECKPOINT_DISCOVERY = r"""
WITH files AS (
    SELECT path, count(*) AS n_rows,
           CASE WHEN regexp_full_match(path, 'procesado_[^/]*\.csv') THEN 1
                WHEN path = 'checkpoint_dataset_procesado.csv' THEN 2
                WHEN path = 'data/checkpoint_dataset_procesado.csv' THEN 3
                WHEN path = 'data/checkpoint_dataset_procesado.xlsx' THEN 4
                WHEN regexp_full_match(path, 'data/[^/]*\.csv') THEN 5
           END AS priority
    FROM checkpoint_rows
    GROUP BY path
)
SELECT *, priority IS NOT NULL AND row_number() OVER (ORDER BY priority NULLS LAST, path DESC) = 1 AS chosen
FROM files
"""

CHECKPOINT_SUMMARY = """
SELECT path, count(*) AS n_rows, count(DISTINCT id) AS n_students, count(DISTINCT programa) AS n_programs,
       count(*) - count(automata_estado_math) AS n_null_states,
       100 * n_null_states / greatest(n_rows, 1) AS null_state_percent,
       coalesce(list_sort(list_distinct(list(automata_estado_math))), []) AS states,
       count(*) FILTER (ppp <> ppa OR isnan(ppp)) = 0 AS ppp_is_proxy
FROM checkpoint_rows
GROUP BY ROLLUP (path)
"""

CHECKPOINT_FOLDER_UNION = f"""
SELECT row_id, path, {null_if_missing("id")} AS id, periodo, {null_if_missing("programa")} AS programa, ppp, ppa,
       {null_if_missing("estado_original")} AS estado_original,
       {null_if_missing("automata_estado_math")} AS automata_estado_math
FROM checkpoint_rows
"""
