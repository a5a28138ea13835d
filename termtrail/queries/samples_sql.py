"""DuckDB queries for the training samples, category codes and cross-validation folds."""

CATEGORY_CODES = """
WITH counts AS (
    SELECT 'estado' AS dimension, automata_estado_math AS value, count(*) AS n_rows
    FROM checkpoint_rows GROUP BY ALL
    UNION ALL
    SELECT 'programa', programa, count(*) FROM checkpoint_rows GROUP BY ALL
)
SELECT dimension,
       if(value IS NULL, -1, row_number() OVER (PARTITION BY dimension ORDER BY value NULLS LAST) - 1)::INT AS code,
       value, n_rows
FROM counts
"""

NEXT_STATE_DATASET = """
SELECT row_id, id, periodo, if(isfinite(ppp), ppp, 0) AS ppp, if(isfinite(ppa), ppa, 0) AS ppa,
       if(automata_estado_math IS NULL, -1, dense_rank() OVER (ORDER BY automata_estado_math NULLS LAST) - 1)::INT
           AS estado_actual_encoded,
       if(programa IS NULL, -1, dense_rank() OVER (ORDER BY programa NULLS LAST) - 1)::INT AS programa_encoded,
       lead(automata_estado_math) OVER (PARTITION BY id ORDER BY periodo, row_id) AS target_estado
FROM checkpoint_rows
QUALIFY target_estado IS NOT NULL
"""

CV_FOLDS = f"""
WITH ordered AS (
    SELECT row_id, target_estado, row_number() OVER (ORDER BY id, periodo, row_id) AS place
    FROM ({NEXT_STATE_DATASET})
),
samples AS (
    SELECT *, min(place) OVER (PARTITION BY target_estado) AS class_place,
           row_number() OVER (PARTITION BY target_estado ORDER BY place) AS seat
    FROM ordered
),
dealt AS (SELECT target_estado, (row_number() OVER (ORDER BY class_place, place) - 1) % 5 + 1 AS fold FROM samples),
seats AS (SELECT *, row_number() OVER (PARTITION BY target_estado ORDER BY fold) AS seat FROM dealt)
SELECT row_id, target_estado, fold::INT AS fold FROM samples JOIN seats USING (target_estado, seat)
"""
