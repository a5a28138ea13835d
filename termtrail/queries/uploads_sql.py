"""DuckDB SQL equivalents of the CSV upload queries."""

from termtrail.domain import COLUMN_ALIASES
from termtrail.queries.records_sql import (
    PLAIN_NUMBER,
    forward_fill,
    strip_whitespace,
    null_if_missing,
)
from termtrail.queries.trajectories_sql import trajectories_sql

_FIELD_PATTERN = """',("(?:[^"]|"")*"|[^,]*)'"""

# One row per field of each non-blank line. The header is line 0.
_FIELDS = rf"""
WITH files AS (
    SELECT upload_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{feff}}', ''), '\r?\n')
                 IF {strip_whitespace("line")} <> ''] AS lines
    FROM uploads
    WHERE lower(path) LIKE '%.csv'
),
lines AS (
    SELECT upload_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
           regexp_extract_all(',' || unnest(lines), {_FIELD_PATTERN}, 1) AS fields
    FROM files
),
fields AS (SELECT upload_id, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS raw FROM lines)
SELECT upload_id, line_no, place, if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS field FROM fields
"""

_HEADERS = f"""
SELECT upload_id, field AS column_name, min(place) AS place FROM ({_FIELDS}) WHERE line_no = 0 GROUP BY ALL
"""

UPLOAD_CELLS = f"""
SELECT upload_id, line_no, column_name, {null_if_missing("field")} AS value
FROM (SELECT DISTINCT upload_id, line_no FROM ({_FIELDS}) WHERE line_no > 0)
JOIN ({_HEADERS}) USING (upload_id)
LEFT JOIN ({_FIELDS}) USING (upload_id, line_no, place)
"""

UPLOAD_COLUMN_MAPPING = f"""
WITH offers AS (
    SELECT *, unnest({list(COLUMN_ALIASES)}) AS logical_column,
           list_position(unnest({[list(aliases) for aliases in COLUMN_ALIASES.values()]}), column_name) AS preference
    FROM ({_HEADERS})
)
SELECT upload_id, logical_column, arg_min(column_name, preference) AS source_column,
       arg_min(place, preference)::INT AS source_position
FROM offers
GROUP BY ALL
"""

_MAPPED_COLUMNS = f"""
SELECT upload_id, coalesce(list(logical_column) FILTER (source_column IS NOT NULL), []) AS mapped
FROM ({UPLOAD_COLUMN_MAPPING})
GROUP BY upload_id
"""

UPLOAD_ALIGNED_ROWS = f"""
WITH lines AS (
    SELECT cell.upload_id, line_no,
           {", ".join(f"max(value) FILTER (logical_column = '{name}') AS own_{name}" for name in COLUMN_ALIASES)}
    FROM ({UPLOAD_CELLS}) AS cell
    LEFT JOIN ({UPLOAD_COLUMN_MAPPING}) AS source ON source.upload_id = cell.upload_id AND source_column = column_name
    GROUP BY ALL
),
files AS (
    SELECT upload_id,
           CASE WHEN 'ppp' IN mapped THEN if('ppa' IN mapped, 'both', 'ppp_only')
                ELSE if('ppa' IN mapped, 'ppa_as_ppp', 'zeros')
           END AS grade_source
    FROM ({_MAPPED_COLUMNS})
)
SELECT upload_id, line_no, own_id AS id, own_periodo AS periodo, own_programa AS programa,
       CASE grade_source WHEN 'zeros' THEN '0.0' WHEN 'ppa_as_ppp' THEN own_ppa ELSE own_ppp END AS ppp,
       if(grade_source = 'zeros', '0.0', own_ppa) AS ppa, own_estado_original AS estado_original, grade_source
FROM lines JOIN files USING (upload_id)
"""

UPLOAD_VALIDATION = f"""
WITH checks AS (
    SELECT upload_id, count(*) AS lines,
           bool_and(regexp_full_match(coalesce({strip_whitespace("periodo")}, ''), '{PLAIN_NUMBER}')) AS good_periods,
           bool_and(regexp_full_match(coalesce({strip_whitespace("ppp")}, '0'), '[+-]?{PLAIN_NUMBER}')
                AND regexp_full_match(coalesce({strip_whitespace("ppa")}, '0'), '[+-]?{PLAIN_NUMBER}')) AS good_grades
    FROM ({UPLOAD_ALIGNED_ROWS})
    GROUP BY upload_id
),
files AS (
    SELECT *, [name FOR name IN ['id', 'periodo', 'programa'] IF name NOT IN mapped] AS unmapped
    FROM uploads LEFT JOIN ({_MAPPED_COLUMNS}) USING (upload_id) LEFT JOIN checks USING (upload_id)
)
SELECT upload_id,
       CASE WHEN lower(path) NOT LIKE '%.csv' THEN 'unsupported_format'
            WHEN mapped IS NULL THEN 'empty'
            WHEN len(unmapped) > 0 THEN 'missing_columns'
            WHEN lines IS NULL THEN 'no_rows'
            WHEN NOT good_periods THEN 'bad_period'
            WHEN NOT good_grades THEN 'bad_grade'
            WHEN 'ppp' IN mapped AND 'ppa' NOT IN mapped THEN 'missing_ppa'
            ELSE 'ok'
       END AS status,
       CASE status WHEN 'missing_columns' THEN array_to_string(unmapped, ',') END AS missing_columns,
       coalesce(lines, 0) AS n_lines
FROM files
"""

_CLEANED_LINES = f"""
WITH typed AS (
    SELECT upload_id, line_no, {strip_whitespace("id")} AS id,
           TRY_CAST(split_part({strip_whitespace("periodo")}, '.', 1) AS BIGINT) AS periodo,
           coalesce({strip_whitespace("programa")}, 'nan') AS programa,
           TRY_CAST({strip_whitespace("ppp")} AS DOUBLE) AS own_ppp, TRY_CAST({strip_whitespace("ppa")} AS DOUBLE) AS own_ppa,
           CASE WHEN 'estado_original' IN mapped THEN coalesce({strip_whitespace("upper(estado_original)")}, 'DESCONOCIDO')
           END AS estado_original
    FROM ({UPLOAD_ALIGNED_ROWS}) JOIN ({UPLOAD_VALIDATION}) USING (upload_id) JOIN ({_MAPPED_COLUMNS}) USING (upload_id)
    WHERE status = 'ok'
)
SELECT *, {forward_fill("own_ppp")} AS ppp, {forward_fill("own_ppa")} AS ppa, row_number() OVER history AS step
FROM typed
WHERE id <> ''
WINDOW history AS (PARTITION BY upload_id, id ORDER BY periodo, line_no)
"""

INGEST_UPLOADS = f"""
SELECT upload_id, line_no, id, periodo, programa, ppp, ppa, estado_original,
       state AS automata_estado_math, symbol AS transicion_math
FROM ({trajectories_sql(_CLEANED_LINES, history="upload_id, id")})
"""
