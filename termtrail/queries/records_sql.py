"""DuckDB queries for the cleaned records and their data quality reports."""

from termtrail.functions.text import MISSING_TOKENS


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def forward_fill(grade: str) -> str:
    """Return SQL that forward-fills ``grade`` over the named window ``history``, defaulting to 0.0."""
    return f"coalesce(last_value({grade} IGNORE NULLS) OVER history, 0.0)"


PLAIN_NUMBER = r"[0-9]{1,18}(\.[0-9]+)?"

TYPED_RECORDS = f"""
SELECT record_id, source_file, arrived_at,
       {strip_whitespace("id")} AS id,
       split_part({strip_whitespace("periodo")}, '.', 1)::BIGINT AS periodo,
       coalesce({strip_whitespace("programa")}, 'nan') AS programa,
       if(isnan(promedio), NULL, promedio) AS own_ppp,
       if(isnan(promedio_acumulado), NULL, promedio_acumulado) AS own_ppa,
       coalesce({strip_whitespace("upper(estado)")}, 'DESCONOCIDO') AS estado_original
FROM term_records AS raw
WHERE {strip_whitespace("raw.id")} <> '' AND regexp_full_match({strip_whitespace("raw.periodo")}, '{PLAIN_NUMBER}')
"""


def cleaned_records_sql(typed_sql: str = TYPED_RECORDS) -> str:
    return f"""
SELECT *, {forward_fill("own_ppp")} AS ppp, {forward_fill("own_ppa")} AS ppa, row_number() OVER history AS step
FROM ({typed_sql})
WINDOW history AS (PARTITION BY id ORDER BY periodo, record_id)
"""


CLEAN_RECORDS = f"SELECT record_id, id, periodo, programa, ppp, ppa, estado_original FROM ({cleaned_records_sql()})"

REJECTED_RECORDS = f"""
SELECT record_id, source_file, id, periodo,
       CASE WHEN coalesce({strip_whitespace("id")}, '') = '' THEN 'missing_id'
            WHEN coalesce({strip_whitespace("periodo")}, '') = '' THEN 'missing_period'
            WHEN NOT regexp_full_match({strip_whitespace("periodo")}, '{PLAIN_NUMBER}') THEN 'bad_period'
       END AS reason
FROM term_records
WHERE reason IS NOT NULL
"""

ORDERED_RECORDS = f"""
SELECT record_id, id, periodo, row_number() OVER (ORDER BY id, periodo, record_id) AS position, step,
       min(periodo) OVER (PARTITION BY id) AS first_periodo, periodo = first_periodo AS is_first_period
FROM ({cleaned_records_sql()})
"""

PREVIEW_CLEAN_RECORDS = f"""
SELECT (row_number() OVER (ORDER BY id, periodo, record_id))::INT AS position, *
FROM ({CLEAN_RECORDS})
QUALIFY position <= 10
"""

IMPUTATION_AUDIT = f"""
WITH terms AS ({cleaned_records_sql()}),
grades AS (
    SELECT id, step, programa, 'ppp' AS grade, own_ppp AS own FROM terms
    UNION ALL
    SELECT id, step, programa, 'ppa', own_ppa FROM terms
),
traced AS (
    SELECT *, max(step) FILTER (own IS NOT NULL) OVER (PARTITION BY id, grade ORDER BY step) AS origin
    FROM grades
)
SELECT programa, grade, count(own) AS n_given, count(*) FILTER (origin < step) AS n_carried,
       count(*) FILTER (origin IS NULL) AS n_zeroed, coalesce(max(step - origin), 0) AS max_carry
FROM traced
GROUP BY ALL
"""

REPEATED_PERIODS = f"""
SELECT id, periodo, count(*) AS n_records, count(DISTINCT programa) AS n_programs,
       min(record_id) AS first_record_id,
       CASE WHEN n_programs > 1 THEN 'several_programs'
            WHEN count(DISTINCT [own_ppp, own_ppa]) > 1 THEN 'conflicting_grades'
            ELSE 'copies'
       END AS kind
FROM ({TYPED_RECORDS})
GROUP BY id, periodo
HAVING n_records > 1
"""

CUMULATIVE_GRADE_CHECK = f"""
WITH steps AS (
    SELECT record_id, id, periodo, lag(own_ppa) OVER history AS previous_ppa, own_ppp AS ppp, own_ppa AS ppa,
           periodo // 10 * 2 + periodo % 10 - lag(periodo // 10 * 2 + periodo % 10) OVER history AS terms_later
    FROM ({TYPED_RECORDS})
    WINDOW history AS (PARTITION BY id ORDER BY periodo, record_id)
)
SELECT * EXCLUDE (terms_later), least(abs(ppa - previous_ppa), abs(ppa - ppp)) AS excess,
       CASE WHEN trim(id, '0') = '' THEN 'shared_id' WHEN terms_later = 0 THEN 'same_term'
            WHEN terms_later > 1 THEN 'skipped_term' ELSE 'unexplained' END AS reason
FROM steps
WHERE ((ppa > previous_ppa AND ppa > ppp) OR (ppa < previous_ppa AND ppa < ppp)) AND excess > 0.015
"""

NULL_PROFILE = """
WITH flags AS (
    SELECT source_file,
           unnest(['id', 'periodo', 'programa', 'promedio', 'promedio_acumulado', 'estado']) AS column_name,
           unnest([id IS NULL, periodo IS NULL, programa IS NULL, coalesce(isnan(promedio), true),
                   coalesce(isnan(promedio_acumulado), true), estado IS NULL]) AS missing
    FROM term_records
)
SELECT source_file, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       100 * n_missing / n_rows AS missing_percent
FROM flags
GROUP BY source_file, column_name
"""

PROXY_GRADE_CHECK = f"""
SELECT source_file, count(*) AS n_rows, count(*) FILTER (ppp = ppa) AS n_equal, n_rows = n_equal AS is_proxy
FROM ({cleaned_records_sql()})
GROUP BY source_file
"""
