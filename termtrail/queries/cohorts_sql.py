"""DuckDB reference queries for the student and cohort reports."""

CURRENT_STANDING = """
SELECT id, count(*) AS n_rows, count(DISTINCT periodo) AS n_periods,
       min(periodo) AS first_periodo, max(periodo) AS last_periodo,
       last(programa ORDER BY periodo, row_id) AS programa,
       last(ppa ORDER BY periodo, row_id) AS ppa,
       last(automata_estado_math ORDER BY periodo, row_id) AS state,
       coalesce(state IN ('Primera vez en una carrera', 'Continuo regular', 'PAP', 'PAT',
                          'Recuperación académica'), false) AS is_active,
       min(periodo) FILTER (automata_estado_math = 'Exclusión') AS first_exclusion_periodo
FROM checkpoint_rows
GROUP BY id
"""

_LABELLED = """
SELECT id, periodo, programa, automata_estado_math AS state,
       row_number() OVER (PARTITION BY id ORDER BY periodo, row_id) AS step,
       row_number() OVER (PARTITION BY id, automata_estado_math ORDER BY periodo, row_id) AS visit
FROM checkpoint_rows
WHERE automata_estado_math IS NOT NULL
"""

STATE_SPELLS = f"""
SELECT id, row_number() OVER spells AS spell_no, state, min(periodo) AS first_periodo,
       max(periodo) AS last_periodo, count(*) AS n_rows, lead(state) OVER spells AS next_state
FROM ({_LABELLED})
GROUP BY id, state, step - visit
WINDOW spells AS (PARTITION BY id ORDER BY min(step))
"""

COMMON_PATHS = f"""
WITH students AS (
    SELECT first(programa ORDER BY step) AS entry_programa, string_agg(state, ' > ' ORDER BY step) AS route
    FROM ({_LABELLED})
    WHERE visit = 1
    GROUP BY id
)
SELECT entry_programa,
       (row_number() OVER (PARTITION BY entry_programa ORDER BY count(*) DESC, route))::INT AS rank,
       route, count(*) AS n_students, count(*) / sum(count(*)) OVER (PARTITION BY entry_programa) AS share
FROM students
GROUP BY entry_programa, route
QUALIFY rank <= 10
"""

_TERM_ENDS = """
SELECT id, periodo, programa, automata_estado_math AS state, min(periodo) OVER (PARTITION BY id) AS cohort
FROM checkpoint_rows
QUALIFY row_id = max(row_id) OVER (PARTITION BY id, periodo)
"""

STATE_CENSUS = f"""
SELECT periodo, programa, state, count(*) AS n_students, count(*) FILTER (periodo = cohort) AS n_new,
       count(*) / sum(count(*)) OVER (PARTITION BY periodo, programa) AS share
FROM ({_TERM_ENDS})
GROUP BY periodo, programa, state
"""

TRANSFERS_AND_ABSENCES = f"""
WITH steps AS (
    SELECT id, periodo, lag(periodo) OVER terms AS from_periodo, lag(programa) OVER terms AS from_programa,
           programa AS to_programa, lag(state) OVER terms AS from_state
    FROM ({_TERM_ENDS})
    WINDOW terms AS (PARTITION BY id ORDER BY periodo)
)
SELECT *, coalesce(from_programa <> to_programa, false) AS is_transfer,
       CASE WHEN from_periodo >= 0 AND from_periodo % 10 IN (1, 2) AND periodo % 10 IN (1, 2)
            THEN 2 * (periodo // 10 - from_periodo // 10) + periodo % 10 - from_periodo % 10 - 1
       END AS terms_away
FROM steps
WHERE is_transfer OR terms_away > 0
"""

COHORT_EXCLUSION_CURVE = """
WITH terms AS (
    SELECT id, min(periodo) OVER (PARTITION BY id) AS cohort,
           row_number() OVER (PARTITION BY id ORDER BY periodo) AS term_no,
           count(*) FILTER (automata_estado_math = 'Exclusión') > 0 AS excluded
    FROM checkpoint_rows
    GROUP BY id, periodo
),
at_risk AS (
    SELECT * FROM terms QUALIFY term_no <= coalesce(min(term_no) FILTER (excluded) OVER (PARTITION BY id), term_no)
),
counts AS (
    SELECT cohort, term_no::INT AS term_no, count(*) AS n_at_risk, count(*) FILTER (excluded) AS n_excluded
    FROM at_risk
    GROUP BY ALL
)
SELECT *, product(1 - n_excluded / n_at_risk) OVER (PARTITION BY cohort ORDER BY term_no) AS survival FROM counts
"""
