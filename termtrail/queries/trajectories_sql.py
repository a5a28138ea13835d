"""DuckDB queries for the automaton's results. A recursive CTE processes each history row by row."""

from termtrail.queries.records_sql import TYPED_RECORDS, cleaned_records_sql

CURRENT_RULES = """
SELECT 'current' AS rule_set, * FROM (VALUES
    ('Primera vez en una carrera', 'regular', 'Continuo regular', 'a'),
    ('Primera vez en una carrera', 'pap', 'PAP', 'b'),
    ('Continuo regular', 'regular', 'Continuo regular', 'a'),
    ('Continuo regular', 'pap', 'PAP', 'b'),
    ('PAP', 'pap', 'PAT', 'b'),
    ('PAT', 'recuperacion', 'Recuperación académica', 'e'),
    ('PAT', 'exclusion', 'Exclusión', 'd'),
    ('Recuperación académica', 'exclusion', 'Exclusión', 'd')
) AS listed(state, period_class, next_state, symbol)
"""


def trajectories_sql(
    terms_sql: str,
    rules_sql: str = CURRENT_RULES,
    thresholds: str = "[3.2]",
    history: str = "id",
) -> str:
    """Return SQL that runs the automaton on the cleaned terms for every rule set and pair of ``thresholds``."""
    return f"""
WITH RECURSIVE rules AS MATERIALIZED ({rules_sql}),
per_rule_set AS (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM rules)) AS rule_set FROM ({terms_sql})),
per_term_threshold AS (SELECT *, unnest({thresholds}::DOUBLE[]) AS ppp_threshold FROM per_rule_set),
per_threshold AS (SELECT *, unnest({thresholds}::DOUBLE[]) AS ppa_threshold FROM per_term_threshold),
inputs AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY rule_set, ppp_threshold, ppa_threshold, {history}) AS run,
           CASE WHEN ppp >= ppp_threshold THEN if(ppa >= ppa_threshold, 'regular', 'recuperacion')
                ELSE if(ppa >= ppa_threshold, 'pap', 'exclusion')
           END AS period_class
    FROM per_threshold
),
walk AS (
    SELECT run, step, 'Aspirante inscrito' AS from_state, 'Primera vez en una carrera' AS state,
           'n' AS symbol, false AS by_default
    FROM inputs
    WHERE step = 1
    UNION ALL
    SELECT term.run, term.step, walk.state, coalesce(rules.next_state, walk.state),
           coalesce(rules.symbol, 'a'), rules.symbol IS NULL
    FROM walk
    JOIN inputs AS term ON term.run = walk.run AND term.step = walk.step + 1
    LEFT JOIN rules ON rules.rule_set = term.rule_set AND rules.state = walk.state
                   AND rules.period_class = term.period_class
)
SELECT *, step = max(step) OVER (PARTITION BY run) AS is_last FROM inputs JOIN walk USING (run, step)
"""


TRAJECTORIES = trajectories_sql(cleaned_records_sql())

CLASSIFY_PERIODS = """
SELECT record_id,
       CASE WHEN promedio IS NULL OR isnan(promedio) THEN 'pap'
            WHEN promedio_acumulado IS NULL OR isnan(promedio_acumulado)
                THEN if(promedio >= 3.2, 'recupera', 'pap')
            WHEN promedio >= 3.2 THEN if(promedio_acumulado >= 3.2, 'regular', 'recuperacion')
            ELSE if(promedio_acumulado >= 3.2, 'pap', 'exclusion')
       END AS period_class
FROM term_records
"""

BUILD_TRAJECTORIES = f"""
SELECT record_id, id, periodo, programa, ppp, ppa, estado_original,
       state AS automata_estado_math, symbol AS transicion_math
FROM ({TRAJECTORIES})
"""

_EARLY_RECORDS = (
    f"SELECT * FROM ({TYPED_RECORDS}) WHERE arrived_at < TIMESTAMP '2024-01-01'"
)

EXPORT_CHECKPOINT = f"""
SELECT row_number() OVER (ORDER BY id, periodo, record_id) AS position, * EXCLUDE (record_id)
FROM ({BUILD_TRAJECTORIES})
"""

MERGE_LATE_RECORDS = f"""
SELECT record_id, if(was.state IS NULL, 'insert', 'update') AS action, now.id, now.periodo, now.ppp, now.ppa,
       now.state AS automata_estado_math, now.symbol AS transicion_math, was.state AS previous_state
FROM ({TRAJECTORIES}) AS now
LEFT JOIN ({trajectories_sql(cleaned_records_sql(_EARLY_RECORDS))}) AS was USING (record_id)
WHERE (now.ppp, now.ppa, now.state, now.symbol) IS DISTINCT FROM (was.ppp, was.ppa, was.state, was.symbol)
"""

_PROPOSED_TRAJECTORIES = trajectories_sql(
    cleaned_records_sql(), "SELECT * FROM transition_rules"
)

RULE_SET_TRAJECTORIES = f"SELECT rule_set, record_id, id, periodo, period_class, state, symbol FROM ({_PROPOSED_TRAJECTORIES})"

RULE_SET_IMPACT = f"""
SELECT proposed.rule_set, today.state AS current_state, proposed.state AS proposed_state,
       count(*) AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY proposed.rule_set, today.state) AS share
FROM ({TRAJECTORIES}) AS today
JOIN ({_PROPOSED_TRAJECTORIES}) AS proposed USING (record_id)
WHERE today.is_last
GROUP BY 1, 2, 3
"""

THRESHOLD_SWEEP = f"""
SELECT ppp_threshold, ppa_threshold, state, count(*) AS n_records, count(*) FILTER (is_last) AS n_students
FROM ({trajectories_sql(cleaned_records_sql(), thresholds="[3.0, 3.2, 3.4]")})
GROUP BY ALL
"""

RULE_USAGE = f"""
SELECT from_state, period_class, state AS to_state, symbol, by_default,
       count(*) AS n_records, count(DISTINCT id) AS n_students
FROM ({TRAJECTORIES})
GROUP BY ALL
"""

REGISTRAR_AGREEMENT = f"""
SELECT estado_original, state AS automata_estado_math, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY estado_original) AS share,
       estado_original = upper(state) AS agrees
FROM ({TRAJECTORIES})
GROUP BY estado_original, state
"""
