"""DuckDB SQL equivalents of the Markov transition queries."""

from termtrail.queries.records_sql import cleaned_records_sql
from termtrail.queries.trajectories_sql import TRAJECTORIES


def state_pairs_sql(
    source_sql: str, state_column: str, key: str = "id", order: str = "step"
) -> str:
    return f"""
SELECT *, {state_column} AS from_state, lead({state_column}) OVER (PARTITION BY {key} ORDER BY {order}) AS to_state
FROM ({source_sql})
QUALIFY {state_column} IS NOT NULL AND to_state IS NOT NULL
"""


def full_matrix_sql(pairs_sql: str) -> str:
    return f"""
WITH counts AS MATERIALIZED (SELECT from_state, to_state, count(*) AS pairs FROM ({pairs_sql}) GROUP BY ALL),
cells AS (
    SELECT DISTINCT from_state, unnest((SELECT list(DISTINCT to_state) FROM counts)) AS to_state FROM counts
)
SELECT from_state, to_state, coalesce(pairs, 0) AS n, n / sum(pairs) OVER (PARTITION BY from_state) AS p
FROM cells LEFT JOIN counts USING (from_state, to_state)
"""


ARCHIVED_PAIRS = state_pairs_sql(
    """SELECT *, lag(automata_estado_math) OVER history AS previous_state,
              lead(periodo) OVER history AS next_periodo
       FROM checkpoint_rows
       WINDOW history AS (PARTITION BY id ORDER BY periodo, row_id)""",
    "automata_estado_math",
    order="periodo, row_id",
)

TRANSITION_MATRIX = full_matrix_sql(
    state_pairs_sql(f"SELECT id, step, state FROM ({TRAJECTORIES})", "state")
)

REGISTRAR_TRANSITION_MATRIX = full_matrix_sql(
    state_pairs_sql(cleaned_records_sql(), "estado_original")
)

EVENT_TRANSITION_MATRIX = full_matrix_sql(
    state_pairs_sql(
        "SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL",
        "event_type",
        key="user_id",
        order="ts, event_id, event_type NULLS FIRST",
    )
)

TRANSITION_COUNTS = (
    f"SELECT from_state, to_state, n FROM ({full_matrix_sql(ARCHIVED_PAIRS)})"
)

TRANSITION_MATRIX_WIDE = f"""
SELECT from_state, count(*) AS n_pairs,
       avg((to_state = 'Continuo regular')::INT) AS continuo_regular,
       avg((to_state = 'Exclusión')::INT) AS exclusion,
       avg((to_state = 'PAP')::INT) AS pap,
       avg((to_state = 'PAT')::INT) AS pat,
       avg((to_state = 'Primera vez en una carrera')::INT) AS primera_vez,
       avg((to_state = 'Recuperación académica')::INT) AS recuperacion,
       avg((to_state NOT IN ('Continuo regular', 'Exclusión', 'PAP', 'PAT', 'Primera vez en una carrera',
                             'Recuperación académica'))::INT) AS other_states
FROM ({ARCHIVED_PAIRS})
GROUP BY from_state
"""

PROGRAM_TRANSITION_MATRICES = f"""
SELECT programa, from_state, to_state, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY programa, from_state) AS p,
       any_value(overall.p) AS p_overall
FROM ({ARCHIVED_PAIRS}) JOIN ({full_matrix_sql(ARCHIVED_PAIRS)}) AS overall USING (from_state, to_state)
GROUP BY programa, from_state, to_state
"""

TRANSITION_DRIFT = f"""
WITH cells AS (SELECT periodo, from_state, to_state, count(*) AS pairs FROM ({ARCHIVED_PAIRS}) GROUP BY ALL),
totals AS (SELECT periodo, from_state, sum(pairs)::BIGINT AS n_pairs FROM cells GROUP BY ALL)
SELECT periodo, from_state, n_pairs, sum(abs(coalesce(pairs, 0) / n_pairs - p)) / 2 AS distance
FROM totals
JOIN ({full_matrix_sql(ARCHIVED_PAIRS)}) USING (from_state)
LEFT JOIN cells USING (periodo, from_state, to_state)
GROUP BY ALL
"""

SECOND_ORDER_TRANSITIONS = f"""
WITH triples AS (
    SELECT previous_state, from_state, to_state, count(*) AS n
    FROM ({ARCHIVED_PAIRS})
    WHERE previous_state IS NOT NULL
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY previous_state, from_state) AS p,
       sum(n) OVER (PARTITION BY from_state, to_state) / sum(n) OVER (PARTITION BY from_state) AS p_first_order
FROM triples
"""

TRAJECTORY_LIKELIHOOD = f"""
SELECT id, count(*) AS n_pairs, sum(ln(p)) AS log_likelihood, avg(ln(p)) AS mean_log_likelihood,
       min(p) AS min_probability
FROM ({ARCHIVED_PAIRS}) JOIN ({full_matrix_sql(ARCHIVED_PAIRS)}) USING (from_state, to_state)
GROUP BY id
"""

MARKOV_BACKTEST = f"""
WITH cells AS (
    SELECT next_periodo AS periodo, from_state, to_state, count(*) AS n FROM ({ARCHIVED_PAIRS}) GROUP BY ALL
),
guesses AS (
    SELECT asked.periodo, asked.from_state, past.to_state AS guess
    FROM (SELECT DISTINCT periodo, from_state FROM cells) AS asked
    JOIN cells AS past ON past.from_state = asked.from_state AND past.periodo < asked.periodo
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY asked.periodo, asked.from_state ORDER BY sum(n) DESC, guess) = 1
)
SELECT periodo, sum(n)::BIGINT AS n_pairs,
       sum(if(to_state = coalesce(guess, from_state), n, 0))::BIGINT AS n_correct,
       sum(if(to_state = from_state, n, 0))::BIGINT AS n_unchanged, n_correct / n_pairs AS accuracy
FROM cells LEFT JOIN guesses USING (periodo, from_state)
GROUP BY periodo
"""

_MATRIX_POWERS = f"""
WITH RECURSIVE matrix AS MATERIALIZED ({full_matrix_sql(ARCHIVED_PAIRS)}),
states AS (SELECT from_state AS state FROM matrix UNION SELECT to_state FROM matrix),
square AS (SELECT state AS from_state, unnest((SELECT list(state) FROM states)) AS to_state FROM states),
one_step AS (
    SELECT from_state, to_state,
           if(from_state IN (SELECT from_state FROM matrix), coalesce(p, 0), (from_state = to_state)::INT) AS p
    FROM square LEFT JOIN matrix USING (from_state, to_state)
),
powers AS (
    SELECT 0 AS n_steps, from_state, to_state, (from_state = to_state)::DOUBLE AS p FROM square
    UNION ALL
    SELECT n_steps + 1, powers.from_state, one_step.to_state, sum(powers.p * one_step.p)
    FROM powers JOIN one_step ON powers.to_state = one_step.from_state
    WHERE n_steps < 10
    GROUP BY ALL
)
SELECT * FROM powers
"""

MULTI_STEP_TRANSITIONS = f"SELECT * FROM ({_MATRIX_POWERS}) WHERE n_steps > 0"

STATE_FORECAST = f"""
WITH latest AS (
    SELECT * FROM checkpoint_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY periodo DESC, row_id DESC) = 1
        AND periodo = max(periodo) OVER ()
)
SELECT programa, n_steps AS terms_ahead, to_state AS state, sum(p) AS expected_students
FROM latest JOIN ({_MATRIX_POWERS}) ON from_state = automata_estado_math
WHERE n_steps <= 6
GROUP BY ALL
"""
