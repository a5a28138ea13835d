"""DuckDB queries for request and form validation, drift checks and response formatting."""

from termtrail.domain import FEATURES, SERVED_STATES
from termtrail.queries.dashboard_sql import json_integer, number, strict_json
from termtrail.queries.records_sql import strip_whitespace
from termtrail.queries.samples_sql import CATEGORY_CODES, NEXT_STATE_DATASET

REQUEST_VALIDATION = f"""
WITH parsed AS (
    SELECT *, {strict_json("body")} AS doc, {[feature.name for feature in FEATURES]} AS names
    FROM (SELECT DISTINCT request_id, http_method, body FROM score_requests)
),
last_first AS (
    SELECT *, list_reverse(json_keys(doc)) AS keys, list_reverse(json_extract(doc, '$.*')) AS members FROM parsed
),
fields AS (
    SELECT *, [CASE item::VARCHAR WHEN 'true' THEN '1'::JSON WHEN 'false' THEN '0'::JSON ELSE item END
               FOR item IN [members[list_position(keys, name)] FOR name IN names]] AS items
    FROM last_first
),
typed AS (
    SELECT *, [{number("item")} FOR item IN items] AS numbers, [{json_integer("item")} FOR item IN items] AS integers
    FROM fields
),
checked AS (
    SELECT *, [names[i] FOR i IN [1, 2, 3, 4] IF items[i] IS NULL] AS absent,
           [names[i] FOR i IN [1, 2, 3, 4] IF NOT coalesce(isfinite(numbers[i]), false)][1] AS no_number,
           [names[i] FOR i IN [3, 4] IF integers[i] IS NULL][1] AS no_integer
    FROM typed
)
SELECT request_id,
       CASE WHEN http_method = 'OPTIONS' THEN 'preflight'
            WHEN body IS NOT NULL AND doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN len(absent) > 0 THEN 'missing_fields'
            WHEN no_number IS NOT NULL THEN 'not_numeric'
            WHEN no_integer IS NOT NULL THEN 'not_integer'
            ELSE 'ok'
       END AS outcome,
       CASE outcome WHEN 'missing_fields' THEN array_to_string(absent, ', ')
                    WHEN 'not_numeric' THEN no_number
                    WHEN 'not_integer' THEN no_integer
       END AS detail,
       if(outcome = 'ok', numbers[1], NULL) AS ppp, if(outcome = 'ok', numbers[2], NULL) AS ppa,
       if(outcome = 'ok', integers[3], NULL) AS estado_actual_encoded,
       if(outcome = 'ok', integers[4], NULL) AS programa_encoded
FROM checked
"""

REQUEST_GRADE_DRIFT = f"""
WITH observed AS (
    SELECT true AS is_request, ppp, ppa FROM ({REQUEST_VALIDATION}) WHERE outcome = 'ok'
    UNION ALL
    SELECT false, ppp, ppa FROM ({NEXT_STATE_DATASET})
),
banded AS (
    SELECT is_request, unnest(['ppp', 'ppa']) AS feature,
           least(greatest(floor(2 * unnest([ppp, ppa])), 0), 9)::INT AS band
    FROM observed
),
bands AS (SELECT unnest(['ppp', 'ppa']) AS feature, range::INT AS band FROM range(10)),
counts AS (
    SELECT feature, band, count(*) FILTER (is_request) AS n_requests, count(*) FILTER (NOT is_request) AS n_samples
    FROM bands LEFT JOIN banded USING (feature, band)
    GROUP BY ALL
)
SELECT *, n_requests / greatest(sum(n_requests) OVER (PARTITION BY feature), 1) AS request_share,
       n_samples / greatest(sum(n_samples) OVER (PARTITION BY feature), 1) AS sample_share
FROM counts
"""

SAFE_INTEGER_CODES = rf"""
WITH texts AS (SELECT form_id, {strip_whitespace("estado_actual")} AS typed FROM advisor_forms),
readings AS (
    SELECT form_id,
           CASE WHEN regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(typed AS DECIMAL(38, 18))) AS BIGINT)
           END AS as_number,
           list_position({[state.lower() for state in SERVED_STATES]}, lower(typed)) - 1 AS as_label
    FROM texts
)
SELECT form_id, coalesce(as_number, as_label) AS code,
       CASE WHEN as_number IS NOT NULL THEN 'number' WHEN as_label IS NOT NULL THEN 'label' ELSE 'rejected'
       END AS source
FROM readings
"""

MENU_CODES = f"""
SELECT 'programa' AS dimension, programa AS value,
       (row_number() OVER (ORDER BY menu_order, programa) - 1)::INT AS serving_code
FROM program_menu
UNION ALL
SELECT 'estado', unnest({list(SERVED_STATES)}), unnest([0, 1, 2, 3, 4])
"""

SERVING_CODE_DRIFT = f"""
SELECT dimension, value, serving_code, code AS fitted_code,
       CASE WHEN serving_code = code THEN 'same' WHEN serving_code <> code THEN 'shifted'
            WHEN code IS NULL THEN 'not_fitted' ELSE 'not_served'
       END AS status,
       coalesce(n_rows, 0) AS n_rows
FROM ({MENU_CODES}) FULL JOIN (SELECT * FROM ({CATEGORY_CODES}) WHERE code >= 0) USING (dimension, value)
"""

RANKED_RESPONSES = f"""
WITH resolved AS (
    SELECT output_id, {list(SERVED_STATES)} AS labels,
           coalesce(raw_index::BIGINT + 1,
                    list_position([lower(name) FOR name IN labels], lower({strip_whitespace("raw_label")}))) AS place,
           [round(p::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE
            FOR p IN list_filter(probabilities[1:5], lambda p: p BETWEEN 0 AND 1)] AS probs,
           CASE WHEN place IS NULL OR place NOT BETWEEN 1 AND 5 THEN 'unknown_class'
                WHEN len(probs) = 5 THEN 'ok'
                ELSE 'bad_probabilities'
           END AS outcome
    FROM model_outputs
),
answered AS (
    SELECT output_id, labels[place] AS prediccion, probs[place] AS certeza,
           [{{'label': labels[entry.i], 'prob': probs[entry.i]}}
            FOR entry IN list_sort([{{'falling': -probs[i], 'i': i}} FOR i IN [1, 2, 3, 4, 5]])] AS probabilidades
    FROM resolved
    WHERE outcome = 'ok'
)
SELECT output_id, outcome, prediccion, certeza, probabilidades FROM resolved LEFT JOIN answered USING (output_id)
"""

TOP3_STATES = f"""
WITH entries AS (
    SELECT output_id, unnest([1, 2, 3]) AS rank, unnest(probabilidades[1:3], recursive := true)
    FROM ({RANKED_RESPONSES})
    WHERE outcome = 'ok'
)
SELECT output_id, rank, '#' || rank AS rank_label, label, prob, trunc(prob * 100)::INT AS bar_percent,
       round(prob::DECIMAL(5, 4) * 100, 1)::VARCHAR || '%' AS percent_text
FROM entries
"""
