"""DuckDB queries for the evaluation metrics computed from logged predictions."""

from termtrail.domain import REPORTED_STATES

_LABELLED = "SELECT *, (y_true = y_pred)::INT AS hit FROM logged_predictions WHERE hit IS NOT NULL"

CLASS_WEIGHTS = """
SELECT run_id, y_true AS label, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY run_id) / (count(*) OVER (PARTITION BY run_id) * count(*)) AS weight
FROM logged_predictions
WHERE stage = 'train' AND y_true IS NOT NULL
GROUP BY run_id, y_true
"""

CONFUSION_COUNTS = f"""
WITH tests AS (SELECT * FROM ({_LABELLED}) WHERE stage = 'test'),
runs AS (SELECT run_id, list_distinct(list(y_true) || list(y_pred)) AS labels FROM tests GROUP BY run_id),
cells AS (
    SELECT run_id, y_true, unnest(labels) AS y_pred FROM (SELECT *, unnest(labels) AS y_true FROM runs)
)
SELECT run_id, y_true, y_pred, count(prediction_id) AS n
FROM cells LEFT JOIN tests USING (run_id, y_true, y_pred)
GROUP BY ALL
"""

CONFUSION_NORMALIZED = f"""
WITH tests AS (SELECT * FROM logged_predictions WHERE stage = 'test'),
runs AS (SELECT DISTINCT run_id, {list(REPORTED_STATES)} AS labels FROM tests),
cells AS (
    SELECT run_id, y_true, unnest(labels) AS y_pred FROM (SELECT *, unnest(labels) AS y_true FROM runs)
)
SELECT run_id, y_true, y_pred,
       count(prediction_id) / greatest(sum(count(prediction_id)) OVER (PARTITION BY run_id, y_true), 1) AS share
FROM cells LEFT JOIN tests USING (run_id, y_true, y_pred)
GROUP BY run_id, y_true, y_pred
"""

ACCURACY_GAP = f"""
SELECT run_id, count(*) FILTER (stage = 'train') AS n_train, count(*) FILTER (stage = 'test') AS n_test,
       avg(hit) FILTER (stage = 'train') AS accuracy_train, avg(hit) FILTER (stage = 'test') AS accuracy_test,
       abs(accuracy_train - accuracy_test) AS brecha_overfitting
FROM ({_LABELLED})
WHERE stage IN ('train', 'test')
GROUP BY run_id
"""

CLASSIFICATION_REPORT = f"""
WITH margins AS (
    SELECT run_id, y_true AS label, n, sum(n) OVER (PARTITION BY run_id, y_true) AS actual,
           sum(n) OVER (PARTITION BY run_id, y_pred) AS predicted
    FROM ({CONFUSION_COUNTS})
    QUALIFY y_true = y_pred
),
classes AS (
    SELECT *, n / greatest(predicted, 1) AS p, n / greatest(actual, 1) AS r, if(n = 0, 0, 2 * p * r / (p + r)) AS f
    FROM margins
)
SELECT run_id, 'class' AS kind, label, p AS "precision", r AS recall, f AS f1, actual::BIGINT AS support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', '', avg(p), avg(r), avg(f), sum(actual)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', '', weighted_avg(p, actual), weighted_avg(r, actual), weighted_avg(f, actual),
       sum(actual)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', '', avg(hit), avg(hit), avg(hit), count(*)
FROM ({_LABELLED}) WHERE stage = 'test' GROUP BY run_id
"""

CV_SUMMARY = f"""
WITH folds AS (
    SELECT run_id, fold, avg(hit) AS score FROM ({_LABELLED}) WHERE stage = 'cv' AND fold IS NOT NULL GROUP BY ALL
)
SELECT run_id, count(*)::INT AS n_folds, list(score ORDER BY fold) AS cross_val_scores,
       avg(score) AS cross_val_mean, stddev_pop(score) AS cross_val_std
FROM folds
GROUP BY run_id
"""

CERTAINTY_CALIBRATION = f"""
SELECT y_pred, least(floor(certeza * 10), 9)::INT AS band, count(*) AS n, avg(certeza) AS mean_certeza,
       avg(hit) AS accuracy
FROM ({_LABELLED})
WHERE stage IN ('test', 'cv') AND certeza BETWEEN 0 AND 1
GROUP BY ALL
"""
