"""DuckDB queries for the tables parsed from metrics documents."""

from termtrail.domain import FEATURES


def strict_json(expr: str) -> str:
    """Return SQL that parses ``expr`` as JSON, or yields NULL if it is invalid.

    Also rejects NaN, infinity and trailing commas, which DuckDB accepts by default.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr}::JSON END"
    )


def number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


def json_integer(value: str) -> str:
    return f"CASE WHEN {number(value)} = trunc({number(value)}) THEN TRY_CAST({value} AS BIGINT) END"


def text(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def _json_of_type(value: str, json_type: str = "OBJECT") -> str:
    return f"CASE WHEN json_type({value}) = '{json_type}' THEN {value} END"


def _json_array_elements(value: str) -> str:
    return f"json_extract({_json_of_type(value, 'ARRAY')}, '$[*]')"


_DOCUMENTS = f"""
SELECT report_id, doc, coalesce({_json_of_type("doc -> 'validacion'")}, {_json_of_type("doc -> 'resultado'")}) AS scores,
       coalesce({_json_of_type("doc -> 'resultado'")}, scores) AS result, doc -> 'hiperparametros' AS settings
FROM (SELECT report_id, {strict_json("document")} AS doc FROM metrics_files)
WHERE json_type(doc) = 'OBJECT'
"""

METRICS_PANEL = f"""
SELECT report_id,
       coalesce({number("scores -> 'accuracy_test'")}, {number("scores -> 'accuracy'")}, 0) AS accuracy_test,
       coalesce({number("result -> 'precision_macro'")}, 0) AS precision_macro,
       coalesce({number("result -> 'recall_macro'")}, 0) AS recall_macro,
       coalesce({json_integer("result -> 'n_muestras_test'")}, 0) AS n_muestras_test,
       coalesce({number("scores -> 'cross_val_mean'")}, 0) AS cross_val_mean,
       coalesce({number("scores -> 'cross_val_std'")}, 0) AS cross_val_std,
       TRY_CAST({json_integer("settings -> 'n_estimators'")} AS INT) AS n_estimators,
       TRY_CAST({json_integer("settings -> 'max_depth'")} AS INT) AS max_depth,
       {text("settings -> 'max_features'")} AS max_features,
       TRY_CAST({json_integer("settings -> 'min_samples_leaf'")} AS INT) AS min_samples_leaf,
       coalesce({text("doc -> 'reporte_clasificacion'")}, '') AS reporte_clasificacion
FROM ({_DOCUMENTS})
"""

METRICS_FOLD_SCORES = f"""
WITH lists AS (SELECT report_id, {_json_array_elements("scores -> 'cross_val_scores'")} AS items FROM ({_DOCUMENTS})),
folds AS (SELECT report_id, generate_subscripts(items, 1)::INT AS fold, unnest(items) AS item FROM lists)
SELECT report_id, fold, {number("item")} AS score FROM folds
"""

METRICS_IMPORTANCES = f"""
WITH sections AS (SELECT report_id, {_json_of_type("doc -> 'importancias_features'")} AS section FROM ({_DOCUMENTS})),
entries AS (
    SELECT report_id, unnest(json_keys(section)) AS feature, unnest(json_extract(section, '$.*')) AS item,
           generate_subscripts(json_keys(section), 1) AS place
    FROM sections
),
latest AS (SELECT report_id, feature, last({number("item")} ORDER BY place) AS importance FROM entries GROUP BY ALL)
SELECT report_id, feature,
       coalesce(MAP {({feature.name: feature.display_name for feature in FEATURES})}[feature], feature) AS display_name,
       importance, (row_number() OVER (PARTITION BY report_id ORDER BY importance, feature))::INT AS position
FROM latest
WHERE importance IS NOT NULL
"""

METRICS_CONFUSION_CELLS = f"""
WITH matrices AS (
    SELECT report_id,
           [{text("label")} FOR label IN {_json_array_elements("doc -> '$.matriz_confusion.etiquetas'")}] AS labels,
           [[{json_integer("cell")} FOR cell IN {_json_array_elements("line")}]
            FOR line IN {_json_array_elements("doc -> '$.matriz_confusion.valores_absolutos'")}] AS matrix
    FROM ({_DOCUMENTS})
),
lines AS (
    SELECT report_id, labels, generate_subscripts(matrix, 1)::INT AS row_no, unnest(matrix) AS cells
    FROM matrices
    WHERE list_count(labels) = len(labels) AND len(matrix) = len(labels)
      AND len([line FOR line IN matrix IF len(line) = len(labels) AND list_count(line) = len(line)]) = len(labels)
),
cells AS (SELECT *, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS n FROM lines)
SELECT report_id, row_no, column_no, labels[row_no] AS y_true, labels[column_no] AS y_pred, n FROM cells
"""
