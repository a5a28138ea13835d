"""Generators for small edge-case tables. All data, including the malformed files and JSON, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from termtrail.domain import REPORTED_STATES
from tests.support import CHECKPOINT_SCHEMA, write_table

SCHEMAS = {
    "term_records": "record_id bigint, source_file string, arrived_at timestamp_ntz, id string, periodo string, "
    "programa string, promedio double, promedio_acumulado double, estado string",
    "checkpoint_rows": CHECKPOINT_SCHEMA,
    "transition_rules": "rule_set string, state string, period_class string, next_state string, symbol string",
    "uploads": "upload_id bigint, path string, arrived_at timestamp_ntz, content string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, http_method string, body string",
    "advisor_forms": "form_id bigint, carrera string, estado_actual string, ppp double, ppa double",
    "program_menu": "programa string, menu_order int",
    "model_outputs": "output_id bigint, raw_label string, raw_index int, probabilities array<double>",
    "logged_predictions": "prediction_id bigint, run_id bigint, stage string, fold int, y_true string, "
    "y_pred string, certeza double",
    "metrics_files": "report_id bigint, document string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}

START = datetime(2023, 12, 31, 20)
PROGRAMS = [
    "A",
    "a",
    " A",
    "É",
    "Z",
    "",
    "nan",
    None,
    'with "quotes", and\r\nlines\r',
    "\U0001f393",
    "￭",
    "#x\\",
]
STATES = [*REPORTED_STATES, "PAP", "Continuo regular", "pap", "", "NA", None]


def term_records(pick):
    student_ids = ["0"] * 12 + [
        " 0\t",
        "00",
        "é",
        " é　",
        "",
        " ",
        None,
        *map(str, range(1, 20)),
    ]
    periods = ["20191", "20192", "20201", "20202"] * 5 + [
        " 20191.0",
        "20192.9",
        "007",
        "9" * 18,
        "9" * 19,
    ]
    periods += ["2019-1", "20191.", "-1", "1e3", "٢", "", " ", None]
    grades = [2.0, 3.1999, 3.2, 3.3, 4.5] * 2 + [
        -1.0,
        0.0,
        32.0,
        math.inf,
        math.nan,
        None,
        None,
    ]
    standings = ["  exclusión\t", "PAP", "pap", "Continuo regular", "", " ", None]
    return [
        (
            n,
            pick("fgG"),
            START + timedelta(hours=pick(range(6))),
            pick(student_ids),
            pick(periods),
        )
        + (pick(PROGRAMS), pick(grades), pick(grades), pick(standings))
        for n in range(-20, 380)
    ]


def checkpoint_rows(pick):
    paths = [
        "procesado_9.csv",
        "procesado_10.csv",
        "procesado_Z.csv",
        "procesado_a/b.csv",
        "data/x.csv",
        "NA",
        "",
    ]
    student_ids = ["0"] * 15 + ["NA", " 1", *map(str, range(1, 30))]
    periods = [20191, 20192, 20201, 20202, 20212, 20231] * 3 + [20193, -20191, 0]
    grades = [0.1 + 0.2, 2.5, 3.2, 4.75, -3.0, 1e300, math.inf, math.nan]
    rows = [
        (
            n,
            path,
            pick(student_ids),
            pick(periods),
            pick(PROGRAMS),
            pick(grades),
            pick(grades),
        )
        + (None if path == "data/x.csv" else pick(STATES), pick(STATES))
        for n in range(300)
        for path in [pick(paths)]
    ]
    return [*rows, (300, "NA", "0", 20231, "A", 1.0, 1.0, None, "only ever last")]


def transition_rules(pick):
    states = ["Primera vez en una carrera", "Exclusión", "x", "", "Aspirante inscrito"]
    period_classes = ["regular", "pap", "exclusion", "recuperacion", "PAP"]
    keys = [
        (rule_set, state, period_class)
        for rule_set in ("one", "dós")
        for state in states
        for period_class in period_classes
    ]
    return [(*key, pick(states), pick("abn")) for key in keys if pick([0, 1, 1, 1])] + [
        ("idle", "y", "?", "z", "q")
    ]


def uploads(pick):
    contents = [
        None,
        "",
        "﻿ \r\n \n",
        "ID,PERIODO,PROGRAMA",
        "id ,PERIODO\n1,1",
        "﻿ID,PERIODO,PROGRAMA\r\n\r\n1,20191,A\r\n1,20192\r\n,20191,A\r\n",
        'id,ID,ID,"PERIODO",CARRERA,PPA\nx,1,y,20192,"a,""b""",4\nx,1,y,20191.5,NA,NA,surplus\n',
        "ID,PERIODO,PROGRAMA,PPP\n1,20191,A,3",
        "ID,PERIODO,PROGRAMA,PPP\n1,20191,A,x",
        "ID,PERIODO,PROGRAMA,PPP,PPA\n,20191,A,3.,3",
        "ID,PERIODO,PROGRAMA,PPP,PPA\n1,20191,A,3,3\n,,,,",
        "ID,PERIODO,PROGRAMA,PPP,PPA\nNULL,20191,A,3,3",
        'ESTADO,PPA,PPP,PROMEDIO,,PROGRAMA,PERIODO,ID\n pap ,+4,x, 2.0 ,,"",1, 7\n" ",,x,,,NA ,2,7\n,4,x,-1,,A,3,7\n',
        'ID,PERIODO,PROGRAMA,NOTES\n1,1,A,"' + 'long, ""quoted"" ' * 5_000 + '"',
    ]
    names = ["a.csv", "A.CSV", "b.csv", "b.csv.bak"]
    files = [(f"own/{n}.csv", content) for n, content in enumerate(contents)] + [
        (pick(names), c) for c in contents * 2
    ]
    return [
        (n, path, START + timedelta(days=pick(range(3))), content)
        for n, (path, content) in enumerate(files)
    ]


def request_body(ppp="3.5", ppa="3", state="2", program="7", extra=""):
    return f'{{"PPP": {ppp}, "PPA": {ppa}, "ESTADO_ACTUAL_ENCODED": {state}, "PROGRAMA_ENCODED": {program}{extra}}}'


def score_requests(pick):
    values = ["3.5", "2", "2.0", "1e0", "-1", "true", "false", "1e200"] * 4 + [
        '"3"',
        "null",
        "[3]",
        "{}",
        "NaN",
    ]
    bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"PPP": 1}',
        "{bad",
        request_body() + "x",
        request_body(extra=', "PPP": 1'),
    ]
    bodies += [request_body(*(pick(values) for _ in range(4))) for _ in range(60)]
    methods = ["POST"] * 6 + ["OPTIONS", "options", None]
    rows = [
        (n, START + timedelta(minutes=pick(range(400))), pick(methods), body)
        for n, body in enumerate(bodies)
    ]
    return rows + [pick(rows) for _ in range(30)]


def advisor_forms(pick):
    states = [
        *STATES,
        " pat ",
        "EXCLUSIÓN",
        "exclusion",
        "3.7",
        "-0.9",
        ".5",
        "5.",
        "1e2",
        "2,0",
        "nan",
        ".",
    ]
    grades = [3.0, 2.25, 1e-7, 4.0, math.nan, -math.inf, None]
    return [
        (n, pick(["A", "É", "a", None]), pick(states), pick(grades), pick(grades))
        for n in range(200)
    ]


def program_menu(pick):
    return [("É", 5), ("Z", 5), ("unused", -1), ("A", 9)]


def model_outputs(pick):
    values = [0.0, 0.29, 0.29, 0.29004, 0.00705, 1.0] * 6 + [math.nan, None, -0.1, 1.1]
    probabilities = [
        None,
        [],
        *([pick(values) for _ in range(pick([4, 5, 5, 5, 6]))] for _ in range(80)),
    ]
    return [
        (n, pick([*STATES, " PAT "]), pick([None] * 4 + [-1, 0, 4, 5]), p)
        for n, p in enumerate(probabilities)
    ]


def logged_predictions(pick):
    run_ids = [1] * 10 + list(range(2, 30))
    stages = ["train", "test", "cv", "TEST"]
    confidences = [0.0, 0.3, 0.7, 0.999, 1.0, 1.01, -0.1, math.nan, None]
    return [
        (
            n,
            pick(run_ids),
            pick(stages),
            pick([None, 1, 2, 10]),
            pick(STATES),
            pick(STATES),
            pick(confidences),
        )
        for n in range(400)
    ]


def metrics_files(pick):
    values = [0.5, 3, 0.25, "0.5", None, True, [1], {"a": 1}]
    keys = (
        "accuracy_test",
        "accuracy",
        "precision_macro",
        "recall_macro",
        "n_muestras_test",
        "cross_val_mean",
    )

    def make_section():
        scores = {"cross_val_scores": pick([[0.5, "x", None, 1], [], 7])} | {
            key: pick(values) for key in keys
        }
        return pick([scores, scores, scores, {}, None, "", [scores]])

    def make_document():
        matrices = [[[1, 2], [3, 4]]] * 5 + [
            [[1, 2], [3]],
            [[1, 2], None],
            [[1, 2.5], [3, 4]],
            [[1, "2"], [3, 4]],
            [1, 2],
        ]
        hyperparameters = {
            "n_estimators": pick([*values, 2**40]),
            "max_features": pick(["sqrt", 2]),
        }
        confusion = {
            "valores_absolutos": pick(matrices),
            "etiquetas": pick([["é", "a"]] * 4 + [["a"], ["a", 1], "ab"]),
        }
        fields = {
            "validacion": make_section(),
            "resultado": make_section(),
            "hiperparametros": pick([hyperparameters, hyperparameters, 3]),
            "matriz_confusion": confusion,
            "importancias_features": pick(
                [{name: pick(values) for name in ("PPP", "ñ", "Z")}, [1]]
            ),
            "reporte_clasificacion": pick(["a\nb", 5]),
        }
        return json.dumps(
            {key: value for key, value in fields.items() if pick([0, 1, 1, 1])},
            indent=1,
        )

    texts = [
        None,
        "",
        "[]",
        "3",
        "{}",
        "{} {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        make_document()[:-2],
    ]
    texts.append(
        '{"importancias_features": {"a": 1, "b": 2, "a": 3, "c": 4, "c": null}}'
    )
    return list(enumerate(texts + [make_document() for _ in range(80)]))


def events(pick):
    times = [None, *(START + timedelta(microseconds=n) for n in range(5))]
    return [
        (
            pick(range(3)),
            pick(times),
            pick([1, 1, 1, 2, 3, None]),
            pick(["a", "a", "B", "", None]),
        )
        for _ in range(200)
    ]


def generate_rows(name):
    return globals()[name](random.Random(name).choice)


def write_edge_case_tables(folder, empty=False):
    for name, schema in SCHEMAS.items():
        write_table(folder, name, schema, [] if empty else generate_rows(name))
    return str(folder)
