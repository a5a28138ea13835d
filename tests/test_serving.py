"""Tests for scoring requests and advisor forms. The malformed inputs are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termtrail.domain import SERVED_STATES
from termtrail.errors import MissingSourceError
from termtrail.operators import forms, requests
from termtrail.plans import scoring
from termtrail.queries.serving import response_bodies
from termtrail.queries.serving_sql import RANKED_RESPONSES, REQUEST_VALIDATION
from termtrail.sources.tables import read_table
from tests import awkward
from tests.awkward import request_body
from tests.support import assert_same_rows, make_dataframe, run_sql, to_sorted_tuples

STATE = "ESTADO_ACTUAL_ENCODED"
PROGRAM = "PROGRAMA_ENCODED"
# Maps each request body to its expected (outcome, detail, program code).
BODIES = {
    request_body(): ("ok", None, 7),
    f" \n{request_body(program='true')}\t": ("ok", None, 1),
    request_body(program="2.0"): ("ok", None, 2),
    request_body(program="1.5e3"): ("ok", None, 1500),
    request_body(program=str(2**63 - 1)): ("ok", None, 2**63 - 1),
    request_body(program=str(-(2**63))): ("ok", None, -(2**63)),
    request_body(
        program='"x"', extra=f', "{PROGRAM}": 4, "other": {{"a": 1, "a": 2}}'
    ): ("ok", None, 4),
    request_body().replace('"PPP"', r'"PPP"'): ("ok", None, 7),
    request_body(ppa='{"x": {"a": 1, "a": 2}, "PPP": "}:{"}', extra=', "PPA": 3'): (
        "ok",
        None,
        7,
    ),
    request_body(program=str(2**63)): ("not_integer", PROGRAM, None),
    request_body(program="9.223372036854775808e18"): ("not_integer", PROGRAM, None),
    request_body(program="1e30"): ("not_integer", PROGRAM, None),
    request_body(state="2.5", program="0.1"): ("not_integer", STATE, None),
    request_body(state="2.5", program="null"): ("not_numeric", PROGRAM, None),
    request_body(ppa="1e999"): ("not_numeric", "PPA", None),
    request_body(ppp='"3"', ppa="[]"): ("not_numeric", "PPP", None),
    request_body(ppa='{"x": {"a": 1, "a": 2}}'): ("not_numeric", "PPA", None),
    request_body(extra=', "PPA": [{"a": 1, "a": 2}]'): ("not_numeric", "PPA", None),
    '{"PPP": "x", "ppa": 1}': ("missing_fields", f"PPA, {STATE}, {PROGRAM}", None),
    f"[{request_body()}]": ("not_object", None, None),
    json.dumps(request_body()): ("not_object", None, None),
    request_body(ppp="NaN"): ("bad_json", None, None),
    request_body(ppp="03"): ("bad_json", None, None),
    request_body(extra=","): ("bad_json", None, None),
    request_body(extra=', "note": "a\tb"'): ("bad_json", None, None),
    request_body().replace('"', "'"): ("bad_json", None, None),
    f"{request_body()}, {request_body()}": ("bad_json", None, None),
    f'{request_body()}, "0"] [1': ("bad_json", None, None),
    " ": ("bad_json", None, None),
}
TYPED_STATES = {
    "007": 7,
    "+2": 2,
    "3.7": 3,
    "-0.9": 0,
    "-12.9e-1": -1,
    "0.99999999999999999999": 0,
    "0.0001E5": 10,
    "0e99999999999": 0,
    "5e-99999999999": 0,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "1e99999999999": None,
    "1e": None,
    "1_0": None,
    "٣": None,
    " pap ": 2,
}


def assert_ranked(prediction, confidence, ranking):
    assert ranking == sorted(ranking, key=lambda entry: (-entry.prob, entry.label))
    assert (
        confidence
        == dict(ranking)[prediction]
        == ranking[0].prob
        == round(confidence, 4)
    )


def test_requests_are_validated_strictly(spark):
    requests_df = make_dataframe(
        spark,
        "request_id bigint, http_method string, body string",
        [(0, "POST", body) for body in BODIES],
    )
    validated_df = requests.validate_requests(requests_df).select(
        "body", "outcome", "detail", "programa_encoded"
    )
    assert {row[0]: row[1:] for row in to_sorted_tuples(validated_df)} == BODIES


def test_state_codes_are_truncated_without_rounding(spark):
    parsed_df = forms.parse_state_codes(
        make_dataframe(
            spark, "form_id bigint, estado_actual string", enumerate(TYPED_STATES)
        )
    )
    assert (
        dict(zip(TYPED_STATES, (row.code for row in sorted(parsed_df.collect()))))
        == TYPED_STATES
    )


def test_scoring_requires_saved_model(spark, awkward_tables, tmp_path):
    with pytest.raises(MissingSourceError, match="No saved model"):
        scoring.score_backlog(
            read_table(spark, awkward_tables, "score_requests"),
            str(tmp_path / "none"),
            str(tmp_path),
        )


def test_forms_are_converted_to_valid_payloads(
    spark, awkward_tables, tmp_path, at_either_size
):
    forms_df, menu_df = (
        read_table(spark, awkward_tables, name)
        for name in ("advisor_forms", "program_menu")
    )
    payloads_df = scoring.forms_to_requests(forms_df, menu_df, str(tmp_path))

    expected, accepted = [], []
    for form_id, program, state, *grades in awkward.generate_rows("advisor_forms"):
        codes = {"A": 3, "É": 2}.get(program), (
            SERVED_STATES.index(state) if state in SERVED_STATES else None
        )
        conditions = (
            codes[0] is None,
            codes[1] is None,
            not all(g is not None and math.isfinite(g) for g in grades),
            True,
        )
        expected.append(
            (
                form_id,
                ("unknown_program", "unknown_state", "bad_grade", "ok")[
                    conditions.index(True)
                ],
                *codes,
            )
        )
        if expected[-1][1] == "ok":
            accepted.append((form_id, "ok", None, *grades, *reversed(codes)))
    assert_same_rows(payloads_df.drop("payload"), expected)

    requests_df = (
        payloads_df.dropna(subset=["payload"])
        .select("form_id", F.lit("POST"), "payload")
        .toDF("request_id", "http_method", "body")
    )
    assert_same_rows(
        requests.validate_requests(requests_df).select(*requests.VALIDATED_COLUMNS),
        accepted,
    )
    assert spark.read.parquet(str(tmp_path / "rejected_forms")).count() == len(
        expected
    ) - len(accepted)


def test_response_bodies_preserve_ranking_order(spark, awkward_tables):
    bodies = {
        output_id: json.loads(body)
        for output_id, body in response_bodies(spark, awkward_tables).collect()
    }
    for output_id, outcome, prediction, confidence, ranking in to_sorted_tuples(
        run_sql(RANKED_RESPONSES, awkward_tables)
    ):
        if outcome == "ok":
            assert tuple(bodies[output_id].pop("probabilidades").items()) == ranking
            assert list(bodies[output_id].values()) == [
                prediction,
                confidence,
                "Random Forest Classifier",
            ]
        else:
            assert bodies[output_id] == {"error": outcome}


def test_integer_validation_rejects_fractions_beyond_double_precision(spark):
    codes = {
        "9007199254740992.5": None,
        "2.00000000000000000001": None,
        "9007199254740993.000": 9007199254740993,
    }
    rows = [
        (n, "POST", f'{{"PPP": 4, "PPA": 4, "{STATE}": 0, "{PROGRAM}": {code}}}')
        for n, code in enumerate(codes)
    ]
    validated_df = requests.validate_requests(
        make_dataframe(
            spark, "request_id bigint, http_method string, body string", rows
        )
    )
    expected = [
        (n, "ok" if code else "not_integer", code)
        for n, code in enumerate(codes.values())
    ]
    assert (
        to_sorted_tuples(
            validated_df.select("request_id", "outcome", "programa_encoded")
        )
        == expected
    )
