"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing".split(),
    "de": "sch ein ung ver keit ü ä pf tz ge ber lich ß au".split(),
    "es": "ción que ado ñ os as ll rr mente ja ie ó ez co".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école \u212a k",
    "no\u00a0break\u2003em\x1cfs\x85nel",
    "nul\x00inside 😀 中文",
    "\n\nlines\r\n\r\nonly\n",
]


def words(seed, n_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed, n_words=60, lang="en"):
    """Generate lines of capitalised sentences from seeded random words."""
    tokens = words(seed, n_words, lang)
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def make_document_rows(texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids, texts, strict=True)
    ]


def documents(spark, texts, ids=None):
    return make_dataframe(spark, DOCUMENTS_SCHEMA, make_document_rows(texts, ids))


def with_conflicting_columns(df, *names):
    """Add columns that may collide with an operator's own, one whose name needs quoting, and a non-orderable map."""
    conflicting = {
        name: F.lit("mine") for name in ("original", "row", "count", "a.b c", *names)
    }
    return df.withColumns({**conflicting, "tags": F.create_map(F.lit("k"), F.lit(1))})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    plan = get_executed_plan(df)
    assert not any(
        node in plan
        for node in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
