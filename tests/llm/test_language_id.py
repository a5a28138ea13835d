"""Tests that language identification falls back to weaker signals when stronger ones are missing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtrail.llm import queries
from termtrail.llm.language_id import identify_languages
from termtrail.llm.text_language import fit_text_model
from termtrail.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import make_dataframe, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(n, 200, lang), f" {lang.upper()}")
        for n in range(10)
        for lang in ("en", "de", "es")
    ]
    return fit_text_model(
        make_dataframe(
            spark,
            "text string, lang string",
            [*rows, (None, "en"), ("x", None), ("x", "")],
        )
    )


def make_html_page(lang, seed=0, declared=""):
    return f"<html {declared}><script>{prose(0, 900, 'es')}</script><p>{prose(f'p{seed}', 200, lang) if lang else ''}"


def test_accuracy_on_held_out_texts(spark, tables):
    docs = read_table(spark, tables("sf0.01"), "documents")
    page_columns = ("doc_id AS page_id", "'' AS url", "text AS html", "lang AS truth")
    held_out = docs.where(queries.held_out(5)).selectExpr(*page_columns)
    predictions = identify_languages(
        held_out, fit_text_model(docs.where(~queries.held_out(5)))
    ).join(held_out, "page_id")
    assert (
        predictions.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0]
        > 0.97
    )


def test_query_predicts_language_for_every_page(spark, tables):
    predictions = queries.page_languages(spark, tables("sf0.01")).toPandas()
    assert len(predictions) == read_table(spark, tables("sf0.01"), "pages").count()
    assert (
        predictions.lang == predictions.declared_lang
    ).mean() > 0.85 and predictions.confidence.between(0.25, 1).all()


def test_falls_back_to_weaker_signals_only_when_text_is_inconclusive(
    spark, model, at_either_size
):
    cases = [
        ("http://a.com/", make_html_page("de", declared='lang="en"'), "de"),
        ("http://b.com/", make_html_page(None, declared="LANG='es-MX'"), "es"),
        ("http://c.com/", '<meta content="es" http-equiv="Content-Language">', "es"),
        ("http://user@D.mx.:80/", None, "es"),
        ("http://known.shop.co.za/", "", "de"),
        ("http://new.shop.co.za/", "", "de"),
        ("http://other.co.za/", "", "en"),
        (None, None, "en"),
    ]
    crawl = [("http://known.shop.co.za/", make_html_page("de", n)) for n in range(12)]
    crawl += [(f"http://site{n}.org/", make_html_page("en", n)) for n in range(20)]
    crawl += [(f"http://sitio{n}.org/", make_html_page("es", n)) for n in range(8)]
    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, url, html) for n, (url, html, *_) in enumerate(cases + crawl)],
    )
    predictions = dict(
        to_sorted_tuples(identify_languages(pages, model).select("page_id", "lang"))
    )
    assert [predictions[n] for n in range(len(cases))] == [lang for *_, lang in cases]


def test_empty_page_posterior_matches_manual_calculation(spark, model):
    rows = [
        ("x.a.com", None),
        ("x.a.com", "de"),
        ("x.a.com", "de"),
        ("y.a.com", "es"),
        ("b.com", "en"),
    ]
    pages = [
        (n, f"http://{host}/", make_html_page(lang, n, "lang=en"))
        for n, (host, lang) in enumerate(rows)
    ]
    crawl_prior = (np.array([2, 1, 1]) + 1) / 7
    domain_prior = (np.array([0, 0, 1]) + 5 * crawl_prior) / 6
    host_prior = (np.array([2, 0, 0]) + 5 * domain_prior) / 7
    declared_en_likelihood = np.array([(1 + 2) / 12, (8 + 1) / 11, (1 + 1) / 11])
    actual = (
        identify_languages(make_dataframe(spark, PAGES_SCHEMA, pages), model)
        .where("page_id = 0")
        .first()
    )
    assert (actual.lang, actual.host_lang, actual.text_lang, actual.declared_lang) == (
        "en",
        "de",
        None,
        "en",
    )
    assert actual.confidence == pytest.approx(
        max(host_prior * declared_en_likelihood) / (host_prior @ declared_en_likelihood)
    )


def test_handles_edge_case_pages_and_empty_input(spark, model):
    # Synthetic, deliberately malformed markup.
    malformed = [prefix * 50_000 for prefix in ("<", "<script ", "<!--", "<html ")]
    markup = [*EDGE_CASE_TEXTS, *malformed, prose(1, 100_000, "de")]
    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(None, "x://" + "a." * 20_000, html) for html in markup] * 2,
    )
    predictions = identify_languages(
        with_conflicting_columns(pages, "lang", "text", "host"), model
    ).toPandas()
    assert (
        len(predictions) == 2 * len(markup)
        and predictions.lang.isin(model.languages).all()
    )
    assert identify_languages(pages.limit(0), model).isEmpty()
    untrained = fit_text_model(make_dataframe(spark, "text string, lang string", []))
    assert to_sorted_tuples(
        identify_languages(pages, untrained).select("lang").distinct()
    ) == [("und",)]
