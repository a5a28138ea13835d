"""Language identification for web pages using Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

The first factor comes from a text model. The others are estimated from the input pages: each page's text-only
probabilities act as a soft vote, and votes are summed by declared language, top-level domain (suffix) and host.
A declared language that the crawl shows to be just a template default therefore carries little weight.

Each host's prior is smoothed towards that of the other hosts in its domain, which is in turn smoothed towards the
global prior. A page's own vote is excluded from its host prior. The text likelihood dominates for long texts; the
other signals matter for short ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.llm.text_language import TextModel, with_log_likelihoods
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import stage

UNDETERMINED = "und"

# Maps each language to the country-code TLDs where it is dominant.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_HOST_PATTERN = r"://(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)\z"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Matches comments, scripts, styles, boilerplate elements, tags and entities. Unclosed elements run to the end of input.
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z)|[^<>]*>)|&#?\w{1,10};"
# Prior accuracy of a language hint (declaration or TLD), and the strength of that prior as a pseudo-count of pages.
_CLAIM_TRUST, _CLAIM_PAGES = 0.8, 10.0


@dataclass(frozen=True)
class FusionSettings:
    """``text_weight`` downweights trigrams to offset their overlap. ``parent_pages`` is a parent prior's pseudo-count."""

    text_weight: float = 0.2
    parent_pages: float = 5.0


def identify_languages(
    pages: DataFrame, model: TextModel, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Return one row per page with ``page_id``, ``lang``, ``confidence``, ``host`` and per-signal predictions.

    These are ``text_lang``, ``declared_lang``, ``suffix_lang`` and ``host_lang``. A signal is null and favours no
    language if its ``url`` or ``html`` is null or empty, or indicates a language the model does not support.
    Ties go to the first language in sorted order. A model with no languages returns ``und``. Duplicate rows are all
    returned and counted; extra columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"], "identifying languages")
    if min(settings.text_weight, settings.parent_pages) <= 0:
        raise InvalidInputError(
            "The weights of the text and of a parent level must be positive"
        )
    if not model.languages:
        model = TextModel(
            (UNDETERMINED,), np.zeros((1, model.log_probabilities.shape[1]), np.float32)
        )
    languages = model.languages
    evidence = stage(_extract_evidence(pages, model, settings.text_weight))

    joined = skew_aware_join(
        evidence,
        stage(
            _compute_smoothed_host_counts(
                evidence, len(languages), settings.parent_pages
            )
        ),
        ["host"],
    )
    own_weight = (F.col("host") != "").cast("double")
    leave_one_out_counts = F.zip_with(
        "host_counts", "vote", lambda count, vote: count - own_weight * vote
    )
    log_prior = F.transform(
        leave_one_out_counts, lambda count: F.log(F.greatest(count, F.lit(1e-9)))
    )
    joined = joined.withColumn("prior", log_prior)
    log_joint = _add_arrays(F.col("text"), F.col("prior"))
    for hint_col in ("declared_lang", "suffix_lang"):
        joined = joined.join(
            F.broadcast(_estimate_claim_log_likelihoods(evidence, hint_col, languages)),
            hint_col,
            "left",
        )
        log_joint = _add_arrays(
            log_joint,
            F.coalesce(f"given_{hint_col}", F.array_repeat(F.lit(0.0), len(languages))),
        )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            F.lit(list(languages)),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    return joined.withColumn("joint", log_joint).select(
        "page_id",
        argmax_language("joint").alias("lang"),
        F.array_max(_softmax(F.col("joint"))).alias("confidence"),
        "host",
        F.when(F.col("has_text"), argmax_language("text")).alias("text_lang"),
        "declared_lang",
        "suffix_lang",
        F.when(F.col("host") != "", argmax_language("prior")).alias("host_lang"),
    )


def _extract_evidence(
    pages: DataFrame, model: TextModel, text_weight: float
) -> DataFrame:
    """Extract the language signals, a few dozen bytes per page. This is the only pass over the HTML."""
    html = F.coalesce("html", F.lit(""))
    host = F.btrim(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)),
        F.lit("."),
    )
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.lower(declared).alias("declared"),
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
    )
    entries = (
        f"{suffix}:{lang}"
        for lang, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    )
    suffix_lang = F.try_element_at(
        F.str_to_map(F.lit(",".join(entries))), F.substring_index("host", ".", -1)
    )
    scored = with_log_likelihoods(parsed, model).select(
        "page_id",
        "host",
        F.when(F.col("declared").isin(*model.languages), F.col("declared")).alias(
            "declared_lang"
        ),
        F.when(suffix_lang.isin(*model.languages), suffix_lang).alias("suffix_lang"),
        (F.col("n_trigrams") > 0).alias("has_text"),
        F.transform("log_likelihoods", lambda value: value * text_weight).alias("text"),
    )
    vote = F.transform(
        _softmax(F.col("text")), lambda prob: prob * F.col("has_text").cast("double")
    )
    return scored.withColumn("vote", vote)


def _compute_smoothed_host_counts(
    evidence: DataFrame, n_languages: int, prior_weight: float
) -> DataFrame:
    """Sum votes per host and add ``prior_weight`` pseudo-counts, distributed according to its domain's other hosts."""
    by_host = evidence.groupBy("host").agg(
        _sum_arrays("vote", n_languages).alias("votes")
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 0), F.lit("")), "host"
    )
    hosts = stage(by_host.withColumn("domain", domain))
    domains = stage(
        hosts.groupBy("domain").agg(
            _sum_arrays("votes", n_languages).alias("domain_votes")
        )
    )
    global_votes = [
        (votes or 0.0) + 1.0
        for votes in domains.agg(_sum_arrays("domain_votes", n_languages)).first()[0]
    ]

    def smooth(votes: Column, parent_votes: Column) -> Column:
        return _add_arrays(
            votes,
            F.transform(
                _normalise_weights(parent_votes), lambda prob: prob * prior_weight
            ),
        )

    sibling_votes = F.zip_with(
        "domain_votes", "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    # Pages without a host are unrelated to each other, so they fall back to the global prior.
    host_votes = F.transform(
        "votes", lambda votes: F.when(F.col("host") != "", votes).otherwise(0.0)
    )
    counts = smooth(host_votes, smooth(sibling_votes, F.lit(global_votes)))
    return skew_aware_join(hosts, domains, ["domain"]).select(
        "host", counts.alias("host_counts")
    )


def _estimate_claim_log_likelihoods(
    evidence: DataFrame, hint_col: str, languages: Sequence[str]
) -> DataFrame:
    """Estimate log P(hinted language | true language), returning one row per hinted language."""
    n = len(languages)
    counts = _CLAIM_PAGES * np.where(
        np.eye(n), _CLAIM_TRUST, (1 - _CLAIM_TRUST) / max(n - 1, 1)
    )
    for hint, votes in (
        evidence.where(F.col(hint_col).isNotNull())
        .groupBy(hint_col)
        .agg(_sum_arrays("vote", n))
        .collect()
    ):
        counts[languages.index(hint)] += votes
    table = pa.table(
        {
            hint_col: list(languages),
            f"given_{hint_col}": np.log(counts / counts.sum(axis=0)).tolist(),
        }
    )
    return evidence.sparkSession.createDataFrame(table)


def _sum_arrays(column: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(length)))


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return _bind_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return _bind_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    return _normalise_weights(
        _bind_once(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), func)[0]
