"""URL allow/block filtering with an inverted index, to avoid evaluating every rule against every URL.

Each rule consists of a regex and the literal tokens that any matching URL must contain. The rule is indexed by
whichever of those tokens is rarest in the input URLs. Each URL's tokens are used to look up a few candidate rules,
and only those regexes are evaluated. The implementation uses only SQL functions.

:func:`compile_site_rules` and :func:`compile_pattern_rules` compile the two rule types to a common schema. Site
rules take precedence over pattern rules, and URLs that match no rule are allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.errors import require_columns
from termtrail.functions.evaluate_once import evaluate_once
from termtrail.llm.columns import ORIGINAL_ROW_COLUMN, unwrap_rows, wrap_rows
from termtrail.sources.scratch import broadcast_if_small, is_small, stage, stage_result

ALLOW, BLOCK = "allow", "block"
# Indexes with up to this many rules are inlined in the query plan, so pages are matched without a shuffle.
MAX_INLINE_RULES = 500

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN = "[a-z0-9]+"
# A rule token is indexable only if delimited on both sides; a wildcard or unanchored end could extend it.
_WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL's tokens and used as the index key for rules with no indexable token.
_MATCH_ALL_TOKEN = ""
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\z)"
_PATTERN_BLOCKS, _PATTERN_ALLOWS, _SITE = range(3)
_N_SALTS = 1024


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from the ``verdict``, ``host`` and ``path`` columns.

    A rule matches URLs on its host or any subdomain by path prefix. The longest rule takes precedence, with ties
    going to the block rule. Null paths are treated as empty, and rules without a host are ignored.
    """
    require_columns(rules, ["verdict", "host", "path"], "site rules")
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit(r"(?![^/?#])"),
        _escape_regex(path),
    )
    token_source = F.concat(F.lit("|"), host, F.lit("|"), path)
    valid_rules = rules.where(
        (F.col("host") != "") & ~F.col("host").rlike("[/?#]") & ~path.rlike("[?#]")
    )
    return _compile_rules(
        valid_rules, F.lit(_SITE), F.concat(host, path), regex, token_source
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from the ``verdict`` and ``pattern`` columns.

    Patterns match the URL from the host onwards, ignoring ASCII case. ``*`` matches any text and ``^`` a separator
    or the end of the URL. A leading ``||`` anchors to the start of a host label, and a trailing ``|`` to the end of
    the URL. Allow patterns override all block patterns. Null and empty patterns are ignored.
    """
    require_columns(rules, ["verdict", "pattern"], "pattern rules")
    pattern = F.col("pattern")
    body = F.regexp_replace(
        F.regexp_replace(pattern, r"\A\|\||\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    segments = F.split(F.replace(body, F.lit("^"), F.lit(_SEPARATOR)), r"\*+")
    start = F.when(
        pattern.startswith("||"), _HOST_OR_SUBDOMAIN.replace("*", "*?") + "?"
    ).otherwise(r"\A.*?")
    end = F.when(pattern.endswith("|"), r"\z").otherwise("")
    # The earliest match of each segment is sufficient, so use atomic groups to prevent backtracking.
    regex = F.concat(
        F.lit("(?is)(?>"), start, F.array_join(segments, ")(?>.*?"), end, F.lit(")")
    )
    precedence = F.when(F.col("verdict") == ALLOW, _PATTERN_ALLOWS).otherwise(
        _PATTERN_BLOCKS
    )
    return _compile_rules(
        rules.where(pattern != ""), precedence, pattern, regex, pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``rules`` is any union of compiled rules. The best match is reported in ``rule`` for a site rule or ``pattern``
    for a pattern rule, so at least one is null. The host runs from the first ``://`` to the next ``/``, ``?`` or
    ``#`` and is ASCII-lowercased. The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Duplicate rows are preserved, and existing columns with an output's name are overwritten.
    """
    parsed_df = _with_url_parts(wrap_rows(pages, ["url"], "URL filtering"))
    index = index_rules(rules, parsed_df)
    should_inline = index.count() <= max_inline_rules and is_small(index)
    matched_df = (
        _match_rules_inline(parsed_df, index)
        if should_inline
        else _match_rules_by_join(parsed_df, index)
    )
    is_site_rule = F.col("best.precedence") == _SITE
    result_columns = {
        "rule": F.when(is_site_rule, F.col("best.name")),
        "verdict": F.coalesce("best.verdict", F.lit(ALLOW)),
        "pattern": F.when(~is_site_rule, F.col("best.name")),
    }
    return unwrap_rows(
        matched_df.withColumns(result_columns), "host", "path", *result_columns
    )


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each compiled ``rule`` by its rarest ``token``, counting the rows whose ``address`` contains it."""

    def build_index() -> DataFrame:
        rule_tokens = rules.select(
            "rule", F.explode_outer("tokens").alias("token")
        ).fillna(_MATCH_ALL_TOKEN, ["token"])
        distinct_tokens = broadcast_if_small(
            stage(rule_tokens.select("token").distinct())
        )
        url_tokens = addresses.select(F.explode(_address_tokens()).alias("token")).join(
            distinct_tokens, "token", "left_semi"
        )
        token_counts = rule_tokens.join(
            url_tokens.groupBy("token").count(), "token", "left"
        )
        sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
        return token_counts.groupBy("rule").agg(
            F.min_by("token", sort_key).alias("token")
        )

    return stage_result(rules.sparkSession, build_index)


def _match_rules_inline(df: DataFrame, index: DataFrame) -> DataFrame:
    grouped_df = index.groupBy("token").agg(F.collect_list("rule").alias("rules"))
    map_df = grouped_df.agg(
        F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index")
    )
    rules_by_token = F.from_json(
        F.lit(map_df.select(F.to_json("index")).first()[0]),
        map_df.schema["index"].dataType,
    )
    candidates = F.flatten(
        F.array_compact(
            F.transform(
                _address_tokens(), lambda token: F.try_element_at(rules_by_token, token)
            )
        )
    )
    return df.withColumn(
        "best", evaluate_once(F.array_max(F.filter(candidates, _matches_rule)))
    )


def _match_rules_by_join(df: DataFrame, index: DataFrame) -> DataFrame:
    """Match rules once per distinct address and salt. Salting spreads hot addresses across tasks to avoid skew."""
    df = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(F.col(ORIGINAL_ROW_COLUMN).cast("string")), F.lit(_N_SALTS)),
    )
    join_keys = ["address", "salt"]
    url_tokens = (
        df.select(*join_keys)
        .distinct()
        .withColumn("token", F.explode(_address_tokens()))
    )
    matches = url_tokens.join(broadcast_if_small(index), "token").where(
        _matches_rule(F.col("rule"))
    )
    return df.join(
        matches.groupBy(*join_keys).agg(F.max("rule").alias("best")), join_keys, "left"
    )


def _compile_rules(
    rules: DataFrame,
    precedence: Column,
    name: Column,
    regex: Column,
    token_source: Column,
) -> DataFrame:
    """Build the ``rule`` struct and its ``tokens``. If several rules match, the greatest struct takes precedence."""
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit(f"A rule must {ALLOW} or {BLOCK}: "), name)
    )
    rule = F.struct(
        precedence.alias("precedence"),
        F.length(name).alias("length"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
        name.alias("name"),
        regex.alias("regex"),
    )
    tokens = F.regexp_extract_all(_ascii_lower(token_source), F.lit(_WHOLE_TOKEN), 0)
    return rules.select(rule.alias("rule"), tokens.alias("tokens"))


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, rest, path = (F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    return df.withColumns({"host": _ascii_lower(host), "path": path}).withColumn(
        "address", F.concat("host", rest)
    )


def _address_tokens() -> Column:
    return F.array_union(
        F.regexp_extract_all(_ascii_lower(F.col("address")), F.lit(_TOKEN), 0),
        F.array(F.lit(_MATCH_ALL_TOKEN)),
    )


def _matches_rule(rule: Column) -> Column:
    return F.regexp_like("address", rule["regex"])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
