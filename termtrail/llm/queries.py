"""Queries that run each corpus operator with its production settings on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.llm import (
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    neighbours,
    quality,
    secret_scan,
    text_language,
    tokenizing,
    url_filter,
)
from termtrail.llm.shingles import SimilaritySettings
from termtrail.sources import files
from termtrail.sources.tables import read_table, spread, table_path

# (verdict, host, path)
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# (verdict, pattern), for URLs that match no site rule. Blocks gambling, adult and spam sites, ads and non-prose pages.
PATTERN_RULES = (
    ("block", "||casino-"),
    ("block", "||casino."),
    ("block", "-casino."),
    ("block", "||poker-"),
    ("block", "||betting-"),
    ("block", "||porn-"),
    ("block", "||xxx-"),
    ("block", "||adult-"),
    ("block", ".xxx^"),
    ("block", "-pills."),
    ("block", "||ads."),
    ("block", "/ads/"),
    ("block", "/wp-admin/"),
    ("block", "/login^"),
    ("block", "/checkout^"),
    ("block", "^sessionid="),
    ("block", "/download/*.exe|"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching rule."""
    site_rules = url_filter.compile_site_rules(
        _literal_table(spark, SITE_RULES, "verdict", "host", "path")
    )
    pattern_rules = url_filter.compile_pattern_rules(
        _literal_table(spark, PATTERN_RULES, "verdict", "pattern")
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, site_rules.unionByName(pattern_rules)
    ).drop("url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model trained on 90% of the corpus."""
    docs = read_corpus(spark, folder, "documents")
    model = language_model.fit_language_model(docs.where(~held_out(10)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on at most 80% of the labels."""
    docs = read_corpus(spark, folder, "documents")
    return quality.score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        "predicted",
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line["p_good"] < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the labelled documents."""
    model = text_language.fit_text_model(read_corpus(spark, folder, "documents"))
    return language_id.identify_languages(read_corpus(spark, folder, "pages"), model)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, giving each document the id of the retained copy and the size of its group."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans, with counts and a digest of pattern-only findings."""
    pattern_only_kinds = [rule.name for rule in secret_scan.PATTERN_ONLY_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in pattern_only_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_only_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts whose word bigrams have a Jaccard similarity of at least 80%."""
    return near_dedup.mark_near_duplicates(
        read_corpus(spark, folder, "documents"), SimilaritySettings(words=2, percent=80)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a training order that downsamples dominant sources, or null if unselected."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    mixture = mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))
    return mixture.withColumn("selected", F.isnotnull("position"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return tokenizing.encode_texts(docs, tokenizing.load_piece_model())


def train_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train the quality model on ``docs`` with the folder's labels, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").where(~held_out(5))
    )


def held_out(modulus: int) -> Column:
    """Flag about one in ``modulus`` documents as held out from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % modulus == 0, F.lit(True)
    )


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a text table. A single small file is repartitioned across all cores, as its rows are slow to process."""
    table = read_table(spark, folder, name)
    return table if files.is_folder(spark, table_path(folder, name)) else spread(table)


def _literal_table(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...], *columns: str
) -> DataFrame:
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
