"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing, encoding.

Each stage takes the session, the previous stage's output and the table directory. All but the last preserve the
input schema. The first stage drops null and empty texts; if passed directly to a later stage, they are handled as
documented by that stage's operator. Empty input produces empty output.

    spark-submit --py-files termtrail.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termtrail.llm import exact_dedup, mixing, near_dedup, quality, queries, tokenizing
from termtrail.llm.file_order import with_stored_positions
from termtrail.llm.shingles import SimilaritySettings
from termtrail.session import build_session
from termtrail.sources.scratch import stage, stage_result, temporary_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster connected by 80% five-word shingle similarity."""
    return near_dedup.drop_near_duplicates(
        docs, SimilaritySettings(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a mixture that downweights dominant sources and return its documents in mixture order."""
    return mixing.sort_by_mix_position(docs, mixing.compute_temperature_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with SentencePiece ids, verified by a round-trip decode.

    ``position`` is the document's index in the mixture, recovered from the previous stage's file order.
    """
    return tokenizing.encode_texts(
        with_stored_positions(docs), tokenizing.load_piece_model()
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    *filter_stages, (_, final_stage) = STAGES

    def apply_filters() -> DataFrame:
        docs = queries.read_corpus(spark, sf_dir, "documents")
        for index, (_, transform) in enumerate(filter_stages):
            docs = transform(spark, stage(docs) if index else docs, sf_dir)
        return docs

    return final_stage(spark, stage_result(spark, apply_filters), sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    with temporary_stages(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
