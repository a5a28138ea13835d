"""End-to-end tests that the corpus pipeline's output reflects every stage."""

from collections import Counter

import corpus_pipeline
from termtrail.sources.scratch import stage
from termtrail.sources.tables import read_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import write_table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_filters_low_quality_deduplicates_and_rebalances_sources(spark, tmp_path):
    sources = ["big"] * 90 + ["a", "b", None] * 10
    clean = [(n, prose(n, 150), "en", source, None) for n, source in enumerate(sources)]
    # Deliberately corrupted for the test.
    corrupted = [
        (200 + n, prose(200 + n).upper().replace(" ", "!! "), None, "a", 0)
        for n in range(30)
    ]
    empty = [(300, None, None, "a", None), (301, "", "en", "a", 0)]
    exact_duplicate = (400, *clean[90][1:])
    near_duplicate = (401, clean[91][1] + " Also this.", *clean[91][2:])
    write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        [*clean, *corrupted, *empty, exact_duplicate, near_duplicate, clean[92]],
    )
    labels = [(row[0], int(row[0] < 200), None) for row in clean[::2] + corrupted[::2]]

    encoded = corpus_pipeline.run(
        spark, write_table(tmp_path, "labels", LABELS_SCHEMA, labels)
    ).collect()
    assert sorted(row.doc_id for row in encoded if row.source != "big") == [
        *range(91, 120),
        400,
    ]
    # The "big" source gets 52 slots in the first interleaving period and two at the start of the next.
    assert Counter(row.source for row in encoded) == {
        "big": 54,
        "a": 10,
        "b": 10,
        None: 10,
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 150 for row in encoded)

    source_by_position = {row.position: row.source for row in encoded}
    source_counts = Counter()
    for position in range(len(encoded)):
        source_counts[source_by_position[position]] += 1
        target_shares = {"big": 52 / 82, "a": 10 / 82, "b": 10 / 82, None: 10 / 82}
        assert all(
            abs(source_counts[source] - share * (position + 1)) < 1
            for source, share in target_shares.items()
        )


def test_schema_is_preserved_between_stages_for_empty_input(spark, tmp_path):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    data_dir = write_table(
        tmp_path, "documents", f"{DOCUMENTS_SCHEMA}, score string, position string", []
    )
    docs = input_docs = read_table(spark, data_dir, "documents")
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stage(transform(spark, docs, data_dir))
    assert docs.isEmpty()
