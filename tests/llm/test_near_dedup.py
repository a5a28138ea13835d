"""Near-duplicate clusters match an all-pairs comparison while generating few candidate pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError
from termtrail.llm import bucket_links, near_dedup, queries
from termtrail.llm.components import find_connected_components
from termtrail.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from termtrail.llm.shingles import SimilaritySettings, parity_bitmap
from termtrail.session import BROADCAST_BYTES, SEGMENT_ROWS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_dataframe,
    to_sorted_tuples,
    write_table,
)


def apply_random_edits(base_words, seed, n_edits):
    rng = random.Random(seed)
    edited = list(base_words)
    for position in rng.sample(range(len(base_words)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def cluster_by_brute_force(texts, shingle_size):
    shingles = [
        set(zip(*(text.split()[start:] for start in range(shingle_size))))
        for text in texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if component_ids[a] != component_ids[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingles[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def test_query_matches_sql(spark, tables):
    assert_matches_sql(spark, queries.near_copies, tables("sf0.01"))


def test_edge_case_texts_and_pairs_at_threshold_match_sql(spark, tmp_path):
    long_doc = words("long", 40_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "one one",
        "one one one",
        "a b c d e",
        "A\tb c d e f",
        "u v w x",
        "u v w x y",
    ]
    rows = make_document_rows(
        [
            *texts,
            " ".join(long_doc),
            apply_random_edits(long_doc, 1, 900),
            apply_random_edits(long_doc, 2, 4_000),
        ]
    )
    rows += make_document_rows(
        ["a b c d e", "a b c d e", "only mine", "an id twice"], [19, None, None, 3]
    )
    assert_matches_sql(
        spark,
        queries.near_copies,
        write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows),
    )


@pytest.mark.parametrize(("size", "tile_size"), [(2, near_dedup.TILE_SIZE), (5, 6)])
def test_templates_chains_and_shared_passages_match_brute_force(spark, size, tile_size):
    template = words("template", 160)
    passage = words("passage", 90)
    stream = words("stream", 400)
    texts = [apply_random_edits(template, n, 1 + n % (20 // size)) for n in range(80)]
    texts += [" ".join(passage + words(n, 4 + n)) for n in range(50)]
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 300, 9)]
    random.Random(0).shuffle(texts)
    expected = cluster_by_brute_force(texts, size)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert_same_rows(
        mark_near_duplicates(
            documents(spark, texts), SimilaritySettings(words=size), tile_size
        ),
        expected,
    )


def test_matches_brute_force_with_broadcast_disabled_and_many_hot_keys(spark):
    texts = [
        apply_random_edits(words(n % 2, 120), n // 3, 1 + n % 7) for n in range(40)
    ] * 2
    with configured(spark, {BROADCAST_BYTES.key: 0, SEGMENT_ROWS.key: 4}):
        assert_same_rows(
            mark_near_duplicates(documents(spark, texts), SimilaritySettings(words=2)),
            cluster_by_brute_force(texts, 2),
        )


def test_tiling_without_pivots_finds_all_links_despite_deferred_candidates(
    spark, monkeypatch
):
    original_pivot_pairs = bucket_links.pivot_pairs
    monkeypatch.setattr(
        bucket_links,
        "pivot_pairs",
        lambda members: original_pivot_pairs(members).selectExpr("b", "b AS a"),
    )
    texts = [apply_random_edits(words(n % 2, 120), n, 1 + n % 7) for n in range(60)]
    assert_same_rows(
        mark_near_duplicates(documents(spark, texts), SimilaritySettings(words=2), 12),
        cluster_by_brute_force(texts, 2),
    )


def test_large_cluster_verifies_about_one_pair_per_document(spark, monkeypatch):
    original_verified = near_dedup._verified
    pair_counts = []

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", verified_spy)
    base_words = words("base", 200)
    texts = [
        apply_random_edits(base_words, "stranger", 7),
        *(apply_random_edits(base_words, n, 1) for n in range(2_000)),
    ]
    component_sizes = (
        mark_near_duplicates(documents(spark, texts)).groupBy("component_id").count()
    )
    assert to_sorted_tuples(component_sizes) == [(0, 1), (1, 2_000)]
    assert sum(pair_counts) < 2_200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose("kept", 200)
    texts = [text, text, text + " more", text, None, None, prose("other"), "x"]
    ids = [2, 2, 3, None, 5, 5, 3, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "leads", "text_hash", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(2, text), (5, None), (5, None), (3, prose("other")), (None, "x")]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "leads"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_input_and_rejects_low_recall_settings(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(InvalidInputError, match="would miss"):
        mark_near_duplicates(documents(spark, []), SimilaritySettings(percent=50))


def test_half_key_collision_rate_matches_jaccard_prediction():
    settings = SimilaritySettings(words=1)
    collision_counts = []
    for n in range(400):
        tokens = [f"{n}-{position}" for position in range(100)]
        texts = [" ".join(part).encode() for part in (tokens[:90], tokens[10:])]
        keys = [settings.half_keys(settings.shingle_hashes(text)) for text in texts]
        collision_counts.append((keys[0] == keys[1]).sum())
    assert np.mean(collision_counts) == pytest.approx(24 * 0.8**4, rel=0.05)
    assert min(collision_counts) >= 2 and settings.miss_rate < 1e-4


def test_bitmap_filter_has_no_false_negatives_across_widths():
    def make_member(node, hashes):
        bitmap = parity_bitmap(hashes)
        return (
            len(hashes),
            node,
            node,
            8 * len(bitmap),
            int.from_bytes(bitmap, "little"),
        )

    for size in range(5, 700, 5):
        hashes = np.random.default_rng(size).integers(
            1 << 64, size=size, dtype=np.uint64
        )
        assert list(
            bucket_links._find_candidate_matches(
                make_member(1, hashes), [make_member(2, hashes[size // 5 :])], 80
            )
        )


def test_path_and_star_graphs_form_two_components(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((1_000, leaf) for leaf in range(500, 700)), (7, 7)]
    roots = find_connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert to_sorted_tuples(roots.groupBy("root").agg(F.count_distinct("node"))) == [
        (0, 99),
        (500, 200),
    ]
