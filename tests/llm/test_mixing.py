"""Tests that the mixing schedule matches a reference simulation and every prefix is less than one block off target."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from termtrail.errors import InvalidInputError
from termtrail.llm import mixing, queries, slots
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples

SOURCES_SCHEMA = "doc_id bigint, source string"


def make_corpus(spark, sizes):
    return make_dataframe(
        spark, SOURCES_SCHEMA, list(enumerate(Counter(sizes).elements()))
    )


def earliest_deadline_first(weights, n_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    counts = [0] * len(weights)
    for slot in range(n_slots):
        released = [
            n for n, share in enumerate(shares) if math.floor(counts[n] / share) <= slot
        ]
        stream = min(released, key=lambda n: math.ceil((counts[n] + 1) / shares[n]))
        yield stream, counts[stream], slot
        counts[stream] += 1


def assert_proportional_mix(source_order, shares):
    counts = Counter()
    for n_slots, source in enumerate(source_order, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] - share * n_slots) < 1 for name, share in shares.items()
        )


@pytest.mark.parametrize(
    "parts", [[1], [7, 2, 1], [50, *[1] * 20], [97, 89, 13, 3, 211]]
)
def test_period_schedule_matches_simulation(spark, parts):
    assert_same_rows(
        mixing.build_period_schedule(spark, parts),
        earliest_deadline_first(parts, sum(parts)),
    )


def test_deep_tree_with_slot_contention_matches_simulation(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(slots, "_GROUP_CELLS", 6)
    weights = [*[2] * 60, 401, 173, *random.Random(0).choices(range(1, 30), k=25)]
    assert_same_rows(
        mixing.build_period_schedule(spark, weights),
        earliest_deadline_first(weights, sum(weights)),
    )


@pytest.mark.parametrize(("block_size", "epochs"), [(1, 1), (4, 3)])
def test_mixture_is_proportional_and_contiguous_until_a_source_is_exhausted(
    spark, block_size, epochs
):
    # Sorting by deadline alone would let the highest-weight source exceed its share by several blocks.
    weights = {"a": 9, "b": 1, "c": 1, "d": 1, None: 1}
    sizes = {"a": 700, "b": 41, "c": 60, "d": 90, None: 50, "x": 9}
    mixed = mixing.mix_sources(
        make_corpus(spark, sizes), weights | {"x": 0}, block_size, epochs
    )
    rows = mixed.collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(
        range(sum(sizes.values())), epochs
    )
    selected = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert [row.position for row in selected] == list(range(len(selected)))
    assert all(
        row.release <= row.slot == row.position // block_size < row.deadline
        for row in selected
    )

    names = list(weights)
    source_order = [row.source for row in selected[::block_size]]
    *simulated, (exhausted_stream, block, _) = earliest_deadline_first(
        list(weights.values()), len(source_order) + 1
    )
    assert [row.source for row in selected] == [
        names[stream] for stream, *_ in simulated for _ in range(block_size)
    ]
    assert (block + 1) * block_size > sizes[names[exhausted_stream]] * epochs
    assert_proportional_mix(
        source_order, {name: Fraction(weight, 13) for name, weight in weights.items()}
    )
    assert_native_plan(mixed)


def test_order_depends_on_seed_but_not_on_partitions_or_ranges(spark, monkeypatch):
    docs = make_corpus(spark, {"a": 300, "b": 200})
    weights = {"a": 3, "b": 2}
    baseline = to_sorted_tuples(mixing.mix_sources(docs, weights))
    assert to_sorted_tuples(mixing.mix_sources(docs, weights, seed=1)) != baseline
    monkeypatch.setattr(mixing, "_MIN_RANGE_BITS", 2)
    assert (
        to_sorted_tuples(mixing.mix_sources(docs.repartition(7), {"b": 20, "a": 30}))
        == baseline
    )


def test_only_dominant_sources_are_downsampled(spark):
    docs = make_corpus(spark, {"huge": 800, "a": 99, "b": 50, None: 50, "tiny": 1})
    weights = mixing.compute_temperature_weights(docs)
    assert dict(weights.collect()) == {
        "huge": 400,
        "a": 99,
        "b": 50,
        None: 50,
        "tiny": 1,
    }
    # "huge" also gets the first two slots of the second period; the third slot's source is exhausted.
    counts = Counter(
        row.source for row in mixing.sort_by_mix_position(docs, weights).collect()
    )
    assert counts == {"huge": 402, "a": 99, "b": 50, None: 50, "tiny": 1}


def test_keeps_all_sources_when_they_outnumber_period_slots(spark):
    docs = make_corpus(spark, {f"host{n}": 1 for n in range(5_000)})
    assert (
        mixing.sort_by_mix_position(
            docs, mixing.compute_temperature_weights(docs)
        ).count()
        == 5_000
    )


def test_many_skewed_sources_stay_proportional_in_every_prefix(spark):
    sizes = {f"host{n}": 60 + n % 7 if n < 100 else 1 + n % 5 for n in range(1_000)}
    mean_size = sum(sizes.values()) / len(sizes)
    targets = {
        name: min(size, math.ceil(math.sqrt(size * mean_size)))
        for name, size in sizes.items()
    }
    docs = make_corpus(spark, sizes)
    total = sum(targets.values())
    selected = (
        mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))
        .dropna(subset="position")
        .sort("position")
        .collect()
    )
    assert [row.position for row in selected] == list(range(len(selected)))

    # A source's deficit peaks just before one of its slots or at the end; its surplus peaks just after one.
    counts = Counter()
    shares = {name: Fraction(target, total) for name, target in targets.items()}
    for row in selected:
        assert shares[row.source] * row.position - counts[row.source] < 1
        counts[row.source] += 1
        assert counts[row.source] - shares[row.source] * (row.position + 1) < 1
        assert row.weight == targets[row.source] / total
    assert all(
        share * len(selected) - counts[name] < 1 for name, share in shares.items()
    )
    assert counts >= Counter(targets)


def test_weight_rounding_does_not_drop_documents(spark):
    sizes = {"a": 5_000, "b": 5_001, "small": 38, None: 2}
    docs = make_corpus(spark, sizes)
    counts = Counter(
        row.source
        for row in mixing.sort_by_mix_position(
            docs, mixing.compute_temperature_weights(docs)
        ).collect()
    )
    assert (counts[None], counts["small"]) == (2, 38)
    # Exhausting the rare source must not end the mixture before the large sources reach their targets.
    assert all(
        counts[name] >= math.sqrt(sizes[name] * sum(sizes.values()) / len(sizes))
        for name in "ab"
    )


def test_query_returns_every_document(spark, tables):
    rows = queries.source_mixture(spark, tables("sf0.01")).collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert (
        len({row.doc_id for row in rows}) == len(rows) == 1_000 and len(selected) > 900
    )
    assert_proportional_mix(
        [row.source for row in selected], {row.source: row.weight for row in rows}
    )


def test_preserves_columns_of_edge_case_rows(spark, as_if_huge):
    rows = [
        (None, "a", None),
        (None, "a", ""),
        (1, "b", "x" * 500_000),
        (1, "b", "x" * 500_000),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, f"{SOURCES_SCHEMA}, text string", rows),
        "position",
        "stream",
        "range",
    )
    ordered = mixing.sort_by_mix_position(docs, {"a": 1, "b": 1})
    assert [row.source for row in ordered.collect()] == list("abab")
    assert_same_rows(ordered, docs)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty = make_corpus(spark, {})
    assert mixing.mix_sources(
        empty, mixing.compute_temperature_weights(empty)
    ).isEmpty()
    assert mixing.mix_sources(empty, {"a": 1}).isEmpty()
    for weights, message in [
        ({"b": 1}, "No documents"),
        ({"a": 0.5}, "whole"),
        ({"a": 1, "b": 10**6}, "at most"),
    ]:
        with pytest.raises(InvalidInputError, match=message):
            mixing.mix_sources(make_corpus(spark, {"a": 1}), weights)


def test_rejects_invalid_weight_tables(spark):
    for rows, message in [
        ([("a", -1)], "negative"),
        ([("a", None)], "whole"),
        ([("a", 1), ("a", 2)], "only one"),
    ]:
        with pytest.raises(InvalidInputError, match=message):
            mixing.mix_sources(
                make_corpus(spark, {"a": 1}),
                make_dataframe(spark, "source string, parts bigint", rows),
            )
