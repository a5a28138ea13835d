"""The streaming tokenizer produces the same token ids as ``sentencepiece``, and they decode back to the input text."""

import os
import random
import struct
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

from termtrail.errors import InvalidInputError, MissingSourceError
from termtrail.llm import piece_search, queries, tokenizing
from termtrail.llm.piece_search import PieceSearch, build_lattice
from termtrail.llm.tokenizing import (
    PieceModel,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, to_sorted_tuples

# Enum values for the model type and piece type in the SentencePiece model protobuf.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


@pytest.fixture(scope="module")
def serialized():
    return (Path(os.environ["TOKENIZER_DIR"]) / tokenizing.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(params=[0, 10**9], ids=["alone", "in lockstep"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(piece_search, "_LONGEST_IN_LOCKSTEP", request.param)


def make_random_texts(parts, n):
    rng = random.Random(n)
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def search(pieces, scores, text):
    code_points = np.array(list(map(ord, text)))
    piece_ids = PieceSearch(build_lattice(pieces, scores, is_bpe=False)).best_pieces(
        code_points, np.array([0, len(text)])
    )
    return piece_ids[piece_ids >= 0].tolist()


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece_entry(piece, piece_type, score=0.0):
    return field(
        1,
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def build_model_file(model_type, byte_fallback):
    """Build a serialized model whose scores are multiples of 1/16, so their sums are exact and often tie."""
    rng = random.Random(2)
    pieces = sorted(
        {
            *"▁adeghinorst",
            *words("pieces", 300),
            *(f"▁{word}" for word in words("starts", 100)),
        }
    )
    entries = [encode_piece_entry("<unk>", UNKNOWN)]
    entries += [
        encode_piece_entry(f"<0x{n:02X}>", BYTE) for n in range(256) if byte_fallback
    ]
    entries += [
        encode_piece_entry(piece, NORMAL, -rng.randint(40, 140) / 16)
        for piece in pieces
    ]
    return b"".join(entries) + field(
        2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    )


def test_query_matches_sentencepiece(spark, tables, serialized):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").sort_by("doc_id")
    encoded = queries.token_ids(spark, tables("sf0.01")).toArrow().sort_by("doc_id")
    expected = SentencePieceProcessor(model_proto=serialized).encode(
        docs["text"].to_pylist()
    )
    assert encoded["ids"].to_pylist() == expected
    assert encoded["n_tokens"].to_pylist() == list(map(len, expected))
    assert all(encoded["round_trip"].to_pylist())


def test_edge_case_texts_match_sentencepiece(model, serialized, either_way):
    processor = SentencePieceProcessor(model_proto=serialized)
    texts = make_random_texts(
        [*"aaabehinrst  =-*.\n\t\r\x00é中😀\U0010ffff▁", "<s>", "<0x41>", "    "], 2_000
    )
    texts += [char * n for char in "a =-" for n in (15, 16, 17, 33, 500)]
    texts += ["", "".join(words("unbroken", 600))]
    assert model.encode(texts).to_pylist() == processor.encode(texts)


def test_concatenated_vocabulary_pieces_match_sentencepiece(model, serialized):
    processor = SentencePieceProcessor(model_proto=serialized)
    texts = make_random_texts(
        [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ],
        3_000,
    )
    assert model.encode(texts).to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False], ids=["bytes", "unknown piece"])
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "BPE"])
def test_other_model_types_match_sentencepiece(model_type, byte_fallback, either_way):
    serialized = build_model_file(model_type, byte_fallback)
    model = PieceModel(serialized)
    processor = SentencePieceProcessor(model_proto=serialized)
    texts = [
        *(prose(n) for n in range(100)),
        "".join(words("unbroken", 300)),
        *EDGE_CASE_TEXTS[1:],
        "中文 the😀😀an 中",
    ]
    assert (model.lattice.merges is None) == (model_type == UNIGRAM)
    ids = model.encode(texts)
    assert ids.to_pylist() == processor.encode(texts)
    assert model.decode(ids) == [
        processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_rejects_user_defined_pieces():
    with pytest.raises(InvalidInputError, match="user-defined"):
        PieceModel(
            build_model_file(UNIGRAM, True) + encode_piece_entry("<mine>", USER_DEFINED)
        )


def test_backpointers_are_dropped_as_paths_converge(model, monkeypatch):
    original_commit = PieceSearch._commit
    backpointer_counts = []

    def commit_spy(self, backpointers, *args):
        backpointer_counts.append(len(backpointers))
        return original_commit(self, backpointers, *args)

    monkeypatch.setattr(PieceSearch, "_commit", commit_spy)
    monkeypatch.setattr(piece_search, "_LONGEST_IN_LOCKSTEP", 10**9)
    model.encode(["".join(words("unbroken", 600))])
    assert (
        len(backpointer_counts) > 100
        and max(backpointer_counts) <= 3 * model.lattice.lengths.max()
    )


def test_commit_is_deferred_while_last_character_can_change_first_piece(either_way):
    pieces = ["a", "b", "c", "ab", "ba", "bc"]
    scores = [-5, -50, -50, -1, -1, -1]
    assert search(pieces, scores, "ab" * 200) == [3] * 200
    assert search(pieces, scores, "ab" * 200 + "c") == [0, *[4] * 199, 5]


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        prose("long", 200_000),
        "a" * 300_000,
        "one",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, "a▁b"]), "ids", "N_Tokens"
    )
    encoded = encode_texts(docs, model)
    decoded = decode_ids(encoded, model).select(
        "doc_id", "text", "round_trip", "`a.b c`"
    )
    expected = [(n, text or "", True, "mine") for n, text in enumerate(texts)] + [
        (len(texts), "a b", False, "mine")
    ]
    assert sorted(to_sorted_tuples(decoded)) == expected
    assert get_executed_plan(encoded).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    assert decode_ids(encode_texts(docs.limit(0), model), model).isEmpty()


def test_decodes_null_control_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 264, 2], [None], [-1, 10**12], [3 + 0xC3]]
    decoded = decode_ids(
        make_dataframe(spark, "n int, ids array<bigint>", list(enumerate(id_lists))),
        model,
    )
    assert [text.strip() for _, text in to_sorted_tuples(decoded)] == [
        "",
        "",
        "a",
        "⁇",
        "⁇  ⁇",
        "\ufffd",
    ]


def test_pickled_model_works_without_importing_termtrail(serialized):
    script = "import pickle, sys; sys.modules['termtrail'] = None; print(pickle.load(sys.stdin.buffer).encode(['a']))"
    pickled_model = cloudpickle.dumps(PieceModel(serialized))
    result = subprocess.run(
        [sys.executable, "-c", script], input=pickled_model, capture_output=True
    )
    assert b"264" in result.stdout, result.stderr


def test_missing_model_file_raises(tmp_path):
    with pytest.raises(MissingSourceError, match="No SentencePiece model"):
        load_piece_model(str(tmp_path / "absent.model"))
