"""SentencePiece encoding and decoding without a shuffle.

The ``sentencepiece`` package is only used to load the model and normalise text. Segmentation uses the streaming
Viterbi search in ``piece_search`` and matches the package's output. The search restarts at boundaries shared by all
paths, such as the start of a word, so each distinct segment between boundaries is searched once per batch.
"""

import os
import re
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termtrail.errors import InvalidInputError, MissingSourceError, require_columns
from termtrail.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_column_in_arrow,
)
from termtrail.llm.columns import text_or_empty
from termtrail.llm.piece_search import (
    NO_PIECE,
    PieceSearch,
    build_lattice,
    find_forced_boundaries,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Byte fallback maps each byte of an out-of-vocabulary character to a surrogate, which never occurs in valid text.
_BYTE_MARKS = {byte: 0xDC00 + byte for byte in range(256)}
# Without byte fallback, each run of such characters is replaced by this sentinel, which matches the unknown piece.
_UNKNOWN_MARK = "\udd00"
_CODE_POINT_DTYPE = np.dtype("<i4")
_TEXT_SLICE_BYTES = 1 << 20


class PieceModel:
    """A unigram or BPE SentencePiece model. Its size, a few megabytes, is determined by the vocabulary.

    Out-of-vocabulary characters are encoded as byte pieces or, without byte fallback, as one unknown piece per run.
    Models with user-defined pieces are rejected because those pieces bypass the search.
    """

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(processor.get_piece_size())
        spellings, surfaces = zip(
            *(_spelling_and_surface(processor, piece_id) for piece_id in ids)
        )
        scores = [processor.get_score(piece_id) for piece_id in ids]
        # User-defined pieces have a score of 0. The only other piece that can is a BPE model's first merge.
        n_zero_scores = sum(
            len(spelling) > 1 and not score
            for spelling, score in zip(spellings, scores)
        )
        if n_zero_scores > _is_bpe(processor):
            raise InvalidInputError(
                "SentencePiece models with user-defined pieces are not read"
            )
        self.lattice = build_lattice(list(spellings), scores, _is_bpe(processor))
        alphabet = "".join(spelling for spelling in spellings if len(spelling) == 1)
        self._foreign = f"[^{re.escape(alphabet)}]+"
        self._fallback = (
            _as_byte_marks if any(map(processor.is_byte, ids)) else _UNKNOWN_MARK
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = processor.unk_id()
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""

    def __getstate__(self) -> dict:
        """Exclude cached lookup tables from pickling; each task builds its own."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_processor", "_search")
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _search(self) -> PieceSearch:
        return PieceSearch(self.lattice)

    def encode(self, texts: list[str]) -> pa.ListArray:
        normalized = [
            re.sub(self._foreign, self._fallback, self._processor.normalize(text))
            for text in texts
        ]
        code_points = np.frombuffer(
            "".join(normalized).encode("utf-32-le", "surrogatepass"), _CODE_POINT_DTYPE
        )
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = find_forced_boundaries(self.lattice, code_points)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * _CODE_POINT_DTYPE.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        content, offsets = get_bytes_and_offsets(segments.dictionary)
        piece_ids = self._search.best_pieces(
            content.view(_CODE_POINT_DTYPE), offsets // _CODE_POINT_DTYPE.itemsize
        )
        piece_ends = np.flatnonzero(piece_ids != NO_PIECE)
        encoded_dictionary = pa.LargeListArray.from_arrays(
            piece_ends.searchsorted(offsets // _CODE_POINT_DTYPE.itemsize),
            piece_ids[piece_ends],
        )
        encoded_segments = encoded_dictionary.take(segments.indices)
        id_offsets = encoded_segments.offsets.to_numpy()[
            boundaries.searchsorted(text_offsets)
        ]
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), encoded_segments.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        is_valid_id = (ids >= 0) & (ids < len(self._surfaces))
        content, offsets = get_bytes_and_offsets(
            self._surfaces.take(np.where(is_valid_id, ids, self._unknown))
        )
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            content[start:end].tobytes().decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        )
        return [text.removeprefix(self._prefix) for text in texts]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the submitting process needs access to the file.
    """
    path = path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL)
    if not os.path.isfile(path):
        raise MissingSourceError(
            f"No SentencePiece model at {path}; give its path or set TOKENIZER_DIR"
        )
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each ``text`` in full, replacing it with ``ids``, the token count ``n_tokens``, and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false if normalisation changed the text,
    the model cannot represent it, or it contains U+2581, which SentencePiece treats as a space. Null text is treated
    as empty and produces no ids. BOS and EOS ids are not added, and their literal names are encoded as ordinary
    text. All rows and other columns are preserved, except columns overwritten by an output of the same name.
    """
    require_columns(docs, ["text"], "encoding texts")
    schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    encode = partial(_encode_batch, model=model)
    return map_column_in_arrow(
        docs.withColumn("text", text_or_empty()),
        "text",
        schema,
        encode,
        _TEXT_SLICE_BYTES,
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, overwriting any existing column of that name.

    Null lists and control ids decode to an empty string. Null or out-of-range ids decode to the model's
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    require_columns(df, ["ids"], "decoding ids")
    widened_df = df.withColumn("ids", F.col("ids").cast("array<bigint>"))
    return map_column_in_arrow(
        widened_df, "ids", "text string", lambda ids: [model.decode(ids)]
    )


def _encode_batch(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.Array, pa.Array, list[bool]]:
    originals = texts.to_pylist()
    ids = model.encode(originals)
    return (
        ids,
        ids.value_lengths().cast(pa.int64()),
        [a == b for a, b in zip(model.decode(ids), originals)],
    )


def _spelling_and_surface(
    processor: SentencePieceProcessor, piece_id: int
) -> tuple[str, bytes]:
    """Return the string a piece matches in normalised text and the bytes it decodes to."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        byte = int(piece[1:-1], 16)
        return chr(_BYTE_MARKS[byte]), bytes([byte])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return (
            _UNKNOWN_MARK if processor.is_unknown(piece_id) else ""
        ), processor.decode([piece_id]).encode()
    return "" if processor.is_unused(piece_id) else piece, piece.replace(
        _SPACE_MARK, " "
    ).encode()


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying n-best encoding, which is unigram-only. The package does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _as_byte_marks(foreign: re.Match) -> str:
    return foreign[0].encode().decode("latin-1").translate(_BYTE_MARKS)
