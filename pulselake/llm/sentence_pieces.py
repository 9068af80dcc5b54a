"""Encode and decode documents with a SentencePiece BPE model, matching the library's output.

The library is only used on the driver, to load the model file. The vocabulary is broadcast, and
each worker caches its word encodings. No shuffle is needed. Duplicate rows get identical
results, and empty input produces empty output.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulselake.llm.backtracking import BacktrackingEncoder
from pulselake.llm.batches import broadcast_model, to_list_array, apply_text_udf
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.word_cache import WordCache

# SentencePiece's representations of a space, an unknown piece and invalid UTF-8 bytes.
_SPACE = "▁"
_UNKNOWN = " ⁇ ".encode()
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

_PROBE_TEXT = "  ﬁve\tＡ  b\n\U0010fffd "


class PieceCodec:
    """Codec for a BPE model with byte fallback, no normalisation and a space prepended to each text.

    Raises:
        ValueError: If the model type is unsupported, detected by test-encoding the model's own vocabulary.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(_SPACE, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN if model.is_unknown(piece_id) else None)
            else:
                self._ids[piece], self._scores[piece] = piece_id, model.get_score(
                    piece_id
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array([*surfaces, None], pa.large_binary())
        self._word_starts = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }

        probe = _PROBE_TEXT + "".join(self._ids)
        if len(self._byte_ids) != 256 or self.encode([probe])[
            0
        ].tolist() != model.encode(probe):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without BOS or EOS tokens."""
        return self._words.encode(
            [
                f" {text}".replace(_SPACE, " ").encode() if text else b""
                for text in texts
            ]
        )

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text. Control ids and out-of-range ids produce no output."""
        ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._surfaces) - 1
        )
        surfaces = self._surfaces.take(ids)
        _, offsets_buffer, data_buffer = surfaces.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(ids) + 1)
        has_text = np.diff(offsets) > 0
        if not has_text.any():
            return ""
        # An id with no text is a boundary: the bytes on either side are decoded separately.
        boundaries = [0, *offsets[1:][~has_text], offsets[-1]]
        text = "".join(
            _decode_utf8(data_buffer[start:stop].to_pybytes())
            for start, stop in pairwise(boundaries)
        )
        return text[1:] if ids[has_text.argmax()] in self._word_starts else text

    @cached_property
    def _words(self) -> WordCache:
        split = BacktrackingEncoder(self._scores).split
        vocab = self._ids

        def encode_with_byte_fallback(piece: str) -> list[int]:
            return (
                [vocab[piece]]
                if piece in vocab
                else [self._byte_ids[byte] for byte in piece.encode()]
            )

        def encode_word(word: bytes) -> list[int]:
            pieces = split(word.decode())
            ids = [*map(vocab.get, pieces)]
            return (
                [
                    piece_id
                    for piece in pieces
                    for piece_id in encode_with_byte_fallback(piece)
                ]
                if None in ids
                else ids
            )

        # Two bytes are joinable only within a UTF-8 character, or if they are adjacent in a vocabulary piece.
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = joinable[
            *zip(*{pair for piece in vocab for pair in pairwise(piece.encode())})
        ] = True
        return WordCache(encode_word, joinable)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_words"}


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenise `text` into an `ids` column. Null or empty text yields an empty array."""
    codec = _broadcast_codec(documents, model_file)
    ids = apply_text_udf(
        lambda texts: to_list_array(codec.value.encode(texts)), "array<int>"
    )
    return documents.withColumn("ids", ids)


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids are skipped, and a null array yields an empty string."""
    codec = _broadcast_codec(encoded_df, model_file)

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array([codec.value.decode(ids.values) for ids in batch], pa.string())

    return encoded_df.withColumn(
        "decoded", decode_batch(F.coalesce(F.array_compact("ids"), F.array()))
    )


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode in a single pass, to show the text that a model trained on `ids` would see."""
    codec = _broadcast_codec(documents, model_file)

    def round_trip_batch(texts: list[str]) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = pa.array([codec.value.decode(row) for row in ids], pa.string())
        return pa.StructArray.from_arrays(
            [to_list_array(ids), decoded], ["ids", "decoded"]
        )

    return with_struct_fields(
        documents, apply_text_udf(round_trip_batch, "ids ARRAY<INT>, decoded STRING")
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_codec(df: DataFrame, model_file: str) -> Broadcast:
    return broadcast_model(df.sparkSession, PieceCodec(model_file))
