"""Tokenise documents with a `tokenizers` file and split them into chunks that fit a training sequence."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulselake.llm.batches import broadcast_model, apply_text_udf
from pulselake.llm.columns import unique_column_name
from pulselake.llm.word_cache import WordCache

BYTES_PER_ID = 4

# Preprocessing config of lowercasing word tokenizers, as stored in their files. With it, no token spans whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters and trailing punctuation. Normalisation never combines them, and `_WORD_PATTERN` splits them.
_PUNCTUATION = "!#$%&)*,.:;?"
_PLAIN_WORD = re.compile(f" *([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)")


class CachingTokenizer:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens.

    For word tokenizers, results are cached per word, which is many times faster. Other
    tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRETOKENIZERS
            and all(
                re.fullmatch(r"<[|\w]+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation."""
        if not self._by_word:
            return [np.array(self._ask_library(text), np.int32) for text in texts]
        return self._words.encode([_prenormalize(text).encode() for text in texts])

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        tokenize = self._library.model.tokenize
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        byte_level_table = [
            pre_tokenize(char.lower())[0][0] if char.isalpha() else char
            for char in map(chr, range(256))
        ]

        def encode_word(word_bytes: bytes) -> list[int]:
            """Encode one word. As a fast path, plain words go directly to the BPE model in byte-level form."""
            if not (match := _PLAIN_WORD.fullmatch(word := word_bytes.decode())):
                return self._ask_library(word)
            letters, punctuation = match.groups()
            tokens = tokenize(letters.translate(byte_level_table))
            return [
                token.id
                for token in (tokens + tokenize(punctuation) if punctuation else tokens)
            ]

        joinable = np.ones((256, 256), bool)
        joinable[:, ord(" ")] = joinable[
            np.ix_([*ascii_letters.encode()], [*_PUNCTUATION.encode()])
        ] = False
        return WordCache(encode_word, joinable)

    def _ask_library(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Replace `text` with its token ids plus `end_id`, exploded into one row per chunk of at most `capacity` tokens.

    Only documents over `capacity` are split, and only the last chunk can be partial. Each row has `piece` (zero-based
    chunk index), `start` (token offset), `length` and `ids` (packed little-endian 32-bit integers).
    Null or empty text yields one chunk containing only `end_id`. Duplicate rows are chunked independently.
    """
    tokenizer = broadcast_model(
        documents.sparkSession, CachingTokenizer(tokenizer_file)
    )
    end_marker = end_id.to_bytes(BYTES_PER_ID, "little")
    bytes_per_chunk = capacity * BYTES_PER_ID

    def chunk_batch(texts: list[str]) -> pa.Array:
        encoded = [
            ids.astype("<u4").tobytes() + end_marker
            for ids in tokenizer.value.encode(texts)
        ]
        return pa.array(
            [
                [
                    ids[offset : offset + bytes_per_chunk]
                    for offset in range(0, len(ids), bytes_per_chunk)
                ]
                for ids in encoded
            ]
        )

    chunks_col, index_col, ids_col = (
        unique_column_name(documents, name) for name in ("_pieces", "_number", "_ids")
    )
    chunked_df = documents.withColumn(
        chunks_col, apply_text_udf(chunk_batch, "ARRAY<BINARY>")
    ).drop("text")
    output_columns = {
        "piece": F.col(index_col),
        "start": F.col(index_col).cast("long") * capacity,
        "length": (F.octet_length(ids_col) / BYTES_PER_ID).cast("long"),
        "ids": F.col(ids_col),
    }
    return (
        chunked_df.select("*", F.posexplode(chunks_col).alias(index_col, ids_col))
        .withColumns(output_columns)
        .drop(chunks_col, index_col, ids_col)
    )


def _prenormalize(text: str) -> str:
    """Normalise text without changing its token ids. Lowercasing is only safe without special tokens or combining marks."""
    is_plain = "<" not in text and len(text.encode("latin-1", "ignore")) == len(text)
    return (text.lower() if is_plain else text).replace("\n", " ")
