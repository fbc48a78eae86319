"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

import string
import struct
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.runtime import make_text_udf
from tillflow.llm.words import split_fragments, memoize_fragments

ID_BYTES = 4

_END_OF_CYRILLIC = 0x530
_SPACES = b" \t\n\r"
_CLOSING_PUNCTUATION = b'!"#$%&)*,-.:;?'
_PROBE_TEXT = (
    b"It's  a probe, \n\n\twith 12 Words; e.g.: caf\xc3\xa9 (really)?!  Yes! No?\r\n"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `piece_tokens` (the last may be shorter).

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). `tokenizer_path` points to a `tokenizers` library file and only
    needs to be readable on the driver.

    Null or empty text produces one piece containing only `end_id`. Rows are processed independently, so `doc_id` may
    be null or duplicated. Other columns are ignored.
    """
    if piece_tokens < 1:
        raise ValueError(f"piece_tokens must be at least 1, got {piece_tokens}")
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    end_id_bytes = _serialize_ids([end_id])
    piece_bytes = piece_tokens * ID_BYTES

    def tokenize_batch(texts: list[bytes]) -> pa.Array:
        encoded_docs = (ids + end_id_bytes for ids in encoder.value.encode(texts))
        pieces = [
            [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
            for ids in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = make_text_udf(docs.sparkSession, tokenize_batch, "array<binary>")("text")
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * piece_tokens).alias("start"),
        F.expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when tokenization is context-independent."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the serialized token ids of each text, without special tokens."""
        return (
            self._by_words(texts)
            if self._words_are_independent
            else [self._whole(text) for text in texts]
        )

    def _whole(self, text: bytes) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        can_split = np.zeros((256, 256), bool)
        can_split[:, list(_SPACES)] = True
        can_split[
            np.ix_(list(string.ascii_letters.encode()), list(_CLOSING_PUNCTUATION))
        ] = True
        words, indices, text_offsets = split_fragments(texts, can_split)
        _, offsets_buffer, data_buffer = (
            pa.array(self._encode_words(words), pa.large_binary())
            .take(indices)
            .buffers()
        )
        byte_offsets = np.frombuffer(offsets_buffer, np.int64)[text_offsets].tolist()
        return [
            data_buffer[start:stop].to_pybytes()
            for start, stop in pairwise(byte_offsets)
        ]

    def _each_word(self, words: list[bytes]) -> list[bytes]:
        """Encode each word. Letter-only words go directly to the model, at a third of the full pipeline's cost."""
        tokenize = self._tokenizer.model.tokenize
        letter_map = self._letter_spellings
        has_only_letters = set(map(chr, letter_map)).issuperset
        encoded = []
        for word in words:
            text = word.lstrip(_SPACES).decode(errors="replace")
            ids = (
                [token.id for token in tokenize(text.translate(letter_map))]
                if has_only_letters(text)
                else None
            )
            encoded.append(self._whole(word) if ids is None else _serialize_ids(ids))
        return encoded

    @cached_property
    def _letter_spellings(self) -> dict[int, str]:
        """The normalized, pre-tokenized form of each Latin, Greek or Cyrillic letter that does not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        letter_map = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            (word, _), *extra_words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if not extra_words and word[0] == word[-1] == "a":
                letter_map[ord(letter)] = word[1:-1]
        return letter_map

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_words(self) -> Callable[[np.ndarray], list[bytes]]:
        return memoize_fragments(self._each_word)

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether whitespace is only a word separator and closing punctuation is split from preceding letters."""
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _PROBE_TEXT,
            *(b"a%cb" % char for char in _CLOSING_PUNCTUATION),
            *added_tokens,
            *(b"a%sb" % token for token in added_tokens),
        ]
        return not self._whole(_SPACES) and self._by_words(probes) == [
            self._whole(probe) for probe in probes
        ]


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
