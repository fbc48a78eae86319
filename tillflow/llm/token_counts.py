"""Token counting for SentencePiece BPE models, using a heap and a linked list to apply merges."""

from collections.abc import Callable
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillflow.llm.runtime import make_text_udf
from tillflow.llm.words import split_fragments, memoize_fragments

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_PROBE_TEXT = (
    "Unbelievably,  the 1,024 naïve tokenisers\nmisrepresented <s> 語彙 \U0001f9ff."
)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` excluding BOS and EOS tokens.

    `model_path` must point to a SentencePiece BPE model with byte fallback and only needs to be readable on the
    driver. Null or empty text has 0 tokens, and special token strings are treated as plain text. Rows are counted
    independently with no shuffle, so ids may be null or duplicated. An existing `n_tokens` column is overwritten.
    """
    model_proto = Path(model_path).read_bytes()
    if not BpeTokenCounter(model_proto).fits_model():
        raise ValueError(
            f"{model_path} is not a plain byte-pair model with byte fallback"
        )
    counter = docs.sparkSession.sparkContext.broadcast(BpeTokenCounter(model_proto))
    count_udf = make_text_udf(
        docs.sparkSession, lambda texts: pa.array(counter.value.count(texts)), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def count_merges(text: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in `text`, merging the lowest-ranked adjacent pair first (leftmost on ties).

    Symbols start as single characters and are identified by their start offset. The heap holds (rank, start, end)
    for each candidate pair. Stale entries that no longer match two symbols in the linked list are skipped.
    """
    length, get_rank = len(text), ranks.get
    sentinel = length + 1
    next_start = [*range(1, length + 2), sentinel]
    prev_start = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, sentinel, start
        merge_count += 1
        if start and (rank := get_rank(text[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < length
            and (rank := get_rank(text[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return merge_count


class BpeTokenCounter:
    """Counts tokens without materializing them. Lookup tables are built lazily and cached per Python worker."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Count tokens per text, splitting at boundaries no piece can span and merging each unique fragment once."""
        normalized = [
            self._processor.normalize(text.decode(errors="replace")).encode()
            for text in texts
        ]
        fragments, indices, offsets = split_fragments(normalized, self._may_cut)
        counts = np.array(self._count_fragments(fragments), np.int64)
        return np.diff(np.r_[0, np.cumsum(counts[indices])][offsets])

    def fits_model(self) -> bool:
        """Check that the model has byte fallback and matches this counter on a probe text with varied token types."""
        has_byte_fallback = self._processor.is_byte(
            self._processor.piece_to_id("<0x00>")
        )
        return has_byte_fallback and self.count([_PROBE_TEXT.encode()])[0] == len(
            self._processor.encode(_PROBE_TEXT)
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ranks(self) -> dict[str, float]:
        model = self._processor
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in reserved_checks)
        )
        return {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in regular_ids
        }

    @cached_property
    def _may_cut(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, _CONTINUATION_BYTES] = False
        pieces = [piece.encode() for piece in self._ranks]
        can_split[
            list(b"".join(piece[:-1] for piece in pieces)),
            list(b"".join(piece[1:] for piece in pieces)),
        ] = False
        return can_split

    @cached_property
    def _count_fragments(self) -> Callable[[np.ndarray], list[int]]:
        ranks = self._ranks
        alphabet = {piece for piece in ranks if len(piece) == 1}

        def count_fragment_tokens(fragment: bytes) -> int:
            text = fragment.decode()
            symbol_count = len(text)
            if not alphabet.issuperset(text):
                symbol_count = sum(
                    1 if char in alphabet else len(char.encode()) for char in text
                )
            return symbol_count - count_merges(text, ranks)

        return memoize_fragments(
            lambda fragments: list(map(count_fragment_tokens, fragments))
        )
