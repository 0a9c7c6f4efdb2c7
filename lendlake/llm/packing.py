"""Pack documents into fixed-size training windows using Sum-of-Squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm is
online and needs only a count per fill level, so each partition packs its own documents as they
are tokenized, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    as_id_column,
    map_batches,
    slice_batches,
    as_utf8_column,
)
from lendlake.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, start: int, end: int) -> Piece:
        token_ids = self.token_ids[
            start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize
        ]
        length = len(token_ids) // TOKEN_DTYPE.itemsize
        return Piece(
            self.doc_id, self.start + start, length, self.doc_tokens, token_ids
        )


class OpenWindows:
    """A task's partially filled windows, with a histogram of their fill levels."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.count = 0
        self.levels = np.zeros(size + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(size)]

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimizes the sum of squared counts.

        Level 0 is a new window; empty and full windows are not counted. Ties go to the fullest one.
        """
        source_counts = self.levels[: self.size - length + 1]
        target_counts = self.levels[length:]
        cost_delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int64).max,
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add the piece to the best window, and return that window if it is now full."""
        if piece.length == self.size:
            return [[piece]]
        level = self.best_level(piece.length)
        window = [*(self._take(level) if level else []), piece]
        level += piece.length
        if level == self.size:
            return [window]
        self._windows[level].append(window)
        self.levels[level] += 1
        self.count += 1
        return []

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With ``top_up``, split the emptiest to fill the fullest."""
        windows = [
            self._take(level)
            for level in range(self.size)
            for _ in range(self.levels[level])
        ]
        while windows:
            window = windows.pop()
            free_space = (
                self.size - sum(piece.length for piece in window) if top_up else 0
            )
            while free_space and windows:
                source_piece = windows[0].pop()
                window.append(source_piece.part(0, free_space))
                if source_piece.length > free_space:
                    windows[0].append(
                        source_piece.part(free_space, source_piece.length)
                    )
                if not windows[0]:
                    del windows[0]
                free_space -= window[-1].length
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.count -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    separator_id: int = 0,
    top_up: bool = True,
    max_open_windows: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and training sequence position.

    Each document is tokenized and terminated with ``separator_id``. Full windows are split off from
    the start, and the remainder is packed as one piece. Open windows are flushed at the end of a
    partition or when there are more than ``max_open_windows``; ``top_up`` then splits pieces from
    the emptiest to fill the others, leaving one padded window instead of hundreds. ``start`` is the
    piece's token offset in the document, and ``offset`` is its token offset in the sequence.

    Null or empty text produces only the separator. Duplicate rows and null ids are packed as usual,
    other columns are ignored, and empty input returns no rows. Each partition is packed in id
    order, so a retried task produces the same sequences.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    separator = np.array([separator_id], TOKEN_DTYPE).tobytes()

    def pack_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder, open_windows = None, OpenWindows(window)
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"]).to_pylist()
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                length = len(token_ids) // TOKEN_DTYPE.itemsize + 1
                document = Piece(doc_id, 0, length, length, token_ids + separator)
                for start in range(0, length, window):
                    yield from open_windows.place(document.part(start, start + window))
                if open_windows.count > max_open_windows:
                    yield from open_windows.close(top_up)
        yield from open_windows.close(top_up)

    def generate_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        for sequence_id, sequence in enumerate(
            pack_sequences(batches), first_sequence_id
        ):
            offset = 0
            for *metadata, token_ids in sequence:
                yield *metadata, sequence_id, offset, token_ids
                offset += len(token_ids) // TOKEN_DTYPE.itemsize

    texts = docs.select(
        as_id_column(id_column).alias("doc_id"),
        as_utf8_column(text_column).alias("text"),
    )
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), generate_piece_rows, PIECE_SCHEMA
    )


def build_training_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and each piece's offset and length."""
    padding = F.lit(np.array([padding_id], TOKEN_DTYPE).tobytes())
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(token_ids, window * TOKEN_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )
