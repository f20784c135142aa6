"""Pack documents into training sequences with online, bounded-space best-fit bin packing.

Based on Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).
Each partition keeps a bounded number of windows (bins) open. A piece goes into the best-fitting
window; if none fits, the fullest is emitted to make room for a new one. Only the windows still open
at the end are shuffled, to be merged with those of adjacent partitions.
"""

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trialhouse.llm.arrays import from_binary, counts_to_offsets, to_list_array
from trialhouse.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    load_tokenizer,
)
from trialhouse.llm.words import iter_chunk_slices
from trialhouse.sources.scratch import materialize

# Number of partitions whose leftover windows are merged together. Bounds the size of a merge task.
_PARTITIONS_PER_MERGE = 16
# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SERIAL_BITS = 36
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
_get_free_space = attrgetter("room")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "_Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:stop].copy())


@dataclass
class _Window:
    sequence_id: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)


def pack_documents(
    docs_df: DataFrame,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 64,
    tokenizer: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one sequence.

    A document is split only if it exceeds the capacity, or if splitting saves a sequence in the
    final merge. Null or empty text yields only ``end_id``. Every row is packed, even with a
    duplicate or null ``doc_id``. Best-fit ties go to the least recently updated window. The result
    depends on the partitioning of ``docs_df``, so it is materialized to keep reads consistent.

    Args:
        docs_df: Documents with ``doc_id`` and ``text`` columns. Other columns are ignored.
        end_id: Token id appended to each document.
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of open sequences per partition. Higher values reduce padding.
        tokenizer: Path to a tokenizer file; see ``load_tokenizer``.

    Returns:
        One row per piece: ``doc_id``, ``start`` within the document, ``length``, the document's
        token count ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and the
        binary-encoded token ``ids``.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("the capacity and the number of open windows must be positive")
    tokenizer_definition = load_tokenizer(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        windows = []
        sequence_ids = count(TaskContext.get().partitionId() << _SERIAL_BITS)
        for chunk in (
            b[rows]
            for b in batches
            for rows in iter_chunk_slices(b["text"], ENCODING_CHUNK_BYTES)
        ):
            closed_windows = []
            for piece in _split_documents(
                chunk["doc_id"], *encoder.encode(chunk["text"], end_id), capacity
            ):
                if not _place_best_fit(windows, piece):
                    if len(windows) == open_windows and len(piece.ids) < capacity:
                        closed_windows.append(windows.pop(0))
                    windows.append(_Window(next(sequence_ids), capacity))
                    _place_best_fit(windows, piece)
                if windows[0].room == 0:
                    closed_windows.append(windows.pop(0))
            yield _windows_to_batch(closed_windows, leftover=False)
        yield _windows_to_batch(windows, leftover=True)

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    pieces_df = materialize(
        texts_df.mapInArrow(pack_partition, schema), compression="zstd"
    )
    merge_group = F.floor(
        F.shiftright("sequence_id", _SERIAL_BITS) / _PARTITIONS_PER_MERGE
    )
    merged_df = (
        pieces_df.where("leftover")
        .withColumn("neighbours", merge_group)
        .groupBy("neighbours")
        .applyInArrow(lambda leftovers: _merge_leftovers(leftovers, capacity), schema)
    )
    return pieces_df.where(~F.col("leftover")).union(merged_df).drop("leftover")


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``input_ids``, ``doc_ids`` and ``offsets``.

    Each sequence is padded to ``capacity``, unless its length is already a power of two.
    """

    @F.arrow_udf("array<long>")
    def unpack_token_ids(ids: pa.Array) -> pa.Array:
        values, counts = from_binary(ids, TOKEN_ID_DTYPE)
        return to_list_array(values.astype(np.int64), counts)

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("length")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(
            unpack_token_ids(concatenated_ids),
            F.array_repeat(F.lit(pad_id), pad_length),
        ).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> Iterator[_Piece]:
    for doc_id, offset, length in zip(
        doc_ids.to_pylist(), counts_to_offsets(lengths), lengths.tolist()
    ):
        document = _Piece(doc_id, length, 0, token_ids[offset : offset + length])
        yield from (
            document.part(start, start + capacity)
            for start in range(0, length, capacity)
        )


def _place_best_fit(windows: list[_Window], piece: _Piece) -> bool:
    """Add a piece to the best-fitting window, or return False if none has enough space.

    Keeps ``windows`` sorted by free space, fullest first.
    """
    best_fit_index = bisect_left(windows, len(piece.ids), key=_get_free_space)
    if best_fit_index == len(windows):
        return False
    window = windows.pop(best_fit_index)
    window.pieces.append(piece)
    window.room -= len(piece.ids)
    insort(windows, window, key=_get_free_space)
    return True


def _merge_leftovers(leftovers: pa.Table, capacity: int) -> pa.Table:
    """Repack the least-full windows into the others, leaving the fewest that hold all tokens."""
    rows = sorted(leftovers.to_pylist(), key=itemgetter("sequence_id", "offset"))
    windows = []
    for sequence_id, sequence_rows in groupby(rows, itemgetter("sequence_id")):
        pieces = [
            _Piece(
                r["doc_id"],
                r["doc_tokens"],
                r["start"],
                np.frombuffer(r["ids"], TOKEN_ID_DTYPE),
            )
            for r in sequence_rows
        ]
        windows.append(
            _Window(sequence_id, capacity - sum(len(p.ids) for p in pieces), pieces)
        )
    windows.sort(key=_get_free_space)

    min_windows = math.ceil(sum(row["length"] for row in rows) / capacity)
    target_windows = windows[:min_windows]
    pieces_to_move = [p for window in windows[min_windows:] for p in window.pieces]
    for piece in sorted(pieces_to_move, key=lambda piece: -len(piece.ids)):
        while not _place_best_fit(target_windows, piece):
            max_free_space = target_windows[-1].room
            _place_best_fit(target_windows, piece.part(0, max_free_space))
            piece = piece.part(max_free_space)
    return pa.Table.from_batches([_windows_to_batch(target_windows, leftover=False)])


def _windows_to_batch(windows: Iterable[_Window], leftover: bool) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for doc_id, doc_tokens, start, token_ids in window.pieces:
            integer_values = (
                doc_id,
                start,
                len(token_ids),
                doc_tokens,
                window.sequence_id,
                offset,
            )
            rows.append((*integer_values, token_ids.tobytes(), leftover))
            offset += len(token_ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))
