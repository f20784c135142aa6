"""Store a tokenised corpus as wavelet matrices, which can be queried without decoding.

The corpus is a single sequence of token ids, with documents in ascending ``doc_id`` order, sharded
at document boundaries. Each shard is a single-row, Zstandard-compressed Parquet file in
``<path>/shards``. It holds the document ids and lengths, the alphabet sorted by descending token
frequency, and the bit planes of the tokens' indices in that alphabet. Frequent tokens have zeros in
the upper planes, so those planes compress well. ``<path>/manifest`` is written last and records
each shard's start offset in the corpus.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.llm.arrays import (
    counts_to_offsets,
    to_binary,
    to_list_array,
    combine_chunks,
)
from trialhouse.llm.frames import lookup_join
from trialhouse.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    load_tokenizer,
)
from trialhouse.llm.wavelet import WaveletMatrix
from trialhouse.llm.words import iter_chunk_slices

_SHARD_KEY = ["part", "first"]
_SHARD_SCHEMA = (
    "part int, first long, size long, doc_ids array<long>, lengths array<long>, "
    "alphabet array<long>, planes binary"
)
_OCCURRENCE_SCHEMA = "position long, token_id long, doc_id long, offset long"


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    def counts(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and counts of the given tokens that occur in this shard."""
        symbols = np.flatnonzero(np.isin(self.alphabet, token_ids))
        return symbols, self.matrix.rank(
            symbols, np.full_like(symbols, self.matrix.size)
        )

    def occurrences(self, positions: np.ndarray) -> dict:
        doc_offsets = counts_to_offsets(self.lengths)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "token_id": self.alphabet[self.matrix.access(positions)],
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - doc_offsets[doc_indices],
        }


class TokenFiles:
    """Query interface for the completed output directory of ``write_token_files``."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{os.fspath(path)}/shards"
        )
        self._manifest = spark.read.parquet(f"{os.fspath(path)}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its corpus ``start``, ``n_tokens`` and binary ``ids``."""

        def decode_shard(shard: _Shard) -> dict:
            ids = shard.alphabet.astype(TOKEN_ID_DTYPE)[shard.matrix.decode()]
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + counts_to_offsets(shard.lengths)[:-1],
                "n_tokens": shard.lengths,
                "ids": to_binary(ids, shard.lengths),
            }

        return self._ask(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and ``offset`` at each in-range ``position``."""
        query_positions = np.array(positions, np.int64)

        def lookup_tokens(shard: _Shard) -> dict:
            local_pos = query_positions - shard.start
            return shard.occurrences(
                local_pos[(local_pos >= 0) & (local_pos < shard.matrix.size)]
            )

        return self._ask(lookup_tokens, _OCCURRENCE_SCHEMA)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, omitting tokens that never occur."""
        query_ids = np.array(token_ids, np.int64)

        def count_tokens(shard: _Shard) -> dict:
            symbols, counts = shard.counts(query_ids)
            return {"token_id": shard.alphabet[symbols], "occurrences": counts}

        shard_counts = self._ask(count_tokens, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def find(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every occurrence of the given tokens, with the same schema as ``tokens_at``."""
        query_ids = np.array(token_ids, np.int64)

        def find_tokens(shard: _Shard) -> dict:
            hits = [
                shard.matrix.select(s, np.arange(n))
                for s, n in zip(*shard.counts(query_ids))
            ]
            return shard.occurrences(np.concatenate([np.empty(0, np.int64), *hits]))

        return self._ask(find_tokens, _OCCURRENCE_SCHEMA)

    def _ask(self, query_fn: Callable[[_Shard], dict], schema: str) -> DataFrame:
        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(query_fn(_deserialize_shard(row)))

        shards = lookup_join(self._shards, self._manifest, _SHARD_KEY, "inner")
        return shards.mapInArrow(query_partition, schema)


def write_token_files(
    docs: DataFrame,
    path: str | os.PathLike,
    end_id: int,
    tokenizer: str | os.PathLike | None = None,
    shard_bytes: int = ENCODING_CHUNK_BYTES,
) -> TokenFiles:
    """Tokenise documents and write the shards and manifest to a new directory.

    A null or empty text is encoded as just ``end_id``. Null ids sort first; rows with duplicate ids
    are all written, ordered by text. An empty table produces an empty corpus.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. No other column is read.
        path: Output directory. Existing token files are never overwritten.
        end_id: Token id appended to each document.
        tokenizer: Path to a tokenizer file; see ``load_tokenizer``.
        shard_bytes: Maximum bytes of text per shard. A longer document gets its own shard.
    """
    spark = docs.sparkSession
    path = os.fspath(path)
    tokenizer_json = load_tokenizer(tokenizer)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        partition_offset = 0
        for shard in _rebatch_by_size(batches, shard_bytes):
            ids, lengths = encoder.encode(shard["text"], end_id)
            yield _serialize_shard(
                partition_offset, combine_chunks(shard["doc_id"]), lengths, ids
            )
            partition_offset += len(ids)

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .parquet(f"{path}/shards", compression="zstd")
    )
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select(*_SHARD_KEY, "size")
    )
    # One row per written partition, so an unpartitioned window and a broadcast are both safe.
    offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes = shards.groupBy("part").agg(F.sum("size").alias("size"))
    joined = shards.join(
        F.broadcast(part_sizes.select("part", offset.alias("before"))), "part"
    )
    manifest = joined.select(
        *_SHARD_KEY, (F.col("before") + F.col("first")).alias("start")
    )
    manifest.write.parquet(f"{path}/manifest")
    return TokenFiles(spark, path)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``target_bytes`` of text, regardless of input batching."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        *full_chunks, last_chunk = iter_chunk_slices(table["text"], target_bytes)
        yield from (table[chunk] for chunk in full_chunks)
        pending = table[last_chunk].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _serialize_shard(
    partition_offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    token_counts = np.bincount(ids)
    alphabet = np.argsort(-token_counts, kind="stable")[
        : np.count_nonzero(token_counts)
    ]
    token_to_symbol = np.zeros(len(token_counts), np.min_scalar_type(len(alphabet)))
    token_to_symbol[alphabet] = np.arange(len(alphabet))
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "first": [partition_offset],
            "size": [len(ids)],
            "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
            "lengths": to_list_array(lengths, [len(lengths)]),
            "alphabet": to_list_array(alphabet, [len(alphabet)]),
            "planes": [WaveletMatrix.of(token_to_symbol[ids]).to_bytes()],
        }
    )


def _deserialize_shard(row: pa.StructScalar) -> _Shard:
    return _Shard(
        row["start"].as_py(),
        row["doc_ids"].values,
        row["lengths"].values.to_numpy(),
        row["alphabet"].values.to_numpy(),
        WaveletMatrix(row["planes"].as_py(), row["size"].as_py()),
    )
