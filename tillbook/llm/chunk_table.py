"""A distributed lookup table of a corpus's distinct chunks, joined back to the documents.

Exploding a corpus into one row per word and joining it would shuffle many times its size, and
the most frequent words would be hot keys. This module avoids shuffling word occurrences:

1. Each task batches its documents into *blocks* and dictionary-encodes every block. This yields the
   block's distinct chunks and its *layout*: the dictionary slots that each document uses.
2. The distinct chunks are hash-partitioned into *shards*. A chunk is shuffled once per block,
   regardless of its frequency. Each shard computes and caches a chunk's entry on first lookup, so
   every distinct chunk of the corpus is segmented exactly once.
3. The entries are joined back to their blocks. Blocks are bucketed, so layouts are never shuffled.

A task holds one block or one shard's table in memory. A table that exceeds ``TABLE_BYTES`` is
cleared, which causes recomputation but does not affect results; use more shards to avoid this.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh32_intdigest

from tillbook.llm.arrays import (
    rebatch_by_size,
    byte_lengths,
    pack_numbers,
    pack_strings,
    slice_by_size,
    unpack_numbers,
    unpack_strings,
)
from tillbook.llm.frames import stage_bucketed, sanitized_text
from tillbook.llm.vocabularies import Vocabulary
from tillbook.session import parallelism

BLOCK_BYTES = 16 * 2**20
TABLE_BYTES = 256 * 2**20

_MAX_BUCKETS = 100_000
_CHUNKS_PER_CALL = 4096
_BYTES_PER_CUT = 2**20
_ENTRY_OVERHEAD_BYTES = 130
_PARCEL = "shard int, lengths binary, data binary"


class ChunkJoin(ABC):
    """Defines each chunk's lookup entry and how entries form a document's output ``columns``."""

    columns: str

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    @abstractmethod
    def layout(
        self, slots: np.ndarray, chunk_counts: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Build a block's layout, as 32-bit integers, from its chunks' dictionary ``slots``."""

    @abstractmethod
    def entries(self, chunks: list[bytes]) -> Sequence[bytes]:
        """Compute the lookup entry for each uncached chunk."""

    @abstractmethod
    def values(
        self, layout: Sequence[np.ndarray], entries: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        """Yield the output columns in document order from a block's layout and per-slot entries."""


def join_chunks(
    docs_df: DataFrame,
    chunk_join: ChunkJoin,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each row's ``text`` with the columns that ``chunk_join`` computes from its chunks.

    The other columns are stored in the blocks and should be narrow. ``shards`` defaults to the
    session's parallelism; each shard's table fits about 1.5 million distinct words.
    """
    shards = shards or parallelism(docs_df.sparkSession)
    passthrough_schema = docs_df.drop("text").schema
    block_schema = StructType.fromDDL(
        f"block long, layout array<binary>, slot_shards binary, parcels array<struct<{_PARCEL}>>"
    ).add("rows", ArrayType(passthrough_schema))
    arrow_schema = to_arrow_schema(block_schema)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, rows in enumerate(
            rebatch_by_size(batches, "text", block_bytes), first_block_id
        ):
            block = {"block": block_id, **_encode_block(rows, chunk_join, shards)}
            yield pa.RecordBatch.from_pylist([block], arrow_schema)
            pa.default_memory_pool().release_unused()

    def look_up_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _ShardTable(chunk_join)
        for batch in batches:
            responses = [
                request | table.look_up(request) for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(responses, batch.schema)

    def decode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        layout = [unpack_numbers(part) for part in block["layout"][0].as_py()]
        entries = _order_by_slot(
            responses, unpack_numbers(block["slot_shards"][0].as_py())
        )
        rows = pa.Table.from_struct_array(block["rows"][0].values)
        values = pa.Table.from_batches(chunk_join.values(layout, entries))
        return pa.table(
            rows.columns + values.columns, rows.column_names + values.column_names
        )

    encoded_df = docs_df.withColumn("text", sanitized_text()).mapInArrow(
        encode_blocks, block_schema
    )
    blocks_df = stage_bucketed(encoded_df, "block", min(shards, _MAX_BUCKETS))
    responses_df = (
        blocks_df.select("block", F.inline("parcels"))
        .groupBy("shard")
        .applyInArrow(look_up_entries, f"block long, {_PARCEL}")
    )
    return (
        blocks_df.drop("parcels")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(
            decode_block,
            StructType([*passthrough_schema, *StructType.fromDDL(chunk_join.columns)]),
        )
    )


def _encode_block(rows: pa.Table, chunk_join: ChunkJoin, shards: int) -> dict:
    texts = rows["text"]
    text_batches = (
        texts[span] for span in slice_by_size(byte_lengths(texts), _BYTES_PER_CUT)
    )
    chunks, chunk_counts = zip(*map(chunk_join.vocabulary.chunks, text_batches))
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    layout = chunk_join.layout(encoded.indices.to_numpy(), np.concatenate(chunk_counts))
    hashes = map(xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False))
    slot_shards = np.fromiter(hashes, np.uint32) % shards

    order = _shard_order(slot_shards)
    sorted_chunks = encoded.dictionary.take(order)
    shard_ranges = np.unique(slot_shards[order], return_index=True, return_counts=True)
    return {
        "rows": rows.drop_columns("text").to_pylist(),
        "layout": [pack_numbers(part) for part in layout],
        "slot_shards": pack_numbers(slot_shards),
        "parcels": [
            {"shard": int(shard), **pack_strings(sorted_chunks.slice(start, length))}
            for shard, start, length in zip(*shard_ranges)
        ],
    }


class _ShardTable:
    """In-memory cache of the lookup entries for one shard's chunks."""

    def __init__(self, chunk_join: ChunkJoin) -> None:
        self._join = chunk_join
        self._entries: dict[bytes, bytes] = {}
        self._bytes = 0

    def look_up(self, request: dict) -> dict[str, bytes]:
        """Return packed entries for a request's packed chunks, segmenting any cache misses."""
        if self._bytes > TABLE_BYTES:
            self._entries, self._bytes = {}, 0
        chunks = unpack_strings(request["lengths"], request["data"]).to_numpy(
            zero_copy_only=False
        )
        entries = np.fromiter(map(self._entries.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(entries, None))
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            entries[indices] = np.fromiter(
                self._add(chunks[indices].tolist()), object, len(indices)
            )
        return pack_strings(pa.array(entries, pa.binary()))

    def _add(self, chunks: list[bytes]) -> Sequence[bytes]:
        entries = self._join.entries(chunks)
        self._entries.update(zip(chunks, entries, strict=True))
        self._bytes += sum(map(len, [*chunks, *entries])) + _ENTRY_OVERHEAD_BYTES * len(
            chunks
        )
        return entries


def _order_by_slot(responses: pa.Table, slot_shards: np.ndarray) -> pa.BinaryArray:
    payloads = responses.sort_by("shard").select(["lengths", "data"]).to_pylist()
    entries = pa.chunked_array(
        [unpack_strings(**payload) for payload in payloads], pa.binary()
    )
    inverse_order = np.empty(len(entries), np.int32)
    inverse_order[_shard_order(slot_shards)] = np.arange(len(entries))
    return entries.combine_chunks().take(inverse_order)


def _shard_order(slot_shards: np.ndarray) -> np.ndarray:
    """Return the slots stably sorted by shard. Downcasting allows a linear-time radix sort."""
    downcast_shards = slot_shards.astype(np.min_scalar_type(slot_shards.max(initial=0)))
    return np.argsort(downcast_shards, kind="stable")
