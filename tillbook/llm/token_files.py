"""Store a corpus as entropy-coded token files, sorted by ascending ``doc_id``.

Parquet is the container format, so Spark's commit protocol handles executor failures and any file
system is supported. Each output directory contains three datasets:

``frequencies``
    ``token``, ``count`` and the scaled ``frequency``: the frequency table shared by all blocks.
``blocks``
    One file per *shard* (a ``doc_id`` range) and one row per block of whole documents. ``stream``
    and ``checkpoints`` use the ``rans`` format, and each block can be decoded independently.
    ``offset`` is the block's token offset within its shard.
``shards``
    ``shard``, ``start`` and ``n_tokens``. Written last, so it also marks the output as complete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.errors import ConfigurationError, MissingInputError
from tillbook.llm.arrays import (
    concat_bytes,
    build_id_column,
    rebatch_by_size,
    byte_lengths,
    lengths_to_offsets,
)
from tillbook.llm.chunk_table import join_chunks
from tillbook.llm.rans import Checkpoint, RansCoder, scale_counts
from tillbook.llm.token_ids import PackedIds
from tillbook.llm.vocabularies import load_vocabulary
from tillbook.session import parallelism
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import new_scratch_path, scratch_scope

_FREQUENCIES = "token long, count long, frequency long"
_BLOCKS = """
    shard int, offset long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<long>, stream binary,
    checkpoints array<struct<states binary, position long, n_tokens long, crc32 long>>
"""
_STAGING_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Blocks are large rows that are already compressed. Small row groups limit reader memory usage.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str | Path,
    location: str,
    *,
    end_id: int,
    shard_tokens: int = 2**26,
    block_tokens: int = 2**20,
    segment_tokens: int = 2**18,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``location``.

    Shard, block and segment sizes are targets: a document is never split across blocks, and a very
    long one just has more checkpoints. A null or empty text is stored as the end id alone. All rows
    are written, including duplicates; null ``doc_id`` values sort first, and ties are broken by
    content hash. Empty input produces a complete output with no blocks. Other columns are dropped.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if any(folder.exists(name) for name in ("frequencies", "blocks", "shards")):
        raise ConfigurationError(f"{folder.uri} already holds token files")
    chunk_join = PackedIds(load_vocabulary(tokenizer_file), after=[end_id])

    with scratch_scope(spark):
        ids = _stage_token_ids(docs, chunk_join)
        counts = _token_counts(ids, chunk_join.id_type, chunk_join.vocabulary.size)
        frequencies = scale_counts(counts)
        frequency_table = {
            "token": np.arange(len(counts)),
            "count": counts,
            "frequency": frequencies,
        }
        frequencies_df = spark.createDataFrame(pa.table(frequency_table)).coalesce(1)
        frequencies_df.write.parquet(f"{folder.uri}/frequencies")

        # The last two keys break doc_id ties and let a heavily duplicated row span several shards.
        sort_keys = ["doc_id", "content", "row"]
        n_shards = max(parallelism(spark), -(-int(counts.sum()) // shard_tokens))
        sorted_df = ids.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = _encode_shards(
            sorted_df,
            RansCoder(frequencies),
            chunk_join.id_type,
            block_tokens,
            segment_tokens,
        )
        blocks.write.options(**_BLOCK_OPTIONS).parquet(f"{folder.uri}/blocks")

    # This unpartitioned window only processes one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_sizes = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_sizes.withColumn(
        "start", cumulative_tokens - F.col("n_tokens")
    ).write.parquet(f"{folder.uri}/shards")


def read_token_files(
    spark: SparkSession,
    location: str,
    doc_ids: tuple[int, int] | None = None,
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Return (``doc_id``, ``start``, ``ids``) per document; ``start`` is its global token offset.

    Blocks are decoded in parallel, and a checksum mismatch fails the job. If ``doc_ids`` is given
    as an inclusive (first, last) range, only segments containing those documents are decoded. Token
    ids are returned as an array, or as packed little-endian 32-bit integers if ``as_bytes`` is set.
    """
    folder = Folder(spark, location)
    if not folder.exists("shards/_SUCCESS"):
        raise MissingInputError(f"{folder.uri} holds no complete token files")
    frequency_table = (
        spark.read.schema(_FREQUENCIES).parquet(folder.locate("frequencies")).toArrow()
    )
    coder = RansCoder(frequency_table.sort_by("token")["frequency"].to_numpy())

    blocks = _read_blocks(spark, folder)
    if doc_ids:
        first_id, last_id = doc_ids
        blocks = blocks.where(
            (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
        )
    shard_offsets = spark.read.schema("shard int, start long").parquet(
        folder.locate("shards")
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _decode_block(block.as_py(), coder, doc_ids, as_bytes)

    output_schema = (
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return blocks.join(shard_offsets, "shard", "left").mapInArrow(
        decode_blocks, output_schema
    )


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCKS).parquet(folder.locate("blocks"))


def _stage_token_ids(docs: DataFrame, chunk_join: PackedIds) -> DataFrame:
    """Materialize each row's packed token ids, then free the chunk table's scratch space."""
    spark = docs.sparkSession
    location = new_scratch_path(spark, "ids")
    with scratch_scope(spark):
        ids = join_chunks(
            docs.select(F.col("doc_id").cast("long"), "text"), chunk_join
        ).withColumns(
            {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
        ids.write.options(**_STAGING_OPTIONS).parquet(location)
    return spark.read.schema(ids.schema).parquet(location)


def _token_counts(ids: DataFrame, id_type: np.dtype, size: int) -> np.ndarray:
    """Count each token's occurrences in the corpus. Each task emits at most one row per token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(size, np.int64)
        for batch in rebatch_by_size(batches, "ids", 2**22):
            local_counts += np.bincount(
                concat_bytes(batch["ids"]).view(id_type), minlength=size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts = ids.select("ids").mapInArrow(count_partition, "token long, n long")
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shards(
    sorted_df: DataFrame,
    coder: RansCoder,
    id_type: np.dtype,
    block_tokens: int,
    segment_tokens: int,
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch_by_size(batches, "ids", block_tokens * id_type.itemsize):
            tokens, doc_ids = (
                concat_bytes(batch["ids"]).view(id_type),
                batch["doc_id"].to_pylist(),
            )
            stream, checkpoints = coder.encode(tokens, segment_tokens)
            block = {
                "shard": batch["shard"][0].as_py(),
                "offset": offset,
                "n_tokens": len(tokens),
                "first_doc_id": next(
                    (doc_id for doc_id in doc_ids if doc_id is not None), None
                ),
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "lengths": (byte_lengths(batch["ids"]) // id_type.itemsize).tolist(),
                "stream": stream,
                "checkpoints": checkpoints,
            }
            yield pa.RecordBatch.from_pylist([block], schema)
            offset += len(tokens)

    sharded_df = sorted_df.select(
        F.spark_partition_id().alias("shard"), "doc_id", "ids"
    )
    return sharded_df.mapInArrow(encode_shard, _BLOCKS)


def _decode_block(
    block: dict, coder: RansCoder, doc_id_range: tuple[int, int] | None, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    doc_indices = [
        index
        for index, doc_id in enumerate(block["doc_ids"])
        if not doc_id_range
        or (doc_id is not None and doc_id_range[0] <= doc_id <= doc_id_range[1])
    ]
    if not doc_indices:
        return
    doc_offsets = lengths_to_offsets(block["lengths"])[
        doc_indices[0] : doc_indices[-1] + 2
    ]
    checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"]]
    segment_offsets = lengths_to_offsets(
        [checkpoint.n_tokens for checkpoint in checkpoints]
    )
    first, last = (
        np.searchsorted(
            segment_offsets, [doc_offsets[0], doc_offsets[-1] - 1], side="right"
        )
        - 1
    )

    tokens = [
        coder.decode(block["stream"], checkpoint)
        for checkpoint in checkpoints[first : last + 1]
    ]
    yield pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()).take(doc_indices),
            "start": block["start"] + block["offset"] + doc_offsets[:-1],
            "ids": build_id_column(
                np.concatenate(tokens), doc_offsets - segment_offsets[first], as_bytes
            ),
        }
    )
