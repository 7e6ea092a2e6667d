"""Token counts from per-document pre-token frequencies, without materializing token sequences."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_bytes, lengths_to_offsets
from tillbook.llm.chunk_table import BLOCK_BYTES, ChunkJoin, join_chunks
from tillbook.llm.frames import sanitized_text
from tillbook.llm.vocabularies import load_vocabulary


class _PieceCounts(ChunkJoin):
    """Sums pre-token piece counts per document, weighted by each pre-token's frequency in it."""

    columns = "n_tokens long"

    def layout(
        self, slots: np.ndarray, chunks_per_doc: np.ndarray
    ) -> Sequence[np.ndarray]:
        doc_keys = np.repeat(np.arange(len(chunks_per_doc)) << 32, chunks_per_doc)
        doc_slot_pairs, frequencies = np.unique(doc_keys | slots, return_counts=True)
        # Delta-encode the sorted slots to keep values small. Deltas wrap at document boundaries.
        slot_deltas = np.diff(doc_slot_pairs, prepend=0).astype(np.uint32)
        return (
            slot_deltas,
            frequencies,
            np.bincount(doc_slot_pairs >> 32, minlength=len(chunks_per_doc)),
        )

    def entries(self, chunks: list[bytes]) -> Sequence[bytes]:
        return [
            len(ids).to_bytes(4, "little") for ids in self.vocabulary.segment(chunks)
        ]

    def values(
        self, layout: Sequence[np.ndarray], entries: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        slot_deltas, frequencies, slots_per_doc = layout
        piece_counts = concat_bytes(entries).view("<u4")[
            np.cumsum(slot_deltas, dtype=np.uint32)
        ]
        token_offsets = lengths_to_offsets(piece_counts.astype(np.int64) * frequencies)
        yield pa.record_batch(
            {"n_tokens": np.diff(token_offsets[lengths_to_offsets(slots_per_doc)])}
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``n_bytes``, ``n_tokens``) for each row, excluding BOS and EOS tokens.

    ``tokenizer_file`` is a sentencepiece ``.model`` or a tokenizers ``.json``, and the counts match
    that library's. Pieces are counted once per distinct pre-token in the corpus. See
    ``chunk_table`` for ``shards`` and ``block_bytes``.

    Null or empty texts have a count of 0, and texts are never truncated. Duplicate rows and rows
    with a null ``doc_id`` are counted as usual. Other columns are dropped, and empty input returns
    no rows.
    """
    n_bytes = F.octet_length(sanitized_text()).cast("long").alias("n_bytes")
    chunk_join = _PieceCounts(load_vocabulary(tokenizer_file))
    return join_chunks(
        docs.select("doc_id", n_bytes, "text"), chunk_join, shards, block_bytes
    )
