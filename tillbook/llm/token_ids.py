"""Encode text as token ids using the distinct-chunk table, and decode ids back to text."""

from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    concat_bytes,
    split_at_offsets,
    build_id_column,
    byte_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from tillbook.llm.chunk_table import BLOCK_BYTES, ChunkJoin, join_chunks
from tillbook.llm.vocabularies import PieceVocabulary, Vocabulary, load_vocabulary

_CHUNKS_PER_BATCH = 2**17


class PackedIds(ChunkJoin):
    """Joins chunk token ids back by position, packed as bytes of the vocabulary's ``id_type``.

    The ``before`` ids are prepended to each document, and the ``after`` ids are appended.
    """

    columns = "ids binary"

    def __init__(
        self,
        vocabulary: Vocabulary,
        before: Sequence[int] = (),
        after: Sequence[int] = (),
    ) -> None:
        super().__init__(vocabulary)
        if not all(0 <= token < vocabulary.size for token in (*before, *after)):
            raise ValueError("The begin and end ids must be ids of the vocabulary")
        self.id_type = vocabulary.id_type
        self.before = np.array(before, self.id_type).tobytes()
        self.after = np.array(after, self.id_type).tobytes()

    def layout(
        self, slots: np.ndarray, chunks_per_doc: np.ndarray
    ) -> Sequence[np.ndarray]:
        return slots, chunks_per_doc

    def entries(self, chunks: list[bytes]) -> Sequence[bytes]:
        encoded_chunks = self.vocabulary.segment(chunks)
        ids = np.fromiter(chain.from_iterable(encoded_chunks), self.id_type)
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded_chunks), np.int64))
            * ids.itemsize
        )
        return split_at_offsets(ids, offsets).to_numpy(zero_copy_only=False)

    def values(
        self, layout: Sequence[np.ndarray], entries: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        slots, chunks_per_doc = layout
        offsets = lengths_to_offsets(chunks_per_doc)
        for doc_slice in slice_by_size(chunks_per_doc, _CHUNKS_PER_BATCH):
            batch_offsets = pa.array(
                lengths_to_offsets(chunks_per_doc[doc_slice]), pa.int32()
            )
            encoded_chunks = entries.take(
                slots[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(batch_offsets, encoded_chunks), b""
            )
            packed = pc.binary_join_element_wise(self.before, joined, self.after, b"")
            yield pa.record_batch(self.present(packed))

    def present(self, packed: pa.BinaryArray) -> dict[str, pa.Array]:
        """Build the output ``columns`` from each document's packed token ids."""
        return {"ids": packed}


class _PieceIds(PackedIds):
    """Builds the output columns of ``encode_pieces``."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        begin_and_end: bool,
        as_bytes: bool,
        decode: bool,
    ) -> None:
        special_ids = [vocabulary.model.bos_id()], [vocabulary.model.eos_id()]
        super().__init__(vocabulary, *(special_ids if begin_and_end else ()))
        self.as_bytes, self.decode = as_bytes, decode
        self.columns = "ids binary" if as_bytes else "ids array<int>"
        if decode:
            self.columns += ", decoded string"

    def present(self, packed: pa.BinaryArray) -> dict[str, pa.Array]:
        ids = concat_bytes(packed).view(self.id_type)
        offsets = lengths_to_offsets(byte_lengths(packed)) // ids.itemsize
        columns = {"ids": build_id_column(ids, offsets, self.as_bytes)}
        if self.decode:
            columns["decoded"] = _decode(
                self.vocabulary, build_id_column(ids, offsets, as_bytes=False)
            )
        return columns


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    *,
    begin_and_end: bool = True,
    as_bytes: bool = False,
    decode: bool = False,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``ids``) for each row, exactly matching SentencePiece's encoding.

    Each distinct marker-prefixed word in the corpus is tokenized once, and its ids are joined back
    to every occurrence; see ``chunk_table`` for ``shards`` and ``block_bytes``. Models with a piece
    that spans a whitespace marker are rejected.

    Ids are returned as an array, or as packed little-endian 32-bit integers if ``as_bytes`` is set.
    ``decode`` adds a ``decoded`` text column, which is cheaper than a later ``decode_pieces`` call.

    Null or empty text yields only the BOS and EOS ids, and text is never truncated. Duplicate rows
    and rows with a null ``doc_id`` are encoded like any other. Other columns are dropped, and empty
    input returns no rows.
    """
    chunk_join = _PieceIds(
        _load_piece_vocabulary(model_file), begin_and_end, as_bytes, decode
    )
    return join_chunks(docs.select("doc_id", "text"), chunk_join, shards, block_bytes)


def decode_pieces(ids: Column | str, model_file: str | Path) -> Column:
    """Decode an array of token ids to text with SentencePiece.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """
    vocabulary = _load_piece_vocabulary(model_file)

    @F.arrow_udf("string")
    def decoded_text(id_arrays: pa.Array) -> pa.Array:
        return _decode(vocabulary, id_arrays)

    return decoded_text(ids)


def _decode(vocabulary: PieceVocabulary, id_arrays: pa.ListArray) -> pa.StringArray:
    def decode_row(id_array: pa.ListScalar) -> str | None:
        if not id_array.is_valid or id_array.values.null_count:
            return None
        ids = id_array.values.to_numpy()
        in_vocabulary = np.all((ids >= 0) & (ids < vocabulary.size))
        return vocabulary.model.decode(ids.tolist()) if in_vocabulary else None

    return pa.array(map(decode_row, id_arrays), pa.string(), size=len(id_arrays))


def _load_piece_vocabulary(model_file: str | Path) -> PieceVocabulary:
    vocabulary = load_vocabulary(model_file)
    if not isinstance(vocabulary, PieceVocabulary):
        raise ValueError(f"{model_file} is not a sentencepiece model")
    return vocabulary
