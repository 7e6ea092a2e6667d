"""Tokenizer wrappers exposing the interface required by the distinct-chunk table."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    concat_bytes,
    split_at_offsets,
    byte_lengths,
    lengths_to_offsets,
)

MARKER = "▁"

_DIVIDER = " ^"
_GROUP_SIZE = 32
# Synthetic text used to detect tokenizers that depend on context across chunk boundaries.
_PROBE_TEXT = f" One  of the\tfew,\n \nwho's ﬁt   {MARKER} 1 2 3 . . . e ́ 世 界 "


def _build_whitespace_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character or the marker."""
    endings = np.zeros((256, 256), bool)
    for char in (MARKER, *filter(str.isspace, map(chr, range(0x3001)))):
        *leading_bytes, last_byte = char.encode()
        endings[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return endings


_WHITESPACE_ENDINGS = _build_whitespace_endings()


class Vocabulary(ABC):
    """A tokenizer whose tokens never span a non-whitespace character and a following space.

    Splitting text into *chunks* at those boundaries yields the same ids as encoding it whole.
    Only the tokenizer file's content is serialized to executors, where each task loads it once.
    """

    lead = b""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self):
        return type(self), (self.content,)

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of token ids in the vocabulary."""

    @abstractmethod
    def encode(self, text: str) -> list[int]:
        """Encode a whole text as token ids, without BOS or EOS ids."""

    @abstractmethod
    def segment(self, chunks: list[bytes]) -> list[list[int]]:
        """Encode each chunk as token ids."""

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that can hold every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def chunks(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split the texts and return all chunks in order, along with the chunk count per text."""
        texts = texts.cast(pa.binary())
        prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", self.lead)
        prefixed_texts = pc.binary_join_element_wise(prefixes, texts, b"")
        data = concat_bytes(prefixed_texts)
        text_offsets = lengths_to_offsets(byte_lengths(prefixed_texts))

        is_boundary = np.append(data == ord(" "), True)
        space_indices = np.flatnonzero(is_boundary[:-1])
        preceding_bytes = (
            data.take(space_indices - lag, mode="clip") for lag in (2, 1)
        )
        is_boundary[space_indices[_WHITESPACE_ENDINGS[*preceding_bytes]]] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return split_at_offsets(data, offsets), np.diff(
            np.searchsorted(offsets, text_offsets)
        )

    def keeps_to_chunks(self) -> bool:
        """Check that encoding chunks separately gives the same ids as encoding the whole text."""
        chunks, _ = self.chunks(pa.array([_PROBE_TEXT]))
        return list(chain(*self.segment(chunks.to_pylist()))) == self.encode(
            _PROBE_TEXT
        )


class PieceVocabulary(Vocabulary):
    """A sentencepiece model that keeps white space and marks the start of a text like a space."""

    lead = b" "

    @cached_property
    def model(self) -> SentencePieceProcessor:
        """The loaded model."""
        return SentencePieceProcessor(model_proto=self.content)

    @property
    def size(self) -> int:
        return self.model.vocab_size()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)

    def segment(self, chunks: list[bytes]) -> list[list[int]]:
        # The model re-adds the leading marker automatically, except for empty text.
        marker_only_ids = [self.model.piece_to_id(MARKER)]
        words = [chunk[1:].decode() for chunk in chunks]
        return [
            ids or marker_only_ids for ids in self.model.encode(words, num_threads=1)
        ]

    def keeps_to_chunks(self) -> bool:
        pieces = self.model.id_to_piece(list(range(self.size)))
        boundary_pattern = re.compile(f"[^{MARKER}]{MARKER}")
        return (
            not any(map(boundary_pattern.search, pieces)) and super().keeps_to_chunks()
        )


class JsonVocabulary(Vocabulary):
    """A Hugging Face ``tokenizers`` JSON tokenizer, with truncation and padding disabled."""

    @cached_property
    def model(self) -> Tokenizer:
        """The loaded tokenizer."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def size(self) -> int:
        return self.model.get_vocab_size()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def segment(self, chunks: list[bytes]) -> list[list[int]]:
        words = [chunk.decode() for chunk in chunks]
        batch_mask = [word[0] == " " and not word[-1].isspace() for word in words]
        batched_ids = chain.from_iterable(
            self._segment_joined(list(compress(words, batch_mask)))
        )
        return [
            next(batched_ids) if is_batched else self.encode(word)
            for word, is_batched in zip(words, batch_mask)
        ]

    def _segment_joined(self, words: list[str]) -> Iterator[Iterable[list[int]]]:
        """Encode each group of chunks as one concatenated text, which halves tokenization time.

        The chunks must be valid in the middle of a text. They are separated by a delimiter chunk,
        and the output is split on its id. If a chunk also contains that id, the group falls back
        to encoding each chunk separately.
        """
        delimiter_id, *extra_ids = self.encode(_DIVIDER) or [None]
        groups = [words[i : i + _GROUP_SIZE] for i in range(0, len(words), _GROUP_SIZE)]
        texts = [_DIVIDER.join([*group, ""]) for group in groups]
        encodings = self.model.encode_batch_fast(texts, add_special_tokens=False)
        for group, ids in zip(groups, (encoding.ids for encoding in encodings)):
            delimiter_indices = [
                index for index, token in enumerate(ids) if token == delimiter_id
            ]
            if len(delimiter_indices) == len(group) and not extra_ids:
                yield [
                    ids[start + 1 : end]
                    for start, end in pairwise([-1, *delimiter_indices])
                ]
            else:
                yield map(self.encode, group)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a SentencePiece ``.model`` or Hugging Face ``.json`` tokenizer from local disk."""
    path = Path(path)
    classes_by_suffix = {".model": PieceVocabulary, ".json": JsonVocabulary}
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer file")
    vocabulary = classes_by_suffix[path.suffix](path.read_bytes())
    if not vocabulary.keeps_to_chunks():
        raise ValueError(
            f"{path.name} cannot be applied word by word: it looks across spaces"
        )
    return vocabulary
