"""Vectorized text tokenization, and helpers for running batch text functions as Arrow UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from wardloom.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges

# A word is a run of characters other than the six ASCII whitespace characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = string.whitespace.encode()
# Target amount of text that a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2 * 1024**2
_WORDS_IN_CACHE = 8192

# Byte class lookup tables: a token is a run of bytes with the same nonzero class.
_PUNCTUATION = string.punctuation.encode()
_WORD_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))
_TERM_CLASSES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_TERM_AND_PUNCTUATION_CLASSES = bytes(
    2 if byte in _PUNCTUATION else _TERM_CLASSES[byte] for byte in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as byte ranges into ``data``. Text i contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - window_size + 1, 0)
        )

    def between(self, start_index: int, end_index: int) -> list[bytes]:
        bounds = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.data[start:end] for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word by summing the position-dependent hashes of its 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def hash_blocks(
            starts: np.ndarray, lengths: np.ndarray, offset: np.ndarray | int
        ) -> np.ndarray:
            n_bytes = np.minimum(lengths - offset, 8)
            values = uint64_view[starts + offset] << (64 - 8 * n_bytes).view(np.uint64)
            return mix64(values + (offset + n_bytes).view(np.uint64) * GOLDEN_GAMMA)

        hashes = np.empty(len(self), np.uint64)
        for batch in (
            slice(i, i + _WORDS_IN_CACHE) for i in range(0, len(self), _WORDS_IN_CACHE)
        ):
            starts, lengths = self.starts[batch], self.ends[batch] - self.starts[batch]
            hashes[batch] = hash_blocks(starts, lengths, 0)
            long_words = np.flatnonzero(lengths > 8)
            n_extra_blocks = (lengths[long_words] - 1) >> 3
            indices, offset = np.repeat(long_words, n_extra_blocks), 8 * concat_ranges(
                np.ones_like(n_extra_blocks), n_extra_blocks
            )
            np.add.at(
                hashes[batch],
                indices,
                hash_blocks(starts[indices], lengths[indices], offset),
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        buffers = pa.py_buffer(self._edges()), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(2 * len(self), *buffers).take(
            np.arange(0, 2 * len(self), 2)
        )

    def joined(self, word_indices: np.ndarray) -> pa.Array:
        """Join each text's selected words with single spaces. ``word_indices`` must be in ascending order."""
        buffers = pa.py_buffer(self._edges()), pa.py_buffer(self.data)
        words = pa.LargeStringArray.from_buffers(2 * len(self), *buffers).take(
            2 * word_indices
        )
        words_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_indices, self.offsets), words
        )
        return pc.binary_join(words_by_text, pa.scalar(" ", pa.large_string()))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and padded with single spaces, and the space offsets. Word i follows space i."""
        space_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        run_lengths = np.diff(self._edges(), prepend=0)
        source_mask = np.repeat(np.tile([False, True], len(self) + 1)[:-1], run_lengths)
        buffer = np.full(space_offsets[-1] + 1, ord(" "), np.uint8)
        target_mask = np.ones(space_offsets[-1] + 1, bool)
        target_mask[space_offsets] = False
        buffer[target_mask] = np.frombuffer(self.data, np.uint8)[source_mask]
        return buffer.tobytes(), space_offsets

    def _edges(self) -> np.ndarray:
        """Return the interleaved start and end offsets of all words, followed by the length of ``data``."""
        return np.append(np.column_stack([self.starts, self.ends]), len(self.data))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts and their byte offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into matches of ``WORD``, without normalization."""
    return _split(texts, _WORD_CLASSES)


def split_terms(texts: pa.Array, *, punctuation: bool = False) -> Words:
    """Tokenize texts into lowercase alphanumeric runs, plus runs of ASCII punctuation if ``punctuation`` is set."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return _split(
        normalized, _TERM_AND_PUNCTUATION_CLASSES if punctuation else _TERM_CLASSES
    )


def split_at_punctuation(texts: pa.Array, punctuation_chars: bytes) -> Words:
    """Tokenize texts into runs of the ASCII ``punctuation_chars`` and runs of other non-whitespace characters."""
    return _split(
        texts,
        bytes(
            2 if byte in punctuation_chars else _WORD_CLASSES[byte]
            for byte in range(256)
        ),
    )


def _split(texts: pa.Array, class_table: bytes) -> Words:
    data, text_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_runs]
    return Words(
        data, starts, boundaries[token_runs + 1], np.searchsorted(starts, text_offsets)
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive, similarly sized slices of whole texts, each within ``chunk_bytes`` excluding its last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    n_chunks = -(-offsets[-1] // chunk_bytes)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_chunks + 1))
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing invalid bytes with the Unicode replacement character."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in iter_chunks(texts))
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)(to_valid_utf8(text))
