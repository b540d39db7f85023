"""Turning batches of texts into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import os
import string
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardloom.llm.arrays import sizes_to_offsets, concat_ranges
from wardloom.llm.text import to_utf8_buffer

# An encoder forgets the pieces that it has seen once they and their ids take this much memory.
MEMORY_BYTES = 32 * 1024**2
_ENCODE_BATCH_SIZE = 2048

# Byte classes, as bit flags. No white-space character of Unicode starts with a byte that is _SOLID.
_BLANK, _LINE_FEED, _LETTER = 1, 4, 16
_SOLID = 2 * (_BLANK | _LINE_FEED)
_MARK = 2 * _LETTER
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_BYTE_FLAGS = bytes(
    _BLANK * (byte in b" \n")
    + _LINE_FEED * (byte in b"\n")
    + _SOLID * (byte not in _WHITESPACE_LEAD_BYTES)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _MARK * (byte in b".,;:!?")
    for byte in range(256)
)
# A piece that a byte-level tokenizer does not split further: Latin, Greek or Cyrillic letters, perhaps after a space.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# The character that such a tokenizer spells each byte with: itself if it is visible, or else the next from 256 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class Encoder:
    """Gives the ids that a tokenizer, described by its JSON, gives each whole text when it adds no special tokens.

    The spelling of a special token inside a text is ordinary text. Nothing is truncated or padded.

    With a plain byte-level tokenizer a space that something solid follows starts a token, such a line feed is a token,
    and no token spans a letter and a mark. Texts are then cut at those places and each distinct piece is encoded only
    once, a single word directly by the tokenizer's model, which gives the same ids several times faster. Other
    tokenizers are handed whole texts.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = tokenizer = Tokenizer.from_str(description)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._can_cut = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, null as empty, laid end to end, and the offsets of each text's ids."""
        if not self._can_cut:
            return self._ask_tokenizer(texts.fill_null("").to_pylist())
        data, bounds = to_utf8_buffer(texts)
        flags = np.frombuffer(data.translate(_BYTE_FLAGS) + bytes(2), np.uint8)
        pairs = flags[:-1] & (
            flags[1:] >> 1
        )  # keeps a blank before something solid, and a letter before a mark
        pairs[bounds - 1] = 0
        is_cut = (pairs & _BLANK) > 0
        is_cut[1:] |= (pairs[:-1] & (_LINE_FEED | _LETTER)) > 0
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        coded = pieces.dictionary_encode()
        entries = self._entries(coded.dictionary)
        starts, sizes = (
            self._offsets[entries],
            self._offsets[entries + 1] - self._offsets[entries],
        )
        starts, sizes = (values[coded.indices.to_numpy()] for values in (starts, sizes))
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(cuts, bounds)],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """For each of some distinct pieces, its number among the known ones, once the new ones have joined them."""
        if self._known.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMORY_BYTES:
            self._forget()
        entries = np.full(len(pieces) + 1, -1)
        entries[pc.index_in(self._known, pieces).fill_null(len(pieces)).to_numpy()] = (
            np.arange(len(self._known))
        )
        unknown = np.flatnonzero(entries[:-1] < 0)
        is_word = pc.match_substring_regex(
            pieces.take(unknown), _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for places, ask in (
            (unknown[is_word], self._ask_model),
            (unknown[~is_word], self._ask_tokenizer),
        ):
            new = pieces.take(places)
            ids, offsets = ask(new.to_numpy(zero_copy_only=False).tolist())
            entries[places] = np.arange(len(new)) + len(self._known)
            self._known = pa.concat_arrays([self._known, new])
            self._offsets, self._ids = np.append(
                self._offsets, len(self._ids) + offsets[1:]
            ), np.append(self._ids, ids)
        return entries[:-1]

    def _ask_model(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spelled, _ = codecs.charmap_decode(
            "\n".join([*words, ""]).encode(), "strict", _BYTE_TO_UNICODE
        )
        ids, offsets, id_of = [], [0], attrgetter("id")
        for tokens in map(
            self._tokenizer.model.tokenize,
            spelled.split(_BYTE_TO_UNICODE[ord("\n")])[:-1],
        ):
            ids += map(id_of, tokens)
            offsets.append(len(ids))
        return np.fromiter(ids, np.uint32, len(ids)), np.fromiter(
            offsets, np.int64, len(offsets)
        )

    def _ask_tokenizer(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        some = (
            texts[at : at + _ENCODE_BATCH_SIZE]
            for at in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        batches = (
            self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
            for inputs in some
        )
        ids = [encoding.ids for batch in batches for encoding in batch]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def vocabulary_size(description: str) -> int:
    """One more than the highest id of a tokenizer."""
    return max(Tokenizer.from_str(description).get_vocab().values()) + 1
