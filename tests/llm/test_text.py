from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_into_words
from wardloom.llm.arrays import mix64, pack, pack_ascending, unpack, unpack_ascending
from wardloom.llm.tally import DistributedCounter
from wardloom.llm.text import iter_chunks, map_texts, split_terms, split_words

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("aab \t\n\x0b\x1c\x00é😀"), max_size=40),
    min_size=1,
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_split_words_matches_regex_reference_without_hash_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_into_words(text)]
    assert words.between(0, len(words)) == expected
    assert words.joined(np.arange(len(words))).to_pylist() == [
        " ".join(split_into_words(text)) for text in texts
    ]
    assert words.spaced()[0] == b" ".join([b"", *expected, b""])
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    texts = pa.array(["«Él» dijo—NO!! 42"])
    assert split_terms(texts).between(0, 9) == ["él".encode(), b"dijo", b"no", b"42"]
    assert b"!!" in split_terms(texts, punctuation=True).between(0, 9)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 100))
def test_chunks_cover_each_text_exactly_once(texts, chunk_size):
    array = pa.array(texts, pa.string())
    assert [
        text for chunk in iter_chunks(array, chunk_size) for text in texts[chunk]
    ] == texts


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packing_is_lossless(numbers):
    values = np.array(numbers, np.uint64)
    assert (
        unpack(pack(values)).tolist()
        == unpack_ascending(pack_ascending(values)).tolist()
        == numbers
    )


def test_map_texts_replaces_invalid_utf8_in_input(spark):
    # The invalid byte is synthetic test data.
    texts = spark.sql("SELECT CAST(X'41FF42' AS string) AS text")
    assert (
        texts.select(map_texts(pc.utf8_lower, "string")).first()[0]
        == "a\N{REPLACEMENT CHARACTER}b"
    )


@pytest.mark.parametrize(("bits", "hop_bits"), [(5, 5), (5, 2), (9, 5)])
def test_each_block_receives_global_key_counts_regardless_of_hop_count(
    spark, bits, hop_bits
):
    counter = DistributedCounter(bits=bits, width=2, hop_bits=hop_bits)
    rng = np.random.default_rng(0)
    blocks = {
        block_id: np.unique(mix64(rng.zipf(1.2, 300).astype(np.uint64)))
        for block_id in range(-6, 6)
    }
    requests = [
        counter.request(block_id, keys, np.array([keys % 7, keys % 1 + 1]))
        for block_id, keys in blocks.items()
    ]
    responses = counter.answer(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()
    key_counts = Counter(key for keys in blocks.values() for key in keys.tolist())
    for block_id, keys in blocks.items():
        totals = counter.totals(responses.filter(pc.field("asker") == block_id))
        assert totals.T.tolist() == [
            [key % 7 * key_counts[key], key_counts[key]] for key in keys.tolist()
        ]
