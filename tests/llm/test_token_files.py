import heapq
import os
import zlib
from itertools import accumulate, product
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import (
    FULL_PLAN_CONF,
    configured,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from wardloom.llm import tokens
from wardloom.llm.huffman import CanonicalCode, compute_code_lengths
from wardloom.llm.queries import token_file_index
from wardloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL = TOKENIZER_DIR / "byte_bpe_50k.json"
WORD_LEVEL = TOKENIZER_DIR / "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,!'1aZé¿€😀",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


plain_ids = load_reference_tokenizer(BYTE_LEVEL)
ENCODER = tokens.Encoder(BYTE_LEVEL.read_text())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


def collect_token_ids(spark, token_dir):
    rows = read_token_files(spark, token_dir).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@thorough_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@example(["".join(chars) for chars in product(" \n\xa0\u2003a.'", repeat=4)])
@example([f"a{chr(code_point)}b {chr(code_point) * 2}" for code_point in range(0x500)])
def test_cached_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(plain_ids, texts))


@pytest.mark.parametrize("file", [BYTE_LEVEL, WORD_LEVEL], ids=lambda file: file.stem)
def test_encoder_matches_each_tokenizer_with_zero_cache_budget(file):
    encoder = tokens.Encoder(file.read_text())
    reference_encode = load_reference_tokenizer(file)
    with mock.patch.object(tokens, "MEMORY_BYTES", 0):
        for texts in (
            [generate_text(1, 50), None],
            ["It's, SO.\n\n x"],
            [generate_text(1, 60)],
        ):
            assert encode_to_lists(encoder, texts) == list(map(reference_encode, texts))


@thorough_settings
@given(st.lists(st.integers(1, 60), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = np.array(
        [
            candidate
            for candidate in product(range(1, max_length + 1), repeat=len(counts))
        ]
    )
    lengths = compute_code_lengths(np.array(counts), max_length)
    assert lengths.max() <= max_length and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_large_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = 10**6 // np.arange(1, 3001)
    huffman_cost = 0
    heap = sorted(counts.tolist())
    while len(heap) > 1:
        huffman_cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert (
        compute_code_lengths(counts, 24) @ counts
        == huffman_cost
        < compute_code_lengths(counts, 12) @ counts
    )
    with pytest.raises(ValueError, match="3000 symbols"):
        compute_code_lengths(counts, 11)


def test_codewords_are_ordered_by_length_then_symbol():
    code = CanonicalCode(np.array([2, 0, 3, 1, 3], np.uint8))
    data, bit_offsets = code.encode(np.array([3, 0, 2, 4, 4]), np.array([0, 4, 5]))
    assert "".join(
        f"{byte:08b}" for byte in data
    ) == "0 10 110 111 0000000 111 00000".replace(" ", "")
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16, 24]


@thorough_settings
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1, max_size=70), min_size=1),
    st.sampled_from([5, 9, 16]),
)
@example([[0, 1, 29] * 300], 24)
def test_decoding_can_start_at_any_symbol(sequences, max_length):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(30), max_length))
    symbols = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    data, bit_offsets = code.encode(symbols, offsets)
    assert (
        code.decode(data, bit_offsets[offsets[:-1]], np.diff(offsets)).tolist()
        == symbols.tolist()
    )
    assert (
        code.decode(data, bit_offsets[:-1], np.ones(len(symbols), int)).tolist()
        == symbols.tolist()
    )


def test_edge_case_rows_round_trip_in_doc_id_order_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((key % 40, generate_text(key, key)) for key in range(300)),
    ]
    docs_df = create_documents_df(spark, rows)
    streams = []
    for name, input_df, options in (
        ("one", docs_df, {}),
        ("other", docs_df.repartition(5), {"block_bytes": 900}),
    ):
        write_token_files(
            input_df, str(tmp_path / name), BYTE_LEVEL, end_id=2, **options
        )
        streams.append(collect_token_ids(spark, str(tmp_path / name)))
    assert streams[0] == streams[1]
    assert in_order(streams[0]) == in_order(
        [(key, [*plain_ids(text), 2]) for key, text, *_ in rows]
    )
    files = sorted((tmp_path / "other" / "blocks").glob("part-*"))
    written_doc_ids = [
        key
        for file in files
        for keys in pq.read_table(file)["doc_ids"].to_pylist()
        for key in keys
    ]
    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [key for key, _ in streams[0]] == written_doc_ids == sorted_doc_ids and len(
        files
    ) > 4


def test_read_token_range_matches_stream_slice(spark, target):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(12)]
    write_token_files(
        create_documents_df(spark, rows),
        target,
        BYTE_LEVEL,
        end_id=60_000,
        block_bytes=4000,
    )
    stream = [token for _, text in rows for token in (*plain_ids(text), 60_000)]
    for start, stop in [
        (0, 1),
        (255, 257),
        (700, 9000),
        (5, 5),
        (len(stream) - 3, 10**12),
    ]:
        chunks = sorted(read_token_range(spark, target, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]
        assert all(stream[chunk.start] == chunk.ids[0] for chunk in chunks)


def test_duplicate_rows_are_distributed_across_shards_and_use_one_codeword(
    spark, target
):
    write_token_files(
        create_documents_df(spark, [(7, None)] * 2000), target, BYTE_LEVEL, end_id=2
    )
    assert collect_token_ids(spark, target) == [(7, [2])] * 2000
    assert collect_sorted_rows(spark.read.parquet(f"{target}/code")) == [(2, 1)]
    assert spark.read.parquet(f"{target}/shards").count() == 8


def test_empty_input_round_trips(spark, target):
    write_token_files(create_documents_df(spark, []), target, BYTE_LEVEL, end_id=2)
    assert collect_token_ids(spark, target) == []


def test_reading_corrupt_block_raises(spark, tmp_path):
    valid_dir = str(tmp_path / "sound")
    corrupt_dir = str(tmp_path / "damaged")
    write_token_files(
        create_documents_df(spark, [(1, "some text")]), valid_dir, BYTE_LEVEL, end_id=2
    )
    for subdir in ("code", "shards", "blocks"):
        df = spark.read.parquet(f"{valid_dir}/{subdir}")
        if subdir == "blocks":
            df = df.withColumn(
                "bits", df.bits.substr(2, 9)
            )  # Inject synthetic corruption
        df.write.parquet(f"{corrupt_dir}/{subdir}")
    with pytest.raises(Exception, match="is damaged"):
        collect_token_ids(spark, corrupt_dir)


def test_token_file_index_matches_reference_tokenizer_on_realistic_corpus(
    spark, corpus, target
):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_rows(token_file_index(spark, corpus, target=target)) == expected
    )
    assert (
        sum(file.stat().st_size for file in Path(target).rglob("part-*")) < 1.5 * start
    )


def test_read_token_range_prunes_shards(spark, tmp_path):
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, [(n, generate_text(n, 40)) for n in range(80)]),
        token_dir,
        BYTE_LEVEL,
        end_id=2,
    )
    stream = np.frombuffer(
        b"".join(
            ids
            for _, ids in collect_sorted_rows(
                read_token_files(spark, token_dir), "start", "ids"
            )
        ),
        "<u4",
    )
    boundary = dict(spark.read.parquet(f"{token_dir}/shards").collect())[4]
    range_df = read_token_range(spark, token_dir, boundary - 5, boundary + 7)
    with configured(spark, FULL_PLAN_CONF):
        assert (
            "GreaterThanOrEqual(shard,3), LessThanOrEqual(shard,4)"
            in get_executed_plan(range_df)
        )
        assert "LessThan(offset,7)" in get_executed_plan(range_df)
    assert [
        token for _, ids in collect_sorted_rows(range_df) for token in ids
    ] == stream[boundary - 5 : boundary + 7].tolist()
