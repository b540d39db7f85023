"""Store a corpus as a single Huffman-encoded stream of token ids with random access.

A token files folder contains three datasets. Parquet is used only as a container, so that Spark commits complete
files on any file system, even when tasks fail and are retried.

``code``
    The code length (``code_bits``) of each ``token_id`` in the corpus, derived from its corpus-wide frequency. The
    lengths define a canonical Huffman code.
``blocks``
    The stream, sorted by ``doc_id`` within and across files (shards). Each block can be decoded with only the
    codebook. It holds its ``shard``, its token ``offset`` in that shard, ``n_tokens``, the ``doc_ids`` and ``sizes`` of
    its documents (which never span blocks), their encoded ``bits`` with a ``crc``, and ``checkpoints``: the bit offset
    of every 256th token of each document, starting with the first.
``shards``
    The ``start`` position of each ``shard`` in the stream. Written last, so an incomplete folder cannot be read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.llm.arrays import sizes_to_offsets, pack, concat_ranges, unpack
from wardloom.llm.huffman import CanonicalCode, compute_code_lengths
from wardloom.llm.rows import broadcast_if_small, doc_id
from wardloom.llm.text import to_valid_utf8, iter_chunks
from wardloom.llm.tokens import Encoder, vocabulary_size
from wardloom.session import shuffle_partitions
from wardloom.sources.scratch import materialize, temporary_scope

IDS_PER_CHECKPOINT = 256

# Chunk sizes in bytes of text. Tokenization benefits from repeats in large chunks, while Huffman encoding is faster
# on chunks that fit in the CPU cache.
_TOKENIZED_AT_ONCE = 5 * 1024**2
_CODED_AT_ONCE = 256 * 1024
_CODEBOOK_SCHEMA = "token_id int, code_bits int"
_SHARD_SCHEMA = "shard int, start long"
_BLOCK_SCHEMA = """shard int, offset long, n_tokens long, doc_ids array<long>, sizes array<long>, checkpoints array<long>,
    bits binary, crc long"""
_TOKENIZED_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, ids binary, counts array<long>"
)
_ENCODED_SCHEMA = "doc_id long, size long, checkpoints array<long>, bits binary"
# Rows are large, so Parquet must check its buffer size after every row and keep row groups small for readers.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    *,
    end_id: int,
    max_code_bits: int = 18,
    block_bytes: int = 512 * 1024,
    shard_bytes: int = 64 * 1024**2,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``, sorted by ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is read only on the driver. Texts are tokenized once, and
    documents are Huffman-encoded before sorting, so only compressed data is shuffled.

    A null or empty text produces only the end id, and a very long text gets its own oversized block. Null ids sort
    last. Rows with duplicate ids are all written, in an order that depends only on their texts, and may span several
    shards. Other columns are ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(vocabulary_size(tokenizer_json), end_id + 1)
    if end_id < 0 or vocab_size > 1 << 24:
        raise ValueError("token ids must be from 0 to under 2 ** 24")
    tokenizer_broadcast = spark.sparkContext.broadcast({"description": tokenizer_json})

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker reuses its copy of a broadcast across the stage's tasks, which preserves the encoder's cache.
        encoder = tokenizer_broadcast.value.pop("encoder", None) or Encoder(
            tokenizer_broadcast.value["description"]
        )
        yield from _tokenize(batches, encoder, end_id, vocab_size)
        tokenizer_broadcast.value["encoder"] = encoder

    with temporary_scope():
        texts = docs.select(doc_id(), to_valid_utf8().alias("text"))
        tokenized = materialize(
            texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA),
            compression="none",
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        counts = _aggregate_token_counts(tokenized, vocab_size)
        code = CanonicalCode(compute_code_lengths(counts, max_code_bits))
        used_ids = np.flatnonzero(counts).astype(np.int32)
        codebook = pa.table(
            {"token_id": used_ids, "code_bits": code.lengths[used_ids].astype(np.int32)}
        )
        spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/code"
        )

        n_shards = max(
            int(counts @ code.lengths) // (8 * shard_bytes) + 1,
            shuffle_partitions(spark),
        )
        encoded = (
            tokenized.filter("ids IS NOT NULL")
            .drop("counts")
            .mapInArrow(
                lambda batches: _encode_documents(batches, code), _ENCODED_SCHEMA
            )
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("bits"), "copy"]
        sorted_docs = (
            encoded.withColumn("copy", F.monotonically_increasing_id())
            .repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(F.spark_partition_id().alias("shard"), *encoded.columns)
        )
        blocks = sorted_docs.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{folder}/blocks")

    shard_sizes = (
        _read(spark, folder, "blocks", _BLOCK_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("shard")) - F.col(
        "size"
    )  # Unpartitioned, but only one row per file
    shard_sizes.select("shard", start.alias("start")).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` position, ``n_tokens``, and ``ids`` as little-endian uint32.

    The job fails if it reads a block that does not pass its CRC check.
    """
    code, blocks = _read_codebook_and_blocks(spark, folder)

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            sizes = block["sizes"].values.to_numpy()
            ids = code.decode(
                _get_verified_bits(block),
                block["checkpoints"].values.to_numpy(),
                _checkpoint_segment_lengths(sizes),
            )
            offsets = sizes_to_offsets(sizes)
            columns = {
                "doc_id": block["doc_ids"].values,
                "start": block["start"].as_py() + offsets[:-1],
            }
            yield pa.record_batch(
                columns
                | {
                    "n_tokens": sizes,
                    "ids": _to_binary_array(np.asarray(ids, "<u4"), 4 * offsets),
                }
            )

    return blocks.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens at stream positions ``[start, stop)`` as chunks of ``ids``, each with its ``start``.

    Only shards that overlap the range are read, and only the segments between the nearest checkpoints are decoded.
    """
    code, blocks = _read_codebook_and_blocks(spark, folder)

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            sizes = _checkpoint_segment_lengths(block["sizes"].values.to_numpy())
            offsets = block["start"].as_py() + sizes_to_offsets(sizes)
            segment_indices = np.flatnonzero(
                (offsets[:-1] < stop) & (offsets[1:] > start)
            )
            ids = code.decode(
                _get_verified_bits(block),
                block["checkpoints"].values.to_numpy()[segment_indices],
                sizes[segment_indices],
            )
            decoded_start = int(offsets[segment_indices[0]])
            chunk_start = max(start, decoded_start)
            chunk_ids = ids[chunk_start - decoded_start : stop - decoded_start].view(
                np.int32
            )
            yield pa.record_batch(
                {"start": [chunk_start], "ids": _to_single_list_array(chunk_ids)}
            )

    block_end = F.col("start") + F.col("n_tokens")
    candidate_blocks = blocks.filter(_shard_range_filter(spark, folder, start, stop))
    overlapping = candidate_blocks.filter(
        F.greatest("start", F.lit(start)) < F.least(block_end, F.lit(stop))
    )
    return overlapping.mapInArrow(decode_range, "start long, ids array<int>")


def _shard_range_filter(
    spark: SparkSession, folder: str, start: int, stop: int
) -> Column:
    """Build a Parquet pushdown predicate that skips shards outside the range and row groups after ``stop``."""
    first_shard = F.max(F.when(F.col("start") <= start, F.col("shard")))
    shards = _read(spark, folder, "shards", _SHARD_SCHEMA).filter(F.col("start") < stop)
    first_shard, last_shard, last_start = (
        value or 0
        for value in shards.agg(first_shard, F.max("shard"), F.max("start")).first()
    )
    return F.col("shard").between(first_shard, last_shard) & (
        (F.col("shard") < last_shard) | (F.col("offset") < stop - last_start)
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, vocab_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed ``ids`` per chunk of documents, then one row with the task's token ``counts``."""
    counts = np.zeros(vocab_size, np.int64)
    null_list = pa.nulls(1, pa.list_(pa.int64()))
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunks(batch["text"], _TOKENIZED_AT_ONCE)
    ):
        all_ids, all_offsets = encoder.encode(rows["text"])
        for row_slice in iter_chunks(rows["text"], _CODED_AT_ONCE):
            offsets = all_offsets[row_slice.start : row_slice.stop + 1]
            ids = np.insert(
                all_ids[offsets[0] : offsets[-1]], offsets[1:] - offsets[0], end_id
            )
            counts += np.bincount(ids, minlength=vocab_size)
            doc_columns = {
                "doc_ids": _to_single_list_array(rows["doc_id"][row_slice]),
                "sizes": _to_single_list_array(np.diff(offsets) + 1),
            }
            yield pa.record_batch(
                doc_columns | {"ids": [pack(ids)], "counts": null_list}
            )
    null_columns = {
        "doc_ids": null_list,
        "sizes": null_list,
        "ids": pa.nulls(1, pa.binary()),
    }
    yield pa.record_batch(
        null_columns | {"counts": _to_single_list_array(np.trim_zeros(counts, "b"))}
    )


def _aggregate_token_counts(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    partial_counts = tokenized.select(
        F.posexplode("counts").alias("token_id", "count")
    ).filter("count > 0")
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )  # At most vocab_size rows
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_documents(
    batches: Iterable[pa.RecordBatch], code: CanonicalCode
) -> Iterator[pa.RecordBatch]:
    """Huffman-encode each document into one row, with checkpoints relative to the document's first bit."""
    for chunk in _iter_blocks(batches):
        sizes = chunk["sizes"].values.to_numpy()
        offsets = sizes_to_offsets(sizes)
        n_checkpoints = -(-sizes // IDS_PER_CHECKPOINT)
        data, bit_offsets = code.encode(
            unpack(chunk["ids"].as_py()).view(np.int64), offsets
        )
        checkpoint_offsets = bit_offsets[
            sizes_to_offsets(_checkpoint_segment_lengths(sizes))[:-1]
        ] - np.repeat(bit_offsets[offsets[:-1]], n_checkpoints)
        checkpoints = pa.ListArray.from_arrays(
            sizes_to_offsets(n_checkpoints), checkpoint_offsets
        )
        columns = {
            "doc_id": chunk["doc_ids"].values,
            "size": sizes,
            "checkpoints": checkpoints,
        }
        yield pa.record_batch(
            columns | {"bits": _to_binary_array(data, bit_offsets[offsets] // 8)}
        )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the sorted documents of one shard into blocks."""
    offset = 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunks(batch["bits"], block_bytes)
    ):
        doc_bit_offsets = (
            8 * sizes_to_offsets(pc.binary_length(rows["bits"]).to_numpy())[:-1]
        )
        doc_checkpoints = rows["checkpoints"]
        bits = b"".join(rows["bits"].to_pylist())
        checkpoints = doc_checkpoints.flatten().to_numpy() + np.repeat(
            doc_bit_offsets, doc_checkpoints.value_lengths().to_numpy()
        )
        n_tokens = pc.sum(rows["size"]).as_py()
        yield pa.record_batch(
            {
                "shard": rows["shard"][:1],
                "offset": [offset],
                "n_tokens": [n_tokens],
                "doc_ids": _to_single_list_array(rows["doc_id"]),
                "sizes": _to_single_list_array(rows["size"]),
                "checkpoints": _to_single_list_array(checkpoints),
                "bits": [bits],
                "crc": [zlib.crc32(bits)],
            }
        )
        offset += n_tokens


def _read_codebook_and_blocks(
    spark: SparkSession, folder: str
) -> tuple[CanonicalCode, DataFrame]:
    """Read the Huffman codebook and the blocks, adding each block's ``start`` position in the stream."""
    codebook = _read(spark, folder, "code", _CODEBOOK_SCHEMA).toArrow()
    used_ids = codebook["token_id"].to_numpy()
    lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    lengths[used_ids] = codebook["code_bits"].to_numpy()
    shards = broadcast_if_small(_read(spark, folder, "shards", _SHARD_SCHEMA))
    blocks = _read(spark, folder, "blocks", _BLOCK_SCHEMA).join(shards, "shard")
    return CanonicalCode(lengths), blocks.withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _read(spark: SparkSession, folder: str, dataset: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{dataset}")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _get_verified_bits(block: pa.StructScalar) -> bytes:
    bits = block["bits"].as_py()
    if zlib.crc32(bits) != block["crc"].as_py():
        raise ValueError(
            f"the block at position {block['start']} of the stream is damaged"
        )
    return bits


def _checkpoint_segment_lengths(doc_sizes: np.ndarray) -> np.ndarray:
    """Return the number of tokens from each checkpoint to the next, given the document sizes."""
    n_checkpoints = -(-doc_sizes // IDS_PER_CHECKPOINT)
    segment_starts = IDS_PER_CHECKPOINT * concat_ranges(
        np.zeros_like(n_checkpoints), n_checkpoints
    )
    return np.minimum(
        np.repeat(doc_sizes, n_checkpoints) - segment_starts, IDS_PER_CHECKPOINT
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
