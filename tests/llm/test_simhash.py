import random
from unittest import mock

import numpy as np
import pytest
import xxhash

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    count_column_shuffles,
    split_into_words,
)
from wardloom.llm.queries import simhash_groups
from wardloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_into_words(text)]
    shingles = [words[pos : pos + 3] for pos in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return int(np.uint64(value).view(np.int64))


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 1000), (2, 1000), (2, 60), (3, 1000)]
)
def test_trie_join_connected_components_match_brute_force(spark, distance, task_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(900)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    edges = link_fingerprints(
        create_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints]),
        distance,
        task_rows,
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    fingerprints_df = spark.range(2048).toDF("fingerprint")
    edges = link_fingerprints(fingerprints_df, 2).collect()
    assert len(edges) < 3 * 2048 and len(groups(range(2048), edges)[0]) == 2048


def test_groups_match_reference_and_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = EDGE_CASE_ROWS + [
        (9, long_text),
        (7, long_text.upper()),
        (8, f"{long_text} more"),
        (None, long_text),
    ]
    rows += [(1, "a"), (2, "a  B"), (3, "A b")]
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    components = groups(fingerprints, find_close_pairs(fingerprints, 2))

    def get_min_doc_id(fingerprint):
        return min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in components[fingerprint] and row[0] is not None
            ),
            default=None,
        )

    docs = create_documents_df(spark, rows)
    assert collect_sorted_rows(near_duplicate_groups(docs)) == in_order(
        [(row[0], fp, get_min_doc_id(fp)) for row, fp in zip(rows, fingerprints)]
    )
    assert get_min_doc_id(reference_fingerprint(f"{long_text} more")) == 7
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == in_order(
        [(get_min_doc_id(min(members)),) for members in set(components.values())]
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(1, 0), (0, 1)])
def test_text_is_shuffled_once_only_when_duplicates_exceed_broadcast_limit(
    spark, as_if_huge, limit, shuffles
):
    with mock.patch("wardloom.llm.simhash.MAX_BROADCAST_ROWS", limit):
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, [(1, "a"), (2, "a")])
        )
    assert count_column_shuffles(
        "row", deduplicated_df
    ) == shuffles and collect_sorted_rows(deduplicated_df, "doc_id") == [(1,)]


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [(0, None), *((doc_id, generate_text(doc_id, 9)) for doc_id in range(1, 60))]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}", doc_id)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(simhash_groups(spark, str(tmp_path))) == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
