import random
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_matches_sql, create_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from wardloom.llm import phrase_counts
from wardloom.llm.collocations import exact_score, mine_collocations
from wardloom.llm.hat_trie import ID_BITS, Container, HatTrie
from wardloom.llm.phrase_counts import MemoryLimits, count_phrases
from wardloom.llm.queries import phrase_collocations
from wardloom.sql import get_equivalent_sql

TINY_LIMITS = MemoryLimits(
    burst_size=8, trie_entries=500, partition_bytes=1000, pass_bits=2
)


def create_multilingual_df(spark, rows):
    """Rows of id, text and language."""
    docs = create_documents_df(spark, rows).withColumnRenamed("source", "lang")
    return docs.withColumns(
        {name: docs.row for name in ("phrase", "count", "rank", "partition", "a", "n")}
    )


def reference_phrase_counts(rows):
    counts = Counter()
    for _, text, lang in rows:
        for piece in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            places = (
                (at, at + size)
                for size in range(4)
                for at in range(len(words) - max(size - 1, 0))
            )
            counts.update(
                ("und" if lang is None else lang, words[first:beyond])
                for first, beyond in places
            )
    return counts


def reference_collocations(rows, min_count=10, top=2000):
    f = reference_phrase_counts(rows)
    ranked = defaultdict(list)
    candidates = {
        (lang, words): a
        for (lang, words), a in f.items()
        if len(words) > 1 and a >= min_count
    }
    for (lang, words), a in candidates.items():
        longer = (
            b
            for (other, more), b in candidates.items()
            if other == lang and words in (more[1:], more[:-1])
        )
        if not any(100 * b >= 50 * a for b in longer):
            parts = [
                (f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts)
            )
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, f[lang, ()], -score)
        for lang in sorted(ranked)
        for rank, (score, a, phrase, left, right) in enumerate(
            sorted(ranked[lang])[:top], 1
        )
    ]


def generate_multilingual_rows(seed):
    rng = random.Random(seed)
    bits = [
        "new york",
        "New York city",
        "la la la la",
        "É é",
        "a\xa0b",
        "ｚ 😀",
        "😀 ｚ",
        *generate_text(seed, 12).split(),
    ]
    gaps = [" "] * 9 + ["\t", ". ", ",", "\n", "\x0b", " ?! "]
    texts = (
        "".join(rng.choice(bits) + rng.choice(gaps) for _ in range(rng.randrange(60)))
        for _ in range(200)
    )
    return [
        (1, text, rng.choice(["en", "EN", None, "und", "", "a\nb"])) for text in texts
    ]


@pytest.mark.parametrize("burst_size", [1, 7, 200])
def test_the_trie_counts_exactly_and_bursts_every_container_that_outgrows_the_limit(
    burst_size,
):
    rng = np.random.default_rng(burst_size)
    trie = HatTrie(burst_size)
    expected = Counter()
    for size in (0, 1, 900, 30, 2000):
        keys = np.minimum(rng.zipf(1.4, (size, 3)), 2**ID_BITS - 1) @ [
            1 << 2 * ID_BITS,
            1 << ID_BITS,
            1,
        ]
        trie.count(keys)
        expected.update(keys.tolist())

    def depths(node):
        assert all(
            len(child) <= burst_size
            for child in node.children
            if isinstance(child, Container)
        )
        return 1 + max(
            (depths(child) for child in node.children if isinstance(child, HatTrie)),
            default=0,
        )

    assert depths(trie) == (3 if burst_size < 200 else 2) and len(trie) == len(expected)
    assert (
        list(zip(*map(np.ndarray.tolist, trie.drain()))) == sorted(expected.items())
        and len(trie) == 0
    )


@pytest.mark.parametrize("limits", [MemoryLimits(), TINY_LIMITS], ids=["roomy", "tiny"])
def test_counts_are_exact_through_any_number_of_spills_and_merges(spark, limits):
    rows = generate_multilingual_rows(1)
    with mock.patch.multiple(phrase_counts, _WORDS_AT_ONCE=333, _SAMPLED_SHARE=0.5):
        counts = collect_sorted_rows(
            count_phrases(create_multilingual_df(spark, rows), limits=limits)
        )
    assert counts == sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_phrase_counts(rows).items()
    )


def test_a_prefix_that_many_words_follow_is_spread_over_the_partitions(spark):
    texts = [f"order number {key}." for key in range(60_000)]
    docs = create_df(
        spark, "text string, lang string", [(text, "en") for text in texts]
    )
    crowded = phrase_counts._find_skewed_prefixes(docs, TINY_LIMITS)
    (run,) = phrase_counts._count_and_spill(
        [pa.record_batch({"text": texts, "lang": ["en"] * len(texts)})], MemoryLimits()
    )
    sizes = (
        phrase_counts._PhrasePartitioner(4, crowded)
        .deal(run, 0, 4)["n_entries"]
        .to_numpy()
    )
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.mean()


@pytest.mark.parametrize(("min_count", "top"), [(10, 2000), (2, 25)])
def test_ranks_match_brute_force(spark, at_any_size, min_count, top):
    rows = generate_multilingual_rows(min_count)
    expected = reference_collocations(rows, min_count, top)
    assert (
        collect_sorted_rows(
            mine_collocations(
                create_multilingual_df(spark, rows), min_count=min_count, top=top
            )
        )
        == expected
        != []
    )


def test_thresholds_are_inclusive_and_ties_go_by_count_and_then_bytes(spark):
    text = (
        "a b c. a b." * 10
        + "d e f." * 10
        + "d e." * 11
        + "g h." * 9
        + "😀 x. ｚ y." * 10
        + "q r." * 11
    )
    assert collect_sorted_rows(
        mine_collocations(create_multilingual_df(spark, [(1, text, "en")])),
        "rank",
        "phrase",
        "a",
        "l",
        "r",
    ) == [
        (1, "d e", 21, 21, 21),
        (2, "q r", 11, 11, 11),
        (3, "ｚ y", 10, 10, 10),
        (4, "😀 x", 10, 10, 10),
        (5, "a b c", 10, 20, 10),
        (6, "d e f", 10, 21, 10),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**9, 6 * 10**9, 3 * 10**9),
        (10**13 - 1, 10**13, 2 * 10**13 - 4),
    ]
    scores = create_df(spark, "a long, l long, r long", rows).select("*", exact_score())
    assert collect_sorted_rows(scores) == sorted(
        (a, left, right, 10**6 * a * a // (left * right)) for a, left, right in rows
    )


def test_odd_rows_have_defined_results(spark):
    assert (
        collect_sorted_rows(
            mine_collocations(
                create_multilingual_df(spark, EDGE_CASE_ROWS), min_count=2
            )
        )
        == reference_collocations(EDGE_CASE_ROWS, 2)
        != []
    )
    for rows in ([], [(None, None, None), (1, "", "en"), (2, " .\n", "en")]):
        assert (
            mine_collocations(create_multilingual_df(spark, rows), min_count=1).count()
            == 0
        )


def test_a_realistic_corpus_matches_the_sql(spark, corpus):
    assert_matches_sql(
        phrase_collocations(spark, corpus),
        corpus,
        get_equivalent_sql(phrase_collocations),
    )
