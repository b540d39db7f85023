import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from wardloom.llm.cross_entropy import cross_entropy_difference
from wardloom.llm.queries import cross_entropy_scores, read_table


def bits_per_token(doc_tokens, training_docs, corpus, weights):
    def get_ngrams(tokens, order):
        padded = ["<s>"] * (order - 1) + tokens
        return [tuple(padded[i : i + order]) for i in range(len(tokens))]

    corpus_counts = Counter(token for tokens in corpus for token in tokens)
    probs = [corpus_counts[token] / corpus_counts.total() for token in doc_tokens]
    for order, weight in enumerate(weights, 1):
        ngram_counts = Counter(
            ngram for tokens in training_docs for ngram in get_ngrams(tokens, order)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        for i, ngram in enumerate(get_ngrams(doc_tokens, order)):
            if context_counts[ngram[:-1]]:
                probs[i] = (
                    weight * ngram_counts[ngram] / context_counts[ngram[:-1]]
                    + (1 - weight) * probs[i]
                )
    return -sum(map(math.log2, probs)) / len(doc_tokens)


@pytest.mark.parametrize("weights", [(0.9, 0.3), (0.8, 0.5, 0.4)])
def test_losses_match_leave_one_out_reference(spark, weights):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "B", "b", "c", "!!"], k=rng.randrange(12)))
        for _ in range(40)
    ] + [None]
    corpus = [[*(text or "").lower().split(), "</s>"] for text in texts]
    docs = create_documents_df(spark, list(enumerate(texts)))
    in_target = F.when(F.col("doc_id") % 3 == 0, True)
    expected = []
    for doc_id, tokens in enumerate(corpus):
        target_loss, background_loss = (
            bits_per_token(
                tokens,
                [corpus[n] for n in range(0, len(corpus), step) if n != doc_id],
                corpus,
                weights,
            )
            for step in (3, 1)
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    assert np.allclose(
        collect_sorted_rows(
            cross_entropy_difference(docs, in_target, weights=weights, block_bytes=60)
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_get_finite_scores_with_empty_target_set(spark, rows):
    scored = collect_sorted_rows(
        cross_entropy_difference(create_documents_df(spark, rows), F.lit(False)),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, _ in scored] == [row[0] for row in in_order(rows)]
    assert all(math.isfinite(score) for _, score in scored)


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, corpus):
    labelled_df = cross_entropy_scores(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    low_quality_mean, high_quality_mean = (
        score
        for _, score in collect_sorted_rows(
            labelled_df.groupBy("quality").agg(F.avg("score"))
        )
    )
    assert low_quality_mean > high_quality_mean + 0.5


def test_many_blocks_scale_partitions_beyond_session_default_without_changing_scores(
    spark,
):
    docs = create_documents_df(
        spark, [(n, generate_text(n % 50, 9)) for n in range(400)]
    )
    in_target = F.col("doc_id") % 3 == 0
    small_blocks_df = cross_entropy_difference(docs, in_target, block_bytes=10)
    assert np.allclose(
        collect_sorted_rows(small_blocks_df),
        collect_sorted_rows(cross_entropy_difference(docs, in_target)),
    )
    assert small_blocks_df.rdd.getNumPartitions() == 13
