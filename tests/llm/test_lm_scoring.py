import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartloom.llm.gru import Architecture, Network
from cartloom.llm.lm_scoring import RecurrentLanguageModel, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokens,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

TINY_ARCHITECTURE = Architecture(
    n_classes=4, class_size=4, embedding_size=3, state_size=5, window_steps=4, n_lanes=3
)
EOS_ID = 2


def random_network(architecture):
    n_weights = sum(map(math.prod, architecture.weight_shapes))
    return Network(
        architecture, EOS_ID, np.random.default_rng(0).normal(0, 0.7, n_weights)
    )


def random_documents(lengths):
    rng = random.Random(0)
    return [
        [*rng.choices([0, 1, *range(3, 16)], k=length), EOS_ID] for length in lengths
    ]


def reference_log_likelihood(network, document):
    """Compute the log-likelihood one token at a time, using the full distribution over the vocabulary."""
    state = np.zeros(5)
    prev_token_id = EOS_ID
    total = 0.0
    for token_id in document:
        inputs = (
            network.from_input @ network.embeddings[prev_token_id] + network.bias[:, 0]
        ).reshape(3, 5)
        recurrent = (network.from_state @ state).reshape(3, 5)
        update_gate, reset_gate = 1 / (1 + np.exp(-inputs[:2] - recurrent[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            inputs[2] + reset_gate * recurrent[2]
        )
        class_scores = np.exp(network.to_class @ [*state, 1])
        member_scores = np.exp(network.to_member @ [*state, 1])
        joint_probs = (
            class_scores[:, None]
            / class_scores.sum()
            * member_scores
            / member_scores.sum(axis=1, keepdims=True)
        )
        prev_token_id = token_id
        total = total + math.log(joint_probs.ravel()[token_id])
    return total


@pytest.mark.parametrize("window_steps", [1, 4, 100])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    window_steps,
):
    network = random_network(TINY_ARCHITECTURE._replace(window_steps=window_steps))
    sequences = random_documents([0, 9, 40, 0, 3, 17, 1])
    offsets = np.cumsum([0, *map(len, sequences[:-1])])
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    assert network.log_likelihoods(np.concatenate(sequences), offsets) == approx(
        expected
    )


def test_gradient_matches_finite_differences():
    network = random_network(TINY_ARCHITECTURE._replace(window_steps=12))
    sequences = random_documents([4, 5, 7])
    token_ids = np.concatenate(sequences)
    (gradient,) = network.gradients(token_ids, np.array([0, 11]))

    def compute_loss(weights):
        return (
            -network.with_weights(weights)
            .log_likelihoods(token_ids, np.array([0, 5, 11]))
            .sum()
        )

    steps = 1e-6 * np.eye(len(gradient))
    expected = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    assert gradient == approx(expected, abs=1e-6)


def test_model_learns_word_order(spark):
    def make_cyclic_sequence(offset):
        return [f"w{(offset + step) % 12}" for step in range(80)]

    texts = [" ".join(make_cyclic_sequence(offset)) for offset in range(200)]
    config = TrainingConfig(
        Architecture(4, 4, 8, 16, window_steps=8, n_lanes=8),
        n_waves=2,
        shard_tokens=4100,
    )
    model = RecurrentLanguageModel(documents(spark, texts), training=config)
    shuffled_words = random.Random(0).sample(make_cyclic_sequence(5), 80)
    ordered_row, shuffled_row = sorted(
        model.score(
            documents(
                spark, [" ".join(make_cyclic_sequence(5)), " ".join(shuffled_words)]
            )
        ).collect()
    )
    assert ordered_row.base_score == approx(shuffled_row.base_score)
    assert shuffled_row.score < shuffled_row.base_score < 4 * ordered_row.score < 0


def test_scores_edge_case_rows_when_vocabulary_exceeds_shipped_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100 + " " + generate_text(20_000, 0),
        *[generate_text(30, seed % 7) for seed in range(20)],
    ]
    ids = [None, *range(len(texts) - 9), *[5] * 8]
    docs = with_clashing_columns(documents(spark, texts, ids))
    config = TrainingConfig(TINY_ARCHITECTURE._replace(n_lanes=64), n_waves=1)
    scores_df = RecurrentLanguageModel(
        docs, F.col("doc_id") % 3 > 0, config._replace(shipped_tokens=20)
    ).score()

    counts = Counter(
        token
        for doc_id, text in zip(ids, texts)
        if doc_id and doc_id % 3
        for token in [*tokens(text), ""]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in zip(ids, texts):
        token_counts = [counts[token] for token in [*tokens(text), ""]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                not (doc_id and doc_id % 3),
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    unigram_df = scores_df.drop("score")
    assert_same_rows(unigram_df, spark.createDataFrame(expected, unigram_df.schema))
    # Scores must not depend on how token counts are looked up or how the input is partitioned.
    full_vocab_model = RecurrentLanguageModel(
        docs.repartition(3), F.col("doc_id") % 3 > 0, config
    )
    assert_same_rows(scores_df, full_vocab_model.score(), 1e-5)


def test_token_probabilities_within_a_bucket_sum_to_one(spark):
    texts = [" ".join(f"w{i}" for i in range(size)) for size in range(1, 13)]
    model = RecurrentLanguageModel(
        documents(spark, texts),
        training=TrainingConfig(TINY_ARCHITECTURE._replace(n_classes=2), n_waves=1),
    )
    # Zero weights give a uniform distribution over the eight token IDs. Only one ID is a bucket shared by several tokens.
    model.network = model.network.with_weights(np.zeros_like(model.network.weights))
    single_word_rows = model.score(
        documents(spark, [*texts[-1].split(), "unknown"])
    ).collect()
    assert sum(8 * 10**row.score for row in single_word_rows) + 1 / 8 == approx(1)


@pytest.mark.parametrize("texts", [[], ["nothing to learn from"]])
def test_handles_empty_training_set(spark, texts):
    scores_df = RecurrentLanguageModel(
        documents(spark, texts), F.lit(False), TrainingConfig(n_waves=1)
    ).score()
    assert collect_sorted_rows(
        scores_df.filter("score BETWEEN -99 AND 0").drop("score")
    ) == [(0, True, 5, 0, 0, 0)] * len(texts)
