import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from cartloom.llm import language_id
from cartloom.llm.language_id import cross_entropies, fit_language_identifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = list(SYLLABLES) * 50
TEXTS = [
    generate_text(3 + seed % 60, seed, language)
    for seed, language in enumerate(LANGUAGES)
]


def reference_cross_entropy(train_texts, text, order):
    def extract_ngrams(line):
        padded = " " * (order - 1) + line + " "
        return [padded[start : start + order] for start in range(len(line) + 1)]

    counts_by_order = [
        Counter(ngram for line in train_texts for ngram in extract_ngrams(line))
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    bits = 0
    for ngram in extract_ngrams(text):
        probability = 2**-16
        for length, counts in enumerate(counts_by_order, start=1):
            n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
            discount = n1 / (n1 + 2 * n2)
            if context_counts := [
                n for other, n in counts.items() if other[:-1] == ngram[-length:-1]
            ]:
                discounted = max(counts[ngram[-length:]] - discount, 0)
                probability = (
                    discounted + discount * len(context_counts) * probability
                ) / sum(context_counts)
        bits -= math.log2(probability)
    return bits / (len(text) + 1)


def identify(spark, identifier, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", identifier.identify("text").alias("found")
    )
    return [row.found for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    docs = documents(
        spark,
        [*TEXTS, *EDGE_CASE_TEXTS],
        langs=[*LANGUAGES, "ka", *[None] * (len(EDGE_CASE_TEXTS) - 1)],
    )
    return fit_language_identifier(with_clashing_columns(docs))


@pytest.mark.parametrize("window_chars", [1 << 20, 7, 2])
def test_cross_entropies_match_reference_kneser_ney(
    identifier, monkeypatch, window_chars
):
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", window_chars)
    texts = [generate_text(6, 900, "ro"), "", "kaзw 😀", generate_text(4, 901)]
    expected = [
        [
            reference_cross_entropy(TEXTS[lang_index::3], text, 4)
            for lang_index in range(3)
        ]
        for text in texts
    ]
    assert cross_entropies(identifier.models, 4, texts)[1] == approx(np.array(expected))


def test_held_out_texts_are_identified_and_accepted(spark, identifier):
    texts = [
        generate_text(4 + seed % 200, 1000 + seed, language).title()
        for seed, language in enumerate(LANGUAGES)
    ]
    predictions = identify(
        spark,
        identifier,
        [*texts, generate_text(300, 1) + " " + generate_text(50_000, 2, "zw")],
    )
    assert [row.lang_pred for row in predictions] == [*LANGUAGES, "zw"]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    unknown_lang_texts = [
        "съешь ещё этих мягких булок " * 5,
        "the quick brown fox " * 9,
    ]
    predictions = identify(
        spark, identifier, [*unknown_lang_texts, "12 34", *EDGE_CASE_TEXTS[:4]]
    )
    assert all(row.rejected for row in predictions) and {
        row.lang_pred for row in predictions[:2]
    } <= set(SYLLABLES)
    assert {row[:3] for row in predictions[2:]} == {("und", 0, None)}


def test_pruning_respects_max_grams_and_ties_resolve_to_first_language(spark):
    docs = documents(
        spark,
        TEXTS[::3] * 2 + TEXTS[1::3],
        ids=[1] * 150,
        langs=["b"] * 50 + ["a"] * 50 + ["ro"] * 50,
    )
    pruned = fit_language_identifier(docs, order=3, max_grams=270)
    assert sum(len(model.grams.hashes) for model in pruned.models) <= 270
    tied, unambiguous = identify(
        spark, pruned, [generate_text(30, 999), generate_text(30, 999, "ro")]
    )
    assert (tied.lang_pred, tied.score, unambiguous.lang_pred) == (
        "a",
        approx(0.5),
        "ro",
    )


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    predictions = identify(
        spark, fit_language_identifier(documents(spark, [])), ["words", None]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
