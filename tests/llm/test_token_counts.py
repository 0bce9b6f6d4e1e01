import math
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncation_report,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    generate_text(20_000, 0),
    *[generate_text(seed % 17, seed % 40) for seed in range(100)],
]


def vocabulary(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def counts(spark, texts, vocab_file):
    return [
        n
        for _, n in collect_sorted_rows(
            documents(spark, texts).select(
                "doc_id", token_count("text", vocabulary(vocab_file))
            )
        )
    ]


def test_histogram_totals_quantiles_and_truncation_match_reference(spark):
    lengths = sorted(reference_token_counts(TEXTS))
    docs = with_clashing_columns(documents(spark, TEXTS, ids=[None] * len(TEXTS)))
    histogram_df = length_histogram(docs, vocabulary("byte_bpe_50k.tiktoken"))
    n_docs = len(lengths)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    expected = []
    for length, n in sorted(Counter(lengths).items()):
        tail_lengths = lengths[lengths.index(length) :]
        quantile = (n_docs - len(tail_lengths) + n) / n_docs
        expected.append(
            (
                length,
                n,
                len(tail_lengths),
                sum(tail_lengths),
                quantile,
                count_retained_tokens(length),
                n_docs,
                sum(lengths),
            )
        )
    assert collect_sorted_rows(histogram_df) == expected

    quantiles = [0.01, 0.5, 0.9, 1.0]
    limits = [0, 7, 2048, 10**10]
    assert collect_sorted_rows(length_quantiles(histogram_df, quantiles)) == [
        (q, lengths[math.ceil(q * n_docs) - 1]) for q in quantiles
    ]
    assert collect_sorted_rows(truncation_report(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - count_retained_tokens(limit),
            count_retained_tokens(limit),
        )
        for limit in limits
    ]


def test_token_counts_are_exact_for_long_whitespace_runs(spark):
    texts = [
        "a" + " " * 1_100_000 + "b \x1f",
        "a" + "\n" * 250_001,
        "\n " * 120_000 + "\n\nb",
    ]
    assert counts(spark, texts, "byte_bpe_50k.tiktoken") == reference_token_counts(
        texts
    )


def test_supports_sentencepiece_and_json_vocabularies_and_rejects_unknown_format(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    )
    assert counts(spark, TEXTS, "piece_bpe_32k.model") == [
        len(tokenizer.encode(text or "")) for text in TEXTS
    ]
    assert counts(spark, TEXTS, "byte_bpe_50k.json") == reference_token_counts(TEXTS)
    with pytest.raises(ValueError, match="words.txt"):
        token_count("text", "words.txt")


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(
        documents(spark, []), vocabulary("byte_bpe_50k.tiktoken")
    ).isEmpty()
