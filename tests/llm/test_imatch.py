import math
import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pytest import approx

from cartloom.llm import frames
from cartloom.llm.imatch import (
    NEAR_COPY_SHARES,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import (
    collect_sorted_rows,
    session_settings,
    create_indexed_df,
    collect_column,
)

TEXTS = [generate_text(120, seed) for seed in range(100)]
IDF_RANGE = (math.log(4.5), math.log(60))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), IDF_RANGE)


def compute_fingerprints(spark, lexicon, texts, **kwargs):
    return [
        row[1]
        for row in collect_sorted_rows(
            fingerprint_documents(documents(spark, texts), lexicon, **kwargs)
        )
    ]


def make_near_duplicate(text, n_changes, seed):
    """Return a synthetic near duplicate with `n_changes` words replaced by random words from the corpus."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = rng.choice(rng.choice(TEXTS).split())
    return " ".join(words)


def mean_similarity(spark, left, right):
    return mean(
        collect_column(
            create_indexed_df(spark, a=left, b=right).withColumn(
                "likeness", fingerprint_similarity("a", "b")
            ),
            "likeness",
        )
    )


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    expected_idf = {
        term: math.log(100 / n) for term, n in doc_frequencies.items() if 2 <= n <= 22
    }
    assert dict(lexicon.collect()) == approx(expected_idf)


def test_exact_duplicates_count_once_with_and_without_broadcast(
    spark, lexicon, monkeypatch
):
    docs = with_clashing_columns(
        documents(spark, TEXTS + [TEXTS[0]] * 50 + TEXTS[1:20] * 2)
    )
    assert collect_sorted_rows(build_lexicon(docs, IDF_RANGE)) == collect_sorted_rows(
        lexicon
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            build_lexicon(docs, IDF_RANGE)
        ) == collect_sorted_rows(lexicon)


@pytest.mark.parametrize("n_changes", [0, 2, 15])
def test_similarity_is_stable_when_a_third_of_rows_are_duplicates(spark, n_changes):
    original = generate_text(290, 1000)
    duplicates = [make_near_duplicate(original, n_changes, seed) for seed in range(50)]
    edited = [
        " ".join(text.split()[:218] + other.split()[:72])
        for text, other in zip(duplicates, TEXTS)
    ]

    def compute_similarities(corpus):
        fingerprints = compute_fingerprints(
            spark,
            build_lexicon(documents(spark, corpus)),
            duplicates + edited + TEXTS[:50],
        )
        duplicate_fps = fingerprints[:50]
        return [
            mean_similarity(spark, duplicate_fps, other_fps)
            for other_fps in (
                duplicate_fps[::-1],
                fingerprints[50:100],
                fingerprints[100:],
            )
        ]

    duplicate_sim, edited_sim, unrelated_sim = compute_similarities(TEXTS + duplicates)
    assert [duplicate_sim, edited_sim, unrelated_sim] == approx(
        compute_similarities([*TEXTS, original]), abs=0.01
    )
    assert duplicate_sim > edited_sim > 10 * unrelated_sim and unrelated_sim < 0.05


def test_out_of_lexicon_texts_are_fingerprinted_from_their_own_terms(spark, lexicon):
    text = generate_text(290, 0, "zw")
    other = generate_text(290, 1, "zw")
    duplicates = [make_near_duplicate(text, 2, seed) for seed in range(10)]
    original_fp, uppercase_fp, other_fp, *duplicate_fps = compute_fingerprints(
        spark, lexicon, [text, text.upper() + "!", other, *duplicates]
    )
    assert original_fp == uppercase_fp
    assert mean_similarity(spark, [original_fp] * 10, duplicate_fps) > 0.8
    assert mean_similarity(spark, [original_fp], [other_fp]) < 0.1


def test_duplicate_rows_do_not_count_towards_min_terms(spark, lexicon):
    text = " ".join(row.term for row in lexicon.take(3)) + " unheard"
    rows = collect_sorted_rows(
        fingerprint_documents(documents(spark, [text] * 3, [1, 1, 2]), lexicon)
    )
    assert len(rows) == 3 and len({row[1] for row in rows}) == 1


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    variant = ", ".join(reversed(TEXTS[0].upper().split() * 500)) + " ka unheard"
    original_fp, variant_fp, other_fp = compute_fingerprints(
        spark, lexicon, [TEXTS[0], variant, TEXTS[1]]
    )
    assert original_fp == variant_fp != other_fp


def test_signatures_match_iff_subset_terms_match(spark, lexicon):
    terms = [row.term for row in lexicon.collect()]
    texts = [" ".join(TEXTS[0].split()[:size]) for size in range(100, 121, 2)]
    fingerprints = [
        fp.split(".")
        for fp in compute_fingerprints(
            spark, lexicon, terms + texts, subset_shares=NEAR_COPY_SHARES
        )
    ]
    for subset_index in range(11):
        subset = {
            term
            for term, signatures in zip(terms, fingerprints)
            if signatures[subset_index]
        }
        assert len(subset) / len(terms) == approx(
            2 / 3 if subset_index else 1, abs=0.06
        )
        for (a, fp_a), (b, fp_b) in combinations(
            zip(texts, fingerprints[len(terms) :]), 2
        ):
            assert (fp_a[subset_index] == fp_b[subset_index]) == (
                set(a.split()) & subset == set(b.split()) & subset
            )


def test_handles_edge_case_and_duplicate_rows_with_and_without_broadcast(
    spark, lexicon, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, TEXTS[0], TEXTS[0], TEXTS[1], TEXTS[2]]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None])
    )
    fingerprints_df = fingerprint_documents(docs, lexicon, keep=["term"])
    rows = collect_sorted_rows(fingerprints_df)
    assert not uses_python_udf(fingerprints_df) and {row[1] for row in rows} == {
        "own term"
    }
    assert (
        len(rows) == len(texts)
        and len({row[2] for row in rows}) == len(texts) - 2
        and rows[0][2] == rows[1][2]
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(fingerprint_documents(docs, lexicon, keep=["term"]))
            == rows
        )


def test_similarity_ignores_subsets_empty_in_both_texts(spark):
    pairs_df = create_indexed_df(
        spark, a=["A.B..C.", "A..", "A.B", None], b=["A.X.Y.C.", "A..", "C.D", "A"]
    )
    assert collect_column(
        pairs_df.withColumn("likeness", fingerprint_similarity("a", "b")), "likeness"
    ) == [0.5, 1, 0, None]


def test_handles_empty_input(spark):
    assert fingerprint_documents(
        documents(spark, []), build_lexicon(documents(spark, []))
    ).isEmpty()
