import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartloom.llm import near_duplicates
from cartloom.llm.minhash import JaccardMatcher, estimate_similarities
from cartloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from cartloom.llm.tiles import connect_within_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokens,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    text_tokens = tokens(text)
    return {
        tuple(text_tokens[start : start + width])
        for start in range(max(len(text_tokens) - width + 1, bool(text_tokens)))
    }


def reference_clusters(texts, width):
    shingle_sets, roots = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def make_numbered_text(start, end, prefix):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_edge_case_texts():
    """Build near-threshold copies, a transitive chain, boundary pairs, templated pages and edge-case texts."""
    rng, original = random.Random(0), words(150, 0)
    edited_copies = [
        " ".join(f"e{seed}" if rng.random() < 0.02 else word for word in original)
        for seed in range(90)
    ]
    chain = [make_numbered_text(start, start + 100, "c") for start in range(0, 90, 9)]
    boundary_texts = [
        make_numbered_text(0, 103, "t"),
        make_numbered_text(0, 83, "t"),
        make_numbered_text(0, 103, "u"),
        make_numbered_text(0, 82, "u"),
    ]
    templated_texts = [
        f"{generate_text(100, 1)} {make_numbered_text(0, 5 + seed % 25, f'p{seed}_')}"
        for seed in range(50)
    ]
    texts = [
        *edited_copies,
        *chain,
        *boundary_texts,
        *templated_texts,
        *EDGE_CASE_TEXTS * 2,
        "ONE\ttwo",
        generate_text(20_000, 2),
        generate_text(19_000, 2),
    ]
    return rng.sample(texts, len(texts)) + [generate_text(40, 3)] * 90


@pytest.mark.parametrize("block_documents", [512, 12])
def test_clusters_match_brute_force(spark, block_documents):
    texts = make_edge_case_texts()
    clusters_df = near_duplicate_classes(
        documents(spark, texts), shingle_words=4, block_documents=block_documents
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(texts, 4)


@pytest.mark.parametrize("similarity", [0.6, 0.8, 0.95, 1.0])
def test_odd_sketches_estimate_high_similarity_and_lsh_bands_find_candidates(
    similarity,
):
    matcher, estimates = JaccardMatcher(1, 0.8), []
    texts = [
        make_numbered_text(0, size, f"s{seed}_")
        for seed in range(200)
        for size in (200, round(200 * similarity))
    ]
    signatures = matcher.signatures(pa.array(texts)).to_pylist()
    for first, second in zip(signatures[::2], signatures[1::2]):
        sketches = np.frombuffer(first["sketch"] + second["sketch"], np.uint64).reshape(
            2, -1
        )
        estimates.append(estimate_similarities(sketches)[0, 1])
        assert similarity < 0.8 or set(first["buckets"]) & set(second["buckets"])
    assert np.mean(estimates) == approx(similarity, abs=0.01)
    assert np.std(estimates) <= 1.2 * np.sqrt(similarity * (1 - similarity) / 200)
    assert similarity < 0.8 or min(estimates) > matcher.least_estimate


def test_fully_connected_group_takes_linear_work_in_bounded_tiles(spark):
    members_df = spark.range(4000).select(
        F.lit(0).alias("group"), F.col("id").alias("node"), F.lit(0.01).alias("load")
    )
    n_rows = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def match_all_pairs(tile):
        n_rows.add(len(tile))
        n_oversized.add(len(tile) > 200)
        return np.ones((len(tile), len(tile)), bool)

    components_df = connect_within_groups(
        members_df, members_df.select("node"), match_all_pairs
    )
    assert collect_sorted_rows(components_df.groupBy("root").count()) == [(0, 3999)]
    assert n_rows.value < 6000 and not n_oversized.value


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []

    def connect_spy(members_df, *args):
        candidate_counts.append(members_df.count())
        return connect_within_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "connect_within_groups", connect_spy)
    texts = [
        f"{generate_text(100, 1)} {make_numbered_text(0, 17, f'p{seed}_')}"
        for seed in range(1000)
    ]
    assert (
        near_duplicate_classes(documents(spark, texts), block_documents=8)
        .filter("kept")
        .count()
        == 1000
    )
    assert max(candidate_counts) < 50


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first + " x"),
        (None, first),
        (None, second),
        (None, second),
        (7, third),
    ]
    ids, texts = zip(*rows, (8, None), (8, None), (9, ""))
    docs = with_clashing_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs))
    expected = [(5, first), (None, second), (7, third), (8, None), (8, None), (9, "")]
    assert Counter(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cannot find"):
        near_duplicate_classes(documents(spark, []), threshold=0.01)
