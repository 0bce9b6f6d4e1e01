import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartloom.llm import frames
from cartloom.llm.components import connected_components
from cartloom.llm.words import hash_words, iter_text_chunks, split_words
from tests.llm.corpus import tokens
from tests.support import (
    collect_sorted_rows,
    session_settings,
    create_indexed_df,
    collect_column,
)


@given(st.lists(st.none() | st.text("aB \t\n.é😀\x00"), max_size=8), st.integers(1, 30))
def test_split_words_matches_regex_tokeniser(texts, chunk_bytes):
    actual = []
    for chunk in iter_text_chunks(pa.array(texts, pa.string()), chunk_bytes):
        tokenised = split_words(chunk)
        decoded_words = [
            word.decode()
            for word in tokenised.vocabulary.take(tokenised.codes).to_pylist()
        ]
        actual += [
            decoded_words[start:end]
            for start, end in zip(tokenised.offsets, tokenised.offsets[1:])
        ]
        assert len(set(hash_words(tokenised.vocabulary)[0])) == len(
            tokenised.vocabulary
        )
    assert actual == list(map(tokens, texts))


def test_prefix_sums_span_range_partitions_for_skewed_or_null_keys(spark):
    groups = [
        random.Random(seed).choice([None, None, None, "a", "b"]) for seed in range(300)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sums_df = frames.with_prefix_sums(
            create_indexed_df(spark, group=groups),
            ["id"],
            {"before": F.col("id")},
            by=["group"],
        )
    expected = [
        sum(prev_id for prev_id in range(row_id) if groups[prev_id] == groups[row_id])
        for row_id in range(300)
    ]
    assert collect_column(sums_df, "before") == expected


def test_most_frequent_excludes_ties_that_cross_the_limit(spark):
    counts_df = create_indexed_df(
        spark, kind=["a"] * 4 + [None] * 3, n=[9, 5, 5, 1, 3, 2, 1]
    )
    assert collect_column(frames.most_frequent(counts_df, 2, by=["kind"]), "n") == [
        9,
        3,
        2,
    ]


def test_broadcast_hint_applies_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    small_df = create_indexed_df(spark, text=["x"])
    large_df = create_indexed_df(spark, text=["x" * 200])
    assert (
        frames.broadcast_if_small(small_df) is not small_df
        and frames.broadcast_if_small(large_df) is large_df
    )


def test_connected_components_handles_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    leaves = list(accumulate([100] + [1] * 20))
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 500) for leaf in leaves],
        (700, 700),
        (500, 100),
        (None, 3),
    ]
    components_df = connected_components(
        create_indexed_df(spark, **dict(zip("ab", zip(*edges)))).drop("id"), len(edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 60)
    ] + [(node, 100) for node in [*leaves[1:], 500]]
