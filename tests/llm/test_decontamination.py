import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.llm.decontamination import find_contamination, remove_contamination
from cartloom.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    tokens,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_overlap(text, items, window):
    words = tokens(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokens(item, WORD_PATTERN)
        ngram_size = min(len(item), window)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, phrase, sample_step):
    index = FMIndex(np.array(symbols, int), sample_step)
    length = np.array([len(phrase)])
    (low,), (high,) = index.search(np.array(phrase), length, length)
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_suffix_array_sorts_text_too_long_for_packed_keys():
    text = np.append(np.random.default_rng(0).integers(1, 3000, 2**21), 0)
    suffixes = suffix_array(text)
    next_suffix_ranks = np.argsort(suffixes)[suffixes[1:] + 1]
    assert (np.diff(text[suffixes[1:]] * len(text) + next_suffix_ranks) > 0).all()


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 60], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_brute_force_search(spark, block_bytes):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "B,", "é-", "c\n", "d_"], k=length))
        for length in [*range(40), 30_000]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts[:30],
        "z" * 5_000_000,
        *random_texts[30:],
        random_texts[20],
    ]
    ids = [None, *range(len(texts) - 2), 28]
    items = [(10, "A b c d é a"), (9, "d d"), (9, "c c c c"), (None, "é é b")]
    items += [(2, "..."), (3, None), (11, "d, d"), (4, "漢字")]
    items += [
        (item_id, " ".join(rng.choices("abcdé", k=7))) for item_id in range(20, 25)
    ]

    docs = with_clashing_columns(documents(spark, texts, ids))
    results = find_contamination(
        docs, table(spark, "benchmark", items), window=4, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        text = texts[ids.index(row.doc_id)]
        n_words, hit_positions, item_ids = reference_overlap(text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        span_text = " ".join(
            text.encode()[span.first_byte : span.end_byte].decode()
            for span in row.spans
        )
        assert tokens(span_text, WORD_PATTERN) == [
            word
            for pos, word in enumerate(tokens(text, WORD_PATTERN))
            if pos in hit_positions
        ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 60], ids=["one block", "several blocks"]
)
def test_removes_benchmark_passages_and_preserves_clean_rows(spark, block_bytes):
    passage = generate_text(15, 0)
    texts = [
        f"Été: {passage.upper()}, fin. {passage}!",
        passage,
        "the the very end end",
        generate_text(50, 1),
        None,
        "",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    benchmark = table(spark, "benchmark", [(1, passage), (2, "very"), (3, "the end")])
    cleaned_df = remove_contamination(docs, benchmark, block_bytes=block_bytes)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        cleaned_df.filter("doc_id = 0").select("text", "n_chars")
    ) == [("Été: \n, fin. \n!", 15)]
    assert collect_sorted_rows(cleaned_df.filter("doc_id > 0")) == collect_sorted_rows(
        docs.filter("doc_id > 2")
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["some words"])
    benchmark = table(spark, "benchmark", [(1, "some")])
    assert collect_sorted_rows(find_contamination(docs, benchmark.limit(0))) == [
        (0, 2, 0, [], [], None)
    ]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert remove_contamination(docs.limit(0), benchmark).isEmpty()
