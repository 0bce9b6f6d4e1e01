"""Detect and remove benchmark contamination in training documents.

The corpus is never shuffled. Each task splits its documents into shards of a few megabytes, builds a word-level
FM-index for each shard, and runs a vectorized backward search for all benchmark windows (word n-grams).
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.fm_index import FMIndex
from cartloom.llm.frames import unique_column_name
from cartloom.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    to_list_array,
    iter_text_chunks,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
)
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import materialize

pickle_module_by_value(__name__)

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

_SPANS_TYPE = (
    "array<struct<first_word long, end_word long, first_byte long, end_byte long>>"
)
_FINDINGS_TYPE = (
    f"struct<text binary, n_words long, item_ids array<string>, spans {_SPANS_TYPE}>"
)
# FM-index symbols: 0 terminates the shard, 1 terminates a document, and word codes start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Report the overlap with `benchmark_df` (`item_id`, `text`) for each row of `docs_df` (`doc_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any `window`
    consecutive words of a benchmark item, or the entire item if it is shorter. A word is a hit if it lies within a
    matching window.

    The output has `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted string IDs of the matching items) and `spans`
    (maximal runs of hits, as half-open word and UTF-8 byte ranges). `clean_text` replaces each span with a newline,
    and is null if there are no spans. Null and empty texts have no words. Benchmark rows with the same ID count as
    one item. Items with a null ID still produce hits but are omitted from `item_ids`.

    The benchmark is serialized with the tasks in blocks of about `block_bytes`. Each block requires one corpus scan.
    """
    blocks = _split_benchmark(benchmark_df, block_bytes)
    docs_df, findings = _search_blocks(
        docs_df.select("doc_id", "text"), F.struct("text"), "found", blocks, window
    )
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return docs_df.withColumn(
        "found", _make_findings_udf(_remove_spans)(findings)
    ).select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.item_ids",
        "found.spans",
        F.col("found.text").cast("string").alias("clean_text"),
    )


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Replace each span reported by `find_contamination` with a newline, and update `n_chars` if present.

    Uncontaminated rows, including those with null or empty text, are unchanged. A contaminated document is dropped if
    no words remain or if removing a span creates a new match, so the result contains no benchmark window.
    """
    temp_col = unique_column_name(docs_df, "found")
    blocks = _split_benchmark(benchmark_df, block_bytes)
    docs_df, findings = _search_blocks(
        docs_df, F.struct("text"), temp_col, blocks, window
    )
    docs_df, findings = _search_blocks(
        docs_df, _make_findings_udf(_remove_spans)(findings), temp_col, blocks, window
    )
    rescan = F.col(temp_col)
    clean_text = rescan.text.cast("string")
    is_valid = (rescan.n_words > 0) & (F.size(rescan.spans) == 0)
    updates = {"text": F.coalesce(clean_text, "text")}
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = F.coalesce(
            F.length(clean_text).cast(docs_df.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs_df.withColumn(temp_col, findings)
        .filter(clean_text.isNull() | is_valid)
        .withColumns(updates)
        .drop(temp_col)
    )


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_bytes = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    return [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
        for i in range(n_blocks)
    ]


def _search_blocks(
    docs_df: DataFrame,
    findings: Column,
    findings_col: str,
    blocks: list[DataFrame],
    window: int,
) -> tuple[DataFrame, Column]:
    """Match every block against `findings.text`. Return a DataFrame and the findings expression to evaluate on it."""
    for i, block_df in enumerate(blocks):
        findings = _make_findings_udf(
            partial(_BenchmarkWindows(block_df.toArrow(), window).search, adds=i > 0)
        )(findings)
        if len(blocks) > 1:
            # Materialize the intermediate findings so that no task needs more than one block.
            docs_df = materialize(docs_df.withColumn(findings_col, findings))
            findings = F.col(findings_col)
    return docs_df, findings


def _make_findings_udf(
    transform: Callable[[pa.StructArray], pa.StructArray],
) -> Callable[[Column], Column]:
    """Wrap a findings transformation in an Arrow UDF. Spark runs chained UDFs in a single Python worker."""

    @F.arrow_udf(_FINDINGS_TYPE)
    def decontaminate(findings: pa.Array) -> pa.Array:
        return transform(findings)

    # Mark as nondeterministic so Spark does not repeat the search for each filter and field that references it.
    return decontaminate.asNondeterministic()


def _remove_spans(findings: pa.StructArray) -> pa.StructArray:
    """Return the findings with each span in `text` replaced by a newline. Texts without spans become null."""
    texts, *other_fields, spans = findings.flatten()
    cleaned = [None] * len(texts)
    for row in np.flatnonzero(pc.list_value_length(spans)):
        raw, row_spans = texts[row].as_py(), spans[row].as_py()
        starts, ends = [0, *(s["end_byte"] for s in row_spans)], [
            *(s["first_byte"] for s in row_spans),
            len(raw),
        ]
        cleaned[row] = b"\n".join(raw[start:end] for start, end in zip(starts, ends))
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.binary()), *other_fields, spans], findings.type.names
    )


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as word ranges."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(
            items["text"].combine_chunks().cast(pa.large_binary()),
            ASCII_NON_ALPHANUMERIC,
        )
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.item_ids = items["item_id"].cast(pa.string())
        self.items = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
        self.lengths = np.repeat(lengths.astype(np.int32), n_windows)
        self.ends = (
            np.repeat(words.offsets[:-1] + lengths, n_windows)
            + positions_within_runs(n_windows)
        ).astype(np.int32)

    def search(self, findings: pa.StructArray, adds: bool) -> pa.StructArray:
        """Search each text for these windows. If `adds` is true, merge the matches with the existing findings."""
        results, offset = [], 0
        for texts in iter_text_chunks(findings.field("text")):
            shard = split_words(texts, ASCII_NON_ALPHANUMERIC)
            hits, doc_items = self._occurrences(shard)
            if adds:
                *_, item_ids, spans = findings.slice(offset, len(texts)).flatten()
                hits = np.hstack(
                    [
                        hits,
                        [pc.list_parent_indices(spans), *spans.flatten().flatten()[:2]],
                    ]
                )
                prior_items = pa.table(
                    [pc.list_parent_indices(item_ids), item_ids.flatten()],
                    schema=doc_items.schema,
                )
                doc_items = pa.concat_tables([doc_items, prior_items])
            doc_items = _drop_duplicates(doc_items).sort_by(
                [("doc", "ascending"), ("item", "ascending")]
            )
            fields = {
                "text": findings.field("text")
                .slice(offset, len(texts))
                .cast(pa.binary()),
                "n_words": pa.array(shard.counts),
                "item_ids": to_list_array(
                    doc_items["item"].combine_chunks(),
                    doc_items["doc"].to_numpy(),
                    len(texts),
                ),
                "spans": _merge_spans(shard, *hits),
            }
            results.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
            offset += len(texts)
        return pa.concat_arrays(results)

    def _occurrences(self, shard: Words) -> tuple[np.ndarray, pa.Table]:
        """Return each match's document index, first word and end word, plus a table of (`doc`, `item`) pairs."""
        index = FMIndex(
            np.insert(shard.codes + _FIRST_WORD, shard.offsets[1:], _DOCUMENT_END)
        )
        symbol_map = (
            pc.index_in(self.vocabulary, shard.vocabulary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        low, high = index.search(symbol_map[self.codes], self.ends, self.lengths)

        # Identical windows share a suffix array range. Deduplicate them to locate each only once across all items.
        matched = np.flatnonzero(low < high)
        ranges = np.column_stack(
            [low[matched], high[matched] - low[matched], self.lengths[matched]]
        )
        phrases, window_to_phrase = np.unique(ranges, axis=0, return_inverse=True)
        first_rows, n_rows, lengths = phrases.T
        hit_to_phrase = np.repeat(np.arange(len(phrases)), n_rows)
        positions = index.locate(
            first_rows[hit_to_phrase] + positions_within_runs(n_rows)
        )
        doc_starts = lengths_to_offsets(shard.counts + 1)
        doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
        first_words = positions - doc_starts[doc_indices]

        doc_hits = _drop_duplicates(
            pa.table({"phrase": hit_to_phrase, "doc": doc_indices})
        )
        item_hits = pa.table(
            {
                "phrase": window_to_phrase.ravel(),
                "item": self.item_ids.take(self.items[matched]),
            }
        )
        pairs = doc_hits.join(
            _drop_duplicates(item_hits.drop_null()),
            "phrase",
            join_type="inner",
            use_threads=False,
        )
        return np.stack(
            [doc_indices, first_words, first_words + lengths[hit_to_phrase]]
        ), pairs.select(["doc", "item"])


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_spans(
    shard: Words,
    doc_indices: np.ndarray,
    first_words: np.ndarray,
    end_words: np.ndarray,
) -> pa.ListArray:
    """Merge overlapping or adjacent matches into spans. A gap between documents prevents merging across them."""
    order = np.lexsort((first_words, doc_indices))
    doc_starts = lengths_to_offsets(shard.counts + 1)[doc_indices[order]]
    running_max_end = np.maximum.accumulate(doc_starts + end_words[order])
    is_span_start = (
        doc_starts + first_words[order] > np.append(-1, running_max_end)[:-1]
    )
    doc_indices = doc_indices[order[is_span_start]]
    first_words = first_words[order[is_span_start]]
    end_words = (running_max_end - doc_starts)[np.roll(is_span_start, -1)]
    last_word_indices = shard.offsets[doc_indices] + end_words - 1
    fields = {
        "first_word": first_words,
        "end_word": end_words,
        "first_byte": shard.first_bytes[shard.offsets[doc_indices] + first_words],
        "end_byte": shard.first_bytes[last_word_indices]
        + shard.n_bytes[last_word_indices],
    }
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        doc_indices,
        len(shard.counts),
    )
