"""Exact token counts, and a token length histogram with suffix sums for evaluating any context limit."""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import with_prefix_sums
from cartloom.llm.words import iter_text_chunks
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import materialize

pickle_module_by_value(__name__)

# Pre-tokenization regex for byte-level BPE vocabularies loaded from rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Match long Unicode whitespace runs up to the pre-token boundary. Only Python treats \x1c-\x1f as whitespace.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{10000,}})(?={_WHITESPACE_PATTERN}|\Z)"
)
_SAFE_TEXT_CHARS = 200_000


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens in each full text, returning 0 for null. Special tokens are neither added nor recognised.

    `tokenizer_path` is a `.tiktoken` rank file, a `.json` tokenizer or a SentencePiece `.model`. The file is read on
    the driver and shipped to the executors in the UDF closure.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"Expected a vocabulary that ends in {', '.join(_COUNTER_FACTORIES)}, but got {path.name}."
        )
    counter_factory = _COUNTER_FACTORIES[path.suffix]
    vocabulary = path.read_bytes()

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter_factory(vocabulary)
        for texts in batches:
            decoded = (
                raw.decode(errors="replace")
                for chunk in iter_text_chunks(texts)
                for raw in chunk.to_pylist()
            )
            yield pa.array(map(count, decoded), pa.int64())

    return count_tokens(text)


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct token length `n_tokens` of `text`. Nulls have length 0; duplicates are counted.

    `n_docs` is the number of documents of that length. `docs_at_least` and `tokens_at_least` are inclusive suffix sums.
    `quantile` is the fraction of documents of that length or shorter. `truncated_tokens` is the corpus size after
    truncating every document to that length. `total_docs` and `total_tokens` are the same in every row.
    """
    lengths = docs.select(token_count("text", tokenizer_path).alias("n_tokens"))
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    n_docs = F.col("n_docs")
    tokens = F.col("n_docs") * F.col("n_tokens")
    totals = counts.agg(
        F.zeroifnull(F.sum(n_docs)), F.zeroifnull(F.sum(tokens))
    ).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)

    cumulative = with_prefix_sums(
        counts, [F.desc("n_tokens")], {"longer_docs": n_docs, "longer_tokens": tokens}
    )
    longer_docs = F.col("longer_docs")
    longer_tokens = F.col("longer_tokens")
    return cumulative.select(
        "n_tokens",
        "n_docs",
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + tokens).alias("tokens_at_least"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + longer_docs * F.col("n_tokens")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability `share`, return the smallest `n_tokens` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Report `docs_cut`, `tokens_lost` and `tokens_kept` when documents are truncated to each `context_limit`."""
    limit = F.col("context_limit")
    # Suffix sums decrease with length, so their maximum above a limit is the value at the first length above it.
    n_truncated_docs, tokens_in_truncated_docs = (
        F.zeroifnull(F.max(F.when(F.col("n_tokens") > limit, F.col(name))))
        for name in ("docs_at_least", "tokens_at_least")
    )
    lost = tokens_in_truncated_docs - n_truncated_docs * limit
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            n_truncated_docs.alias("docs_cut"),
            lost.alias("tokens_lost"),
            (F.max("total_tokens") - lost).alias("tokens_kept"),
        )
    )


def _rank_file_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding, unsplit_encoding = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (PRETOKENIZER_PATTERN, r"(?s).+")
    )

    def count(text: str) -> int:
        # The regex lookahead overflows the stack on very long whitespace runs, so these skip pre-tokenization.
        parts = (
            _LONG_WHITESPACE_RUN.split(text) if len(text) > _SAFE_TEXT_CHARS else [text]
        )
        return sum(
            len((unsplit_encoding if i % 2 else encoding).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count


def _json_counter(vocabulary: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}
