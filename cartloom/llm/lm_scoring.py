"""Score whole documents with a GRU language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each document. The most frequent
tokens get a dedicated symbol in the network. All other tokens are hashed by prefix into one of a few hundred pools. The
network predicts the pool, and the token's smoothed count determines its probability within that pool. The probabilities
of all training tokens, plus one unknown token per pool, therefore sum to 1.

Training runs for one epoch. Documents are hash-partitioned into shards of roughly equal size. In each of a few rounds,
one replica of the network is trained per shard and the replicas' weights are averaged (McDonald, Hall and Mann, 2010).
Sharding depends only on the data, so the model is independent of the cluster configuration.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import most_frequent
from cartloom.llm.gru import Architecture, Network
from cartloom.llm.words import (
    to_list_array,
    iter_text_chunks,
    lengths_to_offsets,
    split_words,
)
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import materialize

pickle_module_by_value(__name__)

SMOOTHING = 0.1

_END_TOKEN = b""
_POOL_PREFIX_BYTES = 3
_MAX_BROADCAST_TOKEN_BYTES = 64
_FIXED_POINT_SCALE = 2.0**48
_ENCODED_SCHEMA = "symbols binary, n_tokens long, n_known long, log_counts double, log_shares double, rare array<binary>"


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    `shipped_tokens` sets how many token counts are sent with each task. The remaining counts are looked up with a
    join, which gives the same result.
    """

    architecture: Architecture = Architecture()
    n_waves: int = 4
    shard_tokens: int = 1 << 20
    learning_rate: float = 0.02
    shipped_tokens: int = 1 << 18
    seed: int = 42


class _Vocabulary(NamedTuple):
    """Frequent tokens (end token first) and their counts, the top tokens' dedicated symbols, and the hash pools."""

    tokens: pa.LargeBinaryArray
    counts: np.ndarray
    own_symbols: np.ndarray
    pool_symbols: np.ndarray
    pool_masses: np.ndarray

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's symbols, sums over its frequent tokens, and the `rare` tokens that still need counts."""
        chunks = [
            (
                pa.concat_arrays([words.vocabulary, self.tokens[:1]]),
                words.codes,
                words.counts + 1,
            )
            for words in map(split_words, iter_text_chunks(texts))
        ]
        # Each index_in call rehashes all the frequent tokens, so look up all chunks in a single call.
        ranks = (
            pc.index_in(pa.chunked_array([chunk[0] for chunk in chunks]), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        ranks = np.split(ranks, np.cumsum([len(chunk[0]) for chunk in chunks]))
        return pa.concat_arrays(
            [
                self._encode_chunk(*chunk, chunk_ranks)
                for chunk, chunk_ranks in zip(chunks, ranks)
            ]
        )

    def _encode_chunk(
        self,
        chunk_vocab: pa.LargeBinaryArray,
        word_codes: np.ndarray,
        n_tokens: np.ndarray,
        ranks: np.ndarray,
    ) -> pa.StructArray:
        codes = np.insert(
            word_codes, np.cumsum(n_tokens - 1), len(chunk_vocab) - 1
        ).astype(np.intp)
        offsets = lengths_to_offsets(n_tokens)
        pools = _assign_pools(chunk_vocab, len(self.pool_symbols))
        is_rare = ranks < 0
        is_pooled = (ranks < 0) | (ranks >= len(self.own_symbols))
        symbols = np.where(
            is_pooled,
            self.pool_symbols[pools],
            self.own_symbols.take(ranks, mode="clip"),
        )
        log_counts = np.where(is_rare, 0, np.log10(self.counts[ranks] + SMOOTHING))
        token_stats = {
            "n_known": (~is_rare & (self.counts[ranks] > 0)).astype(np.int64),
            "log_counts": log_counts,
            "log_shares": np.where(
                is_pooled, log_counts - np.log10(self.pool_masses[pools]), 0
            ),
        }
        buffers = [
            None,
            pa.py_buffer((2 * offsets).astype(np.int32)),
            pa.py_buffer(symbols.astype("<u2")[codes]),
        ]
        rare_indices = np.flatnonzero(is_rare[codes])
        fields = {
            "symbols": pa.Array.from_buffers(pa.binary(), len(n_tokens), buffers),
            "n_tokens": n_tokens,
            **{
                name: np.add.reduceat(values[codes], offsets[:-1])
                for name, values in token_stats.items()
            },
            "rare": to_list_array(
                chunk_vocab.take(codes[rare_indices]),
                np.searchsorted(offsets, rare_indices, "right") - 1,
                len(n_tokens),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class RecurrentLanguageModel:
    """Language model trained on the full `text` of the `docs` rows where `learn_from` is true, including duplicates."""

    def __init__(
        self,
        docs: DataFrame,
        learn_from: Column | None = None,
        training: TrainingConfig = TrainingConfig(),
    ):
        if (
            not 8
            <= training.architecture.n_symbols
            <= min(1 << 16, training.shipped_tokens)
        ):
            raise ValueError(
                "The network needs from 8 to 65,536 symbols, and no more than the shipped tokens."
            )
        is_train = F.lit(True) if learn_from is None else learn_from.eqNullSafe(True)
        partial_counts = (
            docs.filter(is_train)
            .select("text")
            .mapInArrow(_count_tokens, "token binary, n long")
        )
        # Counts are already pre-aggregated in each task, so repartition first to skip Spark's map-side aggregation.
        self._counts = materialize(
            partial_counts.repartition("token")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        self.n_tokens, self.n_distinct = self._counts.agg(
            F.zeroifnull(F.sum("n")), F.count("*")
        ).first()

        self._vocabulary, frequencies = _build_vocabulary(self._counts, training)
        self._corpus = self._encode(docs, is_train)
        end_symbol = self._vocabulary.own_symbols[0]
        initial_network = Network.untrained(
            training.architecture, end_symbol, frequencies, training.seed
        )
        self.network = _train(
            initial_network,
            self._corpus.filter("NOT held_out"),
            self.n_tokens,
            training,
        )

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score each row of `docs` (`doc_id`, `text`), defaulting to the DataFrame the model was built from.

        `score` is the log10 probability of the full text. `base_score` is the same under a unigram baseline, where a
        token with training count c has probability (c + 0.1) / (N + 0.1 * (V + 1)), N is `train_tokens` and V is the
        number of distinct training tokens. `n_known` counts how many of the `n_tokens` have c > 0, and `held_out`
        flags rows that were excluded from training.

        Null or empty text consists of only the end token. With an empty training set, all tokens are unknown and base
        scores are 0.
        """
        encoded = self._corpus if docs is None else self._encode(docs, F.lit(False))
        network = self.network

        @F.arrow_udf("double")
        def score_sequences(sequences: pa.Array) -> pa.Array:
            starts = lengths_to_offsets(pc.binary_length(sequences).to_numpy() // 2)[
                :-1
            ]
            symbols = np.frombuffer(b"".join(sequences.to_pylist()), "<u2")
            return pa.array(network.log_likelihoods(symbols, starts) / math.log(10))

        # The counts have one row per token, so they are not skewed. A shuffle hash join avoids sorting the occurrences.
        rare_token_stats = (
            encoded.select("row", F.explode("rare").alias("token"))
            .join(self._counts.hint("shuffle_hash"), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
            )
        )
        scored = encoded.withColumns(
            {"of_symbols": score_sequences("symbols"), "n_rare": F.size("rare")}
        )
        rare_log_counts = F.col("n_rare") * math.log10(SMOOTHING) + F.zeroifnull("gain")
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return scored.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("of_symbols") + F.col("log_shares") + rare_log_counts).alias(
                "score"
            ),
        )

    def _encode(self, docs: DataFrame, is_train: Column) -> DataFrame:
        vocabulary = self._vocabulary

        @F.arrow_udf(_ENCODED_SCHEMA)
        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.encode(texts)

        encoded = docs.select(
            "doc_id", (~is_train).alias("held_out"), encode("text").alias("encoded")
        )
        # Materialize the row IDs immediately so that a task retry cannot assign different ones.
        row_id = F.monotonically_increasing_id().alias("row")
        return materialize(encoded.select("doc_id", "held_out", "encoded.*", row_id))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [pa.table({"token": [_END_TOKEN], "n": [len(batch)]})]
        for words in map(split_words, iter_text_chunks(batch["text"])):
            partial_counts.append(
                pa.table(
                    {
                        "token": words.vocabulary.cast(pa.binary()),
                        "n": np.bincount(words.codes),
                    }
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _build_vocabulary(
    counts: DataFrame, training: TrainingConfig
) -> tuple[_Vocabulary, np.ndarray]:
    """Return the vocabulary and each symbol's smoothed frequency. Symbols are numbered by descending frequency."""
    n_pools = training.architecture.n_symbols // 8
    n_dedicated = training.architecture.n_symbols - n_pools
    word_counts = counts.filter(
        F.octet_length("token").between(1, _MAX_BROADCAST_TOKEN_BYTES)
    )
    top_tokens = (
        word_counts.orderBy(F.desc("n"), "token")
        .limit(n_dedicated)
        .union(most_frequent(word_counts, training.shipped_tokens))
    )
    top_tokens = (
        top_tokens.distinct()
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )

    pool = F.when(
        F.octet_length("token") > 0,
        F.crc32(F.substring("token", 1, _POOL_PREFIX_BYTES)) % n_pools,
    )
    pool_counts = np.zeros(n_pools)
    pool_sizes = np.zeros(n_pools)
    n_end_tokens = 0
    for pool_id, n, size in (
        counts.groupBy(pool).agg(F.sum("n"), F.count("*")).collect()
    ):
        if pool_id is None:
            n_end_tokens = n
        else:
            pool_counts[pool_id], pool_sizes[pool_id] = n, size

    tokens = pa.array([_END_TOKEN, *top_tokens["token"].to_pylist()], pa.large_binary())
    token_counts = np.append(n_end_tokens, top_tokens["n"].to_numpy())
    dedicated_masses = token_counts[:n_dedicated] + SMOOTHING
    excluded_masses = np.bincount(
        _assign_pools(tokens[1:n_dedicated], n_pools), dedicated_masses[1:], n_pools
    )
    pool_masses = (
        np.maximum(pool_counts + SMOOTHING * pool_sizes - excluded_masses, 0)
        + SMOOTHING
    )

    masses = np.concatenate(
        [
            pool_masses,
            dedicated_masses,
            np.full(n_dedicated - len(dedicated_masses), 1e-9),
        ]
    )
    frequency_order = np.argsort(-masses, kind="stable")
    pool_symbols, dedicated_symbols = np.split(
        np.argsort(frequency_order)[: n_pools + len(dedicated_masses)], [n_pools]
    )
    return (
        _Vocabulary(tokens, token_counts, dedicated_symbols, pool_symbols, pool_masses),
        masses[frequency_order],
    )


def _assign_pools(tokens: pa.LargeBinaryArray, n_pools: int) -> np.ndarray:
    prefixes = pc.binary_slice(tokens, 0, _POOL_PREFIX_BYTES).dictionary_encode()
    prefix_pools = np.array(
        [zlib.crc32(prefix) % n_pools for prefix in prefixes.dictionary.to_pylist()],
        np.int64,
    )
    return prefix_pools[prefixes.indices.to_numpy()]


def _train(
    network: Network, encoded: DataFrame, n_tokens: int, training: TrainingConfig
) -> Network:
    n_shards = training.n_waves * max(
        1, math.ceil(n_tokens / (training.n_waves * training.shard_tokens))
    )
    sharded_docs = encoded.select(
        "symbols", F.xxhash64("doc_id", "symbols").alias("draw")
    )
    sharded_docs = sharded_docs.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    lr_schedule = np.linspace(
        training.learning_rate, training.learning_rate / 10, training.n_waves + 1
    )
    for round_index in range(training.n_waves):
        shards = sharded_docs.filter(F.col("shard") % training.n_waves == round_index)
        shards = shards.repartition(
            n_shards // training.n_waves, "shard"
        ).sortWithinPartitions("shard", "draw")
        network = _train_and_average(
            network, shards, n_tokens, *lr_schedule[round_index : round_index + 2]
        )
    return network


def _train_and_average(
    network: Network, shards: DataFrame, n_tokens: int, start_lr: float, end_lr: float
) -> Network:
    """Train one replica per shard and average their parameters, weighted by token count.

    Fixed-point sums make the result independent of aggregation order.
    """

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(network.weights) + 1, np.int64)
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            symbols = np.frombuffer(b"".join(row["symbols"] for row in rows), "<u2")
            weights = np.append(
                network.trained_on(symbols, start_lr, end_lr).weights, 1.0
            )
            sums += np.rint(
                weights * (_FIXED_POINT_SCALE * len(symbols) / n_tokens)
            ).astype(np.int64)
        if sums[-1]:
            yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    partial_sums = shards.mapInArrow(train_shards, "place long, total long")
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
    return (
        network.with_weights((totals[:-1] / totals[-1]).astype(np.float32))
        if len(totals)
        else network
    )
