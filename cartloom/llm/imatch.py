"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004), in plain Spark SQL."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import broadcast_if_small
from cartloom.sources.store import materialize

# Document frequency from 1/2,000 to 1/5: more frequent terms are uninformative, and rarer ones are mostly noise.
IDF_BAND = (math.log(5), math.log(2000))

# Fraction of the lexicon sampled into each random subset. Edits to terms outside a subset leave its signature intact,
# so large subsets detect near-duplicates, while small subsets of varying size measure weaker similarity.
NEAR_COPY_SHARES = (2 / 3,) * 10
GRADED_SHARES = tuple(2 ** (-4 - step / 6) for step in range(31))

_SEPARATOR = "."
_SHINGLE_WORDS = 5


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each `term` whose `idf`, ln(documents / documents with the term), is within `idf_band` (inclusive).

    A group of exact or near-duplicates counts as one document; otherwise a large group would push all its terms out of
    the band. Rows are grouped by the MinHash of their `text`, and each of a group's n rows has weight 1 / n.
    """
    hashed = docs.select(
        _tokenise(F.coalesce("text", F.lit(""))).alias("words")
    ).withColumn("group", _min_hash("words"))
    group_sizes = materialize(hashed.groupBy("group").agg(F.count("*").alias("n")))
    # Decimal sums are order-independent, and rounding restores each group's total weight to exactly 1.
    weight = (1 / F.coalesce("n", F.lit(1))).cast("decimal(19, 18)")
    idf = F.log(
        F.try_divide(
            F.lit(group_sizes.count()), F.round(F.sum("weight"), 8).cast("double")
        )
    )
    term_idfs = (
        hashed.join(broadcast_if_small(group_sizes.filter("n > 1")), "group", "left")
        .withColumn("weight", weight)
        .select("weight", F.explode_outer(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(idf.alias("idf"))
    )
    return materialize(
        term_idfs.filter((F.col("term") != "") & F.col("idf").between(*idf_band))
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    keep: Sequence[str] = (),
    subset_shares: Sequence[float] = GRADED_SHARES,
    min_terms: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return one row per row of `docs`, with its `keys`, the `keep` columns and the `fingerprint` of its `text`.

    Terms are the distinct lower-cased runs of letters, marks, digits and underscores. A fingerprint is a dot-separated
    list of signatures. The first hashes the sorted terms found in the lexicon. Each subsequent signature hashes the
    terms in one random lexicon subset, and is empty if there are none. A text with fewer than `min_terms` lexicon
    terms falls back to all its terms, for the subsets too, so it matches its near-duplicates without colliding with
    every other such text. The first signature hashes the raw text only if there are no terms at all. Null text is
    treated as empty.

    Identical texts have identical fingerprints under the same lexicon. No shuffle is needed if `docs` is already
    partitioned by a subset of `keys` and the lexicon is small enough to broadcast.
    """

    def build_entries(term: Column) -> Column:
        return _lexicon_entries(term, subset_shares, seed)

    lookup = materialize(
        lexicon.select(
            F.col("term").alias("_term"), build_entries(F.col("term")).alias("_entries")
        )
    )
    text = F.coalesce("text", F.lit(""))
    tokenised = docs.select(
        *keys,
        F.xxhash64(text, F.to_json(F.struct(*keys, *keep))).alias("_row"),
        F.struct(text.alias("_text"), *keep).alias("_kept"),
        _distinct_terms(text).alias("_terms"),
    )
    # Only a document's first term carries the passthrough columns. Counting first terms gives the duplicate row count.
    is_first = F.col("_place") == 0
    in_lexicon = F.col("_entries").isNotNull()
    doc_entries = (
        tokenised.select(
            *keys,
            "_row",
            "_kept",
            F.posexplode_outer("_terms").alias("_place", "_term"),
        )
        .withColumn("_kept", F.when(is_first, F.col("_kept")))
        .join(broadcast_if_small(lookup), "_term", "left")
        .filter(is_first | in_lexicon)
        .groupBy("_row", *keys)
        .agg(
            F.first("_kept", ignorenulls=True).alias("_kept"),
            F.count_if(is_first).cast("int").alias("_copies"),
            F.array_distinct(F.collect_list("_entries")).alias("_entries"),
        )
    )
    fallback_entries = F.transform(
        F.array_remove(_distinct_terms("_kept._text"), ""), build_entries
    )
    entries = F.when(
        F.size("_entries") < max(min_terms, 1), fallback_entries
    ).otherwise(F.col("_entries"))

    # A single sort orders the terms of all subsets and places each subset's terminator after its terms.
    n_signatures = len(subset_shares) + 1
    terminators = ",".join(
        f"{_format_subset_tag(subset)};" for subset in range(n_signatures)
    )
    sorted_entries = F.sort_array(
        F.split(F.concat_ws(",", entries, F.lit(terminators)), ",")
    )
    parts = F.slice(F.split(F.array_join(sorted_entries, ","), ";"), 1, n_signatures)

    def compute_signature(part: Column, subset: Column) -> Column:
        return F.hex(
            F.when(part.contains(":"), F.xxhash64(part)).when(
                subset == 0, F.xxhash64("_kept._text")
            )
        )

    fingerprint = F.array_join(
        F.transform(parts, compute_signature), _SEPARATOR, null_replacement=""
    )
    deduplicated = doc_entries.select(
        *keys, "_kept", "_copies", fingerprint.alias("_fingerprint")
    )
    return deduplicated.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(
        *keys,
        *[F.col("_kept")[name].alias(name) for name in keep],
        F.col("_fingerprint").alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of signatures that match, ignoring those empty on both sides. Null if either is null."""
    left, right = (
        F.split(fingerprint, f"[{_SEPARATOR}]") for fingerprint in (left, right)
    )
    matches = F.array_compact(
        F.zip_with(left, right, lambda a, b: F.when((a != "") | (b != ""), a == b))
    )
    return F.array_size(F.array_remove(matches, False)) / F.array_size(matches)


def _tokenise(text: Column | str) -> Column:
    return F.split(F.lower(text), r"\P{javaUnicodeIdentifierPart}++")


def _distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms, which may include an empty string. Non-null text yields at least one element."""
    return F.array_distinct(_tokenise(text))


def _min_hash(words_col: str) -> Column:
    """Return the MinHash of the word shingles. Two texts collide with probability equal to their Jaccard similarity."""

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            *[F.get(words_col, start + offset) for offset in range(_SHINGLE_WORDS)]
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words_col) - _SHINGLE_WORDS, F.lit(0))
    )
    return F.array_min(F.transform(starts, hash_shingle))


def _lexicon_entries(term: Column, shares: Sequence[float], seed: int) -> Column:
    """Return comma-separated `<subset>:<term>` entries for the full lexicon (0) and each subset containing the term."""
    entries = []
    for subset, share in enumerate([1.0, *shares]):
        sample_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(subset), term), 32
        )
        entries.append(
            F.when(
                sample_hash < share * 2**32,
                F.concat(F.lit(f"{_format_subset_tag(subset)}:"), term),
            )
        )
    return F.concat_ws(",", *entries)


def _format_subset_tag(subset: int) -> str:
    if subset > 99:
        raise ValueError("At most 99 subsets of the lexicon are supported.")
    return f"{subset:02d}"
