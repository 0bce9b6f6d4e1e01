"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

1. Compute all document signatures in one scan. All documents with the same shingle set collapse into one node.
2. Compare nodes that share an LSH bucket using their 128-byte odd sketches. Nodes that match, directly or
   transitively, form a candidate cluster.
3. Fetch the text only for nodes in a candidate cluster, and link them by exact Jaccard similarity.

Bucket sizes are not capped, and no step produces a row per pair; see `cartloom.llm.tiles`.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize_narrow,
    unique_column_name,
)
from cartloom.llm.minhash import SIGNATURE_SCHEMA, JaccardMatcher
from cartloom.llm.tiles import connect_within_groups
from cartloom.sources.store import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_DOCUMENTS = 512

# When comparing full texts, a document occupies one slot in its block per this many shingles.
_SHINGLES_PER_PLACE = 1024


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least `threshold`.
    `component_id` is the smallest ID in the document's connected component, and `kept` is true if it equals `doc_id`.
    There are no false positive links, and the false negative probability is at most about one in a million.

    Text that is null or has no words has an empty shingle set and no links. Duplicate rows each get an output row. Null
    IDs sort last. `block_documents` bounds memory use per task and does not affect the result.
    """
    classes = _assign_duplicate_classes(
        docs, JaccardMatcher(shingle_words, threshold), block_documents
    )
    component_id = F.coalesce("winner.doc_id", "key.doc_id")
    is_canonical = component_id.eqNullSafe(F.col("key.doc_id"))
    return classes.select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest ID from each class of `near_duplicate_classes`.

    Exactly one row is kept per class, even with null IDs or identical rows. Rows with no words are always kept.
    """
    classes = _assign_duplicate_classes(
        docs, JaccardMatcher(shingle_words, threshold), block_documents
    ).filter("n_shingles > 0")
    key_counts = classes.groupBy(
        "key", (F.col("key") == F.col("winner")).alias("wins")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT wins OR count > 1"))
    key_col = unique_column_name(docs, "key")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys.select(F.col("key").alias(key_col))),
            document_key() == F.col(key_col),
            how,
        )

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    if not duplicate_keys.filter("wins").count():
        return unique_docs
    canonical_copies = (
        filter_by_keys(duplicate_keys.filter("wins"), "left_semi")
        .select(document_key(), F.struct("*"))
        .toDF("key", "row")
    )
    return unique_docs.union(
        canonical_copies.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _assign_duplicate_classes(
    docs: DataFrame, matcher: JaccardMatcher, block_documents: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `winner` (its class's canonical key, or null if it has no shingles)."""

    @F.arrow_udf(SIGNATURE_SCHEMA)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return matcher.signatures(texts)

    keyed_docs = docs.select(document_key().alias("key"), "text")
    signatures = materialize(
        keyed_docs.select("key", compute_signatures("text").alias("signature")).select(
            "key", "signature.*"
        )
    )
    distinct_signatures = signatures.filter("n_shingles > 0").dropDuplicates(["digest"])
    nodes = materialize(
        distinct_signatures.withColumn("node", F.monotonically_increasing_id())
    )

    checkpoint = partial(materialize_narrow, max_rows=signatures.count())
    buckets = _prune_large_buckets(
        _find_candidate_buckets(nodes), nodes, keyed_docs, matcher, block_documents
    )
    buckets = buckets.select("group", "node", F.lit(1 / block_documents).alias("load"))
    candidate_clusters = connect_within_groups(
        buckets, nodes.select("node", "n_shingles", "sketch"), matcher.may_resemble
    )

    load = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE) / block_documents, F.lit(0.5)
    )
    candidates = candidate_clusters.union(
        candidate_clusters.select("root", "root").distinct()
    ).join(nodes, "node")
    candidates = checkpoint(
        candidates.select(
            F.col("root").alias("group"), "node", load.alias("load"), "key"
        )
    )
    components = connect_within_groups(
        candidates,
        materialize(_get_node_texts(candidates, keyed_docs)),
        matcher.resemble,
    )

    roots = checkpoint(
        nodes.join(components, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
    )
    members = checkpoint(
        signatures.join(roots, "digest", "left").select("key", "n_shingles", "root")
    )
    canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key.alias("winner")
    return members.join(
        checkpoint(members.groupBy("root").agg(canonical_key)), "root", "left"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `node`s of each bucket (`group`) with `size` >= 2, deduplicating buckets with identical members."""
    memberships = nodes.select("node", F.explode("buckets").alias("group"))
    candidate_buckets = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster"))
        .filter("size > 1")
        .groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
        .drop("roster")
    )
    checkpoint = partial(
        materialize_narrow,
        max_rows=nodes.agg(F.zeroifnull(F.sum(F.size("buckets")))).first()[0],
    )
    return checkpoint(
        memberships.join(broadcast_if_small(checkpoint(candidate_buckets)), "group")
    )


def _prune_large_buckets(
    buckets: DataFrame,
    nodes: DataFrame,
    keyed_docs: DataFrame,
    matcher: JaccardMatcher,
    block_documents: int,
) -> DataFrame:
    """Remove nodes from large buckets where they provably have no match, such as pages that only share a template.

    A shingle is private if it occurs in only one node across all large buckets. The private shingles of two nodes count
    towards their union but not their intersection, which gives an upper bound on a node's similarity to any other node
    in the bucket.
    """
    large_buckets = buckets.filter(F.col("size") > block_documents)
    if not large_buckets.count():
        return buckets

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return matcher.shingles(texts)

    checkpoint = partial(materialize_narrow, max_rows=buckets.count())
    large_bucket_nodes = checkpoint(
        nodes.join(large_buckets, "node", "left_semi").select(
            "node", "key", "n_shingles"
        )
    )
    private_counts = (
        _get_node_texts(large_bucket_nodes, keyed_docs)
        .select("node", F.explode_outer(compute_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    large_buckets = checkpoint(
        large_buckets.join(
            large_bucket_nodes.join(private_counts, "node", "left").fillna(
                0, "private"
            ),
            "node",
        ).drop("key")
    )
    min_private_counts = checkpoint(
        large_buckets.groupBy("group").agg(F.min("private").alias("fewest"))
    )
    n_shingles = F.col("n_shingles")
    threshold = matcher.threshold
    can_match = threshold.denominator * (
        n_shingles - F.col("private")
    ) >= threshold.numerator * (n_shingles + F.col("fewest"))
    pruned_buckets = (
        large_buckets.join(min_private_counts, "group")
        .filter(can_match)
        .select(buckets.columns)
    )
    return checkpoint(
        buckets.filter(F.col("size") <= block_documents).union(pruned_buckets)
    )


def _get_node_texts(nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Look up the `text` of each `node`."""
    node_keys = broadcast_if_small(nodes.select("node", "key"))
    return (
        keyed_docs.join(node_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
