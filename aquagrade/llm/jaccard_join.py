"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering of the resulting pairs.

Distinct texts are joined on the signatures from `signatures.py`, and candidate pairs are verified on their shingle
sets. Clustering does not need every edge, which matters when one cluster contains much of the corpus. Each text is
first compared with one hub (a representative text) per signature. Pairs that are still in different clusters are
then compared in tiles. Shingles are compared by 64-bit hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.components import find_connected_components
from aquagrade.llm.frames import (
    WORD_PATTERN,
    apply_preserving_columns,
    lookup,
    sortable_doc_id,
    restore_doc_id,
    unique_column_name,
    stored,
    text_digest,
    text_or_empty,
)
from aquagrade.llm.shingles import map_shingle_sets
from aquagrade.llm.signatures import (
    INDEX_SCHEMA,
    build_index_entry,
    is_candidate_pair,
    is_candidate_posting,
)
from aquagrade.runtime import checkpoint_dataframe, session_settings

# Approximate number of postings per tile side when self-joining a signature's posting list.
TILE_ROWS = 512
# Building the index shuffles all text. Without this setting, Spark keeps the shuffle files until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def mark_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add n_shingles and component_id (the smallest id in the connected component) to every row of `docs`.

    Two documents match if their sets of `n_words`-word shingles have a Jaccard similarity of at least `percent` / 100.
    Null, empty and blank texts have no shingles and never match. Duplicate rows get the same result, and rows that
    only share an id are treated as separate documents. Empty input produces an empty result.
    """
    key_col = unique_column_name(docs, "key")
    cluster_col = unique_column_name(docs, "found")
    clusters = _cluster_texts(docs, n_words, percent)
    clusters = clusters.select(
        F.col("digest").alias(key_col),
        F.struct("n_shingles", "component_id").alias(cluster_col),
    )
    joined = lookup(
        docs.withColumn(key_col, text_digest(text_or_empty())),
        clusters,
        [key_col],
        "doc_id",
        "left",
    )
    n_shingles = F.col(cluster_col).n_shingles
    component_id = restore_doc_id(
        F.when(n_shingles > 0, F.col(cluster_col).component_id).otherwise(
            sortable_doc_id()
        )
    )
    return joined.withColumns(
        {"n_shingles": n_shingles, "component_id": component_id}
    ).drop(key_col, cluster_col)


def drop_near_copies(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row with the smallest id per `mark_near_duplicates` cluster, returning exactly the input columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        join_keys = ["digest", "first_id"]
        canonical = (
            _cluster_texts(df, n_words, percent)
            .filter("is_first")
            .select(*join_keys, "is_first")
        )
        keyed = df.withColumns(
            {"digest": text_digest(text_or_empty()), "first_id": sortable_doc_id()}
        )
        return (
            keyed.join(canonical, join_keys, "left")
            .filter(F.col("is_first") | ~text_or_empty().rlike(WORD_PATTERN))
            .dropDuplicates(join_keys)
        )

    return apply_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def find_similar_pairs(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return (doc_id, other_id, similarity) for all similar pairs of distinct texts, using each text's smallest id.

    Unlike the clustering output, this result grows quadratically with the size of the largest near-duplicate cluster.
    """
    index = _build_index(docs, n_words, percent)
    postings = _shared_postings(index, percent).withColumn("root", F.col("node"))
    verified_pairs = _verify_pairs(
        _pairs_across_groups(postings, percent), index, percent
    )
    return verified_pairs.selectExpr(
        "least(id_a, id_b) AS low", "greatest(id_a, id_b) AS high", "similarity"
    ).select(
        restore_doc_id(F.col("low")).alias("doc_id"),
        restore_doc_id(F.col("high")).alias("other_id"),
        "similarity",
    )


def _build_index(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be 1 to 100 percent"
        )
    entries = map_shingle_sets(
        docs, n_words, lambda *args: build_index_entry(*args, percent), INDEX_SCHEMA
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stored(
            entries.withColumn("node", F.monotonically_increasing_id()),
            "signature-index",
        )


def _cluster_texts(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Return digest, first_id, n_shingles, component_id and is_first (true once per cluster) for each distinct text."""
    index = _build_index(docs, n_words, percent)
    indexed = index.filter("signatures IS NOT NULL")
    postings = _shared_postings(indexed, percent)
    hub_pairs = _distinct_pairs(
        postings.filter(is_candidate_pair(postings.posting, postings.hub, percent)),
        "posting",
        "hub",
    )
    roots = find_connected_components(
        _verify_pairs(hub_pairs, indexed, percent).select("a", "b")
    )
    cross_cluster_pairs = _pairs_across_groups(_with_roots(postings, roots), percent)
    roots = find_connected_components(
        _verify_pairs(cross_cluster_pairs, indexed, percent)
        .select("a", "b")
        .union(roots)
    )

    members = _with_roots(
        indexed.select("node", "digest", "first_id", "n_shingles"), roots
    )
    canonical = members.groupBy("root").agg(
        F.min(F.struct("first_id", "digest")).alias("first")
    )
    clustered = lookup(
        members, canonical, ["root"], "node", n_table_rows=indexed.count()
    )
    columns = ("digest", "first_id", "n_shingles")
    return clustered.selectExpr(
        *columns, "first.first_id AS component_id", "first.digest = digest AS is_first"
    ).union(index.filter("signatures IS NULL").selectExpr(*columns, "first_id", "true"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _shared_postings(index: DataFrame, percent: int) -> DataFrame:
    """Return a row (signature, node, posting, hub) for each signature that a text shares with other texts.

    A duplicated passage produces many signatures shared by the same texts. These would all generate the same pairs, so
    only the earliest is kept. Its hub is the text with the fewest rarer tokens, which is the least edited one.
    """
    exploded_signatures = F.inline(
        F.arrays_zip(
            F.col("signatures").alias("signature"),
            "singles_before",
            "combinations_before",
        )
    )
    node_cols = ("node", "n_shingles", "n_own", "parity")
    posting = F.struct("singles_before", "combinations_before", *node_cols).alias(
        "posting"
    )
    postings = index.select(*node_cols, exploded_signatures).select(
        "signature", "node", posting
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("node")).alias("holders"),
        F.min("node").alias("first_holder"),
        F.sum(
            F.col("posting.singles_before") + F.col("posting.combinations_before")
        ).alias("lateness"),
        F.min("posting").alias("hub"),
    )
    earliest = F.min(F.struct("lateness", "signature", "hub")).alias("earliest")
    deduplicated = (
        signature_stats.filter("n_holders > 1")
        .groupBy("n_holders", "holders", "first_holder")
        .agg(earliest)
    )
    hubs = checkpoint_dataframe(
        deduplicated.select("earliest.signature", "earliest.hub")
    )
    shared = lookup(postings, hubs, ["signature"], "node", n_table_rows=hubs.count())
    return checkpoint_dataframe(
        shared.filter(
            is_candidate_posting(shared.posting, shared.hub.singles_before, percent)
        )
    )


def _pairs_across_groups(postings: DataFrame, percent: int) -> DataFrame:
    """Return all cross-cluster candidate pairs. A signature's largest cluster is never compared with itself."""
    cluster_sizes = postings.groupBy("signature", "root").count()
    largest_cluster = F.max(F.struct("count", "root"))
    signature_stats = cluster_sizes.groupBy("signature").agg(
        largest_cluster.alias("largest"), F.sum("count").alias("n")
    )
    signature_stats = checkpoint_dataframe(
        signature_stats.filter("n > largest.count").select(
            "signature",
            F.col("largest.root").alias("main_root"),
            F.ceil((F.col("n") - F.col("largest.count")) / TILE_ROWS).alias("n_rows"),
            F.ceil(F.col("n") / TILE_ROWS).alias("n_columns"),
        )
    )
    members = lookup(
        postings,
        signature_stats,
        ["signature"],
        "node",
        n_table_rows=signature_stats.count(),
    )

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    left_df = members.filter("root != main_root").withColumn(
        "row", assign_tile("n_rows")
    )
    right_df = members.select(
        "signature",
        explode_tiles("n_rows").alias("row"),
        assign_tile("n_columns").alias("column"),
        F.col("posting").alias("other"),
        F.col("root").alias("other_root"),
    )
    joined = left_df.withColumn("column", explode_tiles("n_columns")).join(
        right_df, ["signature", "row", "column"]
    )
    joined = joined.filter("other_root = main_root OR other_root < root")
    return _distinct_pairs(
        joined.filter(is_candidate_pair(F.col("posting"), F.col("other"), percent)),
        "posting",
        "other",
    )


def _distinct_pairs(candidates: DataFrame, *posting_cols: str) -> DataFrame:
    nodes = [F.col(name).node for name in posting_cols]
    pairs = candidates.select(F.greatest(*nodes).alias("a"), F.least(*nodes).alias("b"))
    return checkpoint_dataframe(pairs.filter("a != b").distinct())


def _verify_pairs(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs (a, b) that meet the Jaccard threshold, with id_a, id_b and similarity."""
    endpoints = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    shingle_sets = index.select(
        "node", F.struct("first_id", "n_shingles", "shared").alias("set")
    )
    endpoint_sets = lookup(endpoints, shingle_sets, ["node"], F.struct("a", "b"))
    pair_sets = (
        endpoint_sets.repartition("a", "b")
        .groupBy("a", "b")
        .agg(F.collect_list("set").alias("sets"))
    )
    left, right = F.col("sets")[0], F.col("sets")[1]
    overlap_counts = pair_sets.select(
        "a",
        "b",
        left.first_id.alias("id_a"),
        right.first_id.alias("id_b"),
        (left.n_shingles + right.n_shingles).alias("total"),
        F.explode(
            F.array(F.size(F.array_intersect(left.shared, right.shared)).cast("long"))
        ).alias("common"),
    )
    union_size = F.col("total") - F.col("common")
    return overlap_counts.filter(
        100 * F.col("common") >= percent * union_size
    ).withColumn("similarity", F.col("common") / union_size)
