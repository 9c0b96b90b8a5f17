"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.frames import lookup
from aquagrade.runtime import checkpoint_dataframe


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return (node, root) for every node except the smallest in each component.

    The number of iterations is logarithmic in the length of the longest path. Neighbours are only processed through
    aggregations and salted joins, so high-degree nodes do not cause task skew.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    while True:
        edges = checkpoint_dataframe(edges.filter("node != root").distinct())
        n_edges, n_unconverged = _get_convergence_stats(edges)
        if not n_unconverged:
            return edges
        edges = _small_star(_large_star(edges, n_edges), n_edges)


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count edges and unconverged nodes, which either have multiple roots or are both a child and a root."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS up), struct(root AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("n_up"), F.count("*").alias("n_all")
    )
    return tuple(
        degrees.selectExpr("sum(n_up)", "count_if(n_up > 0 AND n_all > 1)").first()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = lookup(edges, min_roots, ["root"], "node", "left", n_table_rows=n_edges)
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup(
        edges, _min_root_per_node(edges), ["node"], "root", n_table_rows=n_edges
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
