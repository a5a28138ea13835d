"""Connected components of an edge list, using hooking and pointer jumping.

Each component is a tree rooted at its smallest node. In each iteration, a root with edges to smaller roots hooks
onto the smallest, and pointer jumping then points every node at a root. Both take a logarithmic number of steps.
Each step is a staged aggregation or join, so no task holds a whole component and the lineage stays bounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import stage


def find_connected_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return the ``root`` of every non-root ``node``, given edges between nodes ``a`` and ``b``.

    Pass a previous result as ``roots`` to update it incrementally with the new edges.
    """
    while True:
        edges = stage(_contract_edges(edges, roots))
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        if edges.isEmpty():
            return stage(parents) if roots is None else roots
        roots = _compress_paths(
            stage(parents if roots is None else roots.unionByName(parents))
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Add ``output_col`` with the root of each node in ``node_col``."""
    joined = skew_aware_join(df, roots.toDF(node_col, "found_root"), [node_col], "left")
    return joined.withColumn(output_col, F.coalesce("found_root", node_col)).drop(
        "found_root"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is not None:
        edges = with_root(with_root(edges, roots, "a", "a"), roots, "b", "b")
    return edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = with_root(parents, parents, "root", "further")
        if grandparents.where("further != root").isEmpty():
            return parents
        parents = stage(grandparents.select("node", F.col("further").alias("root")))
