"""Connected components by iterative relinking and pointer jumping (based on Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.runtime.workspace import Workspace


def connected_components(edges: DataFrame, tables: Workspace) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the undirected graph ``edges(a, b)``.

    ``root`` is the smallest node of the component. Edges always point from the larger node to the smaller,
    the edge count never grows, and every iteration is materialised. All steps are partial aggregations or left
    joins, which adaptive query execution can split, so high-degree nodes do not cause task skew.
    """
    pointers = edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    pointers = tables.save(pointers)
    converged = pointers.isEmpty()
    while not converged:
        min_neighbours = pointers.groupBy("node").agg(F.min("root").alias("lowest"))
        # Keep each node's edge to its smallest neighbour and relink its other neighbours to that one.
        needs_relink = F.col("root") != F.col("lowest")
        relinked_df = pointers.join(min_neighbours, "node", "left").select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("child"),
            F.col("lowest").alias("node"),
            needs_relink.alias("moved"),
        )
        shortcut_df = relinked_df.join(min_neighbours, "node", "left").select(
            F.col("child").alias("node"),
            F.coalesce("lowest", "node").alias("root"),
            (F.col("moved") | F.col("lowest").isNotNull()).alias("moved"),
        )
        checkpoint_df = tables.save(
            shortcut_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        pointers = checkpoint_df.drop("moved")
        converged = checkpoint_df.where("moved").isEmpty()
    return pointers
