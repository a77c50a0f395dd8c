"""Tree roots and connected components at any depth, in a logarithmic number of passes.

Each pass is materialized to shared scratch storage, so calling these functions triggers Spark jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from minutebook.operators.keyed import union_by_name
from minutebook.sinks.scratch import materialize_with_metrics

_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, trails: Sequence[str] = ()) -> DataFrame:
    """Find the root of each ``id`` by following ``parent`` pointers.

    Returns ``id``, ``top`` (the root), ``depth`` (distance to the root) and ``beyond`` (the root's
    dangling parent reference, or null). Nodes whose ancestor chain contains a cycle are dropped.
    Each string or array column in ``trails`` is concatenated along the path from the root to the
    node.

    Uses pointer jumping: each row represents a partial path and is joined to its ancestors' paths,
    so the length covered grows fourfold per pass. Resolved rows are not rewritten.
    """
    active = nodes.select(
        "id",
        col("id").alias("top"),
        lit(0).alias("depth"),
        col("parent").alias("beyond"),
        *trails,
        col("parent").isNull().alias("ended"),
    )
    resolved: list[DataFrame] = []
    path_length = 1
    while True:
        ancestors = union_by_name(active, *resolved).select(struct("*").alias("above"))
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, ancestors, trails)
        path_length *= _JUMPS_PER_PASS + 1
        materialized, metrics = materialize_with_metrics(
            active,
            unfinished=count_if(~col("ended")),
            deepest=F.max(when(col("ended"), col("depth"))),
        )
        resolved.append(materialized.where("ended"))
        active = materialized.where("not ended")
        # A longer acyclic chain would have an ancestor that resolved at this pass's depth limit.
        # If there is none, all remaining active rows lead into a cycle.
        if not metrics["unfinished"] or (metrics["deepest"] or 0) < path_length - 2:
            return union_by_name(*resolved).drop("ended")


def _jump_pointers(
    active: DataFrame, ancestors: DataFrame, trails: Sequence[str]
) -> DataFrame:
    """Extend each unresolved path with the ancestor path that starts at its ``beyond``."""
    # Resolved rows join on their own id to avoid skew from many rows sharing one join key.
    join_key = when(col("ended"), col("id")).otherwise(col("beyond"))
    can_extend = ~col("ended") & col("above.id").isNotNull()

    def update_column(name: str, value: Column) -> Column:
        return when(can_extend, value).otherwise(col(name)).alias(name)

    return active.join(ancestors, join_key == col("above.id"), "left").select(
        "id",
        update_column("top", col("above.top")),
        update_column("depth", col("depth") + col("above.depth") + 1),
        update_column("beyond", col("above.beyond")),
        *(
            update_column(column, concat(f"above.{column}", column))
            for column in trails
        ),
        (~can_extend | col("above.ended")).alias("ended"),
    )


def smallest_linked(edges: DataFrame) -> DataFrame:
    """Find connected components of the undirected edges ``(a, b)``, labelled by smallest node.

    Returns ``id`` and ``smallest`` for every node except the smallest in each component.
    Each pass points every node at its smallest lower neighbour and contracts the resulting trees;
    the number of nodes with edges at least halves every two passes.
    """
    components = edges.select(col("a").alias("id"), col("b").alias("smallest")).limit(0)
    while True:
        oriented = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            oriented.where("a <> b").distinct(), left=count("*")
        )
        if not metrics["left"]:
            return components
        forest = edges.groupBy(col("a").alias("id")).agg(F.min("b").alias("parent"))
        root_mapping = find_roots(forest.hint("rebalance")).select(
            "id", col("beyond").alias("smallest")
        )
        components = _remap_column(components, "smallest", root_mapping).unionByName(
            root_mapping
        )
        edges = _remap_column(
            _remap_column(edges, "a", root_mapping), "b", root_mapping
        )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_moved_to"), column, "left")
    return joined.withColumn(column, coalesce("_moved_to", column)).select(df.columns)
