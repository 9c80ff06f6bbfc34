"""Connected components by iterative graph contraction, without collecting a component on one machine."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lectern.llm.runtime import Materializer
from lectern.operators.joins import join_lookup


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its representative (`leader`): the lowest-hashing of itself and its neighbours."""
    seeded_hash = partial(xxhash64, lit(seed))
    candidate = when(seeded_hash("a") < seeded_hash("b"), col("a")).otherwise(col("b"))
    representative = min_by(candidate, seeded_hash(candidate))
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    return endpoints.groupBy("node").agg(
        representative.alias("leader"), F.count("*").alias("n_rows")
    )


def _relabel_nodes(
    pairs: DataFrame, node_col: str, other_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    joined = join_lookup(
        pairs,
        representatives.withColumnRenamed("node", node_col),
        node_col,
        col(other_col),
    )
    return joined.select(coalesce("leader", node_col).alias(node_col), other_col)


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return the `component` of each `node` in the edge list (`a`, `b`), identified by one of its members.

    Each iteration merges nodes into neighbours chosen by a reseeded hash, which shrinks the graph by a
    constant factor regardless of its topology. Iteration stops when no edges remain.
    """
    edges = store(edges.select("a", "b").distinct())
    assignments = None
    for seed in count():
        representatives = store(_choose_representatives(edges, seed))
        if assignments is None:
            assignments = representatives.select(
                "node", col("leader").alias("component")
            )
        else:
            assignments = _relabel_nodes(
                assignments, "component", "node", representatives
            )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", representatives), "b", "a", representatives
        ).filter("a != b")
        edges = store(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            return assignments
