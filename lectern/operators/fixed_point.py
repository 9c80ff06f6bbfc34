"""Fixed-point solver for value = base + weighted sum of neighbor values, over an aggregated graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, raise_error, when

from lectern.operators.joins import broadcast_if_small
from lectern.session import interim_tables, materialize, shuffle_partitions

TOLERANCE = 1e-13
# The scheduling overhead of one iteration is roughly the cost of joining this many rows.
STEP_OVERHEAD_ROWS = 10_000_000


def _eliminate_self_loops(terms: DataFrame) -> DataFrame:
    """Remove self-loops by rewriting x = rest + w * x as x = rest / (1 - w)."""
    is_self_loop = col("other").eqNullSafe(col("node"))
    loop_weight = F.sum(when(is_self_loop, col("weight")).otherwise(0.0)).over(
        Window.partitionBy("node")
    )
    divisor = when(loop_weight < 1, 1 - loop_weight).otherwise(
        raise_error("repeated weighting does not fade")
    )
    return terms.withColumn("weight", col("weight") / divisor).filter(~is_self_loop)


def _substitute_equations(terms: DataFrame) -> DataFrame:
    """Replace each `other` node with its own equation. A null `other` marks the constant term."""
    equations = broadcast_if_small(terms.toDF("other", "beyond", "factor"))
    return (
        terms.repartition(shuffle_partitions(terms.sparkSession), "node")
        .join(equations, "other", "left")
        .groupBy("node", col("beyond").alias("other"))
        .agg(F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight"))
    )


def _update_estimates(terms: DataFrame, estimates: DataFrame) -> DataFrame:
    """Run one fixed-point iteration. `unsettled` is the residual weight of walks that have not terminated."""
    neighbors = broadcast_if_small(
        estimates.select(col("node").alias("other"), "value", "unsettled")
    )
    return (
        terms.join(neighbors, "other", "left")
        .groupBy("node")
        .agg(
            expr("sum(weight * coalesce(value, 1)) AS value"),
            expr("sum(weight * coalesce(unsettled, 0)) AS unsettled"),
            count("*").alias("n_terms"),
        )
    )


def solve(
    nodes: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve for each node's `value`: its `base` plus the sum over its edges of `weight` times `other`'s value.

    `nodes` has columns `node` and `base`. `edges` has `node`, `other` and `weight`, with one row per pair.
    Bases and weights must be non-negative, and powers of the weight matrix must converge to 0. A node
    that cannot reach a positive base gets exactly 0.

    Iteration stops when every node's residual weight is at most `tolerance`, which bounds each error by
    `tolerance` times the largest value. Whenever the accumulated iteration cost reaches the cost of
    substituting the equations into themselves, the solver does so (repeated squaring), doubling the path
    length covered by each later iteration. A walk of a million transitions therefore takes about 25
    iterations on a small graph, while a large sparse graph stays sparse.
    """
    constants = nodes.select("node", col("base").alias("weight"))
    terms = edges.select("node", "other", "weight").unionByName(
        constants, allowMissingColumns=True
    )
    estimates = nodes.selectExpr("node", "0D AS value", "1D AS unsettled")
    accumulated_cost = 0
    with interim_tables(nodes.sparkSession) as store:
        terms = store(_eliminate_self_loops(terms))
        while True:
            estimates = store(_update_estimates(terms, estimates))
            max_residual, total_terms, max_terms_per_node = estimates.selectExpr(
                "max(unsettled)", "sum(n_terms)", "max(n_terms)"
            ).first()
            if (max_residual or 0) <= tolerance:
                return materialize(estimates.select("node", "value"))
            accumulated_cost += total_terms + STEP_OVERHEAD_ROWS
            if accumulated_cost >= total_terms * max_terms_per_node:
                terms, accumulated_cost = (
                    store(_eliminate_self_loops(_substitute_equations(terms))),
                    0,
                )
