"""Iterative graph computations on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from clickloom.operators.joins import join_salted
from clickloom.workspace import materialize, temporary_folder

_ITERATIONS_PER_PLAN = 5


def propagate(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Iterate ``value[target] = base[target] + sum(weight * value[source])`` for all nodes at once.

    ``nodes`` has ``node``, ``base`` and the initial ``value``; ``edges`` has ``source``,
    ``target`` and ``weight``. Returns ``nodes`` with the final ``value``.
    """
    indexed_nodes = _assign_node_ids(nodes)
    indexed_edges = _join_edge_endpoints(edges, indexed_nodes).select(
        "source.id", "target.id", "weight"
    )
    return (
        indexed_nodes.drop("value")
        .join(_propagate_values(indexed_nodes, indexed_edges, iterations), "id")
        .drop("id")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` in ``iterations`` steps, starting at 1/n.

    Dangling nodes distribute their score evenly across all nodes. Scores sum to 1, so a single sum
    per iteration gives the mass not propagated along edges, which is redistributed uniformly.
    """
    indexed_nodes = _assign_node_ids(
        edges.select(col("source").alias("node"), "weight")
        .unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("leaving"))
    )
    node_count = max(indexed_nodes.count(), 1)
    transition_weight = (damping * col("weight") / col("source.leaving")).alias("share")
    transitions = _join_edge_endpoints(edges, indexed_nodes).select(
        "source.id", col("target.id").alias("to"), transition_weight
    )
    inflow = indexed_nodes.select("id", lit(0.0).alias("inflow"))
    score = lit(1 / node_count)
    with temporary_folder(nodes.sparkSession) as temp_dir:
        transitions = materialize(transitions, f"{temp_dir}/flows")
        for iteration in range(iterations):
            contributions = transitions.join(inflow, "id", "left").select(
                "to", col("share") * score
            )
            totals = contributions.toDF("id", "passed").groupBy("id").sum("passed")
            inflow = materialize(totals.toDF("id", "inflow"), f"{temp_dir}/{iteration}")
            total_inflow = inflow.agg(F.sum("inflow")).first()[0] or 0.0
            score = coalesce("inflow", lit(0.0)) + (1 - total_inflow) / node_count
        return materialize(
            indexed_nodes.join(inflow, "id", "left").select(
                "node", score.alias("score")
            )
        )


def connected_components(edges: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations rather than n.
    The result is materialized, in ``output_dir`` if given.
    """
    endpoints = ("source", "target")
    oriented_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    with temporary_folder(edges.sparkSession) as temp_dir:
        oriented_edges, iteration = materialize(oriented_edges, f"{temp_dir}/edges"), 0
        while not _is_star_forest(oriented_edges):
            iteration += 1
            oriented_edges = materialize(
                _small_star(_large_star(oriented_edges)), f"{temp_dir}/{iteration}"
            )
        members = oriented_edges.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        return materialize(
            members.withColumnRenamed("low", "component").distinct(), output_dir
        )


def _assign_node_ids(nodes: DataFrame) -> DataFrame:
    return materialize(nodes.withColumn("id", monotonically_increasing_id()))


def _join_edge_endpoints(edges: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Replace each edge endpoint with a struct of that node's attributes."""
    for endpoint in ("source", "target"):
        node_attributes = indexed_nodes.select(
            "node", struct(*indexed_nodes.drop("node").columns).alias(endpoint)
        )
        edges = (
            edges.withColumnRenamed(endpoint, "node")
            .join(node_attributes, "node")
            .drop("node")
        )
    return edges


def _propagate_values(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return the final ``value`` per ``id``. ``edges`` columns are source id, target id and weight."""
    base = nodes.select("id", col("base").alias("value"))
    values = nodes.select("id", "value")
    with temporary_folder(nodes.sparkSession) as temp_dir:
        edges = materialize(edges.toDF("id", "target", "weight"), f"{temp_dir}/flows")
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
                values = materialize(values, f"{temp_dir}/{iteration}")
            contributions = values.join(edges, "id").select(
                "target", col("weight") * col("value")
            )
            values = (
                base.union(contributions)
                .groupBy("id")
                .agg(F.sum("value").alias("value"))
            )
        return materialize(values)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_salted(edges, min_neighbours, ["low"], col("high"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(child_node.alias("high"), col("lowest").alias("low"))
        .filter(col("high") != col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(posexplode(array("high", "low")).alias("side", "node"))
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("side").alias("side"))
        .filter((col("side") == 0) & (col("links") > 1))
        .isEmpty()
    )
