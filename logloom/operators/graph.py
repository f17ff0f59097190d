"""Graph algorithms implemented as joins over an edge list with non-null ``source`` and ``target``.

Each algorithm iterates until convergence and checkpoints its state to the shared scratch directory.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import skew_join
from logloom.sources.scratch import write_scratch

_RANK_CHECKPOINT_INTERVAL = 6


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    return edges.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))",
        *(name for name in edges.columns if name not in ("source", "target")),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (source, target, distance) for all pairs connected by a path of one or more edges.

    Each iteration extends the longest known paths by all known paths, doubling the search
    depth. A node is reachable from itself only if it lies on a cycle.
    """
    paths = edges.select("source", "target", F.lit(1).alias("distance"))
    depth = 1
    while True:
        shortest = paths.groupBy("source", "target").agg(
            F.min("distance").alias("distance")
        )
        known_paths, metrics = write_scratch(shortest, longest=F.max("distance"))
        if metrics["longest"] != depth:
            return known_paths
        prefixes = known_paths.filter(F.col("distance") == depth).selectExpr(
            "source", "target AS via"
        )
        suffixes = known_paths.selectExpr(
            "source AS via", "target", f"distance + {depth} AS distance"
        )
        paths = known_paths.unionByName(prefixes.join(suffixes, "via").drop("via"))
        depth *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node with an edge to another. Edges are undirected.

    A component is labelled with an arbitrary member node. Each iteration relabels every node with
    its first neighbour in a random order and drops the resulting self-loops, so the graph shrinks
    by a constant factor regardless of its diameter (randomised contraction, Bögeholz, Brand and
    Todor 2020). On alternate iterations a node cannot keep its own label, which merges all the
    leaves of a star at once.
    """
    label_mappings = []
    for iteration in count():
        edges, metrics = write_scratch(
            add_reverse_edges(edges.filter("source != target")).distinct()
        )
        if not metrics["rows"]:
            break
        candidate = F.struct(
            F.xxhash64("target", F.lit(iteration)), F.col("target").alias("name")
        )
        if iteration % 2 == 0:
            own_label = F.struct(
                F.xxhash64("source", F.lit(iteration)), F.col("source").alias("name")
            )
            candidate = F.least(candidate, own_label)
        min_labels = edges.groupBy(F.col("source").alias("node")).agg(
            F.min(candidate).alias("first")
        )
        label_mapping = min_labels.selectExpr("node", "first.name AS component")
        label_mappings.append(label_mapping)
        for endpoint in ("source", "target"):
            edges = skew_join(
                edges.withColumnRenamed(endpoint, "node"), label_mapping, "node"
            )
            edges = edges.drop("node").withColumnRenamed("component", endpoint)

    components = edges.selectExpr("source AS node", "target AS component")
    for label_mapping in reversed(label_mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = label_mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (node, neighbours, score) for an undirected graph with positive edge ``weight``.

    Each edge must be listed once. Iteration stops when every node's residual is below
    ``tolerance`` times the teleport probability, which bounds every score's relative error by
    ``tolerance``. Several iterations reuse one shuffle of the edges, where hot keys can be split.
    """
    edges, _ = write_scratch(edges)
    edges = add_reverse_edges(edges)
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    indexed_nodes = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes, totals = write_scratch(indexed_nodes, strength=F.sum("strength"))
    teleport_prob = (1 - damping) / max(totals["rows"], 1)
    initial_score = teleport_prob + damping * F.col("strength") / F.lit(
        totals["strength"]
    )
    ranks = nodes.select(
        F.col("id").alias("source"),
        initial_score.alias("score"),
        initial_score.alias("earlier"),
    )

    transitions, _ = write_scratch(_build_transitions(edges, nodes))
    while True:
        for _ in range(_RANK_CHECKPOINT_INTERVAL):
            ranks = _rank_step(transitions, ranks, teleport_prob, damping)
        ranks, metrics = write_scratch(ranks, worst=F.max("earlier_residual"))
        if not metrics["rows"] or metrics["worst"] < tolerance * teleport_prob:
            break
    scores = ranks.selectExpr("source AS id", "earlier AS score")
    return nodes.join(scores, "id").select("node", "neighbours", "score")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (source, target, share) by node id, where ``share`` is the transition probability.

    A zero-probability self-loop gives each node access to its own last two scores.
    """
    sources = nodes.selectExpr("node AS source", "id AS source_id", "strength")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .selectExpr(
            "source_id AS source", "target_id AS target", "weight / strength AS share"
        )
        .unionByName(nodes.selectExpr("id AS source", "id AS target", "0D AS share"))
    )


def _rank_step(
    transitions: DataFrame, ranks: DataFrame, teleport_prob: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration with momentum.

    On an undirected graph this over-relaxation is known to converge, in about a quarter of the
    steps of plain power iteration (second-order Richardson iteration).
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    propagated = (
        skew_join(transitions, ranks, "source")
        .groupBy("target")
        .agg(
            F.expr(f"{teleport_prob}D + {damping}D * sum(share * score) AS walked"),
            F.expr("max(if(source = target, score, NULL)) AS score"),
            F.expr("max(if(source = target, earlier, NULL)) AS earlier"),
        )
    )
    return propagated.selectExpr(
        "target AS source",
        f"earlier + {relaxation_factor}D * (walked - earlier) AS score",
        "score AS earlier",
        "abs(walked - score) AS earlier_residual",
    )
