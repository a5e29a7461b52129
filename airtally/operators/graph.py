"""Graph algorithms implemented as iterative joins. Edges have the columns ``source`` and ``target``.

Intermediate results are materialized in the shared scratch directory, which truncates lineage and lets a run survive
executor loss. A node's neighbours are only aggregated or joined, never collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.nulls import coalesce_zero
from airtally.operators.lookup import lookup_join, salted_join
from airtally.operators.skew import detect_hot_key_condition
from airtally.tables.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each undirected edge from its larger to its smaller node, dropping duplicates and self-loops."""
    larger = F.greatest("source", "target")
    smaller = F.least("source", "target")
    return (
        edges.filter(larger != smaller)
        .select(larger.alias("source"), smaller.alias("target"))
        .distinct()
    )


def _smallest_neighbours(canonical_edges: DataFrame, node_col: str) -> DataFrame:
    return canonical_edges.groupBy(F.col("source").alias(node_col)).agg(
        F.min("target").alias("smallest")
    )


def _large_star(canonical_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(
        canonical_edges,
        _smallest_neighbours(canonical_edges, "target"),
        "target",
        "left",
    )
    return joined.select(
        "source", F.coalesce("smallest", "target").alias("target")
    ).distinct()


def _small_star(canonical_edges: DataFrame, previous_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    ``previous_edges`` are the materialized edges from before the large-star step. That step never increases a
    node's out-degree, so they can be used to estimate size and skew.
    """
    min_neighbours = _smallest_neighbours(canonical_edges, "source")
    joined = lookup_join(
        canonical_edges,
        min_neighbours,
        "source",
        sized_like=previous_edges,
        skewed_like=lambda: previous_edges,
    )
    new_source = F.when(
        F.col("target") == F.col("smallest"), F.col("source")
    ).otherwise(F.col("target"))
    return joined.select(
        new_source.alias("source"), F.col("smallest").alias("target")
    ).distinct()


def _is_star_forest(canonical_edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with an outgoing edge has degree 1."""
    endpoints = canonical_edges.select(
        F.posexplode(F.array("target", "source")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("edges") > 1)).isEmpty()


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node connected to the node in ``node_col``, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. A path of length n takes about log(n) iterations, and the
    number of edges never grows.
    """
    star_edges = materialize(_canonicalize_edges(edges), "components", sized_like=edges)
    while not _is_star_forest(star_edges):
        star_edges = materialize(
            _small_star(_large_star(star_edges), star_edges),
            "components",
            sized_like=star_edges,
        )
    components = star_edges.select(
        F.col("source").alias(node_col), F.col("target").alias("component")
    )
    return nodes.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_share: float
) -> DataFrame:
    """Return the ``share`` of its mass that each ``source`` passes to each ``target``, including the teleport node.

    The virtual teleport node is represented by null. Nodes are wrapped in structs to make joins null-safe.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_share = damping * F.col("weight") / F.col("outgoing")
    teleport_share = (
        F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping) * uniform_share
    )
    return (
        lookup_join(edges, out_weights, "source")
        .withColumn("share", edge_share)
        .unionByName(
            nodes.join(out_weights, "source", "left").withColumn(
                "share", teleport_share
            ),
            allowMissingColumns=True,
        )
        # The teleport node's mass is part of every node's score, so its outgoing shares are the sum over all nodes.
        .groupingSets([["source", "target"], ["target"]], "source", "target")
        .agg(F.sum("share").alias("share"))
        .selectExpr(
            "struct(source AS node) AS source",
            "struct(target AS node) AS target",
            "share",
        )
    )


def page_rank(
    nodes: DataFrame, node_col: str, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each node in ``node_col`` after exactly ``steps`` iterations (at least one).

    Edges have a ``weight``. Mass that is not passed along edges, because of damping or dangling nodes, is
    distributed uniformly over all nodes. A virtual teleport node holds this uniform part of every score, so each
    iteration is one join and one aggregation, with no need to wait for a global sum.
    """
    nodes = materialize(nodes.select(F.col(node_col).alias("source")), "nodes")
    uniform_share = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions(nodes, materialize(edges, "edges"), damping, uniform_share),
        "transitions",
    )
    is_hot_key = detect_hot_key_condition(transitions, "source")
    is_teleport = F.isnull("source.node")

    # All mass starts in the teleport node, so its transitions give the first iteration.
    next_source = F.col("target").alias("source")
    masses = transitions.filter(is_teleport).select(
        next_source, (F.col("share") * uniform_share).alias("mass")
    )
    for step in range(2, steps + 1):
        contributions = salted_join(
            transitions, masses.hint("shuffle_hash"), ["source"], is_hot_key
        )
        masses = contributions.groupBy(next_source).agg(
            F.expr("sum(mass * share) AS mass")
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            masses = materialize(masses, "masses")

    score = coalesce_zero("mass") + masses.filter(is_teleport).select("mass").scalar()
    node_masses = masses.selectExpr("source.node AS source", "mass")
    return nodes.join(node_masses, "source", "left").select(
        F.col("source").alias(node_col), score.alias("score")
    )
