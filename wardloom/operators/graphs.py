"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage. This truncates the lineage, so losing an executor recomputes at most
part of one iteration. High-degree nodes are pre-aggregated and their joins are salted.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import Salting, lookup
from wardloom.operators.sizes import materialize_if_large, choose_partition_count
from wardloom.sources.scratch import (
    checkpoint,
    materialize,
    create_temporary_folder,
    temporary_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the edges ``(a, b)``, ignoring self-loops.

    Returns each ``node`` with its ``component`` (the lowest node id in the component) and the component's ``size``.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, until no edges remain.
    Every other iteration ranks by a reseeded hash, which removes a constant fraction of the nodes in expectation, so
    even a long chain takes only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The others rank by id, which collapses a star centred on its lowest id in one step.
    """
    leader_mappings = []
    edges = materialize(edges.filter("a <> b"))
    while not leader_mappings or not edges.isEmpty():
        priority = (
            F.xxhash64("neighbour", F.lit(len(leader_mappings)))
            if len(leader_mappings) % 2
            else F.col("neighbour")
        )
        neighbourhoods = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        mapping = materialize(
            neighbourhoods.groupBy("node").agg(
                F.min_by("neighbour", priority).alias("leader")
            )
        )
        leader_mappings.append(mapping)
        contracted = (
            lookup(
                edges,
                {
                    endpoint: mapping.toDF(endpoint, f"new_{endpoint}")
                    for endpoint in "ab"
                },
            )
            .filter("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        )
        edges = materialize(contracted.distinct())

    members = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = lookup(mapping, {"leader": members.toDF("leader", "final")}, "left")
        members = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    members = materialize_if_large(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(members, {"leader": components}).select("node", "component", "size")


def find_nearest_sources(
    memberships: DataFrame, hub_columns: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Run a breadth-first search over implicit edges from the distinct ``sources`` (column ``node``).

    Each row of ``memberships`` assigns a ``node`` to the hub identified by ``hub_columns``. Members with ``is_core``
    are adjacent to all other members of their hub, so a hub of n nodes represents up to n * n edges. Returns each
    reachable ``node``, its distance in ``hops``, and its nearest ``source``, with ties broken by lowest id.

    Each hop writes only its frontier. Edges are undirected, so only the last two frontiers need to be excluded as
    visited. Memberships are materialized up front, then rewritten without the visited nodes whenever those exceed
    half of the retained nodes.
    """
    spark = sources.sparkSession
    layers_path = create_temporary_folder(sources.sparkSession)
    initial_frontier = sources.selectExpr("node", "node AS source")

    def read_layers(*depths: int) -> DataFrame:
        return spark.read.schema(initial_frontier.schema).parquet(
            *(f"{layers_path}/hops={depth}" for depth in depths)
        )

    initial_frontier.write.parquet(f"{layers_path}/hops=0")
    memberships = materialize(memberships)
    (retained_count,) = memberships.agg(F.approx_count_distinct("node")).first()
    first_retained_hop, visited_count = 0, 0
    for hops in itertools.count():
        frontier = read_layers(hops)
        if not (frontier_size := frontier.count()):
            break
        if 2 * visited_count > retained_count > 0:
            visited = read_layers(*range(first_retained_hop, hops))
            memberships = materialize(
                lookup(memberships, {"node": visited}, "left_anti")
            )
            first_retained_hop = hops
            retained_count = retained_count - visited_count
            visited_count = 0
        visited_count += frontier_size
        with temporary_scope():
            hub_sources = (
                lookup(memberships, {"node": frontier})
                .groupBy(*hub_columns)
                .agg(
                    F.expr("min(source) AS to_core"),
                    F.expr("min(IF(is_core, source, NULL)) AS to_others"),
                )
            )
            next_frontier = (
                lookup(
                    memberships, {tuple(hub_columns): materialize_if_large(hub_sources)}
                )
                .groupBy("node")
                .agg(F.expr("min(IF(is_core, to_core, to_others)) AS source"))
                .filter("source IS NOT NULL")
                .join(
                    read_layers(*range(max(hops - 1, 0), hops + 1)), "node", "left_anti"
                )
            )
            next_frontier.write.parquet(f"{layers_path}/hops={hops + 1}")
    all_layers = spark.read.schema(
        initial_frontier.withColumn("hops", F.lit(0)).schema
    ).parquet(layers_path)
    return all_layers.select("node", "hops", "source")


def page_rank(
    nodes: DataFrame, edges: DataFrame, *, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, running a fixed number of iterations.

    Scores are initialized uniformly. ``edges`` has one row per ``origin`` and ``destination`` pair, with a ``weight``,
    and both endpoints must be in ``nodes``. Dangling nodes (no outgoing edges) distribute their score across all
    nodes. Since scores sum to 1, the dangling and teleport mass together equal the mass not propagated along edges.
    """
    node_count = max(nodes.count(), 1)
    out_weights = materialize_if_large(
        edges.groupBy("origin").agg(F.sum("weight").alias("total"))
    )
    transitions = lookup(edges, {"origin": out_weights}).selectExpr(
        "origin AS node", "destination", "weight / total AS share"
    )
    transitions = materialize(transitions)
    (salting,) = Salting.for_each(transitions, [["node"]])
    # Partition the edges by join key once and persist them, so that each iteration shuffles only the scores.
    links = salting.scatter(transitions).repartition(
        choose_partition_count(edges), *salting.join_keys
    )
    links = links.sortWithinPartitions(*salting.join_keys).persist()

    received = nodes.selectExpr("node", "0D AS received").limit(0)
    score = F.lit(1 / node_count)
    try:
        for _ in range(iterations):
            contributions = (
                salting.join(links, received, "left")
                .groupBy("destination")
                .agg(F.sum(score * F.col("share")))
            )
            received = checkpoint(contributions.toDF("node", "received"))
            propagated_mass = F.zeroifnull(received.agg(F.sum("received")).scalar())
            score = (
                1 - damping * propagated_mass
            ) / node_count + damping * F.zeroifnull("received")
    finally:
        links.unpersist()
    return nodes.join(received, "node", "left").select("node", score.alias("score"))
