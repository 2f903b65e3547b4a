"""Iterative graph algorithms. Each iteration is written to shared storage to truncate lineage."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import explode_variants
from curbstone.operators.lookup import Lookup, total_bytes, update_matched


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of an undirected graph with edges ``a``, ``b``.

    Nodes are integers; those with only self-loops are excluded. The graph is contracted until no
    edges remain, merging each node into the locally connected node with the lowest hash. Each
    iteration removes a constant fraction of the nodes, so even a long chain takes O(log n)
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels = []
    while True:
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges, metrics = runtime.materialize_with_metrics(
            edges.where("a != b").select(*endpoints).distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        representatives = Lookup.computed(
            _find_local_representatives(edges, metrics["edges"], seed=len(levels))
        )
        levels.append(representatives)
        relabelled = edges
        for endpoint in ("a", "b"):
            endpoint_labels = representatives.select(
                F.col("node").alias(endpoint), "component"
            )
            relabelled = endpoint_labels.join_to(
                relabelled, [endpoint], keys_from=edges
            )
            relabelled = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = relabelled

    if not levels:
        return edges.toDF("node", "component")
    labels = levels.pop()
    for representatives in reversed(levels):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        merged = update_matched(
            representatives.rows,
            final_labels,
            ["component"],
            {"component": F.col("final")},
        )
        labels = Lookup.computed(merged)
    return labels.rows


def local_connected_components(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Map each node in ``range(node_count)`` to the lowest node reachable via edges a-b, in memory."""
    parent = np.arange(node_count)
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return parent


def resolve_link_chains(
    links: DataFrame, group_cols: Sequence[str], node_col: str, target_col: str
) -> DataFrame:
    """Resolve each link's `target_col` to the last node in its chain and count the ``hops``.

    Within a `group_cols` group, each node must have at most one link and there must be no cycles.
    Pointer jumping doubles the distance per iteration, so a chain of length n takes log2(n) joins.
    """
    links = links.withColumns({"hops": F.lit(1), "_done": F.lit(False)})
    while True:
        links, metrics = runtime.materialize_with_metrics(
            links, unfinished=F.count_if(~F.col("_done")), size=total_bytes(links)
        )
        if not metrics["unfinished"]:
            return links.drop("_done")
        next_links = Lookup(links, metrics["size"]).select(
            *group_cols,
            F.col(node_col).alias(target_col),
            F.struct(target_col, "hops", "_done").alias("_next"),
        )
        updates = {
            target_col: F.coalesce(F.col("_next")[target_col], target_col),
            "hops": F.col("hops") + F.coalesce("_next.hops", F.lit(0)),
            "_done": F.coalesce("_next._done", F.lit(True)),
        }
        updated_links = next_links.join_to(
            links.where("NOT _done"), [*group_cols, target_col]
        ).withColumns(updates)
        links = links.where("_done").unionByName(updated_links.drop("_next"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed edges ``source``, ``target``.

    Parallel edges count separately. Dangling nodes (those without outgoing edges) distribute their
    score evenly across all nodes.
    """
    weighted_edges = runtime.checkpoint(edges.groupBy("source", "target").count())
    degrees = _out_degrees(weighted_edges)
    is_dangling = F.col("shards") == 0
    nodes, graph_metrics = runtime.checkpoint_with_metrics(
        degrees,
        nodes=F.count("*"),
        links=F.sum("targets"),
        dead_ends=F.count_if(is_dangling),
        size=total_bytes(degrees),
    )
    node_count = graph_metrics["nodes"]
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    transitions = _build_transitions(
        weighted_edges, Lookup(nodes, graph_metrics["size"]), graph_metrics["links"]
    )
    # Cache the edges partitioned and sorted by join key, to avoid repeating the shuffle and sort.
    transitions.persist()

    scores = nodes.select("node", "shards", F.lit(1 / node_count).alias("score"))
    dangling_mass = graph_metrics["dead_ends"] / node_count
    for _ in range(iterations):
        base_score = (1 - damping + damping * dangling_mass) / node_count
        score = (base_score + damping * F.col("received")).alias("score")
        scores, score_metrics = runtime.checkpoint_with_metrics(
            _propagate_scores(scores, transitions).select("node", "shards", score),
            stranded=F.sum(F.when(is_dangling, F.col("score")).otherwise(0.0)),
        )
        dangling_mass = score_metrics["stranded"]
    transitions.unpersist()
    return scores.drop("shards")


def _out_degrees(weighted_edges: DataFrame) -> DataFrame:
    """Count each node's distinct ``targets``, ``total`` outgoing edges and edge ``shards``."""
    endpoints = explode_variants(
        [
            {"node": "source", "outgoing": "count"},
            {"node": "target", "outgoing": F.lit(None).cast("bigint")},
        ]
    )
    return (
        weighted_edges.select(endpoints)
        .groupBy("node")
        .agg(F.count("outgoing").alias("targets"), F.sum("outgoing").alias("total"))
        .withColumn(
            "shards",
            F.ceil(
                F.col("targets")
                / runtime.get_max_group_rows(weighted_edges.sparkSession)
            ),
        )
    )


def _build_transitions(
    weighted_edges: DataFrame, degrees: Lookup, edge_count: int
) -> DataFrame:
    """Compute each edge's transition probability (``share``), partitioned by node and shard."""
    spark = weighted_edges.sparkSession
    num_partitions = min(
        runtime.get_shuffle_partitions(spark),
        2 + edge_count // runtime.get_max_group_rows(spark),
    )
    shard = F.pmod(F.xxhash64("target"), "shards").alias("shard")
    return (
        degrees.join_to(
            weighted_edges.withColumnRenamed("source", "node"), ["node"], "inner"
        )
        .select(
            "node", shard, "target", (F.col("count") / F.col("total")).alias("share")
        )
        .repartition(num_partitions, "node", "shard")
        .sortWithinPartitions("node", "shard")
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate scores along the edges and sum the contributions each node has ``received``."""
    contributions = (
        scores.where(F.col("shards") > 0)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .join(transitions, ["node", "shard"])
        .select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("sent"),
        )
    )
    return (
        scores.select("node", "shards", F.lit(0.0).alias("sent"))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("shards").alias("shards"), F.sum("sent").alias("received"))
    )


def _find_local_representatives(
    edges: DataFrame, edge_count: int, seed: int
) -> DataFrame:
    """Map each node to the lowest-hashed node it can reach within any single block of edges."""
    block_rows = runtime.get_max_group_rows(edges.sparkSession)

    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for block in _coalesce_batches(batches, block_rows):
            endpoints = np.concatenate([block["a"], block["b"]])
            endpoint_ranks = np.concatenate([block["rank_a"], block["rank_b"]])
            # The hash of a 64-bit integer is one-to-one, so equal ranks mean equal nodes.
            ranks, first_indices, codes = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            parent = local_connected_components(*np.split(codes, 2), len(ranks))
            nodes = endpoints[first_indices]
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
            )

    ranked = edges.coalesce(math.ceil(edge_count / block_rows)).withColumns(
        {
            f"rank_{endpoint}": F.xxhash64(F.lit(seed), F.col(endpoint).cast("bigint"))
            for endpoint in ("a", "b")
        }
    )
    candidates = ranked.mapInPandas(
        label_local_components, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("component"))


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until each reaches `min_rows`. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)
