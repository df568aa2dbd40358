"""Iterative graph algorithms: connected components and PageRank."""

import math
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from tidewatch.operators.skew import SkewedKeys, salted_join
from tidewatch.session import SHUFFLE_PARTITIONS, clone_session, shuffle_partitions
from tidewatch.sources.storage import checkpoint, scratch_path, store

# A task contracts this many Arrow batches at a time: a million edges by default.
_BATCHES_PER_CHUNK = 100
_MIN_LINKS_PER_TASK = 50_000
_ADAPTIVE = "spark.sql.adaptive.enabled"


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` of the undirected edges ``(src, dst)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is labelled with
    the lowest-hashing node it is known to reach, and edges within a label are dropped. Using direct
    neighbours alone shrinks any graph by a constant factor per iteration. Tasks also contract
    paths within their own partition, which eliminates most iterations.
    """
    graph = store(_symmetrize_edges(edges))
    label_history = []
    for iteration in count():
        labels = store(_label_local_components(graph, seed=iteration))
        label_history.append(labels)
        # Edges are symmetric, so src and dst have the same skewed keys.
        skewed_keys = SkewedKeys.of(graph, ["src"])
        for side in ("src", "dst"):
            graph = salted_join(
                graph, labels.toDF(side, f"new_{side}"), [side], busy=skewed_keys
            )
        contracted = graph.select("new_src", "new_dst").toDF("src", "dst")
        graph = store(contracted.filter(col("src") != col("dst")).distinct())
        if graph.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = components.toDF("component", "final")
        relabeled = salted_join(labels, final_labels, ["component"], "left")
        component = coalesce("final", "component").alias("component")
        components = store(relabeled.select("node", component))
    return components


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from links ``(src, dst, weight)`` among them.

    Dangling nodes distribute their score evenly, so the scores always sum to 1. That share and the
    damping term are the same for all nodes, so only link contributions are stored per node. The
    links are partitioned once, with skewed keys salted, and never shuffled again.
    """
    spark = links.sparkSession
    links_path, inflows_path = (
        f"{scratch_path(spark)}/{name}" for name in ("links", "inflows")
    )
    nodes = store(nodes)
    links = store(links, links_path)
    node_count = max(nodes.count(), 1)
    link_count = links.count()
    if iterations == 0 or link_count == 0:
        return nodes.select("node", lit(1 / node_count).alias("score"))

    skewed_keys = SkewedKeys.of(links, ["src"])
    # Disable AQE, which would hide each iteration's output partitioning from the next.
    partitions = min(
        shuffle_partitions(spark), math.ceil(link_count / _MIN_LINKS_PER_TASK)
    )
    no_aqe_spark = clone_session(
        spark, {_ADAPTIVE: False, SHUFFLE_PARTITIONS: partitions}
    )
    base_score, inflows = _propagate_scores(
        no_aqe_spark.read.parquet(links_path),
        skewed_keys,
        node_count,
        iterations,
        damping,
    )
    inflows.write.parquet(inflows_path)
    inflows = spark.read.parquet(inflows_path)
    scored = nodes.join(inflows.withColumnRenamed("src", "node"), "node", "left")
    return scored.select("node", (base_score + zeroifnull("inflow")).alias("score"))


def _propagate_scores(
    links: DataFrame,
    skewed_keys: SkewedKeys,
    node_count: int,
    iterations: int,
    damping: float,
) -> tuple[float, DataFrame]:
    """Run the PageRank iterations and return the shared base score and each node's ``inflow``."""
    join_keys = ["src", "_salt"] if skewed_keys else ["src"]

    def prepare_for_join(node_df: DataFrame) -> DataFrame:
        return (skewed_keys.repeat(node_df, ["src"]) if skewed_keys else node_df).hint(
            "merge"
        )

    out_weights = links.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * col("weight") / col("outgoing")).alias("share")
    salted_links = skewed_keys.salt(links, ["src"]).join(
        prepare_for_join(out_weights), join_keys
    )
    transitions = salted_links.select(*join_keys, "dst", damped_weight)
    scored_links = transitions.persist().withColumn("inflow", lit(0.0))
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            observation = Observation()
            inflows = checkpoint(
                scored_links.groupBy(col("dst").alias("src"))
                .agg(
                    F.sum((base_score + zeroifnull("inflow")) * col("share")).alias(
                        "inflow"
                    )
                )
                .observe(observation, F.sum("inflow").alias("total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
            scored_links = transitions.join(
                prepare_for_join(inflows), join_keys, "left"
            )
    finally:
        transitions.unpersist()
    return base_score, inflows


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("src"), col(dst).alias("dst"))

    return edges.select(
        inline(array(make_edge("src", "dst"), make_edge("dst", "src")))
    ).distinct()


def _label_local_components(graph: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the lowest-hashing node (``component``) any task connects it to."""

    def hash_node(node: str) -> Column:
        return xxhash64(node, lit(seed))

    edges = graph.withColumns({"of_src": hash_node("src"), "of_dst": hash_node("dst")})
    local_labels = edges.mapInArrow(_contract_chunks, graph.toDF("node", "name").schema)
    return local_labels.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("component")
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        src, dst, src_hash, dst_hash = pa.Table.from_batches(chunk).columns
        encoded = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[encoded.indices] = np.concatenate([src_hash, dst_hash])
        hash_order = np.argsort(hashes)
        nodes = encoded.dictionary.take(hash_order)
        edges = np.argsort(hash_order)[encoded.indices].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "name": nodes.take(_find_roots(edges, len(nodes)))}
        )


def _find_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Map each zero-based node index to the lowest index in its component, using union-find."""
    parent = np.arange(node_count)
    while not np.array_equal(*(edges := parent[edges])):
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
