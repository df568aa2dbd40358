"""Test graph algorithms against in-memory reference implementations."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from tests.support import assert_rows, run_sql
from tidewatch.operators import graphs
from tidewatch.operators.skew import ROWS_PER_SEGMENT
from tidewatch.plans.items import item_navigation_rank
from tidewatch.session import settings


def reference_page_rank(nodes, edges, iterations=20, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        transition_matrix[node_index[source], node_index[target]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = (1 - damping) / len(nodes) + damping * scores @ transition_matrix
    return zip(nodes, scores.tolist())


def test_connected_components_of_chain_star_and_isolated_node_across_tasks(
    spark, monkeypatch
):
    chain = list(range(30))
    star = list(range(100, 140))
    isolated = [500]
    edges = [*pairwise(chain), *((100, leaf) for leaf in star), (500, 500), (1, 0)]
    random.Random(0).shuffle(edges)
    monkeypatch.setattr(graphs, "_BATCHES_PER_CHUNK", 2)
    with settings(
        spark, {ROWS_PER_SEGMENT: 10, "spark.sql.execution.arrow.maxRecordsPerBatch": 8}
    ):
        components = graphs.connected_components(
            spark.createDataFrame(edges, ["src", "dst"])
        )
    members = components.groupBy("component").agg(sort_array(collect_list("node")))
    assert_rows(members.drop("component"), [(chain,), (star,), (isolated,)])


def test_page_rank_handles_hub_dangling_and_isolated_nodes(spark, any_split):
    rng = random.Random(3)
    edges = Counter(
        (rng.choice([0, 0, rng.randrange(20)]), rng.randrange(30)) for _ in range(90)
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()], ["src", "dst", "weight"]
    )
    scores = graphs.page_rank(
        spark.range(33).toDF("node"), edges_df, iterations=4, damping=0.7
    )
    assert_rows(
        scores, reference_page_rank(range(33), edges, iterations=4, damping=0.7)
    )


def test_page_rank_does_not_modify_caller_session_config(spark, monkeypatch):
    aqe_settings = []
    original_checkpoint = graphs.checkpoint

    def checkpoint_spy(rows):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_checkpoint(rows)

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    edges_df = spark.createDataFrame([(0, 1, 1)], ["src", "dst", "weight"])
    graphs.page_rank(spark.range(2).toDF("node"), edges_df, iterations=1, damping=0.5)
    assert aqe_settings == ["true"]


def test_navigation_rank_matches_reference_implementation(spark, odd_dir):
    statement = """
        SELECT user_id, ts_s, item_id FROM user_behavior
        WHERE behavior = 'pv' AND user_id + item_id + ts_s IS NOT NULL ORDER BY ALL"""
    views = [tuple(row.values()) for row in run_sql(statement, odd_dir).to_pylist()]
    edges = Counter(
        (earlier[2], later[2])
        for _, user_views in groupby(views, key=lambda view: view[0])
        for earlier, later in pairwise(user_views)
        if earlier[2] != later[2] and later[1] - earlier[1] <= 1800
    )
    scores = item_navigation_rank(spark, odd_dir)
    assert_rows(scores, reference_page_rank(sorted({view[2] for view in views}), edges))
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(1)
