"""Distributed connected components using local contraction and pointer jumping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrow import vector
from tastegrid.llm.batches import Batches, map_batches, align_batches_to_groups
from tastegrid.operators.joins import UNBOUNDED, join_lookup
from tastegrid.sources.scratch import materialize_with_metrics

EDGE_SCHEMA = "node long, root long"


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_batches(batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "node"):
        yield pa.record_batch(
            list(contract_to_stars(vector(batch, "node"), vector(batch, "root"))),
            ["node", "root"],
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its smallest reachable `root`, given `EDGE_SCHEMA` edges with `node > root`.

    Each iteration contracts every batch of edges to stars, which also merges the roots of a node that has several,
    and then points every edge at its root's root. The edge count and root ids can only decrease, so the result has
    converged once neither the count nor the sum of roots changes. A component is never collected into one task: rows
    are partitioned by `node`, which has at most one edge per batch of the previous iteration, and the join on `root`
    is salted.
    """
    previous_metrics = None
    while True:
        contracted = map_batches(
            edges.repartition("node").sortWithinPartitions("node"),
            _contract_batches,
            EDGE_SCHEMA,
        )
        edges, metrics = materialize_with_metrics(
            contracted, "links", height="sum(CAST(root AS decimal(38)))"
        )
        if metrics == previous_metrics or not metrics["n_rows"]:
            return edges
        previous_metrics = metrics
        min_roots = (
            edges.groupBy("node")
            .agg(F.min("root").alias("lower"))
            .withColumnRenamed("node", "root")
        )
        joined = join_lookup(edges, min_roots, ["root"], UNBOUNDED, "left")
        edges = joined.selectExpr("node", "coalesce(lower, root) AS root")
