"""Distributed connected components for graphs too large to fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.workspace import materialize, materialize_with_metrics

_POINTER_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node of a two-column edge list. `root` is the component's smallest id.

    Each task contracts its partition's edges into pointers to the smallest reachable node. Pointer jumping and
    repartitioning by node then repeat until every non-root node has a single pointer, directly to a root. The pointer
    count never grows and each task emits at most one pointer per node, so high-degree nodes do not cause skew.
    """
    pointers = materialize(
        edges.toDF("node", "root").mapInArrow(_contract_edges, _POINTER_SCHEMA)
    )
    while True:
        unresolved, metrics = materialize_with_metrics(
            _find_unresolved_nodes(pointers), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return pointers
        next_pointers = pointers.join(unresolved, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        pointers = materialize(
            next_pointers.repartition("node").mapInArrow(
                _contract_edges, _POINTER_SCHEMA
            )
        )


def _find_unresolved_nodes(pointers: DataFrame) -> DataFrame:
    """Return nodes with several outgoing pointers, or both incoming and outgoing ones, with their smallest target."""
    endpoints = pointers.selectExpr("stack(2, node, root, root, NULL) AS (root, above)")
    nodes = endpoints.groupBy("root").agg(
        F.min("above").alias("above"), F.count("*").alias("ends")
    )
    return nodes.filter("above IS NOT NULL AND ends > 1").drop("ends")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
