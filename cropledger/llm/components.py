"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.batches import map_batches
from cropledger.operators.lookup import LookupTable
from cropledger.operators.parallel import estimate_size_bytes
from cropledger.sources.scratch import materialize, materialize_with_metrics

# Bytes of edges that a task contracts per batch.
CONTRACTION_BYTES = 8 * 2**20


def connected_components(
    links: DataFrame, contraction_bytes: int = CONTRACTION_BYTES
) -> DataFrame:
    """Contract materialized (``node``, ``parent``) edges into one star graph per component.

    The result maps every linked node to the minimum node of its component as ``parent``, omitting
    that minimum node itself. Each iteration first contracts edges locally, before any shuffle.
    Each node then keeps its minimum parent, relinks its other parents to that one, and moves up
    to its grandparent (pointer jumping).
    """
    while True:
        coalesced = links.coalesce(estimate_size_bytes(links) // contraction_bytes + 1)
        contracted = map_batches(
            coalesced,
            _local_components,
            "node bigint, parent bigint",
            contraction_bytes,
        )
        next_links, metrics = materialize_with_metrics(
            _contract_edges(materialize(contracted)), moved=F.count_if("moved")
        )
        links = next_links.drop("moved")
        if not metrics["moved"]:
            return links


def _contract_edges(links: DataFrame) -> DataFrame:
    min_parents = materialize(links.groupBy("node").agg(F.min("parent").alias("least")))
    relinked = (
        links.join(min_parents, "node")
        .filter("parent != least")
        .select("parent", "least")
    )
    grandparents = LookupTable.stored(min_parents.toDF("least", "above"))
    compressed = grandparents.join(
        min_parents, ["least"], "left", identity=["node"]
    ).select(
        "node",
        F.coalesce("above", "least").alias("parent"),
        F.isnotnull("above").alias("moved"),
    )
    return compressed.union(relinked.distinct().withColumn("moved", F.lit(True)))


def _local_components(links: pa.RecordBatch) -> dict:
    endpoints = np.stack((links["node"].to_numpy(), links["parent"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return {"node": nodes[is_child], "parent": nodes[root[is_child]]}
