"""Connected components of a graph given as an edge list.

Each task first contracts the edges in its partition, which resolves most small components. The rest
are resolved by alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). The number of steps is logarithmic in the longest path length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.operators.skew import with_group_aggregates
from ratelake.session import materialize, create_scratch_folder

LINKS_PER_TASK = 500_000


def label_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes`: the smallest node ID in each node's connected component.

    `edges` has two columns of node IDs and is read twice. IDs must share one sortable type:
    string, numeric or binary.
    """
    stars = _converge_to_stars(edges.toDF("node", "parent")).toDF(key, "component")
    labelled = nodes.join(stars, key, "left")
    return labelled.withColumn("component", F.coalesce("component", key))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run local union-find: update `roots`, each node's smallest connected node, with new edges."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _converge_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until every non-root node points to the smallest node in its component."""
    spark = edges.sparkSession
    folder = create_scratch_folder(spark)
    num_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    edges = materialize(
        edges.repartition(num_tasks).mapInArrow(
            _contract_partition_edges, edges.schema
        ),
        folder,
    )
    while num_tasks > 1 and not _has_converged(edges):
        previous_folder = folder
        folder = create_scratch_folder(spark)
        edges = materialize(_small_star(_large_star(edges)), folder)
        previous_folder.remove()
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.select(
        F.inline(
            F.array(_edge_struct("node", "parent"), _edge_struct("parent", "node"))
        )
    )
    return (
        with_group_aggregates(
            bidirectional, ["node"], "parent", least=(F.min, F.least("node", "parent"))
        )
        .filter(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_aggregates(edges, ["node"], "parent", least=(F.min, "parent"))
        .select(
            F.inline(
                F.array(_edge_struct("node", "least"), _edge_struct("parent", "least"))
            )
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )


def _edge_struct(node: str, parent: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(parent).alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "name")
    )
    counts = endpoints.groupBy("name").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("n")
    )
    return counts.filter((F.col("parents") > 0) & (F.col("n") > 1)).isEmpty()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to its local component's minimum."""
    all_batches = list(batches)
    if not all_batches:
        return
    table = pa.Table.from_batches(all_batches)
    node_ids = pc.unique(
        pa.chunked_array(table["node"].chunks + table["parent"].chunks)
    ).sort()
    left, right = (
        pc.index_in(table[column], node_ids).to_numpy() for column in ("node", "parent")
    )

    roots = merge_roots(np.arange(len(node_ids)), left, right)
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
    )
