"""Connected components of a graph with integer nodes.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges in O(log n) iterations.
Each iteration also merges components locally within every partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from lakeconform.operators.skew import salted_join
from lakeconform.runtime import materialize

# Number of Arrow batches per local merge. With Spark's default batch size, a task holds at most two million edges.
BATCHES_PER_MERGE = 200


def connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one row per node, with its component's smallest node as the parent.

    The root node has no row of its own. Every step is materialized in shared scratch storage; pass ``checkpoint``
    to control how long those results are retained.
    """
    checkpoint = checkpoint or partial(materialize, label="components")
    edges_df = checkpoint(_merge_locally(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(
            _merge_locally(_small_star(checkpoint(_large_star(edges_df))))
        )
    return edges_df


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = salted_join(edges_df, _min_parents(edges_df), ["node"])
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees_df.filter("is_child AND edges > 1").isEmpty()


def _merge_locally(edges_df: DataFrame) -> DataFrame:
    """Run union-find within each partition, replacing its edges with equivalent stars where ``parent < node``."""
    batches_per_merge = BATCHES_PER_MERGE

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_merge):
            table = pa.Table.from_batches(chunk)
            node_ids, endpoints = np.unique(
                np.concatenate([table["node"], table["parent"]]), return_inverse=True
            )
            root = np.arange(len(node_ids))
            left, right = endpoints.reshape(2, -1)
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root[root] != root).any():
                    root = root[root]
                left, right = root[left], root[right]
            is_child = node_ids[root] != node_ids
            yield pa.record_batch(
                {"node": node_ids[is_child], "parent": node_ids[root][is_child]}
            )

    distinct_df = edges_df.select(
        col("node").cast("bigint"), col("parent").cast("bigint")
    ).distinct()
    return distinct_df.mapInArrow(merge_partition, "node bigint, parent bigint")
