"""Aggregate corpus-wide counts into a fixed number of hash buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeconform.llm.batches import Columns, iter_chunks, map_batches

_NUM_SEGMENTS = 256
_SCHEMA = "segment int, counts binary"

# Pairs of bucket indices and the increments to add to them.
type Amounts = Iterator[tuple[np.ndarray, np.ndarray | int]]


def count_by_bucket(
    texts: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket across ``texts``. ``num_buckets`` must be a multiple of 256."""
    return sum_by_bucket(
        texts.select("text"),
        lambda batches: ((bucket_fn(c["text"]), 1) for c in iter_chunks(batches)),
        num_buckets,
    )


def sum_by_bucket(
    df: DataFrame,
    increment_fn: Callable[[Iterator[pa.RecordBatch]], Amounts],
    num_buckets: int,
) -> np.ndarray:
    """Sum the increments that ``increment_fn`` yields for each bucket across all rows of ``df``.

    Each task aggregates into a local table. The partial tables are shuffled by segment and merged, so the driver
    collects a single table regardless of corpus size.
    """
    segment_size = num_buckets // _NUM_SEGMENTS

    def serialize_segments(table: np.ndarray) -> Iterator[Columns]:
        for segment_id, counts in enumerate(table.reshape(_NUM_SEGMENTS, segment_size)):
            if max_count := counts.max():
                yield [segment_id], [
                    counts.astype(np.min_scalar_type(max_count)).tobytes()
                ]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = np.zeros(num_buckets, np.int64)
        for buckets, increments in increment_fn(batches):
            np.add.at(table, buckets, increments)
        return serialize_segments(table)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros((_NUM_SEGMENTS, segment_size), np.int64)
        for batch in batches:
            for segment_id, counts in zip(
                batch["segment"].to_pylist(), batch["counts"].to_pylist(), strict=True
            ):
                table[segment_id] += np.frombuffer(
                    counts, f"u{len(counts) // segment_size}"
                ).astype(np.int64)
        return table

    partials_df = map_batches(df, aggregate_partition, _SCHEMA).repartition("segment")
    totals_df = map_batches(
        partials_df,
        lambda batches: serialize_segments(merge_segments(batches)),
        _SCHEMA,
    )
    return merge_segments(totals_df.toArrow().to_batches()).ravel()
