"""Feeding rows to numpy code in pieces of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeconform.llm.arrays import get_binary_buffers, run_start_mask

CHUNK_BYTES = 2 << 20
_OUTPUT_FLUSH_BYTES = 1 << 20
_OUTPUT_FLUSH_BATCHES = 1_000

# The columns of some result rows, in the order of their schema.
type Columns = Sequence[Sequence | np.ndarray | pa.Array]


def select_texts(docs: DataFrame, *others) -> DataFrame:
    """``doc_id`` and ``text`` with a null text as an empty one, followed by the ``others``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text).alias("text"), *others
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with about ``max_bytes`` of ``text`` at most. A longer text is never cut."""
    for batch in batches:
        _, offsets = get_binary_buffers(batch["text"])
        cuts = np.flatnonzero(run_start_mask(offsets[:-1] // max_bytes))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Each run of rows that agree in the integer ``keys``."""
    held, held_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)), len(batch)]
        ):
            key = [column[start] for column in columns]
            if held and key != held_key:
                whole, held = _concat_batches(held), []
                yield whole
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        whole, held = _concat_batches(held), []
        yield whole


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns. Small results are sent back together."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for columns in work(batches):
            held.append(pa.record_batch(list(columns), schema=arrow_schema))
            size += held[-1].get_total_buffer_size()
            if size >= _OUTPUT_FLUSH_BYTES or len(held) >= _OUTPUT_FLUSH_BATCHES:
                yield _concat_batches(held)
                held, size = [], 0
        if held:
            yield _concat_batches(held)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def map_chunks(
    texts: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to chunks of whole texts, without a shuffle."""
    return map_batches(texts, lambda batches: map(work, iter_chunks(batches)), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group, which the caller has bounded in size.

    Unlike ``applyInArrow`` this moves many small groups to Python in one batch.
    """
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        ordered,
        lambda batches: (out for group in groups(batches, keys) for out in work(group)),
        schema,
    )


def release_heap() -> None:
    """Give freed memory back to the system. With glibc, a reused worker would keep it through all later tasks."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _concat_batches(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pieces[0] if len(pieces) == 1 else pa.concat_batches(pieces)
