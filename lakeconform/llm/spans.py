"""Utilities for detected text spans. Offsets are zero-based code point positions, and the end is exclusive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    concat_ws,
    greatest,
    lit,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of texts that match an RE2 ``pattern``, so only those need converting to Python strings."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping spans. Null text stays null."""
    sorted_spans = array_sort(
        transform(
            spans, lambda span: struct(span["start"].alias("a"), span["end"].alias("b"))
        )
    )
    initial_state = struct(
        array().cast("array<string>").alias("kept"), lit(0).alias("read")
    )

    def merge_span(state: Column, span: Column) -> Column:
        preceding_text = substring(text, state["read"] + 1, span["a"] - state["read"])
        parts = when(
            span["a"] >= state["read"], array_append(state["kept"], preceding_text)
        ).otherwise(state["kept"])
        return struct(
            parts.alias("kept"), greatest(state["read"], span["b"]).alias("read")
        )

    def join_parts(state: Column) -> Column:
        return array_join(
            array_append(state["kept"], substr(text, state["read"] + 1)), mask
        )

    return when(
        size(spans) > 0, aggregate(sorted_spans, initial_state, merge_span, join_parts)
    ).otherwise(text)


def span_summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return summary columns that do not expose the matched text.

    These are ``n_<kind>`` counts and a digest of the pattern-matched spans, followed by a list of all spans.
    """
    pattern_spans = F.filter(spans, lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
