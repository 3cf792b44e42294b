"""Detect personal data (PII) using validated regex matches and an optional trained span tagger."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeconform.llm.batches import Columns, map_chunks, select_texts
from lakeconform.llm.spans import SPANS_TYPE, Span, find_matching_rows
from lakeconform.llm.tagger import SpanTagger

# Regexes for email addresses, IPv4 addresses, payment card numbers and international phone numbers.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# A match that fails at the start of a run of these characters fails throughout it. Retrying would take quadratic time.
_LOOKBEHIND_GUARDS = {"email": r"(?<![A-Za-z0-9._%+-])", "ip": r"(?<![0-9])"}
_SCHEMA = f"doc_id bigint, text string, spans {SPANS_TYPE}"


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger | None = None, min_length: int = 7
) -> DataFrame:
    """Return ``doc_id``, ``text`` and PII ``spans`` for each row of ``docs``, with spans sorted by kind, then start.

    Every valid regex match becomes a span. Spans from ``tagger`` are added if they have at least ``min_length``
    characters and overlap no regex span. Without a tagger, the result can serve as training labels for ``fit_tagger``.
    A null text is returned as an empty string with no spans. Null and duplicate ids are passed through.
    """
    kind_order = {
        kind: rank
        for rank, kind in enumerate(
            dict.fromkeys(KINDS + (tagger.kinds if tagger else ()))
        )
    }

    def detect_spans(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        spans_by_row: list[list[Span]] = [[] for _ in range(len(chunk))]
        for kind, pattern in PATTERNS.items():
            for row in find_matching_rows(texts, pattern):
                spans_by_row[row] += find_pattern_spans(kind, texts[row].as_py())
        tagger_spans: dict[int, list[Span]] = {}
        for row, span in tagger.spans(texts) if tagger else ():
            if span.end - span.start >= min_length:
                tagger_spans.setdefault(row, []).append(span)
        for row, spans in tagger_spans.items():
            spans_by_row[row] = sorted(
                spans_by_row[row] + _exclude_overlapping(spans_by_row[row], spans),
                key=lambda s: (kind_order[s.kind], s.start),
            )
        return chunk["doc_id"], texts, spans_by_row

    return map_chunks(select_texts(docs), detect_spans, _SCHEMA)


def find_pattern_spans(kind: str, text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches, skipping those that fail digit validation."""
    pattern = re.compile(PATTERNS[kind])
    guarded_pattern = re.compile(_LOOKBEHIND_GUARDS.get(kind, "") + PATTERNS[kind])
    position = 0
    while match := pattern.match(text, position) or guarded_pattern.search(
        text, position
    ):
        position = match.end()
        if _is_valid(kind, match[0]):
            yield Span(kind, match.start(), position, True)


def _is_valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
        )
    digits = re.sub("[^0-9]", "", match)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _exclude_overlapping(existing: list[Span], candidates: list[Span]) -> list[Span]:
    existing = sorted(existing, key=lambda span: span.start)
    starts = [span.start for span in existing]
    max_ends = [0, *accumulate((span.end for span in existing), max)]
    return [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
