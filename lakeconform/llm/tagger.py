"""Span detection with a character-level bidirectional LSTM and a conditional random field (BiLSTM-CRF).

Tags use the BIO scheme: 0 is outside any span, and kind ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``. Each
text is decoded in overlapping windows. Adjacent tag paths are merged where they agree, giving one path for the whole
text, so a span may cross any number of windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_instr,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakeconform.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from lakeconform.llm.crf import decode_tags, compute_nll_gradients
from lakeconform.llm.recurrent import (
    INFERENCE_BATCH_SIZE,
    LSTM,
    PADDING_ID,
    Network,
    Weights,
    extract_windows,
    minimise,
)
from lakeconform.llm.sampling import stratified_sample
from lakeconform.llm.spans import Span

WINDOW = 320
OVERLAP = 40
_STRIDE = WINDOW - OVERLAP
_EXCERPT_LENGTH = 160
_TRAINING_WINDOW = 64
_TRAINING_BATCH = 64
_LOOP = 12
_FORBIDDEN_SCORE = -50.0
# Encode each character as its first UTF-8 byte and map all digits to 0, so the model learns formats instead of values.
_SYMBOLS = np.frombuffer(bytes.maketrans(b"123456789", b"000000000"), np.uint8)


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    network: Network
    transitions: np.ndarray
    # Distinctive symbol weights per kind, summing to 1. A span is kept only if its symbols cover most of the weight.
    telltales: np.ndarray

    def spans(self, texts: pa.Array) -> list[tuple[int, Span]]:
        """Return a ``(text index, span)`` pair for each span detected in ``texts``."""
        if not self.kinds:
            return []
        symbols, offsets = _encode_characters(texts)
        tags = self._tags(symbols, offsets)
        tagged_idx = np.flatnonzero(tags)
        if not len(tagged_idx):
            return []
        kind_idx = (tags[tagged_idx] - 1) // 2
        text_idx = np.searchsorted(offsets, tagged_idx, "right") - 1
        continues_span = (
            (np.diff(tagged_idx) == 1)
            & (np.diff(text_idx) == 0)
            & (kind_idx[1:] == kind_idx[:-1])
            & (tags[tagged_idx[1:]] % 2 == 0)
        )
        first_idx = np.flatnonzero(np.append(True, ~continues_span))
        last_idx = np.append(first_idx[1:], len(tagged_idx)) - 1
        positions = tagged_idx - offsets[text_idx]
        has_symbol = np.zeros((len(first_idx), PADDING_ID), bool)
        has_symbol[
            lengths_to_row_indices(last_idx - first_idx + 1), symbols[tagged_idx]
        ] = True
        is_plausible = (self.telltales[kind_idx[first_idx]] * ~has_symbol).sum(1) < 0.5
        return [
            (
                int(text_idx[first]),
                Span(
                    self.kinds[kind_idx[first]],
                    int(positions[first]),
                    int(positions[last]) + 1,
                    False,
                ),
            )
            for first, last in zip(
                first_idx[is_plausible], last_idx[is_plausible], strict=True
            )
        ]

    def _tags(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        window_counts = np.maximum(-(-(lengths - OVERLAP) // _STRIDE), lengths > 0)
        text_idx = lengths_to_row_indices(window_counts)
        starts = offsets[text_idx] + concat_ranges(0, window_counts) * _STRIDE
        ends = offsets[text_idx + 1]
        paths = np.zeros((len(starts), WINDOW), np.uint8)
        for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            scores = self.network.scores(
                extract_windows(symbols, starts[batch], ends[batch], WINDOW)
            )
            paths[batch] = decode_tags(scores, self.transitions).T
        return merge_window_paths(paths, text_idx, np.minimum(ends - starts, WINDOW))


def merge_window_paths(
    paths: np.ndarray, text_idx: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Merge the tag paths of overlapping windows into one tag per character.

    Adjacent windows are joined at the position nearest the middle of their overlap where their tags match, so the
    merged path contains only transitions chosen by the decoder. If no tags match, they are joined at the midpoint.
    """
    next_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    mismatches = paths[next_idx - 1, _STRIDE:] != paths[next_idx, :OVERLAP]
    merge_points = (
        mismatches * OVERLAP + np.abs(np.arange(OVERLAP) - OVERLAP // 2)
    ).argmin(1)
    begin = np.zeros_like(lengths)
    end = lengths.copy()
    begin[next_idx], end[next_idx - 1] = merge_points, _STRIDE + merge_points
    return paths[
        (begin[:, None] <= np.arange(WINDOW)) & (np.arange(WINDOW) < end[:, None])
    ]


def fit_tagger(
    labelled_df: DataFrame,
    per_kind: int = 1_000,
    max_examples: int = 50_000,
    units: int = 8,
    steps: int = 300,
) -> SpanTagger:
    """Train a tagger on ``text`` and its ``spans``, an array of ``(kind, start, end)`` with at most 127 kinds.

    The training sample is bounded and deterministic (selected by hash). It has up to ``per_kind`` excerpts for each
    span kind, for arbitrary positions and for digits, capped at ``max_examples`` in total. Duplicates count once. Null
    and empty texts are skipped, and null spans are treated as empty. If there are no spans, the tagger detects nothing.
    """
    sample = stratified_sample(
        _extract_excerpts(labelled_df), ["kind", "focus"], per_kind, max_examples
    )
    spans = sample["spans"].to_pylist()
    kinds = tuple(
        sorted({span["kind"] for excerpt_spans in spans for span in excerpt_spans})
    )
    network = Network(
        LSTM,
        symbols=PADDING_ID + 1,
        embedding=6,
        units=units,
        labels=2 * len(kinds) + 1,
    )
    transitions = _build_transition_mask(len(kinds))
    symbols, offsets = _encode_characters(sample["text"].combine_chunks())
    tags = np.zeros(len(symbols), np.uint8)
    for begin, end, excerpt_spans in zip(offsets[:-1], offsets[1:], spans, strict=True):
        for span in excerpt_spans:
            span_tags = tags[begin:end][max(span["start"], 0) : span["end"]]
            span_tags[:] = 2 * kinds.index(span["kind"]) + 2
            span_tags[:1] -= span["start"] >= 0
    if kinds:
        _train(network, transitions, symbols, tags, offsets, steps)
    symbol_weights = [
        _distinctive_symbol_shares(
            symbols[(tags + 1) // 2 == kind + 1], symbols[tags == 0]
        )
        for kind in range(len(kinds))
    ]
    return SpanTagger(kinds, network, transitions, np.array(symbol_weights))


def _distinctive_symbol_shares(
    inside_symbols: np.ndarray, outside_symbols: np.ndarray
) -> np.ndarray:
    """Return relative frequencies of any non-letter symbols that are far more common inside a kind's spans.

    A small network can predict spurious spans on out-of-distribution text, but those rarely contain these symbols.
    """
    inside_freq, outside_freq = (
        np.bincount(symbols, minlength=PADDING_ID) / max(len(symbols), 1)
        for symbols in (inside_symbols, outside_symbols)
    )
    is_distinctive = (
        (inside_freq > 0.01)
        & (inside_freq > 8 * outside_freq)
        & ~np.char.isalpha([*map(chr, range(PADDING_ID))])
    )
    return (
        inside_freq * is_distinctive / max(inside_freq @ is_distinctive, 0.01)
    ).astype(np.float32)


def _extract_excerpts(labelled_df: DataFrame) -> DataFrame:
    """Extract short excerpts and the spans overlapping them, with offsets relative to the excerpt start."""
    valid_spans = F.filter(
        coalesce("spans", array()),
        lambda s: s["kind"].isNotNull() & (s["start"] < s["end"]),
    )
    texts_df = labelled_df.filter(length("text") > 0).select(
        make_valid_utf8("text").alias("text"), valid_spans.alias("all")
    )

    def make_anchor(kind: Column, focus: str, position: Column) -> Column:
        return struct(
            kind.alias("kind"),
            lit(focus).alias("focus"),
            position.cast("int").alias("at"),
        )

    span_anchors = transform(
        "all",
        lambda span: make_anchor(
            span["kind"], "span", (span["start"] + span["end"]) / 2
        ),
    )
    random_anchor = make_anchor(
        lit(""), "anywhere", pmod(xxhash64("text"), length("text"))
    )
    # Sample unlabelled numbers as hard negatives, since they are the most likely false positives.
    digit_anchor = make_anchor(
        lit(""), "digit", when(size("all") == 0, regexp_instr("text", lit("[0-9]")) - 1)
    )
    anchors_df = texts_df.select(
        "*", inline(concat(span_anchors, array(random_anchor, digit_anchor)))
    ).filter("at >= 0")
    start = greatest(col("at") - _EXCERPT_LENGTH // 2, lit(0))
    overlapping_spans = F.filter(
        "all",
        lambda span: (span["end"] > start) & (span["start"] < start + _EXCERPT_LENGTH),
    )
    relative_spans = transform(
        overlapping_spans,
        lambda s: struct(
            s["kind"].alias("kind"),
            *((s[field] - start).alias(field) for field in ("start", "end")),
        ),
    )
    return anchors_df.select(
        "kind",
        "focus",
        substring("text", start + 1, _EXCERPT_LENGTH).alias("text"),
        relative_spans.alias("spans"),
    )


def _build_transition_mask(num_kinds: int) -> np.ndarray:
    """Build an additive mask that only lets an inside tag follow a begin or inside tag of the same kind."""
    prev_tag, next_tag = np.indices((2 * num_kinds + 1,) * 2)
    is_inside_tag = (next_tag > 0) & (next_tag % 2 == 0)
    return np.where(
        is_inside_tag & (prev_tag != next_tag) & (prev_tag != next_tag - 1),
        _FORBIDDEN_SCORE,
        0,
    ).astype(np.float32)


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(texts)
    is_leading_byte = data & 0xC0 != 0x80
    return _SYMBOLS[data[is_leading_byte]], lengths_to_offsets(is_leading_byte)[offsets]


def _train(
    network: Network,
    transitions: np.ndarray,
    symbols: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    steps: int,
) -> None:
    rng = np.random.default_rng(0)

    def compute_gradients() -> Weights:
        example_idx = rng.integers(len(offsets) - 1, size=_TRAINING_BATCH)
        begin = offsets[example_idx]
        end = offsets[example_idx + 1]
        window_start = rng.integers(
            begin, np.maximum(end - _TRAINING_WINDOW * 3 // 4, begin + 1)
        )
        inputs = extract_windows(symbols, window_start, end, _TRAINING_WINDOW)
        tape = []
        targets = extract_windows(tags, window_start, end, _TRAINING_WINDOW, padding=0)
        # Augment with repeats of a short untagged sequence, so repetitive text does not accumulate in the cell state.
        repeat_idx = np.flatnonzero(~targets[:_LOOP].any(0))[: _TRAINING_BATCH // 8]
        cyclic_positions = np.arange(_TRAINING_WINDOW)[:, None] % rng.integers(
            1, _LOOP, len(repeat_idx)
        )
        inputs[:, repeat_idx], targets[:, repeat_idx] = (
            inputs[cyclic_positions, repeat_idx],
            0,
        )
        # Randomly replace a few untagged characters, or symbols absent from the sample would keep untrained embeddings.
        noise_mask = (targets == 0) & (rng.random(inputs.shape) < 0.02)
        inputs[noise_mask] = rng.integers(PADDING_ID, size=noise_mask.sum())
        d_scores, d_transitions = compute_nll_gradients(
            network.scores(inputs, tape), transitions, targets
        )
        return network.gradients(inputs, tape, d_scores / inputs.size) | {
            "transitions": d_transitions / inputs.size
        }

    minimise(
        network.weights | {"transitions": transitions},
        compute_gradients,
        steps,
        rate=0.06,
    )
