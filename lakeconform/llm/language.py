"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network predicts language probabilities for every byte, which are mean-pooled to classify a document. Pooling over
a sliding window instead segments a mixed-language text. Texts are split into consecutive fixed-size windows, so they
can be batched regardless of their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from lakeconform.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from lakeconform.llm.batches import Columns, map_chunks, select_texts
from lakeconform.llm.recurrent import (
    GRU,
    INFERENCE_BATCH_SIZE,
    PADDING_ID,
    Network,
    Weights,
    extract_windows,
    minimise,
    softmax,
)
from lakeconform.llm.sampling import stratified_sample

UNDETERMINED = "und"
WINDOW_BYTES = 192
# Segment boundaries fall between cells of this many bytes. Must divide WINDOW_BYTES evenly.
CELL_BYTES = 16
_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARACTERS = 512
_TRAINING_WINDOW = 48
_TRAINING_BATCH = 96


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``(text, language)`` probabilities, mean-pooled over all bytes. Empty texts get zeros."""
        data, offsets = get_binary_buffers(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, byte_probs in self._labelled_windows(data, offsets):
            np.add.at(totals, text_idx, byte_probs.sum(0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def cell_sums(self, texts: pa.Array) -> np.ndarray:
        """Return ``(cell, language)`` probability sums per ``CELL_BYTES`` bytes, concatenated in text order."""
        n_languages, sums = len(self.languages), []
        for text_idx, byte_probs in self._labelled_windows(*get_binary_buffers(texts)):
            cells = (
                byte_probs.reshape(-1, CELL_BYTES, n_languages, len(text_idx))
                .sum(1)
                .transpose(2, 0, 1)
            )
            sums.append(cells[cells.any(2)])
        return np.concatenate([np.zeros((0, n_languages)), *sums])

    def _labelled_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and ``(byte, language, window)`` probabilities for each batch of windows."""
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = lengths_to_row_indices(window_counts)
        starts = offsets[text_idx] + concat_ranges(0, window_counts) * WINDOW_BYTES
        for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            symbols = extract_windows(
                data, starts[batch], offsets[text_idx[batch] + 1], WINDOW_BYTES
            )
            byte_probs = softmax(self.network.scores(symbols), axis=1)
            byte_probs *= (symbols != PADDING_ID)[:, None]
            yield text_idx[batch], byte_probs


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 1_000,
    max_examples: int = 50_000,
    units: int = 12,
    steps: int = 200,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. Increase ``units`` and ``steps`` for more than a few languages.

    The sample is bounded and deterministic: one excerpt each from at most ``per_language`` texts per language and
    ``max_examples`` in total, selected by hash. Duplicates count once. Rows with no language or no letters are
    dropped; if no rows remain, the model has no languages.
    """
    text = make_valid_utf8("text")
    start = (
        pmod(
            xxhash64(text), greatest(length(text) - _EXCERPT_CHARACTERS, lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = labelled.filter(
        col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        substring(text, start, _EXCERPT_CHARACTERS).alias("text"),
    )
    sample = stratified_sample(excerpts, ["lang"], per_language, max_examples).sort_by(
        "lang"
    )
    languages, example_counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    network = Network(
        GRU, symbols=PADDING_ID + 1, embedding=8, units=units, labels=len(languages)
    )
    if len(languages) > 1:
        _train(network, sample["text"].combine_chunks(), example_counts, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and all ``probabilities`` for each row of ``docs``.

    Texts that are null, empty or have no letters are labelled ``und`` with score 0, as are all texts if the model has
    no languages. Ties are broken by language name. Null and duplicate ids are passed through.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    n_languages = len(model.languages)

    def predict_chunk(chunk: pa.RecordBatch) -> Columns:
        probs = (
            model.probabilities(chunk["text"])
            if n_languages
            else np.zeros((len(chunk), 0))
        )
        probs *= pc.match_substring_regex(chunk["text"], _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[:, None]
        probs = probs.clip(0, 1).round(5)
        score = probs.max(1, initial=0)
        label_idx = np.column_stack([probs, score == 0]).argmax(1)
        keys = pa.array(np.tile(labels[:n_languages], len(chunk)), pa.string())
        prob_maps = pa.MapArray.from_arrays(
            np.arange(len(chunk) + 1) * n_languages, keys, probs.ravel()
        )
        return chunk["doc_id"], labels[label_idx], score, prob_maps

    schema = "doc_id bigint, lang_pred string, score double, probabilities map<string, double>"
    return map_chunks(select_texts(docs), predict_chunk, schema)


def segment_by_language(
    docs: DataFrame, model: LanguageModel, context_bytes: int = 96
) -> DataFrame:
    """Split each text by language, returning one row per segment: ``doc_id``, ``start``, ``end``, ``lang_pred``.

    Offsets are in code points, and segments cover the text without gaps. Each position gets the most likely language
    within ``context_bytes`` on either side, so a shorter quotation does not form a segment. Ties are broken by language
    name. Texts that ``identify_languages`` labels ``und`` produce no rows. Null and duplicate ids are passed through.
    """
    labels = np.array(model.languages, object)
    radius = max(context_bytes, 0) // CELL_BYTES

    def segment_chunk(chunk: pa.RecordBatch) -> Columns:
        data, offsets = get_binary_buffers(chunk["text"])
        cell_counts = -(-np.diff(offsets) // CELL_BYTES)
        text_idx = lengths_to_row_indices(cell_counts)
        cell_offsets = lengths_to_offsets(cell_counts)
        cell_idx = np.arange(cell_counts.sum())
        prefix_sums = np.pad(model.cell_sums(chunk["text"]).cumsum(0), ((1, 0), (0, 0)))
        context_sums = (
            prefix_sums[np.minimum(cell_idx + radius + 1, cell_offsets[text_idx + 1])]
            - prefix_sums[np.maximum(cell_idx - radius, cell_offsets[text_idx])]
        )
        label_idx = context_sums.argmax(1)

        start_cells = np.flatnonzero(run_start_mask(text_idx, label_idx))
        segment_rows = text_idx[start_cells]
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        boundaries = char_offsets[
            np.append(
                offsets[segment_rows]
                + (start_cells - cell_offsets[segment_rows]) * CELL_BYTES,
                len(data),
            )
        ]
        text_starts = char_offsets[offsets[segment_rows]]
        return (
            chunk["doc_id"].take(segment_rows),
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            labels[label_idx[start_cells]],
        )

    eligible_texts = select_texts(docs).filter(
        col("text").rlike(_LETTER_PATTERN) & lit(len(labels) > 0)
    )
    return map_chunks(
        eligible_texts,
        segment_chunk,
        "doc_id bigint, start bigint, end bigint, lang_pred string",
    ).filter("start < end")


def _train(
    network: Network, excerpts: pa.Array, example_counts: np.ndarray, steps: int
) -> None:
    """Minimise the per-position cross entropy on random windows, sampling languages uniformly."""
    data, offsets = get_binary_buffers(excerpts)
    example_offsets = lengths_to_offsets(example_counts)
    rng = np.random.default_rng(0)

    def compute_gradients() -> Weights:
        label_idx = rng.integers(len(example_counts), size=_TRAINING_BATCH)
        example_idx = example_offsets[label_idx] + rng.integers(
            example_counts[label_idx]
        )
        start = rng.integers(offsets[example_idx], offsets[example_idx + 1])
        # Truncate some windows so the network also learns to classify very short texts.
        end = np.minimum(
            offsets[example_idx + 1],
            start + rng.integers(4, 4 * _TRAINING_WINDOW, _TRAINING_BATCH),
        )
        symbols = extract_windows(data, start, end, _TRAINING_WINDOW)
        tape = []
        logit_grads = softmax(network.scores(symbols, tape), axis=1)
        logit_grads[:, label_idx, np.arange(_TRAINING_BATCH)] -= 1
        logit_grads *= (symbols != PADDING_ID)[:, None] / np.float32(symbols.size)
        return network.gradients(symbols, tape, logit_grads)

    minimise(network.weights, compute_gradients, steps, rate=0.05)
