"""Score text quality with an additive model over surface statistics.

The features are ratios and means, so they apply to texts of any length in any language with space-separated words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeconform.llm.additive import AdditiveModel, fit_additive
from lakeconform.llm.arrays import get_binary_buffers, to_list_array, mix64, row_sums
from lakeconform.llm.batches import Columns, map_batches, map_chunks, select_texts
from lakeconform.llm.sampling import stratified_sample
from lakeconform.llm.words import TokenizedTexts, count_term_frequencies
from lakeconform.llm.workspace import workspace

# Byte categories whose proportions are used as features. A byte listed in several categories belongs to the last one.
_BYTE_KINDS = {
    "control": bytes(range(128)),
    "non_ascii": bytes(range(128, 256)),
    "symbol": string.punctuation.encode(),
    "punctuation": b".,;:?'\"()-",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line_break": b"\n",
}
FEATURES = (
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_word_pair_share",
    "repeated_line_share",
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of the full text for each row of ``docs``, in ``FEATURES`` order."""

    def compute_features(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        values = np.column_stack(
            [_byte_shares(texts), *_word_statistics(texts), _repeated_line_share(texts)]
        )
        offsets = np.arange(len(chunk) + 1) * len(FEATURES)
        return chunk["doc_id"], to_list_array(
            values.astype(np.float32).ravel(), offsets
        )

    return map_chunks(
        select_texts(docs), compute_features, "doc_id bigint, features array<float>"
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    cycles: int = 40,
    pairs: int = 6,
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` on at most ``max_examples`` rows of ``features``, sampled by hash.

    Labels other than 0 and 1, including null, are ignored. With no labels, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample = stratified_sample(
        features.join(valid_labels, "doc_id"), [], max_examples, max_examples
    )
    return fit_additive(
        _to_feature_matrix(sample["features"]),
        sample["quality"].to_numpy(),
        cycles,
        pairs,
        rate=0.04,
    )


def apply_quality_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``weakest_term``, the feature or pair that lowers it most."""
    term_names = np.array(
        [" & ".join(FEATURES[idx] for idx in term.features) for term in model.terms],
        object,
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            contributions = model.contributions(_to_feature_matrix(batch["features"]))
            yield batch["doc_id"], model.probabilities(contributions), term_names[
                contributions.argmin(0)
            ]

    return map_batches(
        features, score_batches, "doc_id bigint, score double, weakest_term string"
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Fit a model on the labelled ``docs`` and score them all, reading each text once.

    Returns one row per input row, so null and duplicate ids are passed through. A null text is scored as an empty
    one, and identical texts get the same score.
    """
    with workspace(docs.sparkSession, "quality") as work:
        features = work.store(extract_text_features(docs))
        return work.keep(
            apply_quality_model(
                features, fit_quality_model(features, labels, max_examples)
            )
        )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURES))
    )


def _byte_shares(texts: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    lengths = np.diff(offsets)
    num_kinds = len(_BYTE_KINDS)
    bin_indices = np.repeat(np.arange(len(texts)) * num_kinds, lengths)
    bin_indices += byte_to_kind[data]
    return (
        np.bincount(bin_indices, minlength=len(texts) * num_kinds).reshape(
            -1, num_kinds
        )
        / np.maximum(lengths, 1)[:, None]
    )


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts, lower=False)
    codes = words.codes
    word_counts = words.lengths
    word_lengths = words.sizes()

    def match_vocabulary(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    word_features = [
        word_lengths,
        word_lengths <= 3,
        word_lengths >= 12,
        ~match_vocabulary(r"\p{L}"),
        match_vocabulary(r"^\p{Lu}"),
        match_vocabulary(r"[.!?]$"),
    ]
    totals = [row_sums(feature[codes], words.offsets) for feature in word_features]

    text_idx, _, occurrences = count_term_frequencies(codes, word_counts)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_idx, occurrences)
    previous_codes = np.roll(codes, 1).astype(np.int64)
    previous_codes[words.offsets[:-1][word_counts > 0]] = -1
    bigram_text_idx, _, _ = count_term_frequencies(
        (mix64(previous_codes << 32 | codes) >> 32).astype(np.int64), word_counts
    )
    totals += [
        np.bincount(text_idx, minlength=len(texts)),
        top_word_counts,
        row_sums(previous_codes == codes, words.offsets),
        np.bincount(bigram_text_idx, minlength=len(texts)),
    ]
    return [word_counts, *(total / np.maximum(word_counts, 1) for total in totals)]


def _repeated_line_share(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in lines that duplicate an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(lines.values)
    text_idx, line_codes, occurrences = count_term_frequencies(
        encoded.indices.to_numpy(), np.diff(lines.offsets)
    )
    duplicate_bytes = np.bincount(
        text_idx,
        (occurrences - 1) * pc.binary_length(encoded.dictionary).to_numpy()[line_codes],
        len(texts),
    )
    return duplicate_bytes / np.maximum(pc.binary_length(texts).to_numpy(), 1)
