"""Vectorized whitespace tokenization for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeconform.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> TokenizedTexts:
        """Split ``texts``, which must not contain nulls, on ASCII whitespace. ``lower`` lowercases A-Z only."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        encoded = pc.dictionary_encode(
            tokens.values.filter(non_empty) if non_empty.false_count else tokens.values
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)

    def sizes(self) -> np.ndarray:
        """Return the length in bytes of each vocabulary entry."""
        return pc.binary_length(self.vocabulary).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def count_term_frequencies(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct 32-bit code per row and return ``(row, code, count)`` arrays, sorted by row and code."""
    packed_pairs = lengths_to_row_indices(lengths) << 32 | codes
    packed_pairs.sort()
    run_starts = np.flatnonzero(run_start_mask(packed_pairs))
    unique_pairs = packed_pairs[run_starts]
    return (
        unique_pairs >> 32,
        unique_pairs & 0xFFFFFFFF,
        np.diff(run_starts, append=len(packed_pairs)),
    )
