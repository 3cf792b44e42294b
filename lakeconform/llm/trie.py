"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level stores the last word id of its n-grams, sorted by context. Each context's ids are shifted past those of the
previous context, so the whole level is one monotonic sequence. A second monotonic sequence points to each context's
range. A word is looked up by a successor search for its id plus its context's shift. Each n-gram of order 2 or higher
stores probabilities, each quantised to a one-byte codebook index.
"""

from __future__ import annotations

import mmap
from collections.abc import Sequence

import numpy as np

from lakeconform.llm import elias_fano
from lakeconform.llm.arrays import lengths_to_offsets, run_start_mask
from lakeconform.llm.elias_fano import EliasFano

_CODEBOOK_SIZE = 256


def serialize_trie(
    ngrams: Sequence[np.ndarray], values: Sequence[Sequence[np.ndarray]]
) -> bytes:
    """Serialize sorted, distinct n-grams, given as one array of word ids per position, into a binary trie image.

    ``values`` holds the probability columns for each order from 2 up, with one row per distinct prefix.
    """
    levels = []
    context = np.zeros(len(ngrams[0]), np.int64)
    for words, columns in zip(ngrams, [[], *values], strict=True):
        is_run_start = run_start_mask(context, words)
        parents = context[is_run_start]
        words = words[is_run_start]
        pointers = lengths_to_offsets(np.bincount(parents, minlength=1))
        shifts = (
            lengths_to_offsets(words[pointers[1:] - 1] + 1) if len(words) else pointers
        )
        sequences = elias_fano.encode(pointers), elias_fano.encode(
            words + shifts[parents]
        )
        levels.append(_pack_sections([*sequences, *map(_quantise, columns)]))
        context = np.cumsum(is_run_start) - 1
    return _pack_sections(levels)


class Trie:
    """Zero-copy reader for a serialized trie in a buffer, such as a memory map."""

    def __init__(self, image: bytes | mmap.mmap) -> None:
        self._levels = [
            (EliasFano(pointers), EliasFano(words), columns)
            for pointers, words, *columns in map(
                _unpack_sections, _unpack_sections(np.frombuffer(image, np.uint8))
            )
        ]

    @classmethod
    def mapped(cls, image: bytes) -> Trie:
        """Load ``image`` into an anonymous memory map, which needs no file and is fully returned to the OS when freed."""
        buffer = mmap.mmap(-1, len(image))
        buffer.write(image)
        return cls(buffer)

    def values(self, ngrams: Sequence[np.ndarray]) -> list[list[np.ndarray]]:
        """Look up the values of each n-gram's prefix for every order from 2 up, returning 0 for missing prefixes.

        Adjacent n-grams with the same prefix share a lookup, so sorted input is fastest.
        """
        values_by_order = []
        node = np.zeros(len(ngrams[0]), np.int64)
        for (pointers, level, columns), words in zip(self._levels, ngrams, strict=True):
            is_run_start = run_start_mask(node, words)
            parents = node[is_run_start]
            words = words[is_run_start]
            children = np.full(len(parents), -1)
            children[parents >= 0] = _find_children(
                pointers, level, parents[parents >= 0], words[parents >= 0]
            )
            node = children[np.cumsum(is_run_start) - 1]
            values_by_order.append([_dequantise(column, node) for column in columns])
        return values_by_order[1:]


def _find_children(
    pointers: EliasFano, level: EliasFano, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    is_run_start = run_start_mask(parents)
    context = np.cumsum(is_run_start) - 1
    parents = parents[is_run_start]
    begin = pointers[parents]
    end = pointers[parents + 1]
    shift = np.zeros(len(parents), np.int64)
    shift[begin > 0] = level[begin[begin > 0] - 1] + 1
    position, is_equal = level.successor(shift[context] + words)
    return np.where(is_equal & (position < end[context]), position, -1)


def _quantise(values: np.ndarray) -> bytes:
    """Quantise into log-spaced bins, returning a codebook of geometric bin means followed by one byte per value."""
    log_values = np.log(values.astype(np.float32))
    min_log = log_values.min(initial=0)
    codes = np.minimum(
        (log_values - min_log) * (_CODEBOOK_SIZE / max(-min_log, 1e-9)),
        _CODEBOOK_SIZE - 1,
    ).astype(np.uint8)
    means = np.bincount(codes, log_values, _CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, minlength=_CODEBOOK_SIZE), 1
    )
    return np.exp(means).astype("<f4").tobytes() + codes.tobytes()


def _dequantise(column: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return column[: 4 * _CODEBOOK_SIZE].view("<f4")[
        column[4 * _CODEBOOK_SIZE + nodes]
    ] * (nodes >= 0)


def _pack_sections(sections: Sequence[bytes]) -> bytes:
    padded = [section + bytes(-len(section) % 8) for section in sections]
    return b"".join(
        [np.array([len(padded), *map(len, padded)], "<i8").tobytes(), *padded]
    )


def _unpack_sections(image: np.ndarray) -> list[np.ndarray]:
    header_size = 8 * (1 + int(image[:8].view("<i8")[0]))
    return np.split(
        image[header_size:], np.cumsum(image[8:header_size].view("<i8"))[:-1]
    )
