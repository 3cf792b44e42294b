"""Encode text to token ids with a ``tokenizers`` file, caching ids per word when the tokenizer allows it."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeconform.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from lakeconform.llm.words import TokenizedTexts

# A plain word consists of Latin letters, optionally followed by punctuation.
_LETTERS = "a-zß-öø-ÿ"
_CAPITALS = "A-ZÀ-ÖØ-Þ"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}{_CAPITALS}]+$"
_PUNCTUATION = ".,;:!?*#$%&"
# The per-word fast path is used only if it gives the same ids as full-text encoding on these texts.
_PROBE_TEXTS = [
    " The  quick,\tbrown FOX's den...\n\nÉté, déjà vu! Straße 12.5% (don't) x=1; <|endoftext|> ",
    "a\r\nb ́c naïve?! 日本語 tokenization#$ unbelievably: <|ENDOFTEXT|>",
]
_ENCODE_BATCH_SIZE = 256
_MAX_KNOWN_WORDS = 500_000
_DECAY_FACTOR = 0.9

type Ragged = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Caching encoder that returns exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda letter: [[letter]]
        )
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}
        self._known = pa.array([], pa.string())
        self._known_ids = _to_ragged([])
        self._uses = np.zeros(0, np.float32)
        per_word_ids = self._by_word(
            TokenizedTexts.of(pa.array(_PROBE_TEXTS), lower=False)
        )
        full_text_ids = _to_ragged(self._whole(_PROBE_TEXTS))
        self._splits_at_spaces = all(map(np.array_equal, per_word_ids, full_text_ids))

    def encode(self, texts: pa.Array, words: TokenizedTexts) -> Ragged:
        """Return flattened token ids and per-text offsets. ``words`` must be the case-preserved words of ``texts``."""
        if self._splits_at_spaces:
            return self._by_word(words)
        return _to_ragged(
            [np.array(self._whole([text.as_py()])[0], np.uint32) for text in texts]
        )

    def _whole(self, texts: Sequence[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in encode(batch, add_special_tokens=False)
        ]

    def _by_word(self, words: TokenizedTexts) -> Ragged:
        """Encode word by word. Plain words need no normalising or splitting, so they go directly to the model."""
        stripped_words = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped_words, _PLAIN_WORD_PATTERN)
        prefixes = pc.dictionary_encode(
            pc.if_else(is_plain, pc.utf8_lower(stripped_words), "")
        )
        prefix_lengths = pc.if_else(
            is_plain, pc.binary_length(stripped_words), 0
        ).to_numpy()
        suffixes = pc.dictionary_encode(
            _drop_prefix_bytes(words.vocabulary, prefix_lengths)
        )

        prefix_rows = self._rows_of(prefixes.dictionary)[prefixes.indices.to_numpy()]
        lookup_table = _concat_ragged(
            self._known_ids, _to_ragged(self._whole(suffixes.dictionary.to_pylist()))
        )
        ids, offsets = _take_ragged(
            lookup_table,
            np.column_stack(
                [prefix_rows, suffixes.indices.to_numpy() + len(self._known)]
            ).ravel(),
        )
        ids, offsets = _take_ragged((ids, offsets[::2]), words.codes)
        return ids, offsets[words.offsets]

    def _rows_of(self, plain_words: pa.Array) -> np.ndarray:
        """Return the cache row for each of the distinct ``plain_words``, encoding and caching any misses."""
        if len(self._known) > _MAX_KNOWN_WORDS:
            self._forget_rare()
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        rows = np.full(len(plain_words), -1)
        match_idx = pc.index_in(self._known, plain_words.cast(pa.string()))
        rows[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        new_words = plain_words.filter(rows < 0).cast(pa.string())
        rows[rows < 0] = len(self._known) + np.arange(len(new_words))
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in new_words.to_numpy(zero_copy_only=False):
            ids += [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(self._spelling)
                )
            ]
            offsets.append(len(ids))
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = _concat_ragged(
            self._known_ids, (np.array(ids, np.uint32), np.array(offsets))
        )
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[rows] += 1
        return rows

    def _forget_rare(self) -> None:
        """Evict the least frequently used words. Usage counts decay so the cache adapts to vocabulary drift."""
        retained_rows = np.sort(
            np.argsort(-self._uses, stable=True)[: _MAX_KNOWN_WORDS * 3 // 4]
        )
        self._known, self._known_ids = self._known.take(retained_rows), _take_ragged(
            self._known_ids, retained_rows
        )
        self._uses = self._uses[retained_rows] * _DECAY_FACTOR


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder whose word cache is reused across that worker's tasks.

    A worker retains a broadcast value only while its tasks use it, so the encoder is released at the next stage.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in (worker_state := broadcast_state.value):
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _drop_prefix_bytes(strings: pa.Array, prefix_lengths: np.ndarray) -> pa.Array:
    """Remove the first ``prefix_lengths`` bytes from each string."""
    data, offsets = get_binary_buffers(strings)
    suffix_lengths = np.diff(offsets) - prefix_lengths
    return to_binary_array(
        data[concat_ranges(offsets[:-1] + prefix_lengths, suffix_lengths)],
        lengths_to_offsets(suffix_lengths),
    ).cast(pa.string())


def _concat_ragged(left: Ragged, right: Ragged) -> Ragged:
    return np.concatenate([left[0], right[0]]), np.concatenate(
        [left[1][:-1], right[1] + len(left[0])]
    )


def _to_ragged(rows: Sequence[Sequence[int]]) -> Ragged:
    return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_offsets(
        [*map(len, rows)]
    )


def _take_ragged(table: Ragged, rows: np.ndarray) -> Ragged:
    """Gather ``rows`` from a ragged array, copying each as one binary value to avoid building a per-element index."""
    values, offsets = table
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    selected_bytes, offsets = get_binary_buffers(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(rows)
    )
    return selected_bytes.view(values.dtype), offsets // values.itemsize
