"""Assign frequency-ranked ids to the words of a corpus without holding the vocabulary on a single machine.

Texts are stored in dictionary-encoded blocks of a few megabytes, and only the small per-block dictionaries are
aggregated and joined. Ids are assigned in descending count order, so a word's count can be derived from its id and a
table of distinct counts, of which there are at most ``sqrt(2N)`` for N tokens. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
)

from lakeconform.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    unpack,
)
from lakeconform.llm.batches import Columns, iter_chunks, map_batches, map_groups
from lakeconform.llm.words import TokenizedTexts
from lakeconform.llm.workspace import Workspace, workspace, write_table

BEGIN, END, UNKNOWN = range(3)
FIRST_WORD_ID = 3
BLOCK_BYTES = 4 << 20
# Bit offset of the partition id in ``monotonically_increasing_id``.
_ROW_BITS = 33


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts: ids in ``[first_ids[k], first_ids[k + 1])`` have count ``values[k]``."""

    first_ids: np.ndarray
    values: np.ndarray

    @property
    def holders(self) -> np.ndarray:
        """The number of ids for each entry in ``values``."""
        return np.diff(self.first_ids)

    @property
    def tokens(self) -> int:
        return int(self.values @ self.holders)

    @property
    def distinct(self) -> int:
        return int((self.values > 0) @ self.holders)

    def entry_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1


@dataclass(frozen=True)
class TokenBlock:
    """Texts encoded as ``codes`` indexing the corpus-wide ``ids``. ``lengths`` are token counts including ``END``."""

    lengths: np.ndarray
    learned: np.ndarray
    codes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> TokenBlock:
        lengths, codes, ids = (
            unpack(batch[name][row].as_py()) for name in ("lengths", "codes", "ids")
        )
        is_training = batch["learned"][row].values.to_numpy(zero_copy_only=False)
        return cls(
            lengths + 1,
            is_training,
            np.insert(codes, np.cumsum(lengths), len(ids)),
            np.append(ids, END),
        )


def encode_blocks(
    work: Workspace, texts: DataFrame, vocabulary_path: str | None = None
) -> tuple[DataFrame, WordCounts]:
    """Store ``doc_id``, ``text`` and ``learned`` as ``TokenBlock`` rows, counting words only in ``learned`` texts.

    If ``vocabulary_path`` is set, write the ``word`` to ``id`` mapping there for ``encode_blocks_with_vocabulary``.
    """
    with workspace(texts.sparkSession, "vocabulary") as scratch:
        blocks_df = scratch.store(_tokenize_into_blocks(texts))
        vocabulary_df, counts = _build_vocabulary(scratch, blocks_df)
        if vocabulary_path:
            write_table(vocabulary_df, vocabulary_path)
        return work.store(_with_word_ids(scratch, blocks_df, vocabulary_df)), counts


def encode_blocks_with_vocabulary(
    work: Workspace, texts: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Encode like ``encode_blocks``, but with an existing vocabulary. Out-of-vocabulary words map to ``UNKNOWN``."""
    with workspace(texts.sparkSession, "vocabulary") as scratch:
        return work.store(
            _with_word_ids(
                scratch, scratch.store(_tokenize_into_blocks(texts)), vocabulary_df
            )
        )


def _build_vocabulary(
    work: Workspace, blocks_df: DataFrame
) -> tuple[DataFrame, WordCounts]:
    block_counts_df = blocks_df.select(
        inline(arrays_zip(col("words").alias("word"), "counts"))
    ).filter("counts > 0")
    totals_df = work.store(
        block_counts_df.groupBy("word").agg(F.sum("counts").alias("count"))
    )
    sorted_df = totals_df.repartitionByRange(
        desc("count"), "word"
    ).sortWithinPartitions(desc("count"), "word")
    ranked_df = work.store(sorted_df.withColumn("place", monotonically_increasing_id()))

    partition_id = shiftright("place", _ROW_BITS).cast("int")
    histogram = (
        ranked_df.groupBy(partition_id.alias("part"), "count")
        .agg(count("*").alias("words"))
        .toArrow()
    )
    histogram = histogram.sort_by([("part", "ascending"), ("count", "descending")])
    partitions, frequencies, num_words = (
        histogram[name].to_numpy() for name in histogram.column_names
    )
    first_ids = lit(
        (
            FIRST_WORD_ID
            + lengths_to_offsets(np.bincount(partitions, num_words).astype(np.int64))
        ).tolist()
    )
    ids = (
        first_ids[partition_id] + col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    ).alias("id")

    num_end_tokens = (
        blocks_df.agg(F.sum(size(array_remove("learned", False)))).first()[0] or 0
    )
    counts = WordCounts(
        lengths_to_offsets([1] * FIRST_WORD_ID + [*num_words]),
        np.array([0, num_end_tokens, 0, *frequencies], np.int64),
    )
    return ranked_df.select("word", ids), counts


def _with_word_ids(
    work: Workspace, blocks_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    def pack_block_ids(block: pa.RecordBatch) -> Iterator[Columns]:
        ids = np.empty(len(block), np.int64)
        ids[block["code"].to_numpy()] = block["id"].fill_null(UNKNOWN).to_numpy()
        yield [block["block"][0].as_py()], [compress_ints(ids)]

    entries_df = blocks_df.select("block", posexplode("words").alias("code", "word"))
    code_to_id_df = entries_df.join(
        vocabulary_df.hint("shuffle_hash"), "word", "left"
    ).select("block", "code", "id")
    block_ids_df = work.store(
        map_groups(code_to_id_df, ["block"], pack_block_ids, "block bigint, ids binary")
    )
    encoded_df = blocks_df.drop("words", "counts").join(
        block_ids_df.hint("merge"), "block", "left"
    )
    return encoded_df.withColumn(
        "ids", coalesce("ids", lit(compress_ints(np.empty(0, np.int64))))
    )


def _tokenize_into_blocks(texts: DataFrame) -> DataFrame:
    block_bytes = BLOCK_BYTES

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_idx, chunk in enumerate(iter_chunks(batches, block_bytes)):
            words = TokenizedTexts.of(chunk["text"])
            is_training = np.repeat(
                chunk["learned"].to_numpy(zero_copy_only=False), words.lengths
            )
            counts = np.bincount(
                words.codes[is_training], minlength=len(words.vocabulary)
            ).astype(np.int32)
            list_columns = (
                chunk["doc_id"],
                chunk["learned"],
                words.hashes().view(np.int64),
                counts,
            )
            yield (
                [TaskContext.get().partitionId() << _ROW_BITS | chunk_idx],
                [len(words.codes) + len(chunk)],
                [compress_ints(words.lengths)],
                [compress_ints(words.codes)],
                *(to_list_array(values, [0, len(values)]) for values in list_columns),
            )

    return map_batches(
        texts,
        tokenize_partition,
        "block bigint, tokens bigint, lengths binary, codes binary, "
        "doc_ids array<bigint>, learned array<boolean>, words array<bigint>, counts array<int>",
    )
