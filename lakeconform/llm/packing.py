"""Pack documents into training sequences so that lexically related documents share a context window.

Each window starts with a seed document, whose most informative terms form a BM25 query. Unused documents retrieved
from the whole corpus fill the window in order of relevance. The last one is split at the window boundary and its
remainder seeds the next window. If the results do not fill the window, the first unused document becomes a new seed.

A corpus that fits in one shard is packed by a single task. A larger one is indexed in shards, every query searches all
of them, and ``lanes`` fills many windows in parallel. Only the last sequence of each output shard needs padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    struct,
)

from lakeconform.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    concat_ranges,
    unpack,
)
from lakeconform.llm.batches import (
    Columns,
    iter_chunks,
    groups,
    map_batches,
    select_texts,
)
from lakeconform.llm.lanes import plan_packing_layout
from lakeconform.llm.retrieval import (
    INDEX_SCHEMA,
    CorpusStatistics,
    Index,
    ShardedIndex,
    build_index_columns,
    build_shard_queries,
)
from lakeconform.llm.tokens import Encoder, broadcast_encoder
from lakeconform.llm.words import TokenizedTexts, hash_strings
from lakeconform.llm.workspace import workspace

# Minimum bytes counted per row, so that a shard of very short texts stays fast to search.
_MIN_LOAD = 256
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "token_ids binary, relevance double"
)
_SHARD_SCHEMA = f"doc_ids array<bigint>, wordings binary, loads binary, sizes binary, ids binary, {INDEX_SCHEMA}"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4_096,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Split ``docs`` into chunks that fill sequences of ``window`` tokens, appending ``end_id`` to each document.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its ``token_ids`` as little-endian 32-bit integers, and its BM25
    ``relevance`` to the seed (null for the seed itself or when the seed is in another sequence). Sequence ids are unique
    but not consecutive. ``shard_bytes`` limits the text a task holds at once, not the scope of retrieval.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed like any other, with
    no deduplication. Ties are broken by the smaller ``doc_id``, so the result does not depend on how ``docs`` is
    partitioned. Empty input produces no chunks.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    get_encoder = broadcast_encoder(
        docs.sparkSession, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = select_texts(docs)
    if not _fits_in_one_shard(texts, shard_bytes):
        return _pack_across_shards(texts, get_encoder, end_id, window, shard_bytes)
    statistics = CorpusStatistics.of(texts)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, words, token_ids, token_counts in _encode_shards(
            groups(batches, ["shard"]), get_encoder, end_id
        ):
            *int_columns, relevance = zip(
                *_fill_windows(Index(words, statistics), token_counts.tolist(), window),
                strict=True,
            )
            text_idx, start, length = map(np.array, int_columns)
            sequence_id, offset = np.divmod(lengths_to_offsets(length)[:-1], window)
            yield _build_chunk_columns(
                shard["doc_id"],
                token_ids,
                token_counts,
                (text_idx, start, length, sequence_id, offset, relevance),
            )

    single_partition_df = texts.repartition(1).sortWithinPartitions("doc_id", "text")
    return map_batches(
        single_partition_df.withColumn("shard", lit(0)), pack_partition, _CHUNK_SCHEMA
    )


def training_sequences(
    chunks: DataFrame, window: int = 4_096, padding_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` chunks per sequence: ``doc_ids``, ``lengths`` and token ids padded to ``window``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        token_ids, 4 * window, lit(padding_id.to_bytes(4, "little"))
    ).alias("token_ids")
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        padded_ids,
    )


def _fits_in_one_shard(texts: DataFrame, shard_bytes: int) -> bool:
    """Return whether the corpus fits in one shard. Checking the row count first avoids scanning a large corpus's texts."""
    total_bytes = F.sum(greatest(octet_length("text"), lit(_MIN_LOAD)))
    return (
        texts.count() * _MIN_LOAD < shard_bytes
        and (texts.agg(total_bytes).first()[0] or 0) < shard_bytes
    )


def _pack_across_shards(
    texts: DataFrame,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Encode, index and split the texts without shuffling them, planning the chunks from per-text metadata.

    Token ids are stored only once, with their shard. Slicing them lazily on read is cheaper than storing a second copy.
    """
    spark = texts.sparkSession

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, words, token_ids, token_counts in _encode_shards(
            iter_chunks(batches, shard_bytes), get_encoder, end_id
        ):
            loads = np.maximum(pc.binary_length(shard["text"]).to_numpy(), _MIN_LOAD)
            doc_columns = (
                [hash_strings(shard["text"]).tobytes()],
                [compress_ints(loads)],
                [compress_ints(token_counts)],
                [compress_ints(token_ids)],
            )
            yield to_list_array(
                shard["doc_id"], [0, len(shard)]
            ), *doc_columns, *build_index_columns(words)

    with workspace(spark, "packing") as work:
        shards_df = work.keep(
            map_batches(texts, index_shards, _SHARD_SCHEMA).withColumn(
                "shard", monotonically_increasing_id()
            )
        )
        text_indices, token_counts, loads = _assign_text_indices(shards_df)
        statistics = CorpusStatistics.of_shards(shards_df)
        search = ShardedIndex(
            shards_df,
            work.store(build_shard_queries(shards_df, statistics)),
            text_indices,
            statistics,
        ).search
        layout = plan_packing_layout(
            search, token_counts, loads, window, int(loads.sum()) // shard_bytes + 1
        )
        broadcast_plan = spark.sparkContext.broadcast((text_indices, layout))

        def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            text_indices, layout = broadcast_plan.value
            for shard in groups(batches, ["shard"]):
                token_ids = unpack(shard["ids"][0].as_py()).astype("<u4")
                token_counts = unpack(shard["sizes"][0].as_py())
                placements = layout.pieces(
                    text_indices[shard["shard"][0].as_py()], token_counts
                )
                yield _build_chunk_columns(
                    shard["doc_ids"].flatten(), token_ids, token_counts, placements
                )

        return map_batches(
            shards_df.select("shard", "doc_ids", "sizes", "ids"),
            split_into_chunks,
            _CHUNK_SCHEMA,
        )


def _assign_text_indices(
    shards_df: DataFrame,
) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Index texts by ``doc_id``, then text hash. Return each shard's indices, and token counts and loads by index."""
    shards = shards_df.select(
        "shard", "doc_ids", "wordings", "loads", "sizes"
    ).toArrow()
    text_hashes = np.frombuffer(b"".join(shards["wordings"].to_pylist()), np.uint64)
    sort_keys = pa.table(
        {"doc_id": pc.list_flatten(shards["doc_ids"]), "wording": text_hashes}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    ends = np.cumsum(pc.list_value_length(shards["doc_ids"]).to_numpy())
    text_indices = np.split(
        np.argsort(order).astype(np.min_scalar_type(len(order))), ends[:-1]
    )
    token_counts, loads = (
        np.concatenate([*map(unpack, shards[name].to_pylist())])[order]
        for name in ("sizes", "loads")
    )
    return (
        dict(zip(shards["shard"].to_pylist(), text_indices, strict=True)),
        token_counts,
        loads,
    )


def _encode_shards(
    shards: Iterable[pa.RecordBatch], get_encoder: Callable[[], Encoder], end_id: int
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray, np.ndarray]]:
    """Yield each shard with its words, its concatenated token ids, and the token count of each text."""
    for shard in shards:
        words = TokenizedTexts.of(shard["text"], lower=False)
        token_ids, offsets = get_encoder().encode(shard["text"], words)
        yield shard, words, np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        ), np.diff(offsets) + 1


def _build_chunk_columns(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    placements: Columns,
) -> Columns:
    text_idx, start, length, sequence_id, offset, relevance = placements
    chunk_token_ids = to_binary_array(
        token_ids[
            concat_ranges(lengths_to_offsets(token_counts)[text_idx] + start, length)
        ],
        4 * lengths_to_offsets(length),
    )
    return (
        doc_ids.take(text_idx),
        start,
        length,
        token_counts[text_idx],
        sequence_id,
        offset,
        chunk_token_ids,
        relevance,
    )


def _fill_windows(
    index: Index, token_counts: list[int], window: int
) -> Iterator[tuple[int, int, int, float | None]]:
    """Yield ``(text_idx, start, length, relevance)`` for each chunk, in packing order."""
    unused = np.ones(len(token_counts), bool)
    text_idx = 0
    consumed = token_counts[0]
    capacity = window
    while consumed < token_counts[text_idx] or unused.any():
        if consumed == token_counts[text_idx]:
            text_idx, consumed = int(unused.argmax()), 0
            unused[text_idx] = False
        length = min(token_counts[text_idx] - consumed, capacity)
        yield text_idx, consumed, length, None
        consumed = consumed + length
        capacity = capacity - length
        neighbours = index.neighbours(text_idx, unused)
        while capacity and (neighbour := next(neighbours, None)):
            text_idx, relevance = neighbour
            consumed = min(token_counts[text_idx], capacity)
            capacity -= consumed
            yield text_idx, 0, consumed, relevance
        capacity = capacity or window
