"""Score texts with a trigram language model stored in sharded Elias-Fano tries.

The model is as large as the corpus, so lookups are shuffled to it. Each block of texts sends its distinct trigrams and
their training counts to the shard keyed by their first two words. Each shard sums the counts, builds a trie of
quantised smoothed probabilities, and serves every lookup from it. The block then sums the log probabilities per text.

Smoothing is Jelinek-Mercer interpolation of trigram, bigram and add-0.1 unigram frequencies. The backoff weight of a
context seen c times is the expected probability mass still unseen after c draws from the unigram distribution. It
depends only on c, so a hot context can be salted by its third word and spread over all shards.

``score_texts`` trains and scores in one job. To train on one corpus and score others, ``write_model`` saves the
vocabulary and tries as Parquet tables, and ``score_with_model`` scores any texts against them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from lakeconform.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
    encode_varints,
    decode_varints,
)
from lakeconform.llm.batches import Columns, map_batches, map_groups, select_texts
from lakeconform.llm.trie import Trie, serialize_trie
from lakeconform.llm.vocabulary import (
    BEGIN,
    END,
    UNKNOWN,
    TokenBlock,
    WordCounts,
    encode_blocks_with_vocabulary,
    encode_blocks,
)
from lakeconform.llm.workspace import (
    Workspace,
    broadcast_if_small,
    workspace,
    write_table,
)
from lakeconform.runtime import create_local_df

ADDED_COUNT = 0.1
MAX_BACKOFF = 0.9
TOKENS_PER_SHARD = 600_000
MAX_HOT_CONTEXTS = 1_000_000
# A stored trie that receives more request bytes than this is replicated across lanes (salt buckets) to split the load.
QUESTION_BYTES_PER_LANE = 4 << 20
_SAMPLES_PER_SHARD = 500
_ID_BITS = 32
# Each lookup response packs three quantised log10 probabilities into one 32-bit integer.
_STEPS_PER_DECADE = 50
_STEP_BITS = 10
_MAX_STEP = (1 << _STEP_BITS) - 1
_RESPONSE_SCHEMA = "block bigint, shard bigint, message binary"
_SUMMARY_SCHEMA = (
    "first_ids array<bigint>, word_counts array<bigint>, shards bigint, crowded array<bigint>, "
    "crowded_counts array<bigint>"
)

type Trigrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    counts: WordCounts
    log_draws: np.ndarray
    unshown: np.ndarray

    @classmethod
    def of(cls, counts: WordCounts) -> Smoothing:
        log_draws = np.arange(0, 36, 0.125)
        probs = counts.values / (counts.tokens + 1)
        seen_mass = [
            (probs * counts.holders) @ -np.expm1(np.exp(log_n) * np.log1p(-probs))
            for log_n in log_draws
        ]
        # Reserve mass for unseen words however frequent the context is, estimated from the words that occur only once.
        oov_mass = (counts.holders[counts.values == 1].sum() + 1) / (counts.tokens + 2)
        return cls(
            counts,
            log_draws,
            np.minimum(1 - (1 - oov_mass) * np.array(seen_mass), MAX_BACKOFF),
        )

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        total = self.counts.tokens + ADDED_COUNT * (self.counts.distinct + 1)
        return (self.counts.values[self.counts.entry_of(ids)] + ADDED_COUNT) / total

    def followers(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's count as a bigram context. ``BEGIN`` uses the count of ``END``, as the two are equal."""
        return self.counts.values[
            self.counts.entry_of(np.where(ids == BEGIN, END, ids))
        ]

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the weight given to the lower-order model for each context count."""
        seen = context_counts > 0
        return np.where(
            seen,
            np.interp(
                np.log(np.maximum(context_counts, 1)), self.log_draws, self.unshown
            ),
            1,
        )


@dataclass(frozen=True)
class Sharding:
    shards: int
    # The sorted hot contexts (too frequent for one shard) and their training counts.
    crowded: np.ndarray
    crowded_counts: np.ndarray

    def crowded_at(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's index among the hot contexts, or -1 if it is not hot."""
        if not len(self.crowded):
            return np.full(len(contexts), -1)
        indices = np.searchsorted(self.crowded, contexts)
        return np.where(
            self.crowded.take(indices, mode="clip") == contexts, indices, -1
        )

    def crowded_count(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's training count across all shards, or 0 if it is not hot."""
        return np.append(self.crowded_counts, 0)[self.crowded_at(contexts)]

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        salt = np.where(self.crowded_at(contexts) >= 0, words, 0).astype(np.uint64)
        return ((mix64(contexts) + salt) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )


def score_texts(docs: DataFrame, learn_from: Column | bool = True) -> DataFrame:
    """Train on the ``docs`` where ``learn_from`` is true and score all of them, returning one row per input row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. The columns are
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training corpus
    size), and two log10 probabilities of the whole text: ``base_score`` (unigrams only) and ``score``.

    A null text is treated as empty and has only the end-of-text token. A null ``learn_from`` is treated as false. Null
    and duplicate ids are passed through, and every duplicate row counts in training. With no training data, scores are 0.
    """
    texts = select_texts(docs, coalesce(lit(learn_from), lit(False)).alias("learned"))
    with workspace(docs.sparkSession, "language-model") as work:
        blocks, smoothing, sharding = _prepare_training_blocks(work, texts)

        def serve_lookups(shard: pa.RecordBatch) -> Iterator[Columns]:
            requested = _RequestedTrigrams.of(shard["message"])
            trie = Trie.mapped(_serialize_model(requested, smoothing, sharding))
            yield shard["block"], shard["shard"], _build_lookup_responses(
                requested, trie, smoothing, sharding
            )

        responses = map_groups(
            _build_lookup_requests(blocks, sharding),
            ["shard"],
            serve_lookups,
            _RESPONSE_SCHEMA,
        )
        return work.keep(_score_blocks(blocks, responses, smoothing, sharding))


def write_model(docs: DataFrame, path: str) -> None:
    """Train on all ``docs`` as ``score_texts`` does, and write the model to the new directory ``path``.

    Empty input produces a model that scores every text 0. The summary is written last, so a partially written model
    cannot be loaded.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, lit(True).alias("learned"))
    with workspace(spark, "language-model") as work:
        blocks, smoothing, sharding = _prepare_training_blocks(
            work, texts, f"{path}/vocabulary"
        )

        def build_trie(shard: pa.RecordBatch) -> Iterator[Columns]:
            yield [shard["shard"][0].as_py()], [
                _serialize_model(
                    _RequestedTrigrams.of(shard["message"]), smoothing, sharding
                )
            ]

        tries = map_groups(
            _build_lookup_requests(blocks, sharding),
            ["shard"],
            build_trie,
            "shard bigint, trie binary",
        )
        write_table(tries, f"{path}/tries")
    word_stats = smoothing.counts.first_ids, smoothing.counts.values
    summary = (
        *word_stats,
        sharding.shards,
        sharding.crowded.view(np.int64),
        sharding.crowded_counts,
    )
    create_local_df(spark, [summary], _SUMMARY_SCHEMA).write.parquet(f"{path}/summary")


def score_with_model(docs: DataFrame, path: str) -> DataFrame:
    """Score ``docs`` with the model ``write_model`` saved at ``path``, even if its training corpus was much smaller.

    The output columns (except ``learned``) and edge-case handling match ``score_texts``.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, lit(False).alias("learned"))
    summary = spark.read.parquet(f"{path}/summary").first()
    first_ids, word_counts, num_shards, hot_contexts, hot_counts = (
        np.array(value, np.int64) for value in summary
    )
    smoothing = Smoothing.of(WordCounts(first_ids, word_counts))
    sharding = Sharding(int(num_shards), hot_contexts.view(np.uint64), hot_counts)

    def serve_lookups(lane: pa.RecordBatch) -> Iterator[Columns]:
        trie_blobs = lane["trie"].drop_null()
        requests = lane.filter(lane["trie"].is_null())
        if len(requests):
            requested = _RequestedTrigrams.of(requests["message"])
            # A shard with no training data has no trie. These requests have zero counts, so they build an empty one.
            trie = Trie.mapped(
                trie_blobs[0].as_py()
                if len(trie_blobs)
                else _serialize_model(requested, smoothing, sharding)
            )
            yield requests["block"], requests["shard"], _build_lookup_responses(
                requested, trie, smoothing, sharding
            )

    with workspace(spark, "language-model") as work:
        blocks = encode_blocks_with_vocabulary(
            work, texts, spark.read.parquet(f"{path}/vocabulary")
        )
        salted_df = _salt_lookup_requests(
            work,
            work.store(_build_lookup_requests(blocks, sharding)),
            spark.read.parquet(f"{path}/tries"),
        )
        responses = map_groups(
            salted_df, ["shard", "lane"], serve_lookups, _RESPONSE_SCHEMA
        )
        return work.keep(
            _score_blocks(blocks, responses, smoothing, sharding).drop("learned")
        )


def _prepare_training_blocks(
    work: Workspace, texts: DataFrame, vocabulary_path: str | None = None
) -> tuple[DataFrame, Smoothing, Sharding]:
    blocks, counts = encode_blocks(work, texts, vocabulary_path)
    if counts.first_ids[-1] >= 1 << _ID_BITS:
        raise ValueError(
            f"{counts.distinct} distinct words do not fit ids of {_ID_BITS} bits"
        )
    return blocks, Smoothing.of(counts), _plan_sharding(blocks)


def _build_lookup_requests(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, block in _iter_blocks(batches):
            shard_ids, messages = _encode_block_requests(block, sharding)
            yield shard_ids.astype(np.int64), np.full(
                len(shard_ids), block_id
            ), messages

    return map_batches(
        blocks, encode_requests, "shard bigint, block bigint, message binary"
    )


def _salt_lookup_requests(
    work: Workspace, requests: DataFrame, tries: DataFrame
) -> DataFrame:
    """Assign each request to a salt bucket (``lane``) of its shard, and replicate the shard's trie to every bucket."""
    num_lanes = ceil(F.sum(octet_length("message")) / QUESTION_BYTES_PER_LANE).alias(
        "lanes"
    )
    lane_counts = broadcast_if_small(
        work.store(requests.groupBy("shard").agg(num_lanes))
    )
    salted_requests = requests.join(lane_counts, "shard").withColumn(
        "lane", pmod(xxhash64("block"), col("lanes"))
    )
    replicated_tries = tries.join(lane_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return salted_requests.unionByName(replicated_tries, allowMissingColumns=True).drop(
        "lanes"
    )


def _score_blocks(
    blocks: DataFrame, responses: DataFrame, smoothing: Smoothing, sharding: Sharding
) -> DataFrame:
    scores = map_groups(
        blocks.unionByName(responses, allowMissingColumns=True),
        ["block"],
        lambda rows: [_scores(rows, smoothing, sharding)],
        "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    train_tokens = lit(smoothing.counts.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "learned", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, TokenBlock]]:
    return (
        (batch["block"][row].as_py(), TokenBlock.of(batch, row))
        for batch in batches
        for row in range(len(batch))
    )


def _extract_trigrams(block: TokenBlock) -> Trigrams:
    """Return each token's context (two word ids packed into one integer) and its own word id.

    Each text gets an extra trigram whose context is its last word and end token, so every bigram appears as a context.
    """
    words = np.insert(block.ids[block.codes], np.cumsum(block.lengths), BEGIN)
    lag1 = np.roll(words, 1).astype(np.uint64)
    lag2 = np.roll(words, 2).astype(np.uint64)
    lag2[lag1 == BEGIN] = BEGIN
    return lag2 << _ID_BITS | lag1, words


def _deduplicate_trigrams(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[Trigrams, np.ndarray]:
    """Return the sorted distinct trigrams and the inverse indices that map each input trigram to them."""
    order = np.argsort(contexts)
    contexts, words = contexts[order], words[order]
    keys = np.cumsum(run_start_mask(contexts)) << _ID_BITS | words
    # The keys are already sorted except within short runs, which merge sort exploits.
    key_order = np.argsort(keys, stable=True)
    is_new = run_start_mask(keys[key_order])
    inverse = np.empty(len(order), np.int32)
    inverse[order[key_order]] = np.cumsum(is_new, dtype=np.int32) - 1
    return (contexts[is_new], words[key_order[is_new]]), inverse


def _plan_sharding(blocks: DataFrame) -> Sharding:
    """Detect hot contexts in a systematic sample, then count them exactly. The selection does not affect scores."""
    num_shards = (blocks.agg(F.sum("tokens")).first()[0] or 0) // TOKENS_PER_SHARD + 1
    stride = max(TOKENS_PER_SHARD // _SAMPLES_PER_SHARD, 1)

    def count_contexts(selector) -> DataFrame:
        def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                np.unique(selector(block).view(np.int64), return_counts=True)
                for _, block in _iter_blocks(batches)
            )

        return (
            map_batches(blocks, count_per_block, "context bigint, n bigint")
            .groupBy("context")
            .agg(F.sum("n").alias("n"))
        )

    sampled_counts = count_contexts(
        lambda block: _extract_trigrams(block)[0][::stride]
    ).filter(col("n") >= _SAMPLES_PER_SHARD // 2)
    hot_contexts = (
        sampled_counts.orderBy(desc("n"), "context")
        .limit(MAX_HOT_CONTEXTS if num_shards > 1 else 0)
        .toArrow()
    )
    contexts = np.sort(hot_contexts["context"].to_numpy().view(np.uint64))
    sharding = Sharding(num_shards, contexts, np.zeros(len(contexts), np.int64))

    def select_hot_training_contexts(block: TokenBlock) -> np.ndarray:
        train_contexts = _extract_trigrams(block)[0][
            np.repeat(block.learned, block.lengths + 1)
        ]
        return train_contexts[sharding.crowded_at(train_contexts) >= 0]

    if len(contexts):
        exact_counts = count_contexts(select_hot_training_contexts).toArrow()
        indices = sharding.crowded_at(
            exact_counts["context"].to_numpy().view(np.uint64)
        )
        sharding.crowded_counts[indices] = exact_counts["n"].to_numpy()
    return sharding


def _encode_block_requests(
    block: TokenBlock, sharding: Sharding
) -> tuple[np.ndarray, pa.Array]:
    """Encode the block's sorted distinct trigrams and training counts per shard. First words are delta-encoded."""
    (contexts, words), inverse = _deduplicate_trigrams(*_extract_trigrams(block))
    train_counts = np.bincount(
        inverse[np.repeat(block.learned, block.lengths + 1)], minlength=len(words)
    )
    shard_ids = sharding.shard_of(contexts, words)
    order = np.argsort(shard_ids, stable=True)
    table = np.column_stack(
        [column[order] for column in (*_split(contexts), words, train_counts)]
    )
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    first_words = table[starts, 0]
    table[1:, 0] = np.diff(table[:, 0])
    table[starts, 0] = first_words
    return shard_ids[order[starts]], encode_varints(
        table.ravel(), 4 * np.append(starts, len(order))
    )


def _split(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (contexts >> _ID_BITS).view(np.int64), (
        contexts & np.uint64((1 << _ID_BITS) - 1)
    ).view(np.int64)


@dataclass(frozen=True)
class _RequestedTrigrams:
    """Distinct trigrams and training counts from request messages. ``which`` holds each message's trigram indices."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, messages: pa.Array) -> _RequestedTrigrams:
        values, offsets = decode_varints(messages)
        (deltas, second, words, counts), offsets = values.reshape(-1, 4).T, offsets // 4
        first = lengths_to_offsets(deltas)
        first = first[1:] - np.repeat(first[offsets[:-1]], np.diff(offsets))
        trigrams, inverse = _deduplicate_trigrams(
            (first << _ID_BITS | second).view(np.uint64), words
        )
        return cls(
            *trigrams, np.bincount(inverse, counts).astype(np.int64), inverse, offsets
        )


def _build_lookup_responses(
    requested: _RequestedTrigrams, trie: Trie, smoothing: Smoothing, sharding: Sharding
) -> pa.Array:
    """Pack, per message, each trigram's weighted probability and its context's backoff and bigram probability."""
    contexts = requested.contexts
    (bigram, backoff), (trigram,) = trie.values([*_split(contexts), requested.words])
    # A hot context may be missing from this trie because all its training trigrams were salted to other shards.
    global_counts = sharding.crowded_count(contexts)
    remote = np.flatnonzero((global_counts > 0) & (bigram == 0))
    bigram[remote], backoff[remote] = _context_probabilities_and_backoffs(
        contexts[remote], global_counts[remote], smoothing
    )
    responses = sum(
        _quantise_probabilities(values) << slot * _STEP_BITS
        for slot, values in enumerate((trigram, backoff, bigram))
    )
    return to_binary_array(
        responses[requested.which].astype("<u4"), 4 * requested.offsets
    )


def _serialize_model(
    requested: _RequestedTrigrams, smoothing: Smoothing, sharding: Sharding
) -> bytes:
    """Build and serialize the trie of the trigrams seen in training."""
    seen = requested.counts > 0
    contexts = requested.contexts[seen]
    words = requested.words[seen]
    counts = requested.counts[seen]
    is_new = run_start_mask(contexts)
    context_indices = np.cumsum(is_new) - 1
    distinct_contexts = contexts[is_new]
    local_counts = row_sums(counts, np.append(np.flatnonzero(is_new), len(counts)))
    context_counts = np.maximum(local_counts, sharding.crowded_count(distinct_contexts))
    bigram, backoff = _context_probabilities_and_backoffs(
        distinct_contexts, context_counts, smoothing
    )
    trigram = ((1 - backoff) / context_counts)[context_indices] * counts
    return serialize_trie([*_split(contexts), words], [[bigram, backoff], [trigram]])


def _context_probabilities_and_backoffs(
    contexts: np.ndarray, counts: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram probability and backoff weight of each context, given its training count."""
    first, second = _split(contexts)
    first_word_counts = smoothing.followers(first)
    unigram_weight = smoothing.backoff(first_word_counts)
    return (
        1 - unigram_weight
    ) * counts / first_word_counts + unigram_weight * smoothing.unigram(
        second
    ), smoothing.backoff(
        counts
    )


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities on a log10 scale, reserving 0 for an absent n-gram."""
    steps = np.zeros(len(probabilities), np.uint32)
    present = probabilities > 0
    steps[present] = 1.5 - _STEPS_PER_DECADE * np.log10(probabilities[present])
    return np.minimum(steps, _MAX_STEP)


def _scores(rows: pa.RecordBatch, smoothing: Smoothing, sharding: Sharding) -> Columns:
    """Score the texts of one block. ``rows`` holds the block's row and its lookup responses."""
    shard_order = np.argsort(rows["shard"].fill_null(-1).to_numpy())
    block_row = int(shard_order[0])
    block = TokenBlock.of(rows, block_row)
    trigrams, inverse = _deduplicate_trigrams(*_extract_trigrams(block))
    trigram_to_response = np.empty(len(trigrams[0]), np.int32)
    trigram_to_response[np.argsort(sharding.shard_of(*trigrams), stable=True)] = (
        np.arange(len(trigram_to_response))
    )
    responses = np.frombuffer(
        get_binary_buffers(rows["message"].take(shard_order[1:]))[0], "<u4"
    )
    trigram, backoff, bigram = (
        responses >> slot * _STEP_BITS & _MAX_STEP for slot in range(3)
    )

    ends = np.cumsum(block.lengths + 1) - 1
    response_indices = trigram_to_response[inverse]
    current_idx = np.delete(response_indices, ends)
    next_idx = np.delete(np.roll(response_indices, -1), ends)
    codebook = np.append(0, 10 ** (-np.arange(_MAX_STEP) / _STEPS_PER_DECADE))
    offsets = lengths_to_offsets(block.lengths)
    unigram = smoothing.unigram(block.ids)
    # The previous text's END token substitutes for this text's BEGIN token, since their counts are equal.
    unigram_weight = smoothing.backoff(smoothing.followers(block.ids))[
        np.roll(block.codes, 1)
    ]
    lower_order = np.where(
        bigram[next_idx] > 0,
        codebook[bigram[next_idx]],
        unigram_weight * unigram[block.codes],
    )
    probability = np.minimum(
        codebook[trigram[current_idx]]
        + codebook[np.maximum(backoff[current_idx], 1)] * lower_order,
        1,
    )
    return (
        rows["doc_ids"][block_row].values,
        block.learned,
        block.lengths,
        row_sums(
            ((block.ids != UNKNOWN) & (smoothing.counts.tokens > 0))[block.codes],
            offsets,
        ),
        np.add.reduceat(np.log10(unigram)[block.codes], offsets[:-1]),
        np.add.reduceat(np.log10(probability), offsets[:-1]),
    )
