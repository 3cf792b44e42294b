"""Detect benchmark contamination in a corpus using only DataFrame functions.

1. Compute a 64-bit SimHash for the sliding window at each word of the corpus. A window is no wider than a shingle, so
   any edit to the window also changes that shingle. Each benchmark item is indexed by the windows of its highest-weight
   shingles, using enough of them that a span matching fewer than two cannot meet the similarity threshold.
2. Split each fingerprint into four blocks. If two fingerprints are within Hamming distance ``radius``, at least one
   block is within a quarter of that distance. Item blocks are indexed with all such variants, so an equi-join finds
   every pair within the radius (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
3. Verify every span around a hit exactly. It must contain enough of the item's word shingles, with phrases shared by
   many items down-weighted.

Words are runs of letters and digits, compared case-insensitively, so punctuation and formatting cannot hide a match.
"""

from __future__ import annotations

from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from lakeconform.llm.workspace import Workspace, broadcast_if_small, settings, workspace
from lakeconform.runtime import union_all

# Widths are odd to avoid ties in the SimHash majority vote. A shingle is looked up by its widest prefix window.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
_FINGERPRINT_BLOCKS = 4
_BLOCK_BITS = 64 // _FINGERPRINT_BLOCKS
SEGMENT_WORDS = 4_096
# About 230 MB. A 40-word item takes roughly 600 rows at radius 7 and 36 at radius 3. Larger indexes are sharded.
MAX_BROADCAST_INDEX_ROWS = 2_000_000
# The JVM does not JIT-compile longer methods, so disable whole-stage codegen above this limit.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Larger than any rounding error in a similarity score.
_ROUNDING_TOLERANCE = 1e-8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``word_offset`` for each matching document-item pair.

    ``similarity`` is the weighted fraction of the item's shingles in the best span, and ``word_offset`` is the position
    of the first of them. Ties go to the earliest span. A span is about 1.5 times the item's length to allow for
    inserted words. An item with fewer than ``shingle_words`` words must match in full.
    Null texts, texts with no words and rows with a null id never match. Duplicate rows count once, and an empty input
    produces an empty result.
    """
    corpus = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    with workspace(docs.sparkSession, "contamination") as ws, settings(
        docs.sparkSession, _CODEGEN_CONF
    ):
        items = (
            benchmark.filter("item_id IS NOT NULL")
            .select("item_id", _word_hashes().alias("words"))
            .distinct()
        )
        items = ws.store(items.withColumn("item", xxhash64("words"))).filter(
            size("words") > 0
        )
        weights = ws.store(
            _compute_shingle_weights(
                items.select("item", "words").distinct(), shingle_words
            )
        )
        widths = sorted(
            row.width for row in weights.select("width").distinct().collect()
        ) or [WINDOW_WIDTHS[0]]

        index = ws.store(
            build_hamming_index(
                fingerprints(
                    _select_item_windows(weights, min_similarity), max(widths)
                ),
                radius,
            )
        )
        probes = fingerprints(_extract_corpus_windows(corpus, widths), max(widths))
        scored = _score_candidate_spans(
            corpus,
            weights,
            _find_candidate_passages(ws, probes, index, radius),
            shingle_words,
        )

        best_span = F.max(
            struct("similarity", (-col("word_offset")).alias("earliness"))
        ).alias("best")
        matches = scored.filter(col("similarity") >= min_similarity).join(
            items.select("item", "item_id"), "item"
        )
        matches = matches.groupBy("doc_id", "item_id").agg(best_span)
        return ws.keep(
            matches.selectExpr(
                "doc_id", "item_id", "best.similarity", "-best.earliness AS word_offset"
            )
        )


def within_radius(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join probes to indexed fingerprints that have the same ``width`` and are within Hamming distance ``radius``."""
    in_radius = (
        bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
    )
    return (
        probes.withColumn("key", explode(_block_keys()))
        .join(index, "key")
        .filter(in_radius)
    )


def _find_candidate_passages(
    ws: Workspace, probes: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Return the ``start`` of each candidate passage for document-item pairs with enough hits.

    A passage is three spans long, with a hit in its middle third. The index is broadcast one bounded shard at a time,
    so corpus windows are never shuffled and a heavily repeated passage cannot cause key skew. With multiple shards, the
    probe fingerprints are computed once and materialized.
    """

    def probe_shard(windows: DataFrame, shard: DataFrame) -> DataFrame:
        hits = within_radius(windows, broadcast(shard), radius)
        span_length = _span_length(col("length"))
        start = greatest(
            col("start") - col("start") % span_length - span_length, lit(0)
        )
        return ws.store(
            hits.select(
                "doc_id", "item", "length", "needed", "shingle", start.alias("start")
            ).distinct()
        )

    num_shards = -(-index.count() // MAX_BROADCAST_INDEX_ROWS)
    if num_shards <= 1:
        all_hits = probe_shard(probes, index)
    else:
        stored_probes = ws.store(probes)
        shard_id = pmod(xxhash64(*index.columns), lit(num_shards))
        all_hits = union_all(
            probe_shard(stored_probes, index.filter(shard_id == shard))
            for shard in range(num_shards)
        )
    pairs = all_hits.groupBy("doc_id", "item", "length", "needed").agg(
        size(collect_set("shingle")).alias("hits"), collect_set("start").alias("starts")
    )
    return ws.store(
        pairs.filter("hits >= needed").selectExpr(
            "doc_id", "item", "length", "explode(starts) AS start"
        )
    )


def _word_hashes() -> Column:
    # Uppercasing folds more characters than lowercasing does, such as the German sharp s.
    words = regexp_extract_all(
        upper(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word))


def _span_length(length: Column) -> Column:
    return length + 2 * (length / 4).cast("int")


def _select_window_width(length: Column) -> Column:
    """Return the largest window width that fits in ``length`` words."""
    return greatest(*(when(length >= width, width) for width in WINDOW_WIDTHS))


def _strided_positions(count: Column, stride: int = 1) -> Column:
    return when(count > 0, sequence(lit(0), count - 1, lit(stride))).otherwise(
        array().cast("array<int>")
    )


def _compute_shingle_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles with their normalized weight (``share``) and prefix ``window``."""
    length = size("words")
    width = least(length, lit(shingle_words))
    ngrams = transform(
        _strided_positions(length - width + 1),
        lambda pos: F.slice("words", pos + 1, width),
    )
    shingles = texts.select(
        "item", length.alias("length"), explode(ngrams).alias("run")
    ).distinct()
    shingles = shingles.withColumns(
        {"shingle": xxhash64("run"), "width": _select_window_width(size("run"))}
    )
    weighted = shingles.join(
        shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "shingle"
    )
    normalized_weight = (
        col("weight") / F.sum("weight").over(Window.partitionBy("item"))
    ).alias("share")
    window = F.slice("run", 1, col("width")).alias("window")
    return weighted.select(
        "item", "length", "shingle", normalized_weight, "width", window
    )


def _select_item_windows(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Select the shingle windows to index per item, so that any matching span contains at least ``needed`` of them.

    Even without the highest-weight shingle, their total weight exceeds what a matching span may omit. A single chance
    hit therefore does not trigger a document rescan, unless that shingle alone meets the threshold.
    """
    # Prefer distinct words: a repeated word dominates the fingerprint and puts it close to many others.
    by_rank = Window.partitionBy("item").orderBy(
        desc("share"), size(array_distinct("window")).desc(), "shingle"
    )
    max_weight = F.max("share").over(by_rank)
    prefix_weight = F.sum("share").over(by_rank) - col("share")
    min_hits = when(max_weight >= min_similarity - _ROUNDING_TOLERANCE, 1).otherwise(2)
    ranked = weights.withColumns(
        {
            "needed": min_hits,
            "indexed": prefix_weight - max_weight
            <= 1 - min_similarity + _ROUNDING_TOLERANCE,
        }
    )
    return ranked.filter("indexed").drop("indexed", "share")


def _extract_corpus_windows(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Extract sliding windows from all texts. Long texts are split into overlapping segments to bound array sizes."""
    segment_size = SEGMENT_WORDS

    def slice_segment(start: Column) -> Column:
        return struct(
            start.alias("first"),
            F.slice("words", start + 1, segment_size + max(widths)).alias("piece"),
        )

    def build_windows(width: int) -> Column:
        starts = _strided_positions(least(size("piece") - width + 1, lit(segment_size)))
        return transform(
            starts,
            lambda pos: struct(
                (col("first") + pos).alias("start"),
                lit(width).alias("width"),
                F.slice("piece", pos + 1, width).alias("window"),
            ),
        )

    words = corpus.select("doc_id", explode(array(_word_hashes())).alias("words"))
    segments = words.select(
        "doc_id",
        inline(
            transform(_strided_positions(size("words"), segment_size), slice_segment)
        ),
    )
    return segments.select("doc_id", inline(concat(*map(build_windows, widths))))


def fingerprints(windows: DataFrame, max_width: int) -> DataFrame:
    """Replace ``window`` with its SimHash, the bitwise majority of its word hashes.

    A carry-save adder tree counts all 64 bit positions in parallel. With ``2^k - 1`` inputs, the final carry is the
    majority. Shorter windows are padded with equal numbers of all-ones and all-zeros values, preserving the majority.
    """
    other_cols = [name for name in windows.columns if name != "window"]
    num_inputs = (1 << max_width.bit_length()) - 1
    exprs = {
        f"w{i}": f"coalesce(get(window, {i}), {-(i % 2)}L)" for i in range(num_inputs)
    }
    cols_by_weight = [list(exprs)]
    while True:
        windows = windows.selectExpr(
            *other_cols,
            *(f"{exprs[name]} AS {name}" for names in cols_by_weight for name in names),
        )
        if all(len(names) <= 1 for names in cols_by_weight):
            return windows.select(
                *other_cols, col(cols_by_weight[-1][0]).alias("fingerprint")
            )
        cols_by_weight, exprs = _build_carry_save_layer(cols_by_weight)


def _build_carry_save_layer(
    cols_by_weight: list[list[str]],
) -> tuple[list[list[str]], dict[str, str]]:
    """Reduce each triple of equal-weight columns to a sum at that weight and a carry at the next weight."""
    next_layer: list[list[str]] = [[] for _ in range(len(cols_by_weight) + 1)]
    exprs = {}
    for weight, names in enumerate(cols_by_weight):
        for operands in batched(names, 3):
            if len(operands) == 3:
                a, b, c = operands
                exprs |= {
                    a: f"{a} ^ {b} ^ {c}",
                    b: f"({a} & {b}) | ({c} & ({a} | {b}))",
                }
                next_layer[weight].append(a)
                next_layer[weight + 1].append(b)
            else:
                exprs |= {name: name for name in operands}
                next_layer[weight] += operands
    return next_layer if next_layer[-1] else next_layer[:-1], exprs


def _block_keys() -> Column:
    def build_key(block: int) -> Column:
        bits = shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        return shiftleft(col("width") * _FINGERPRINT_BLOCKS + block, _BLOCK_BITS) + bits

    return array(*map(build_key, range(_FINGERPRINT_BLOCKS)))


def build_hamming_index(indexed: DataFrame, radius: int) -> DataFrame:
    """Expand each fingerprint into join keys so that any probe within ``radius`` matches at least one."""
    flip_bits = (
        bits
        for count in range(radius // _FINGERPRINT_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    flip_masks = lit([sum(1 << bit for bit in bits) for bits in flip_bits])
    keyed = indexed.withColumn("key", explode(_block_keys())).withColumn(
        "flip", explode(flip_masks)
    )
    keyed = keyed.withColumn("key", col("key").bitwiseXOR(col("flip"))).drop(
        "flip", "width"
    )
    return keyed.withColumnRenamed("fingerprint", "item_fingerprint")


def _hash_shingles(words: str, width: Column) -> Column:
    starts = _strided_positions(size(words) - width + 1)
    return transform(starts, lambda pos: xxhash64(F.slice(words, pos + 1, width)))


def _score_candidate_spans(
    corpus: DataFrame, weights: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the weighted fraction of an item's shingles in each candidate span that starts with one of them."""
    width = least("length", lit(shingle_words))
    candidate_docs = corpus.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    by_document = candidates.groupBy("doc_id").agg(
        collect_list(struct("item", "start", "length")).alias("places")
    )
    tokenized = candidate_docs.join(by_document, "doc_id").select(
        "doc_id", "places", explode(array(_word_hashes())).alias("words")
    )

    def add_passage(candidate: Column) -> Column:
        return candidate.withField(
            "passage",
            F.slice(
                "words", candidate["start"] + 1, 3 * _span_length(candidate["length"])
            ),
        )

    passages = tokenized.select("doc_id", inline(transform("places", add_passage)))
    passage_keys = ["doc_id", "item", "length", "start", "wording"]
    matches = (
        passages.withColumn("wording", xxhash64("passage"))
        .select(
            *passage_keys,
            posexplode(_hash_shingles("passage", width)).alias("at", "shingle"),
        )
        .join(
            broadcast_if_small(weights.select("item", "shingle", "share")),
            ["item", "shingle"],
        )
        .repartition(*passage_keys)
        .distinct()
    )

    # A match counts only in spans where it is the shingle's first occurrence: those starting between `since` and `at`.
    pos, weight = col("at"), col("share")
    prev_pos = lag(pos).over(Window.partitionBy(*passage_keys, "shingle").orderBy(pos))
    matches = matches.withColumn(
        "since", greatest(prev_pos + 1, pos + width - _span_length(col("length")))
    )
    events = matches.withColumn("leaves", explode(lit([False, True])))
    is_exit = col("leaves")
    sweep = Window.partitionBy(*passage_keys).orderBy(
        when(is_exit, pos).otherwise(col("since")), is_exit
    )
    span_weight = F.sum(when(is_exit, -weight).otherwise(weight)).over(sweep) + weight
    spans = events.withColumn("similarity", F.round(span_weight, 9)).filter(is_exit)
    return spans.select(
        "doc_id", "item", "similarity", (col("start") + pos).alias("word_offset")
    )
