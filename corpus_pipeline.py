"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, including any extra ones. The first stage drops rows with a null ``doc_id``, since
they cannot be traced. The second stage deduplicates by ``doc_id``. Null text is treated as an empty string.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, to_json, when

from lakeconform.llm.decontamination import find_contamination
from lakeconform.llm.jaccard import jaccard_join
from lakeconform.llm.jobs import (
    pack_with_checksums,
    predict_quality,
    read_table,
    table_path,
)
from lakeconform.llm.secrets import build_identifier_dictionary, secret_spans
from lakeconform.llm.spans import redact_spans
from lakeconform.llm.stages import StageCache
from lakeconform.llm.workspace import broadcast_if_small, workspace
from lakeconform.operators.dedup import keep_first

SECRET_MASK = "[REDACTED]"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    rejected_df = predict_quality(docs, read_table(spark, sf_dir, "labels")).filter(
        "predicted = 0"
    )
    return _exclude_docs(docs.filter("doc_id IS NOT NULL"), rejected_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    components_df = jaccard_join(docs, shingle_words=5, percent=80)
    canonical_df = _exclude_docs(docs, components_df.filter("doc_id != component_id"))
    duplicate_ids_df = (
        components_df.filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return canonical_df
    duplicates_df = canonical_df.join(duplicate_ids_df, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("doc")
    )
    return _exclude_docs(canonical_df, duplicate_ids_df).unionByName(
        keep_first(duplicates_df, ["doc_id"], [to_json("doc")]).select("doc.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table."""
    return _exclude_docs(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected documents. No documents are dropped."""
    spans = secret_spans(col("text"), build_identifier_dictionary(docs))
    scanned_df = docs.select(struct("*").alias("doc"), spans.alias("spans"))
    masked_df = scanned_df.withColumn(
        "masked", redact_spans(col("doc.text"), col("spans"), SECRET_MASK)
    )
    doc = col("doc").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            when(size("spans") > 0, length("masked")).otherwise(col("doc.n_chars")),
        )
    return masked_df.select(doc.alias("doc")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token IDs."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``out`` so that a rerun skips completed stages.

    Changing an input file invalidates the checkpoints. After changing a stage or the tokenizer, use a new ``out``.
    """
    stage_cache = StageCache(
        spark,
        out,
        [table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")],
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_cache.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")
