"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables, and processes a full table.

``documents``: doc_id, text, lang, source, n_chars. ``labels``: doc_id, quality. ``benchmark``: item_id, text.
``embeddings``: vec_id, embedding, label. ``pages``: page_id, url, html.

Jobs that train a model select a holdout set by the CRC-32 of ``doc_id``, so their results show how well it generalises.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from lakeconform.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    language_model,
    packing,
    personal_data,
    quality,
    secrets,
    tagger,
    warc,
)
from lakeconform.llm.spans import span_summary
from lakeconform.runtime import scratch_path

MIN_QUALITY = 0.3
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with a cosine similarity of at least 0.93, and keep the first of each component."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on 80% of the labels."""
    return predict_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that quotes a benchmark item, with the matched item and its similarity score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and return each page's record metadata."""
    path = output_dir or scratch_path(spark, "archives")
    warc.write_deduplicated(
        warc.build_response_records(read_table(spark, data_dir, "pages")), path
    )
    record_metadata = warc.read_archives(spark, path).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "declared_digest",
    )
    return warc.resolve_revisits(
        record_metadata, ["payload_bytes", "payload_digest"]
    ).drop("declared_digest")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document, without exposing their values."""
    detections = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *span_summary(col("spans"), secrets.KINDS))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the documents."""
    scored = language_model.score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~held_out(10)
    )
    return scored.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out(5)))
    )
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list each piece with a checksum of its token ids."""
    pieces = pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of personal data in each document. The tagger is trained on pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(
        docs, tagger.fit_tagger(personal_data.find_personal_data(docs))
    )
    return detections.select("doc_id", *span_summary(col("spans"), personal_data.KINDS))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(True)
    )


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's quality score and a ``predicted`` flag for scores of at least ``MIN_QUALITY``."""
    scored = quality.score_quality(docs, labels.filter(~held_out(5)))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted, "weakest_term"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add a checksum of each piece's token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("token_ids")
    )
