"""Read and write WARC archives with payload deduplication.

Among records with the same payload, the first stays a ``response`` and the rest become ``revisit`` records that refer
to it. Only headers are grouped by payload digest; payloads are shuffled at most once, without skew, to join with the
deduplication results. Hot digests are salted.

Records follow ``RECORD_SCHEMA``. To deduplicate existing archives, including ones that already contain revisits::

    write_deduplicated(resolve_revisits(read_archives(spark, old)), new)
"""

from __future__ import annotations

import gzip
import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from lakeconform.llm.batches import Columns, map_batches
from lakeconform.llm.warc_format import (
    BrokenArchiveError,
    parse_archive,
    serialize_record,
)
from lakeconform.llm.workspace import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_if_small,
    settings,
    workspace,
)
from lakeconform.operators.dedup import keep_first
from lakeconform.operators.skew import salted_join
from lakeconform.sources.files import Folder

_COLUMNS = {
    "page_id": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "declared_digest": "string",
    "original_record_id": "string",
    "original_url": "string",
    "original_date": "string",
    "http_headers": "binary",
    "payload": "binary",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
_HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REFERENCE_COLUMNS = ("record_id", "url", "date")
_RECORDS_PER_BATCH = 64
_HEADER_BYTES = 600
_MAX_BROADCAST_REVISITS = 100_000


def build_response_records(
    pages_df: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, including duplicate rows.

    The payload is the UTF-8 encoded html, or empty if null. Null urls default to ``about:blank``; null ids stay null.
    """
    column_exprs = {
        "page_id": col("page_id"),
        "record_type": lit("response"),
        "date": lit(captured_at),
        "url": coalesce("url", lit("about:blank")),
        "http_headers": lit(_HTTP_OK),
        "payload": coalesce("html", lit("")),
    }
    return pages_df.select(
        *(
            column_exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in _COLUMNS.items()
        )
    )


def write_deduplicated(
    records_df: DataFrame,
    path: str,
    min_payload_bytes: int = 100,
    archive_bytes: int = 24 << 20,
) -> None:
    """Deduplicate records into ``.warc.gz`` files of up to about ``archive_bytes`` uncompressed, under a new ``path``.

    Among identical payloads of at least ``min_payload_bytes``, the first record by ``page_id`` (nulls last), date and
    url is kept as the response, as are its exact duplicates. An input revisit without a payload keeps its existing
    references. Record ids are derived from the content, so a retried task writes the same records.
    """
    spark = records_df.sparkSession
    digest = coalesce(concat(lit("sha256:"), sha2("payload", 256)), "declared_digest")
    keyed_df = (
        records_df.select(*_COLUMNS)
        .withColumn("declared_digest", digest)
        .withColumn("record_id", _record_id())
    )
    with workspace(spark, "warc") as work:
        payload_size = coalesce(octet_length("payload"), lit(-1)).alias("size")
        headers_df = work.store(
            keyed_df.select(
                "declared_digest", "page_id", *_REFERENCE_COLUMNS, payload_size
            )
        )
        mean_bytes = (headers_df.agg(avg("size")).first()[0] or 0) + _HEADER_BYTES

        candidates_df = headers_df.filter(col("size") >= min_payload_bytes)
        first_records_df = _first_record_per_digest(candidates_df, "date", "url")
        originals_df = work.store(
            first_records_df.select(
                "declared_digest",
                *(col(n).alias(f"first_{n}") for n in _REFERENCE_COLUMNS),
            )
        )
        revisits_df = work.store(
            salted_join(candidates_df, originals_df, ["declared_digest"])
            .filter("record_id != first_record_id")
            .select("record_id", *(f"first_{name}" for name in _REFERENCE_COLUMNS))
            .distinct()
        )
        is_duplicate = col("first_record_id").isNotNull()
        is_unresolved = col("payload").isNull()
        reference_exprs = {
            f"original_{name}": coalesce(
                f"first_{name}", when(is_unresolved, col(f"original_{name}"))
            )
            for name in _REFERENCE_COLUMNS
        }
        deduplicated_df = (
            keyed_df.join(
                broadcast_if_small(revisits_df, _MAX_BROADCAST_REVISITS),
                "record_id",
                "left",
            )
            .withColumns(reference_exprs)
            .withColumn(
                "record_type",
                when(is_duplicate | is_unresolved, "revisit").otherwise("response"),
            )
            .withColumn("payload", when(~is_duplicate, col("payload")))
        )
        write_archives(
            deduplicated_df,
            path,
            records_per_file=math.ceil(archive_bytes / mean_bytes),
        )


def write_archives(
    records_df: DataFrame, path: str, records_per_file: int = 5_000
) -> None:
    """Write records unchanged to a new ``path`` on any filesystem, using Spark's commit protocol."""

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                yield [
                    [
                        _to_writer_line(serialize_record(record))
                        for record in batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                    ]
                ]

    lines_df = map_batches(
        records_df.select(*_COLUMNS), serialize_batches, "member binary"
    ).select(col("member").cast("string"))
    with settings(records_df.sparkSession, SHUFFLE_CLEANUP_CONF):
        lines_df.write.option("maxRecordsPerFile", records_per_file).text(
            path, compression="none", lineSep="\0"
        )
    folder = Folder(records_df.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from the ``.warc`` and ``.warc.gz`` files in a folder, failing on corrupt files.

    Each task holds one compressed file at a time. Revisit payloads are null until ``resolve_revisits`` populates them.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    for records in batched(
                        parse_archive(content.as_py()), _RECORDS_PER_BATCH
                    ):
                        yield [
                            [record[column] for record in records]
                            for column in _COLUMNS
                        ]
                except (
                    BrokenArchiveError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise BrokenArchiveError(f"{file_path}: {error}") from error

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_batches(files_df.select("path", "content"), parse_files, RECORD_SCHEMA)


def resolve_revisits(
    records_df: DataFrame, restore_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``restore_cols`` and ``refers_to`` page id from the first response with the same digest.

    To avoid shuffling payloads, replace them with the derived columns you need first. Unmatched revisits get nulls.
    """
    with workspace(records_df.sparkSession, "revisits") as work:
        stored_df = work.keep(records_df.drop("refers_to"))
        responses_df = stored_df.filter("record_type = 'response'")
        first_records_df = _first_record_per_digest(responses_df).select(
            "declared_digest", col("page_id").alias("refers_to"), *restore_cols
        )
        originals_df = work.keep(first_records_df)
    revisits_df = stored_df.filter("record_type = 'revisit'").drop(*restore_cols)
    resolved_df = salted_join(revisits_df, originals_df, ["declared_digest"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _first_record_per_digest(records_df: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Return the first record per digest. Each task deduplicates its own records before the shuffle."""
    return keep_first(
        records_df, ["declared_digest"], [asc_nulls_last("page_id"), *tiebreak_cols]
    )


def _record_id() -> Column:
    """Build a deterministic, name-based version 8 UUID."""
    hex_digest = sha2(to_json(struct("page_id", "url", "date", "declared_digest")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _to_writer_line(gzip_member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the high byte of its uncompressed length. If that is nonzero, append an empty member first.
    """
    return (
        gzip_member + gzip.compress(b"", mtime=0) if gzip_member[-1] else gzip_member
    )[:-1]
