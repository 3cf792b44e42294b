"""Read and write JSON drops: JSON Lines files in one directory per day, ``<source>/<YYYY-MM-DD>/``."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    floor,
    lit,
    ltrim,
    md5,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from lakeconform.declarations import SNAPSHOT_DATE, Table
from lakeconform.functions.clocks import resolve_ingestion_time
from lakeconform.functions.parsing import quote_sql_string, parse_iso_timestamp
from lakeconform.runtime import create_local_df, require_utc
from lakeconform.sources.files import Folder
from lakeconform.sources.writers import open_files

CORRUPT_RECORD_COLUMN = "broken_line"
UNDATED_FOLDER = "undated"
LINES_PER_RESTORED_FILE = 250_000
# A file may be split into chunks (``a.json``, ``a.json+piece1``, ...), which all report ``a.json`` as the source file.
_CHUNK_MARKER = "+piece"
REPLACED_FOLDER = "_replaced"

_SOURCE_FILE = (
    f"substring_index(_metadata.file_path, '{_CHUNK_MARKER}', 1) AS source_file"
)
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "lineSep": "\n",
}
_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_PLAIN_FILE_NAME = r"^[A-Za-z0-9][\w.-]{0,150}\.(json|jsonl|ndjson|txt)\z"
_EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# One ISO timestamp for all drops in a load, or one per date. Defaults to midnight UTC on the drop's date.
type IngestionTime = str | datetime | Mapping[date, str | datetime | None] | None


class MissingDropError(FileNotFoundError):
    """Raised when a requested date has not been delivered by the source or was never ingested."""

    def __init__(self, path: str, dates: Sequence[date]) -> None:
        super().__init__(f"{path} holds no drop for {', '.join(map(str, dates))}")


def list_delivered_dates(spark: SparkSession, source: str) -> list[date]:
    """List the dates that have a directory under ``source``, in ascending order."""
    return [
        date.fromisoformat(name)
        for name in Folder(spark, source).names()
        if _is_date(name)
    ]


def read_drops(
    spark: SparkSession, source: str, dates: Sequence[date], table: Table
) -> DataFrame:
    """Read one or more drops in a single scan, returning string fields, ``source_file`` and ``snapshot_date``.

    Malformed input never fails the read. An array yields one row per element, and blank lines are skipped. Missing
    keys are null, undeclared keys are dropped, and non-string values are kept as their JSON text. A corrupt line
    yields a row of nulls, with its raw text in ``broken_line``.
    """
    return _with_snapshot_date(
        read_folders(spark, _resolve_drop_paths(spark, source, dates), table)
    )


def read_lines(spark: SparkSession, source: str, dates: Sequence[date]) -> DataFrame:
    """Read drops as raw text lines, returning ``line``, ``source_file`` and ``snapshot_date``."""
    lines = spark.read.text(_resolve_drop_paths(spark, source, dates), lineSep="\n")
    return _with_snapshot_date(lines.selectExpr("value AS line", _SOURCE_FILE))


def read_folders(
    spark: SparkSession, folders: Sequence[str], table: Table
) -> DataFrame:
    """Read arbitrarily named directories like ``read_drops``, but without deriving ``snapshot_date``."""
    return _select_records(
        spark.read.schema(_build_read_schema(table))
        .options(**_READ_OPTIONS)
        .json(list(folders)),
        table,
    )


def stream_drops(
    spark: SparkSession, source: str, table: Table, **options: str | int
) -> DataFrame:
    """Stream files from all date directories, parsed as in ``read_drops``. ``options`` configure the file source."""
    reader = spark.readStream.schema(_build_read_schema(table)).options(
        **_READ_OPTIONS, **options
    )
    return _with_snapshot_date(
        _select_records(reader.json(f"{source}/{_DATE_FOLDER_GLOB}"), table)
    )


def to_bronze(
    records: DataFrame, table: Table, ingested_at: IngestionTime = None
) -> DataFrame:
    """Add the ``ingested_at`` audit column to drop records. An invalid timestamp raises immediately."""
    spark = records.sparkSession
    require_utc(spark)
    validate_ingestion_time(spark, ingested_at)
    base_cols = [*table.field_names, "source_file", SNAPSHOT_DATE]
    extra_cols = [name for name in records.columns if name not in base_cols]
    ingestion_ts = _ingestion_timestamp(ingested_at).alias("ingested_at")
    return records.select(
        *table.field_names, ingestion_ts, "source_file", SNAPSHOT_DATE, *extra_cols
    )


def validate_ingestion_time(spark: SparkSession, ingested_at: IngestionTime) -> None:
    """Raise ``ValueError`` unless every provided ingestion time is an ISO 8601 date or date-time."""
    times = ingested_at.values() if isinstance(ingested_at, Mapping) else [ingested_at]
    rows = [(str(time),) for time in times if time is not None]
    if rows and (
        invalid := create_local_df(spark, rows, "text string")
        .filter(f"{parse_iso_timestamp('text')} IS NULL")
        .first()
    ):
        raise ValueError(
            f"ingested_at must be an ISO 8601 date or date-time, not {invalid.text!r}"
        )


def folder_name(file_path: Column | str) -> Column:
    """Extract the parent directory name from a file path."""
    return substring_index(substring_index(file_path, "/", -2), "/", 1)


def export_drops(
    rows: DataFrame, target: str, fields: Sequence[str], day: Column
) -> list[str]:
    """Write ``fields`` as strings to JSON Lines files under ``<target>/<day>``; rows with a null day go to ``undated``.

    A single job stages all days, and their directories are then moved into place. Any previous export of those days
    is archived under ``<target>/_replaced``, which readers ignore. Other days are untouched. Returns the paths written.
    """
    spark = rows.sparkSession
    require_utc(spark)
    root = Folder(spark, target)
    columns = [_cast_to_string(rows.schema[name]).alias(name) for name in fields]
    records = rows.select(
        *columns,
        coalesce(to_date(day).cast("string"), lit(UNDATED_FOLDER)).alias("_folder"),
    )
    with root.staging() as staging, open_files(spark, 0):
        staged = f"{staging}/drops"
        records.hint("rebalance", "_folder").write.partitionBy("_folder").json(
            f"{root.path}/{staged}"
        )
        partitions = _list_partitions(root, staged)
        for name, partition in partitions:
            if root.exists(name):
                root.move(name, f"{REPLACED_FOLDER}/{name}-{uuid4().hex}")
            root.move(partition, name)
    return [f"{root.path}/{name}" for name, _ in partitions]


def restore_drops(lines: DataFrame, target: str) -> None:
    """Write archived lines (``snapshot_date, file_name, line_no, line``) back as drop files under ``target``.

    Large files are restored in numbered chunks, so that no task writes a large share of the archive. A name that is
    unsafe as a path, or that would make Spark skip or decompress the file, is replaced by its hash. Existing files
    are not overwritten.
    """
    root = Folder(lines.sparkSession, target)
    name = col("file_name")
    chunk = floor((col("line_no") - 1) / LINES_PER_RESTORED_FILE)
    safe_name = when(name.rlike(_PLAIN_FILE_NAME), name).otherwise(
        concat(md5(name), lit(".json"))
    )
    files = (
        lines.withColumn(
            "file_name",
            when(chunk == 0, safe_name).otherwise(
                concat_ws(_CHUNK_MARKER, safe_name, chunk)
            ),
        )
        .repartition(SNAPSHOT_DATE, "file_name")
        .sortWithinPartitions(SNAPSHOT_DATE, "file_name", "line_no")
        .select(SNAPSHOT_DATE, "file_name", "line")
    )
    with root.staging() as staging, open_files(lines.sparkSession, 0):
        staged = f"{staging}/drops"
        files.write.partitionBy(SNAPSHOT_DATE, "file_name").option(
            "maxRecordsPerFile", 0
        ).text(f"{root.path}/{staged}")
        for day, day_partition in _list_partitions(root, staged):
            for file_name, partition in _list_partitions(root, day_partition):
                if not root.exists(f"{day}/{file_name}"):
                    (part_file,) = (
                        entry
                        for entry in root.names(partition)
                        if entry.startswith("part-")
                    )
                    root.move(f"{partition}/{part_file}", f"{day}/{file_name}")


def _resolve_drop_paths(
    spark: SparkSession, source: str, dates: Sequence[date]
) -> list[str]:
    folder = Folder(spark, source)
    if missing := [day for day in dates if not folder.exists(str(day))]:
        raise MissingDropError(source, missing)
    return [f"{folder.path}/{day}" for day in sorted(set(dates))]


def _build_read_schema(table: Table) -> str:
    return f"{table.source_schema}, {CORRUPT_RECORD_COLUMN} string"


def _select_records(parsed: DataFrame, table: Table) -> DataFrame:
    # The parser keeps the leading fields of a line truncated inside a nested value, so null out these partial records.
    fields = (
        f"if({CORRUPT_RECORD_COLUMN} IS NULL, `{name}`, NULL) AS `{name}`"
        for name in table.field_names
    )
    # The parser skips most blank lines, but treats a form feed or a vertical tab as malformed JSON.
    is_blank = ltrim(col(CORRUPT_RECORD_COLUMN), lit(string.whitespace)).eqNullSafe("")
    return parsed.filter(~is_blank).selectExpr(
        *fields, CORRUPT_RECORD_COLUMN, _SOURCE_FILE
    )


def _with_snapshot_date(records: DataFrame) -> DataFrame:
    return records.withColumn(SNAPSHOT_DATE, folder_name("source_file").cast("date"))


def _ingestion_timestamp(ingested_at: IngestionTime) -> Column:
    if isinstance(ingested_at, Mapping):
        per_date = (
            when(col(SNAPSHOT_DATE) == day, _ingestion_timestamp(time))
            for day, time in ingested_at.items()
        )
        return coalesce(*per_date, _ingestion_timestamp(None))
    return resolve_ingestion_time(
        "string(NULL)" if ingested_at is None else quote_sql_string(str(ingested_at)),
        SNAPSHOT_DATE,
    )


def _cast_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType | TimestampNTZType):
        return date_format(field.name, _EXPORT_TIMESTAMP_FORMAT)
    return col(field.name).cast("string")


def _list_partitions(root: Folder, parent: str) -> list[tuple[str, str]]:
    """Return the value and path of each ``column=value`` partition directory in ``parent``."""
    return [
        (name.partition("=")[2], f"{parent}/{name}")
        for name in root.names(parent)
        if "=" in name
    ]


def _is_date(name: str) -> bool:
    try:
        return str(date.fromisoformat(name)) == name
    except ValueError:
        return False
