"""CLI entry point: ``python -m lakeconform <command>`` or ``spark-submit lakeconform/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import SNAPSHOT_DATE, Table
from lakeconform.feeds import PLAYS, TABLES
from lakeconform.jobs.catalog import JOBS
from lakeconform.operators.audit import audit_history, get_invalid_keys
from lakeconform.plans.catch_up import catch_up
from lakeconform.plans.corrections import erase_accounts, withdraw_extract
from lakeconform.plans.inspection import format_schema, preview, profile, read_layer
from lakeconform.plans.loads import STAGES, DimensionLoad, Load, open_load
from lakeconform.plans.retention import expire_raw_dates
from lakeconform.plans.verification import verify_dates
from lakeconform.reports.quality import check_drop_quality
from lakeconform.reports.source_schema import key_drift
from lakeconform.runtime import build_session, materialize
from lakeconform.sources.drops import MissingDropError, read_drops, read_lines
from lakeconform.sources.files import UnreadableTableError
from lakeconform.sources.upserts import list_superseded_paths


class DataQualityError(Exception):
    """Raised when a data quality check completes and reports failures."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 for missing, corrupt or invalid data, and 2 for an invalid argument."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        summaries = (
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
        print(inspect.getdoc(JOBS[args.job]) if args.job else "\n".join(summaries))
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakeconform").setLevel(logging.INFO)
    try:
        args.action(build_session(f"lakeconform {args.command}", dict(args.conf)), args)
    except (
        AnalysisException,
        DataQualityError,
        MissingDropError,
        UnreadableTableError,
        ValueError,
    ) as error:
        print(f"lakeconform: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    return 0


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    dates = args.snapshot_date
    _open_load_from_args(spark, args).run(
        args.source,
        dates,
        stage=args.stage,
        ingested_at=args.ingested_at,
        replay=len(dates) == 1,
    )


def _cmd_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_by_date(catch_up(_open_load_from_args(spark, args), args.source))


def _cmd_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    table = args.table
    dates = args.snapshot_date
    bronze = _open_load_from_args(spark, args).bronze
    drift_df = key_drift(read_lines(spark, args.source, dates), table)
    _show_all(
        drift_df.filter("status != 'declared'").orderBy("records", ascending=False)
    )

    incoming_df = read_drops(spark, args.source, dates, table)
    existing_df = bronze.read([*{*dates} & {*bronze.dates()}])
    thresholds = {
        "max_reject_share": args.max_reject_share,
        "max_lost_share": args.max_lost_share,
    }
    quality_df = materialize(
        check_drop_quality(incoming_df, existing_df, table, **thresholds), "verdicts"
    )
    _show_by_date(quality_df)
    if failed_count := quality_df.filter("verdict != 'accepted'").count():
        raise DataQualityError(f"drops unfit to load: {failed_count}")


def _cmd_verify(spark: SparkSession, args: argparse.Namespace) -> None:
    load = _open_load_from_args(spark, args)
    verification_df = materialize(
        verify_dates(load, args.snapshot_date), "verification"
    )
    _show_by_date(verification_df)
    if stale_count := verification_df.filter("is_stale").count():
        raise DataQualityError(
            f"stale partitions: {stale_count}; ingest their dates with --stage silver"
        )
    if isinstance(load, DimensionLoad):
        invalid_key_count = get_invalid_keys(
            audit_history(load.silver.read(), load.table)
        ).count()
        if invalid_key_count:
            raise DataQualityError(
                f"keys with a damaged history: {invalid_key_count}; the next load repairs them"
            )


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erase_accounts(
        [_open_load_from_args(spark, args)], spark.read.parquet(args.accounts)
    )


def _cmd_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    load = _open_load_from_args(spark, args)
    if not isinstance(load, DimensionLoad):
        raise ValueError(
            f"{args.table.name} has no history; load a corrected drop for the date instead"
        )
    for snapshot_date in args.snapshot_date:
        withdraw_extract(load, snapshot_date)


def _cmd_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in expire_raw_dates(_open_load_from_args(spark, args), args.keep_days):
        print(path)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in list_superseded_paths(spark, args.folder):
        print(path)


def _cmd_inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    df = read_layer(spark, args.layer, args.out, args.table)
    print(format_schema(df))
    preview(df, args.rows).show(args.rows, truncate=False)
    _show_by_date(profile(df))


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {
        name: value for name in ("out", "dates") if (value := getattr(args, name))
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{args.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _open_load_from_args(spark: SparkSession, args: argparse.Namespace) -> Load:
    return open_load(
        spark, args.table, args.out, keep_broken_lines=args.keep_broken_lines
    )


def _show_by_date(df: DataFrame) -> None:
    _show_all(df.orderBy(SNAPSHOT_DATE))


def _show_all(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeconform", description="Load daily drops into conformed tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    table_kwargs = {
        "type": _table,
        "help": f"{', '.join(TABLES)}, or a declaration of your own as package.module:NAME",
    }
    date_kwargs = {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"}
    source_help = "the folder of dated drop folders"

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(action=action, conf=[])
        return command

    def add_table_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = add_command(name, action, summary)
        command.add_argument("table", **table_kwargs)
        command.add_argument("--out", required=True, help="the warehouse folder")
        command.add_argument(
            "--keep-broken-lines",
            action="store_true",
            help="Bronze holds unreadable lines' text",
        )
        return command

    command = add_table_command(
        "ingest", _cmd_ingest, "land and conform the drops of given dates"
    )
    command.add_argument("--source", help=f"{source_help}; not needed for stage silver")
    command.add_argument("--snapshot-date", required=True, **date_kwargs)
    command.add_argument(
        "--stage",
        choices=STAGES,
        default="all",
        help="bronze only lands, silver only conforms",
    )
    command.add_argument(
        "--ingested-at",
        help="an ISO time to stamp on Bronze, instead of the drop's UTC midnight",
    )

    command = add_table_command(
        "catch-up",
        _cmd_catch_up,
        "land what is missing and conform what is new or stale",
    )
    command.add_argument("--source", required=True, help=source_help)

    command = add_table_command(
        "screen",
        _cmd_screen,
        "fail if drops are unfit to load, and show their undeclared keys",
    )
    command.add_argument("--source", required=True, help=source_help)
    command.add_argument("--snapshot-date", required=True, **date_kwargs)
    command.add_argument("--max-reject-share", type=float, default=0.2)
    command.add_argument(
        "--max-lost-share",
        type=float,
        default=0.2,
        help="of the keys that a date holds now",
    )

    command = add_table_command(
        "verify", _cmd_verify, "fail if Silver or quarantine is not what Bronze implies"
    )
    command.add_argument(
        "--snapshot-date", help="by default, every date", **date_kwargs
    )

    command = add_table_command(
        "erase", _cmd_erase, "take accounts out of a table's layers, and keep them out"
    )
    command.add_argument(
        "--accounts",
        required=True,
        help="a Parquet table with the table's account field",
    )

    command = add_table_command(
        "withdraw", _cmd_withdraw, "undo wrongly loaded extracts of a dimension"
    )
    command.add_argument("--snapshot-date", required=True, **date_kwargs)

    command = add_table_command(
        "expire",
        _cmd_expire,
        "give up old raw dates, and list their folders for removal",
    )
    command.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="counted back from the latest landed date",
    )

    command = add_command(
        "superseded",
        _superseded,
        "list the old copies of upserted and stream-fed tables",
    )
    command.add_argument("folder", help="a warehouse, or any folder in it")

    command = add_command(
        "inspect", _cmd_inspect, "show a layer's columns, first rows and counts"
    )
    command.add_argument(
        "layer",
        nargs="?",
        default="silver",
        help="bronze, quarantine, silver, or a table's path",
    )
    command.add_argument(
        "--out", help="the warehouse folder, if the layer is given by name"
    )
    command.add_argument("--table", default=PLAYS, **table_kwargs)
    command.add_argument("--rows", type=int, default=10)

    command = add_command(
        "run",
        _cmd_run,
        "run a ready-made job on a warehouse or a folder of input tables",
    )
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--out", help="where the job keeps its tables; by default in scratch space"
    )
    command.add_argument(
        "--snapshot-date",
        dest="dates",
        help="the drops for an incremental job to take in",
        **date_kwargs,
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --save"
    )

    command = subparsers.add_parser(
        "jobs", help="list the ready-made jobs, or describe one"
    )
    command.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    return parser


def _table(name: str) -> Table:
    try:
        table = TABLES.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"unknown table {name!r}: {error}") from error
    if not isinstance(table, Table):
        raise argparse.ArgumentTypeError(f"{name} is not a table declaration")
    return table


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
