"""Tables maintained incrementally from a stream of Bronze plays."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_trunc,
    exists,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.feeds import PLAYS, USERS
from lakeconform.operators.dedup import (
    deduplicate_events_per_snapshot,
    cross_snapshot_order,
    deduplicate_with_aggregates,
    with_event_date,
)
from lakeconform.operators.history import has_no_long_keys
from lakeconform.operators.ranges import any_of, covering_ranges
from lakeconform.operators.sessions import sessionize_with_sums
from lakeconform.operators.skew import salted_join
from lakeconform.operators.temporal import as_of_join, build_resolved_timeline
from lakeconform.operators.validation import get_valid_rows
from lakeconform.plans.derived import (
    create_latest_events_table,
    create_deduplicated_table,
)
from lakeconform.reports.attribution import PLAY_COLUMNS, VERSION_COLUMNS
from lakeconform.reports.listening import SESSION_GAP
from lakeconform.runtime import materialize, passing_tables, union_all
from lakeconform.sources.upserts import Transform, UpsertTable, create_totals_table
from lakeconform.streaming.sink import TableSink

_MEASURES = ("plays", "total_ms")
_LISTENER_KEY = ("user_id", "device_id")
_LISTENER_DAY_KEY = [*_LISTENER_KEY, "day"]


class LatestPlays(TableSink):
    """Sink that keeps the top-ranked record of each play and counts its valid ``deliveries``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"{PLAYS.silver_schema}, deliveries bigint"
        self._plays = UpsertTable(
            spark, f"{path}/plays", schema, PLAYS.key, self._merge
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._plays.upsert(
            get_valid_rows(batch_df, PLAYS).withColumn("deliveries", lit(1)), batch_id
        )

    def read(self) -> DataFrame:
        return self._plays.read()

    @staticmethod
    def _merge(plays_df: DataFrame) -> DataFrame:
        deduped_df = deduplicate_with_aggregates(
            plays_df,
            PLAYS.key,
            cross_snapshot_order(PLAYS),
            deliveries=F.sum("deliveries"),
        )
        return with_event_date(deduped_df, PLAYS)


class _DeduplicatedPlaysSink(TableSink):
    """Base class for sinks that aggregate deduplicated plays and must retract records that are later superseded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._plays = create_latest_events_table(spark, f"{path}/plays", PLAYS)

    def _signed_plays(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch and return its plays' current records, plus their previous records with negated measures."""
        self._plays.upsert(
            with_event_date(get_valid_rows(batch_df, PLAYS), PLAYS), batch_id
        )
        sign = col("sign")
        return self._plays.changes(batch_id).withColumns(
            {"plays": sign, "total_ms": sign * col("ms_played")}
        )


class HourlyListening(_DeduplicatedPlaysSink):
    """Sink that totals plays and listening time per event-time hour. Late data is always accepted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._hours = create_totals_table(
            spark, f"{path}/hours", "hour_start timestamp", _MEASURES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._signed_plays(batch_df, batch_id)
        self._hours.upsert(
            changes_df.withColumn("hour_start", date_trunc("hour", "played_at")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class DeviceSessions(_DeduplicatedPlaysSink):
    """Sink that maintains listening sessions per user and device.

    A late play can merge two sessions, and a retraction can split one, so a listener's sessions on the days
    around each change are retracted and rebuilt. The tables are sorted by time, so scans skip all other days.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, path)
        listener_schema = PLAYS.typed_schema(*_LISTENER_KEY)
        session_schema = (
            f"{listener_schema}, first_played_at timestamp, last_played_at timestamp"
        )
        self._gap = gap
        event_schema = f"{listener_schema}, played_at timestamp"
        self._moments = create_totals_table(
            spark, f"{path}/moments", event_schema, _MEASURES, sorted_by=["played_at"]
        )
        self._sessions = create_totals_table(
            spark,
            f"{path}/sessions",
            session_schema,
            _MEASURES,
            sorted_by=["last_played_at"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._moments.upsert(self._signed_plays(batch_df, batch_id), batch_id)
        changes_df = self._moments.batch(batch_id)
        if self._sessions.last_batch() < 0:
            self._sessions.upsert(self._sessionize(changes_df), batch_id, unique=True)
        else:
            with passing_tables(self.spark) as materialize_temp:
                self._sessions.upsert(
                    self._corrections(changes_df, materialize_temp), batch_id
                )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _sessionize(self, events_df: DataFrame) -> DataFrame:
        return sessionize_with_sums(
            events_df, _LISTENER_KEY, "played_at", self._gap, *_MEASURES
        )

    def _corrections(
        self, changes_df: DataFrame, materialize_temp: Transform
    ) -> DataFrame:
        played_at = col("played_at")
        days_df = materialize_temp(
            _explode_by_day(changes_df, played_at - self._gap, played_at + self._gap)
            .select(*_LISTENER_DAY_KEY)
            .distinct()
        )
        start = col("first_played_at")
        end = col("last_played_at")
        candidates_df = self._sessions.read(
            only=lambda df: _filter_by_listeners(
                df.filter(_overlaps_days(days_df, start, end)), days_df
            )
        )
        affected_df = materialize_temp(
            _explode_by_day(candidates_df, start, end)
            .join(days_df, _LISTENER_DAY_KEY, "left_semi")
            .drop("day")
            .distinct()
        )

        # Sessions are separated by the inactivity gap, so the list collected for each day stays small.
        rebuild_ranges_df = (
            union_all(
                [
                    days_df.withColumn("whole", lit(True)),
                    _explode_by_day(affected_df, start, end),
                ]
            )
            .groupBy(*_LISTENER_DAY_KEY)
            .agg(
                F.max("whole").alias("whole"),
                collect_list(struct(start, end)).alias("spans"),
            )
        )
        rebuild_ranges_df = materialize_temp(rebuild_ranges_df)
        in_span = exists(
            "spans",
            lambda span: played_at.between(
                span["first_played_at"], span["last_played_at"]
            ),
        )

        def filter_affected_events(events_df: DataFrame) -> DataFrame:
            with_day_df = events_df.filter(
                _overlaps_days(rebuild_ranges_df, played_at, played_at)
            ).withColumn("day", to_date(played_at))
            return salted_join(
                with_day_df, rebuild_ranges_df, _LISTENER_DAY_KEY
            ).filter(col("whole") | in_span)

        rebuilt_df = self._sessionize(self._moments.read(only=filter_affected_events))
        return rebuilt_df.unionByName(
            affected_df.withColumns({name: -col(name) for name in _MEASURES})
        )


def _explode_by_day(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn("day", explode(sequence(to_date(start), to_date(end))))


def _overlaps_days(days_df: DataFrame, start: Column, end: Column) -> Column:
    """Build a scan predicate for ``start``-``end`` intervals overlapping ``days_df``. False positives are possible."""
    return any_of(
        [
            (end >= low) & (start < high + 1)
            for low, high in covering_ranges(days_df, "day")
        ]
    )


def _filter_by_listeners(df: DataFrame, listeners_df: DataFrame) -> DataFrame:
    return salted_join(
        df, listeners_df.select(*_LISTENER_KEY).distinct(), _LISTENER_KEY, "left_semi"
    )


class EnrichedPlays(TableSink):
    """Sink that enriches Silver plays with the country and plan as of play time, from a static user ``versions`` table.

    The versions may be inconsistent. Overlaps are resolved once, so the join cannot duplicate a play.
    """

    def __init__(self, spark: SparkSession, path: str, versions: DataFrame) -> None:
        super().__init__(spark, path)
        schema = f"{PLAYS.silver_schema}, {USERS.typed_schema('country', 'plan_tier')}, valid_from timestamp"
        self._versions = versions
        self._plays = create_deduplicated_table(
            spark,
            f"{path}/plays",
            schema,
            [*PLAYS.key, SNAPSHOT_DATE],
            PLAYS.winner_order,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        plays_df = deduplicate_events_per_snapshot(
            get_valid_rows(batch_df, PLAYS), PLAYS
        )
        enriched_df = as_of_join(
            plays_df,
            self._timeline,
            USERS.key,
            "played_at",
            keys_are_short=self._timeline_is_short,
        )
        self._plays.upsert(enriched_df, batch_id, unique=True)

    def read(self) -> DataFrame:
        return self._plays.read().select(SNAPSHOT_DATE, *PLAY_COLUMNS, *VERSION_COLUMNS)

    @cached_property
    def _timeline(self) -> DataFrame:
        return materialize(
            build_resolved_timeline(self._versions, USERS.key, VERSION_COLUMNS),
            "timeline",
        )

    @cached_property
    def _timeline_is_short(self) -> bool:
        return has_no_long_keys(self._timeline, USERS)
