"""Generate small input tables of edge-case rows. All values, addresses and corrupt lines are synthetic.

Values are drawn from small ranges so that duplicates, ties, boundary values and hot keys occur frequently.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeconform.feeds import PLAYS, USERS

_START = datetime(2025, 6, 1)
_LANDED_DATES = [date(2025, 6, day) for day in (1, 2, 3, 5, 6, 7, 8)]
_PENDING_DATES = [date(2025, 6, day) for day in (8, 9, 10)]
_EMAILS = [
    "",
    " ",
    "é@mail.test",
    "É@mail.test",
    "\U0001f3b5@mail.test",
    "～@mail.test",
    " SHARED@mail.test ",
]
_PLANS = ["solo", "duo", "Solo", ""]
_TEXT = pa.string()
_ID = pa.int64()
_DATE = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")


class _Generator(random.Random):
    def skewed(self, limit: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-1, limit)

    def moment(self) -> datetime:
        if self.random() < 0.03:
            return self.choice(
                [
                    datetime(1969, 12, 31, 23, 45),
                    datetime(1970, 1, 1),
                    datetime(2999, 1, 1),
                ]
            )
        minutes = self.choice([0, 0, 10, 30, 60, 90, 500, 800, 1410])
        return _START + timedelta(
            days=self.randrange(9),
            minutes=minutes,
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def number(self, value: int) -> str | None:
        if self.random() < 0.03:
            return self.choice(
                [None, "", "7.0", "1e3", "NaN", "７", "9223372036854775808"]
            )
        return self.choice(
            [f"{value}", f"{value}", f" {value} ", f"{value:+}", f"{value:03}"]
        )

    def time(self, value: datetime) -> str | None:
        if self.random() < 0.03:
            return self.choice(
                [
                    None,
                    "",
                    "n/a",
                    "2025-02-30",
                    "01/06/2025",
                    "1748736000000",
                    "2025-06-01T24:00:00",
                ]
            )
        local_time = (value + timedelta(minutes=330)).isoformat()
        return self.choice(
            [
                value.isoformat(),
                f" {value} ",
                f"{value.isoformat()}Z",
                f"{local_time}+05:30",
            ]
        )

    def email(self, user_id: int) -> str:
        return (
            self.choice(_EMAILS)
            if self.random() < 0.05
            else f"u{user_id + (self.random() < 0.05)}@mail.test"
        )

    def play(self) -> dict:
        return {
            "play_id": self.number(self.skewed(400)),
            "user_id": self.number(self.skewed(45)),
            "content_id": self.number(self.skewed(14)),
            "device_id": self.number(self.randrange(2)),
            "played_at": self.time(self.moment()),
            "created_at": self.time(_START + timedelta(days=self.choice([3, 8, 8]))),
            "updated_at": self.choice([None, None, self.time(_START)]),
            "ms_played": self.number(
                self.choice(
                    [0, 1000, 1000, 1000, 1000, 2**31 - 1, 2**31 - 1, 2**31, -1]
                )
            ),
        }

    def plays(self, count: int) -> list[dict]:
        base_records = [self.play() for _ in range(count)]
        mutated_fields = self.choices(PLAYS.field_names, k=count // 3)
        return base_records + [
            self.choice(base_records) | {field: self.play()[field]}
            for field in mutated_fields
        ]

    def users(self, count: int) -> list[dict]:
        return [
            {
                "user_id": self.number(user_id),
                "email": (
                    None
                    if user_id == 39 or self.random() < 0.08
                    else self.email(user_id)
                ),
                "country": self.choice(["NA"] * 8 + ["na", ""]),
                "plan_tier": self.choice(_PLANS + ["solo"] * 3),
                "created_at": self.time(
                    _START
                    - timedelta(days=user_id % 3, hours=self.choice([0, 0, 0, 5]))
                ),
                "updated_at": self.choice(
                    [
                        None,
                        self.time(self.moment()),
                        self.time(_START + timedelta(days=2)),
                    ]
                ),
            }
            for user_id in (self.skewed(40) for _ in range(count))
        ]

    def line(self, record: dict) -> str:
        serialized = json.dumps(record, separators=(",", ":"))
        field = self.choice(list(record))
        schema_variants = [
            {name: value for name, value in record.items() if value is not None},
            record | {field: self.choice([12, 1.5, True, ["x"], {"code": "x"}])},
            record
            | {
                field.upper(): "1",
                "extra": self.choice([None, 'say "hi"\n', {"user_id": "0"}]),
            },
            [record, record],
        ]
        bad_lines = [
            "",
            "  ",
            "{}",
            "[]",
            "503",
            "not json",
            serialized[: len(serialized) // 2],
            serialized[:-1] + ',"trace":{"hops":',
        ]
        choices = [
            *(json.dumps(value, separators=(",", ":")) for value in schema_variants),
            self.choice(bad_lines),
        ]
        return self.choice([serialized] * 5 + choices)

    def version(self) -> dict:
        user_id, start = self.skewed(42), self.moment()
        return {
            "user_id": user_id,
            "email": self.email(user_id),
            "country": self.choice(["NA", "NA", "BR"]),
            "plan_tier": self.choice(_PLANS[:2]),
            "created_at": (_START - timedelta(days=user_id % 3)).replace(tzinfo=UTC),
            "valid_from": start,
            "valid_to": self.choice(
                [
                    None,
                    start,
                    start + timedelta(minutes=30),
                    self.moment(),
                    self.moment(),
                ]
            ),
            "is_current": self.random() < 0.3,
        }

    def event(self) -> dict:
        return {
            "event_id": self.skewed(80),
            "ts": self.choice(
                [None, *(self.moment() for _ in range(4)), *[_START] * 4]
            ),
            "user_id": self.choice([None, 1, 1, 2, 2, 3]),
            "event_type": self.choice([None, "", "view", "view", " vïew\n"]),
            "value": self.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    -0.5,
                    0.0,
                    0.1 + 0.2,
                    1e-300,
                    2.5,
                    2.5,
                    1e22,
                ]
            ),
            "props": self.choice([None, "", '{"k": 1}', "line\r\nbreak \\"]),
        }

    def order(self, key: int) -> dict:
        return {
            "o_orderkey": key,
            "o_custkey": self.choice([None, *(self.skewed(12) for _ in range(9))]),
            "o_orderstatus": self.choice([None, "O", "O", "O"]),
            "o_orderdate": self.choice([None, *(self.moment() for _ in range(9))]),
            "o_orderpriority": self.choice([None, "", "HIGH", "HIGH", "HIGH"]),
        }


_REQUESTS = [
    ("users", "2025-06-09", "silver", None, None),
    ("users", "2025-06-10", None, "drops", "2025-06-11T01:30:00+05:30"),
    ("plays", "2025-06-09", "bronze", "drops", "2025-06-12"),
    ("plays", "2025-06-30", "all", "drops", None),
    ("users", "2025-06-09", "all", "", None),
    ("plays", "2025-06-09", "silver", None, "2025-06-13T00:00:00"),
    ("plays", "2025-06-04", "all", "drops", None),
    (None, None, None, None, None),
    ("plays", "2025-06-09", "ALL", "drops", None),
    ("plays", "2025-06-09", None, None, None),
    ("plays", "2025-6-9", "all", "drops", None),
    ("users", "2025-06-09", "silver", None, ""),
]


def write_edge_case_tables(
    data_dir: Path, *, seed: int = 1, empty: bool = False
) -> str:
    """Write all input tables to ``data_dir``. If ``empty`` is set, write the schemas with no rows."""
    generator = _Generator(seed)

    def write_table(
        name: str, columns: dict[str, pa.DataType], records: list[dict]
    ) -> None:
        pq.write_table(
            pa.Table.from_pylist([] if empty else records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )

    for table, make_records, size in (
        (PLAYS, generator.plays, 150),
        (USERS, generator.users, 70),
    ):
        metadata_columns = {
            "ingested_at": _INSTANT,
            "source_file": _TEXT,
            "snapshot_date": _DATE,
        }
        bronze_records = [
            record
            | {
                "ingested_at": _START,
                "source_file": f"{day}/{generator.skewed(3)}.json",
                "snapshot_date": day,
            }
            for day in _LANDED_DATES
            # One snapshot contains only records with no source fields.
            for record in (
                [{}] * 3
                if day == _LANDED_DATES[seed % 7]
                else make_records(size * generator.choice([1, 1, 3]))
            )
        ]
        write_table(
            f"bronze_{table.name}",
            dict.fromkeys(table.field_names, _TEXT) | metadata_columns,
            bronze_records,
        )

        # One snapshot contains only a blank line.
        raw_lines = [(date(2025, 6, 4), "")] + [
            (day, generator.line(record))
            for day in _PENDING_DATES
            for record in make_records(size)
        ]
        line_records = [
            {
                "snapshot_date": day,
                "file_name": f"chunk-{line_no % 2}.json",
                "line_no": line_no,
                "line": text,
            }
            for line_no, (day, text) in enumerate(raw_lines, start=1)
        ]
        columns = {
            "snapshot_date": _DATE,
            "file_name": _TEXT,
            "line_no": _ID,
            "line": _TEXT,
        }
        write_table(f"{table.name.removesuffix('s')}_lines", columns, line_records)

    resent_plays = [
        record | {"snapshot_date": day}
        for day in (_LANDED_DATES[0], _PENDING_DATES[1])
        for record in generator.plays(120)
    ]
    resent_plays.append({"play_id": "1", "snapshot_date": _LANDED_DATES[2]})
    write_table(
        "resent_plays",
        dict.fromkeys(PLAYS.field_names, _TEXT) | {"snapshot_date": _DATE},
        resent_plays,
    )

    versions = [generator.version() for _ in range(150)]
    columns = {"user_id": _ID} | dict.fromkeys(USERS.tracked, _TEXT)
    columns |= dict.fromkeys(["created_at", "valid_from", "valid_to"], _INSTANT) | {
        "is_current": pa.bool_()
    }
    write_table("user_versions", columns, versions + versions[:30])

    argument_names = ["feed", "snapshot_date", "stage", "source_dir", "ingested_at"]
    columns = {"request_id": _ID} | dict.fromkeys(argument_names, _TEXT)
    load_requests = [
        dict(zip(columns, (request_id, *request), strict=True))
        for request_id, request in enumerate(_REQUESTS)
    ]
    write_table("load_requests", columns, load_requests[::-1])

    erasure_requests = [
        {"user_id": user_id, "requested_at": _START}
        for user_id in (1, 1, 4, 9, None, 10**12)
    ] + [{"user_id": 2}]
    write_table(
        "erasure_requests", {"user_id": _ID, "requested_at": _INSTANT}, erasure_requests
    )

    timestamp_ntz = pa.timestamp("us")
    columns = {
        "event_id": _ID,
        "ts": timestamp_ntz,
        "user_id": _ID,
        "event_type": _TEXT,
    }
    write_table(
        "events",
        columns | {"value": pa.float64(), "props": _TEXT},
        [generator.event() for _ in range(400)],
    )
    columns = {
        "o_orderkey": _ID,
        "o_custkey": _ID,
        "o_orderstatus": _TEXT,
        "o_orderdate": timestamp_ntz,
    }
    write_table(
        "orders",
        columns | {"o_orderpriority": _TEXT},
        [generator.order(key) for key in range(500)],
    )
    return str(data_dir)
