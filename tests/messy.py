"""A small, fully synthetic tracker dataset covering the edge cases the real tables allow.

Values are sampled from short lists, so nulls, ties, duplicates and dangling foreign keys are
common. One hot issue, edit and author each account for about a third of the referencing rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow
from pyarrow import parquet

from ticketmill.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pyarrow.int64(),
    "DOUBLE": pyarrow.float64(),
    "STRING": pyarrow.string(),
    "TIMESTAMP_NTZ": pyarrow.timestamp("us"),
}

ISSUES, EDITS = 90, 400
HOT_ISSUE = HOT_EDIT = 1

PROJECT_KEYS = ["CORE", "OPS", "ops", "R-D", "EMPTY"]
USERS = ["ann", "Ann", "bob", "", "svc_bot", "svcx", "nameless"]
FIELD_NAMES = [
    *[
        "Story Points",
        "story points",
        "Severity",
        "Team",
        "Team",
        "Environment",
        "Go Live",
    ],
    *["Parent Link", "Duplicate Of", None],
]

# Every cutoff timestamp used by the jobs, one microsecond before and after, and DST edge cases.
BOUNDARY_TIMES = [
    datetime(2021, 1, 1),
    datetime(2021, 2, 1),
    datetime(2024, 1, 1),
    datetime(2024, 10, 1),
]
BOUNDARY_TIMES += [
    datetime(2025, 1, 1) - timedelta(days=days) for days in (0, 8, 31, 90, 91, 366)
]
TIMES = [
    boundary + timedelta(microseconds=offset)
    for boundary in BOUNDARY_TIMES
    for offset in (-1, 0, 1)
]
TIMES += [datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30, 0, 600000)]
TIMES += [
    datetime(1969, 12, 31, 23, 59, 59, 120),
    datetime(2022, 6, 15),
    datetime(2099, 1, 1),
]

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "null",
    "\\N",
]
TEXTS += [
    'say "hi"\\',
    "tab\there\r\nline",
    "\x00\x08\x0b\x1f\x7f\u2028/",
    "long " * 40,
]
MENTIONS = [
    "CORE-1 and CORE-1, (OPS-2)",
    "core-1 xCORE-1 CORE-1b CORE-01 CORE-1-",
    "R-D-3 ops-1",
]
MENTIONS += ["\u00e9CORE-2\u00e9 CORE--1\nCORE-3", "OPS-1_ OPS-1"]
NUMBERS = [0.0, -0.0, 5.0, -0.25, 1e7, 1e-4, 2.5e-5, 123456789.5, 0.1 + 0.2]
NUMBERS += [float("nan"), float("inf"), float("-inf")]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tracker tables as Parquet. Omitted tables are empty and omitted columns null."""
    for table, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pyarrow.schema(
            [(name, ARROW_TYPES[data_type]) for name, data_type in columns]
        )
        arrow_table = pyarrow.Table.from_pylist(tables.get(table, []), schema)
        parquet.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def pick_nullable(values, null_rate=0.12):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_skewed(hot_key, keys):
        return hot_key if rng.random() < 1 / 3 else pick_nullable(keys, 0.04)

    def pick_issue_id():
        return pick_skewed(HOT_ISSUE, range(1, ISSUES + 6))

    def pick_user():
        return pick_skewed("svc_bot", [*USERS, "gone", None])

    def pick_constant_id():
        return pick_nullable(["1", "2", "3", "9", ""])

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6)

    def assign_ids(rows):
        return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]

    def make_issue():
        return {
            "project": pick_skewed(1, [2, 2, 3, 4, 99]),
            "issuenum": pick_nullable(range(-1, 12)),
            **{
                column: pick_constant_id()
                for column in ("issuetype", "issuestatus", "priority")
            },
            "resolution": pick_nullable(["1", "9", ""], 0.5),
            "securitylevel": pick_nullable([1, 2, 9]),
            **{column: pick_nullable(TEXTS) for column in ("summary", "description")},
            **{role: pick_user() for role in ("creator", "reporter", "assignee")},
            **{column: pick_nullable([0, 1, 2, -1]) for column in ("votes", "watches")},
            **{
                column: pick_nullable(TIMES)
                for column in ("created", "updated", "resolutiondate", "duedate")
            },
        }

    def make_action():
        return {
            "issueid": pick_issue_id(),
            "author": pick_user(),
            "created": pick_nullable(TIMES),
        }

    def make_comment():
        return {
            **make_action(),
            "updated": pick_nullable(TIMES),
            "actionbody": pick_nullable(TEXTS + 2 * MENTIONS),
        }

    def make_field_value():
        return {
            "issue": pick_issue_id(),
            "customfield": pick_nullable(range(1, len(FIELD_NAMES) + 2)),
            "stringvalue": pick_nullable(
                ["1", "2", "3", "4", "01", "1.0", "+1", "1 ", "2\n", "x", ""], 0.5
            ),
            "numbervalue": pick_nullable(NUMBERS, 0.5),
            "textvalue": pick_nullable(TEXTS, 0.6),
            "datevalue": pick_nullable(TIMES, 0.4),
        }

    def make_link(field_name):
        target_id = str(pick_skewed(2, range(1, ISSUES + 6)))
        field_id = FIELD_NAMES.index(field_name) + 1
        return {
            "issue": pick_issue_id(),
            "customfield": field_id,
            "stringvalue": target_id,
        }

    def make_change_item():
        field = pick_nullable(
            ["status", "status", "assignee", "priority", "resolution", "Status"], 0.05
        )
        pick_value = pick_user if field == "assignee" else pick_constant_id
        return {
            "groupid": pick_skewed(HOT_EDIT, range(1, EDITS + 10)),
            "field": field,
            **{column: pick_value() for column in ("oldvalue", "newvalue")},
            **{
                column: pick_nullable(TEXTS, 0.6)
                for column in ("oldstring", "newstring")
            },
        }

    tables = {
        "issue": assign_ids(make_issue() for _ in range(ISSUES)),
        "project": assign_ids(
            {"pkey": key, "pname": pick_nullable(TEXTS)} for key in PROJECT_KEYS
        ),
        "issue_constant": [
            {
                "kind": kind,
                "id": key,
                "pname": name and f"{name} {kind}",
                "pstyle": pick_nullable(TEXTS),
            }
            for kind in ("issuetype", "issuestatus", "priority", "resolution")
            for key, name in (
                ("1", "usual"),
                ("2", "usual"),
                ("3", None),
                ("", "blank"),
            )
        ],
        "security_level": assign_ids([{"levelname": "staff"}, {}]),
        "app_user": [
            {"user_key": key, "lower_user_name": key.lower()} for key in USERS[:-1]
        ],
        "issue_action": assign_ids(
            add_duplicates([make_comment() for _ in range(400)])
        ),
        "issue_label": add_duplicates(
            [
                {"issue": pick_issue_id(), "labeltext": pick_nullable(TEXTS)}
                for _ in range(300)
            ]
        ),
        "customfield": assign_ids({"cfname": name} for name in FIELD_NAMES),
        "customfieldoption": assign_ids(
            {"customvalue": label} for label in ("b", "a", "a", None)
        ),
        "customfieldvalue": add_duplicates(
            [make_field_value() for _ in range(500)]
            + [
                make_link(field)
                for field in ["Parent Link"] * 90 + ["Duplicate Of"] * 50
            ]
        ),
        "changegroup": assign_ids(make_action() for _ in range(EDITS)),
        "changeitem": add_duplicates([make_change_item() for _ in range(900)]),
    }
    tables["app_user"].append({"user_key": USERS[-1]})
    tables["issue"][0].update(project=1, issuenum=1, created=BOUNDARY_TIMES[0])
    tables["changegroup"][0].update(issueid=2, created=BOUNDARY_TIMES[1])
    return tables
