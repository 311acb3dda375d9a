"""Small issue histories with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tests.expectations import to_sorted_tuples
from tests.messy import write_tables
from ticketmill.history.flow import cumulative_flow, time_in_status
from ticketmill.history.service_levels import sla_breaches
from ticketmill.history.states import issue_state_as_of
from ticketmill.quality.repeats import duplicate_issue_keys
from ticketmill.reports.people import assignee_handoffs
from ticketmill.reports.speed import first_response_time
from ticketmill.reports.sprints import sprint_report

MONDAY = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def make_issue(number, created, **columns):
    return {"id": number, "project": 1, "created": created, **columns}


@pytest.fixture
def history(tmp_path):
    """Return a function that writes source tables from issues and edits.

    Each edit is a tuple of an issue ID, a timestamp, and (field, old, new) change items.
    """

    def write_history(issues, edits=(), **tables):
        columns = ["groupid", "field", "oldvalue", "newvalue", "oldstring", "newstring"]
        return write_tables(
            tmp_path,
            project=[{"id": 1, "pkey": "A"}],
            issue=issues,
            issue_constant=[{"kind": "issuestatus", "id": "open", "pname": "Open"}],
            app_user=[{"user_key": "u", "lower_user_name": "uma"}],
            changegroup=[
                {"id": n, "issueid": e[0], "created": e[1]} for n, e in enumerate(edits)
            ],
            changeitem=[
                dict(zip(columns, (group_id, *item, *item[1:])))
                for group_id, edit in enumerate(edits)
                for item in edit[2:]
            ],
            **tables,
        )

    return write_history


def test_cumulative_flow(spark, history):
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    folder = history(
        [
            make_issue(1, MONDAY),
            make_issue(2, february),
            make_issue(3, february + TICK),
            make_issue(4, None),
        ],
        [
            (1, february, ("status", "open", "z")),
            (1, february, ("status", "z", "done")),
            (2, february + TICK, ("status", "open", "done")),
            (3, None, ("status", "open", "done")),
        ],
    )
    assert to_sorted_tuples(
        cumulative_flow(spark, folder, date(2024, 1, 1), date(2024, 2, 29))
    ) == [
        ("A", february.date(), "done", 1),
        ("A", february.date(), "open", 1),
        ("A", march.date(), "(none)", 1),
        ("A", march.date(), "done", 2),
    ]


def test_time_in_status(spark, history):
    open_to_busy = ("status", "open", "busy")
    folder = history(
        [make_issue(1, MONDAY), make_issue(2, MONDAY), make_issue(3, None)],
        [
            (1, MONDAY + 2 * HOUR, open_to_busy, open_to_busy),
            (1, MONDAY + 2 * HOUR, ("status", "ignored", "open")),
            (1, MONDAY + 8 * HOUR, ("status", "open", None)),
            (1, MONDAY + 9 * HOUR, ("status", None, "open"), ("Status", "a", "b")),
            (2, MONDAY - TICK, open_to_busy),
            (3, MONDAY, open_to_busy),
            (3, MONDAY + 3 * HOUR, ("status", "busy", "done")),
        ],
    )
    assert to_sorted_tuples(time_in_status(spark, folder)) == [
        ("A", "busy", None, 2, 2, 1.5, 3),
        ("A", "open", "Open", 2, 1, 4, 6),
    ]


def test_issue_state_as_of(spark, history):
    current = {
        "issuestatus": "done",
        "assignee": "v",
        "priority": "high",
        "resolution": "fixed",
    }
    folder = history(
        [make_issue(1, MONDAY, **current), make_issue(2, MONDAY + TICK)],
        [
            (1, MONDAY, ("status", "a", "open"), ("status", "b", "busy")),
            (1, MONDAY, ("resolution", "x", None)),
            (1, MONDAY + TICK, ("assignee", "u", "w"), ("status", "open", "done")),
            (1, MONDAY + DAY, ("assignee", "w", "v")),
            (1, None, ("priority", "low", "middle")),
        ],
    )
    assert to_sorted_tuples(issue_state_as_of(spark, folder, MONDAY)) == [
        (1, "A", "open", "u", "high", None, "Open", "uma")
    ]


def test_first_response_time(spark, history):
    comments = [
        (1, "early", MONDAY - TICK),
        (1, "r", MONDAY),
        (1, "svc_bot", MONDAY),
        (1, None, MONDAY),
        (1, "u", MONDAY + HOUR - TICK),
        (1, "a", MONDAY + HOUR - TICK),
        (2, "svcx", MONDAY),
        (2, "u", None),
        (3, "u", MONDAY),
    ]
    columns = ["id", "issueid", "author", "created"]
    folder = history(
        [
            make_issue(1, MONDAY, reporter="r"),
            make_issue(2, MONDAY),
            make_issue(3, None),
        ],
        issue_action=[
            dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(comments)
        ],
    )
    assert to_sorted_tuples(first_response_time(spark, folder)) == [
        (1, "A", 4, MONDAY + HOUR - TICK, "uma", 3599),
        (2, "A", 6, MONDAY, None, 0),
        (3, "A", None, None, None, None),
    ]


def test_assignee_handoffs(spark, history):
    handoff = ("assignee", "u", "U")
    reverse_handoff = ("assignee", "U", "u")
    folder = history(
        [make_issue(1, MONDAY), make_issue(2, MONDAY, project=None)],
        [
            (1, MONDAY, handoff, handoff),
            (1, None, handoff, reverse_handoff),
            (2, MONDAY, handoff, ("assignee", None, "u"), ("assignee", "u", "u")),
            (9, MONDAY, handoff),
        ],
    )
    assert to_sorted_tuples(assignee_handoffs(spark, folder)) == [
        ("U", "u", None, "uma", 1, 1, 3),
        ("u", "U", "uma", None, 3, 2, 1),
    ]


def test_sla_breaches(spark, history):
    folder = history(
        [
            make_issue(1, MONDAY),
            make_issue(2, MONDAY + 16 * HOUR),
            make_issue(3, MONDAY, resolutiondate=MONDAY + 4 * DAY + 17 * HOUR - TICK),
            make_issue(4, MONDAY + 10 * HOUR, resolutiondate=MONDAY),
            make_issue(5, MONDAY + 9 * DAY),
        ],
        [(2, MONDAY + DAY + 11 * HOUR, ("status", "10002", None))],
    )
    micros_per_hour = HOUR // TICK
    assert to_sorted_tuples(sla_breaches(spark, folder, MONDAY + 9 * DAY)) == [
        (1, "A", 56 * micros_per_hour, 0, datetime(2024, 1, 5, 17)),
        (2, "A", 46 * micros_per_hour, 3 * micros_per_hour, datetime(2024, 1, 9, 11)),
        (3, "A", 40 * micros_per_hour - 1, 0, None),
        (4, "A", 0, 0, None),
    ]


def test_sprint_report(spark, history):
    values = [(1, 1, "two", None)] * 2 + [(2, 1, "two", None), (3, 1, "", None)]
    values += [
        (1, 2, None, 3.0),
        (1, 2, None, 5.0),
        (2, 2, None, 2.0),
        (2, 2, None, float("inf")),
    ]
    columns = ["issue", "customfield", "stringvalue", "numbervalue"]
    folder = history(
        [
            make_issue(1, None, resolution="fixed"),
            make_issue(2, None),
            make_issue(3, None),
        ],
        [
            (
                1,
                None,
                ("Sprint", None, "one"),
                ("Sprint", "one", "two"),
                ("Sprint", "one", "two"),
            ),
            (3, None, ("Sprint", "one", ""), ("Sprint", "three", "three")),
        ],
        customfield=[
            {"id": 1, "cfname": "Sprint"},
            {"id": 2, "cfname": "Story Points"},
        ],
        customfieldvalue=[dict(zip(columns, row)) for row in values],
    )
    assert to_sorted_tuples(sprint_report(spark, folder)) == [
        ("A", "one", 0, 0, 0, 0, 1, 2, 1),
        ("A", "two", 2, 1, 7, 5, 1, 0, 0),
    ]


def test_duplicate_issue_keys(spark, history):
    numbers_by_id = {9: 1, 2: 1, 3: 2, 4: None, 5: None}
    folder = history(
        [
            make_issue(issue_id, None, issuenum=number)
            for issue_id, number in numbers_by_id.items()
        ]
    )
    assert to_sorted_tuples(duplicate_issue_keys(spark, folder)) == [
        ("A", 1, "A-1", 2, [2, 9])
    ]


def test_duplicate_issue_keys_lists_all_ids_for_hot_key(spark, history, as_if_huge):
    issues = [
        make_issue(number, None, issuenum=number if number % 3 else 0)
        for number in range(600)
    ]
    duplicates_df = duplicate_issue_keys(spark, history(issues[::-1]))
    assert to_sorted_tuples(duplicates_df) == [
        ("A", 0, "A-0", 200, list(range(0, 600, 3)))
    ]


def test_distinct_keys_with_same_string_form_are_not_duplicates(spark, tmp_path):
    keys = [(1, -1), (2, 1), (2, 1)]
    folder = write_tables(
        tmp_path,
        project=[{"id": 1, "pkey": "A"}, {"id": 2, "pkey": "A-"}],
        issue=[
            {"id": n, "project": key[0], "issuenum": key[1]}
            for n, key in enumerate(keys)
        ],
    )
    assert to_sorted_tuples(duplicate_issue_keys(spark, folder)) == [
        ("A-", 1, "A--1", 2, [1, 2])
    ]
