"""Test point-in-time URL filtering against the blocklist and allowlist entries active at fetch time."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hayloft.llm import expressions
from hayloft.llm.url_filters import extract_host, validity_intervals, with_list_verdict


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def make_entries(spark, rows):
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    return spark.createDataFrame(rows, schema).coalesce(1)


def collect_filter_results(spark, captures, changes, *columns):
    rows = [(visit_id, *capture, "clash") for visit_id, capture in enumerate(captures)]
    captures_df = spark.createDataFrame(
        rows, "visit int, url string, fetched_at timestamp, host string"
    )
    result_df = with_list_verdict(captures_df.coalesce(1), make_entries(spark, changes))
    return [
        tuple(row[1:]) for row in sorted(result_df.select("visit", *columns).collect())
    ]


def test_hosts_are_normalised(spark):
    cases = {
        "HTTPS://made:up@WWW.Example.org.:8080/a?b": "www.example.org",
        "example.org/a@b": "example.org",
        " http://[::1]:80#x": "[::1]",
        "http:///path": None,
        "not a url": None,
        "http://" + "a." * 50_000: None,
        "": None,
        None: None,
    }
    hosts = (
        spark.range(1)
        .select(*[extract_host(F.lit(url).cast("string")) for url in cases])
        .first()
    )
    assert list(hosts) == list(cases.values())


def test_builds_validity_intervals_from_change_log(spark):
    changes = [
        ("a", "Bad.example", "block", day(1)),
        ("a", "Bad.example", "block", day(1)),
        ("a", "http://bad.example/", "remove", day(1.5)),
        ("a", "bad.example", "remove", day(9)),
        ("a", "bad.example", "block", day(9)),
        (None, "bad.example", "allow", day(2)),
        (None, "bad.example", "remove", day(400)),
        ("a", None, "block", day(3)),
        ("a", "bad.example", None, day(3)),
        ("a", "bad.example", "block", None),
    ]
    assert set(validity_intervals(make_entries(spark, changes)).collect()) == {
        ("a", "bad.example", "block", day(1), day(1.5)),
        ("a", "bad.example", "block", day(9), None),
        (None, "bad.example", "allow", day(2), day(400)),
    }


def test_most_specific_active_entry_takes_precedence(spark):
    changes = [
        ("abuse", "bad.example", "block", day(10)),
        ("abuse", "bad.example", "remove", day(20)),
        ("appeals", "bad.example/docs", "allow", day(15)),
        ("appeals", "bad.example", "allow", day(18)),
    ]
    cases = [
        ("http://bad.example", day(9.99), False, None),
        ("http://bad.example", day(10), True, "abuse"),
        ("http://bad.example", day(10), True, "abuse"),
        ("http://bad.example", day(19), True, "abuse"),
        ("http://bad.example", day(20), False, "appeals"),
        ("http://a.b.bad.example/docs/x", day(14), True, "abuse"),
        ("http://a.b.bad.example/docs" + "/x" * 50_000, day(15), False, "appeals"),
        ("http://bad.example/docsx", day(16), True, "abuse"),
        ("http://notbad.example", day(16), False, None),
        ("http://bad.example", None, False, None),
        (None, day(16), False, None),
    ]
    actual = collect_filter_results(
        spark, [case[:2] for case in cases], changes, "blocked", "list_name"
    )
    assert actual == [case[2:] for case in cases]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_long_history_matches_change_log_replay(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(expressions, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    timestamps = sorted({day(round(2 ** rng.uniform(-9, 10), 4)) for _ in range(300)})
    changes = [
        ("a", "hot.example", rng.choice(["block", "remove"]), effective_at)
        for effective_at in timestamps[::2]
    ]

    def replay_changes(as_of: datetime) -> tuple[bool]:
        return (
            [action for _, _, action, effective_at in changes if effective_at <= as_of][
                -1
            ]
            == "block",
        )

    actual = collect_filter_results(
        spark,
        [("//hot.example", fetched_at) for fetched_at in timestamps],
        changes,
        "blocked",
    )
    assert actual == list(map(replay_changes, timestamps))


def test_empty_tables_block_nothing(spark):
    assert collect_filter_results(
        spark, [("http://a.example", day(1))], [], "blocked"
    ) == [(False,)]
    assert (
        collect_filter_results(
            spark, [], [("a", "a.example", "block", day(0))], "blocked"
        )
        == []
    )
