"""Tests for effective-dated URL blocklists and allowlists. All URLs and credentials are fake."""

import random
import re
from datetime import UTC, datetime, timedelta

from quoteloom.llm.url_lists import drop_blocked, flag_blocked_captures
from quoteloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from tests.llm.corpus import (
    with_clashing_values,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def make_entries(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def test_captures_are_filtered_by_entries_in_effect_at_fetch_time(spark):
    history = [
        ("spam", "bad.example", "block", 10, None),
        ("spam", "bad.example", "block", 10, None),
        ("spam", "*.BAD.example.", "remove", 20, None),
        ("spam", "bad.example", "block", 30, None),
        ("spam", "bad.example", "remove", 30, None),
        ("review", "https://bad.example/docs/", "allow", 12, 14),
        (None, "10.0.0.1", "block", None, 5),
        ("spam", "[::1]", "block", None, None),
        ("spam", "0.1", "block", 0, None),
        ("spam", None, "block", 0, None),
        ("spam", "/", "block", 0, None),
        ("spam", "fine.example", None, 0, None),
    ]
    blocked = [
        ("http://bad.example", 10),
        ("HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z", 19.999),
        ("bad.example/docs/a", 14),
        ("http://bad.example/docs2", 13),
        ("http://bad.example/Docs", 13),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 30),
        ("http://bad.example", None),
        ("http://10.0.0.1/", -99_999),
        ("http://[::1]:80/", 0),
    ]
    allowed = [
        ("http://bad.example", 9.999),
        ("http://bad.example", 20),
        ("http://bad.example", 20),
        ("http://m.bad.example/docs/a", 12),
        ("http://notbad.example", 15),
        ("http://bad.example@fine.example/bad.example?bad.example", 15),
        ("http://10.0.0.1/", 5),
        ("http://10.0.0.1/", None),
        ("", 15),
        (None, 15),
        (None, None),
    ]
    captures = spark.createDataFrame(
        [(url, day(time)) for url, time in blocked + allowed], CAPTURES_SCHEMA
    )
    filtered = drop_blocked(
        with_clashing_columns(captures), make_entries(spark, history)
    )
    assert_same_rows(
        [
            (url, time and time.astimezone(UTC), *rest)
            for url, time, *rest in collect_tuples(filtered)
        ],
        with_clashing_values((url, day(time)) for url, time in allowed),
    )


def test_flags_match_reference_implementation_on_random_history(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 4)
    rng = random.Random(8)
    actions = ["remove", "allow", "block"]
    patterns = ["x.org"] * 8 + ["a.x.org", "x.org/p", "a.x.org/p/q", "y.org"]
    history = [
        (
            rng.choice("KL"),
            rng.choice(patterns),
            rng.choice(actions),
            start,
            start + rng.randint(-1, 30),
        )
        for start in rng.choices(range(200), k=400)
    ]
    hosts = ["x.org", "a.x.org", "b.a.x.org", "y.org", "z.org"]
    paths = ["/", "/p/", "/p/q/", "/r/"]
    captures = [
        (n, rng.choice(hosts), rng.choice(paths), rng.randint(-5, 240))
        for n in range(1500)
    ]

    def compute_expected(host, path, time):
        ordered = sorted(
            history, key=lambda row: (row[3], actions.index(row[2]), row[4])
        )
        latest = {
            row[:2]: row
            for row in ordered
            if row[3] <= time and f".{row[1]}/" in f".{host}{path}"
        }
        active = [
            row for row in latest.values() if row[2] != "remove" and time < row[4]
        ]
        best = max(
            active,
            key=lambda row: (
                row[1].find("org"),
                len(row[1]),
                row[2] == "allow",
                row[0],
            ),
            default=None,
        )
        return (best[2] == "block", *best[:2]) if best else (False, None, None)

    rows = [(f"http://{host}{path}", day(time), n) for n, host, path, time in captures]
    flagged = flag_blocked_captures(
        spark.createDataFrame(rows, f"{CAPTURES_SCHEMA}, n int"),
        make_entries(spark, history),
    )
    actual = collect_tuples(flagged.select("n", "blocked", "list_name", "pattern"))
    assert_same_rows(
        actual, [(n, *compute_expected(*capture)) for n, *capture in captures]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged)
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures = spark.createDataFrame([("http://a.example", day(0))], CAPTURES_SCHEMA)
    assert drop_blocked(captures, make_entries(spark, [])).count() == 1
    assert flag_blocked_captures(
        captures.limit(0),
        make_entries(spark, [("spam", "a.example", "block", 0, None)]),
    ).isEmpty()
