"""Tests for record history operators, checked against pure Python, with long histories split into slices."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, bag, day
from zonewright import Run
from zonewright.operators.history import (
    History,
    as_of_join,
    compact,
    get_field_changes,
    get_last_known_values,
    build_validity_periods,
)
from zonewright.operators.profiling import exact_percentiles
from zonewright.operators.timeline import SLICE_ROWS_SETTING, Timeline
from zonewright.plans.derived_tables import refresh_periods

ORDER_COLUMNS = ["at", "number"]
SLICE_ROWS = 20


@pytest.fixture(autouse=True)
def short_slices(configure):
    configure({SLICE_ROWS_SETTING: str(SLICE_ROWS)})


@pytest.fixture(scope="module")
def versions():
    """Return sorted ``(k, at, number, v)`` rows. Half share a hot key, and many have tied or null timestamps."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, *"abcdA"]
    days = [None, 5, 5, 5, *range(1, 29)]
    rows = [
        (
            rng.choice(keys),
            day(rng.choice(days)),
            n,
            rng.choice([None, " ", "x", "x", "y"]),
        )
        for n in range(400)
    ]
    return sorted(
        rows, key=lambda row: (row[0] or "", row[1] is not None, row[1], row[2])
    )


@pytest.fixture
def history(frame, versions):
    rows = random.Random(4).sample(versions + versions[::5], len(versions) * 6 // 5)
    return History(
        frame("k string, at timestamp_ntz, number int, v string", *rows),
        "k",
        ORDER_COLUMNS,
    )


def group_by_record(versions):
    return [
        list(rows)
        for key, rows in groupby(versions, lambda row: row[0])
        if key is not None
    ]


def test_only_hot_key_is_sliced_and_slice_size_is_bounded(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "0 AS at", "id AS number"
    )
    numbered_rows = (
        Timeline(df, "k", ORDER_COLUMNS)
        .with_running_sum(df, "place", F.lit(1))
        .collect()
    )
    assert all(
        row.place == (1 if row.k else row.number // 3 + 1) for row in numbered_rows
    )
    assert (
        max(Counter((row.k, row["_slice"]) for row in numbered_rows).values())
        <= 3 * SLICE_ROWS
    )


def test_field_changes_compare_consecutive_versions(history, versions):
    version_pairs = [
        pair for rows in group_by_record(versions) for pair in pairwise(rows)
    ]
    assert_rows(
        get_field_changes(history, ["v"]),
        *[
            (*curr[:3], "v", prev[3], curr[3])
            for prev, curr in version_pairs
            if prev[3] != curr[3]
        ],
    )


def test_validity_periods_have_no_gaps(history, versions):
    expected = []
    for rows in group_by_record(versions):
        latest_per_timestamp = {row[1]: row for row in rows if row[1]}.values()
        start_rows = [
            next(group)
            for _, group in groupby(latest_per_timestamp, lambda row: row[3])
        ]
        for period_number, (start_row, valid_to) in enumerate(
            zip(start_rows, [row[1] for row in start_rows[1:]] + [None]), start=1
        ):
            expected.append(
                (
                    start_row[0],
                    period_number,
                    start_row[3],
                    start_row[1],
                    valid_to,
                    valid_to is None,
                )
            )
    assert_rows(build_validity_periods(history, ["v"]), *expected)


def test_incremental_period_refresh_matches_full_rebuild(warehouse, history):
    for start, end in pairwise([0, 395, 400]):
        loaded_history = History(
            history.rows.filter(F.col("number") < end), "k", ORDER_COLUMNS
        )
        refresh_periods(
            warehouse.table("t"),
            loaded_history,
            loaded_history.rows.filter(F.col("number") >= start),
            ["v"],
            Run(),
        )
    assert bag(warehouse.read("t")) == bag(build_validity_periods(history, ["v"]))


def test_as_of_join_returns_version_effective_at_event_time(frame, history, versions):
    events = [
        (key, day(day_number))
        for key in ("hot", "a", "unknown", None)
        for day_number in (None, *range(1, 29))
    ] * 2

    def get_version_as_of(key, event_time):
        candidates = [
            row[2]
            for row in versions
            if key and event_time and row[0] == key and row[1] and row[1] <= event_time
        ]
        return candidates[-1] if candidates else None

    joined_df = as_of_join(
        frame("of string, on timestamp_ntz", *events), history, "of", "on", ["number"]
    )
    assert_rows(
        joined_df.select("of", "on", "as_of.number"),
        *[(*event, get_version_as_of(*event)) for event in events],
    )


def test_last_known_values_ignore_nulls_and_blanks(history, versions):
    expected = []
    for rows in group_by_record(versions):
        non_blank_values = [row[3] for row in rows if row[3] not in (None, " ")]
        expected.append(
            (
                rows[0][0],
                non_blank_values[-1],
                int(non_blank_values[-1] != rows[-1][3]),
                len(rows),
            )
        )
    assert_rows(get_last_known_values(history, ["v"]), *expected)


def test_compact_keeps_first_last_and_changed_versions_and_is_idempotent(
    frame, history, versions
):
    expected = {row for row in versions if row[0] is None}
    for rows in group_by_record(versions):
        expected |= {
            rows[0],
            rows[-1],
            *[curr for prev, curr in pairwise(rows) if prev[3] != curr[3]],
        }
    assert_rows(compact(history, ["v"]), *expected)
    assert_rows(
        compact(
            History(frame(history.rows.schema, *expected), "k", ORDER_COLUMNS), ["v"]
        ),
        *expected,
    )


def test_percentiles_are_exact(frame):
    rng = random.Random(5)
    groups = {
        "hot": [float(rng.randrange(200)) for _ in range(500)],
        None: [1.0, 4.0],
        "one": [7.0],
    }
    df = frame(
        "g string, v double",
        ("one", None),
        *[(name, value) for name in groups for value in groups[name]],
    )
    summary_df = exact_percentiles(df, ["g"], "v", {"median": 0.5, "p90": 0.9})
    assert {name: stats for name, *stats in summary_df.collect()} == {
        name: pytest.approx(
            [len(values), np.mean(values), *np.percentile(values, [50, 90])]
        )
        for name, values in groups.items()
    }
