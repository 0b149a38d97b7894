"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.raw_data import HOT_LEAD_ID, LANDING_TABLES, read_table
from tests.support import assert_rows
from zonewright.jobs.monitoring import arrivals, profiles
from zonewright.operators.sketches import (
    build_daily_sketches,
    profile_cardinality,
    find_frequent_values,
    estimate_rolling_distinct,
    estimate_value_overlap,
)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


@pytest.fixture(scope="module")
def leads(odd_data):
    return read_table(odd_data, "lead_landing").to_pydict()


def test_estimates_distinct_count_for_every_lead_column(spark, odd_data, leads):
    non_null = {
        name: [value for value in values if value is not None]
        for name, values in leads.items()
    }
    del non_null["row_seq"]
    profile = {
        name: metrics
        for name, *metrics in profiles.approx_distinct_profile(
            spark, odd_data
        ).collect()
    }
    assert profile == {
        name: [len(values), about(len(set(values)))]
        for name, values in non_null.items()
    }


def test_hot_key_report_includes_frequent_values_and_excludes_rare_ones(
    spark, odd_data, leads
):
    total = len(leads["id"])
    counts = Counter(
        (name, value)
        for name in profiles.KEY_AND_MATCH_COLUMNS
        for value in leads[name]
    )
    report = {
        (name, value): metrics
        for name, value, *metrics in profiles.hot_key_report(spark, odd_data).collect()
    }
    assert ("id", HOT_LEAD_ID) in report
    assert report.keys() >= {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= total / 100
    }
    for key, metrics in report.items():
        assert key[1] is not None and counts[key] >= total / 200
        assert metrics == [pytest.approx(counts[key], abs=total / 500), total]


def test_legacy_and_current_column_overlap_approximates_jaccard_similarity(
    spark, odd_data, leads
):
    def normalize_values(column):
        return {value.strip(" ").lower() for value in column if value} - {""}

    legacy = read_table(odd_data, "legacy_lead_landing").to_pydict()
    rows = profiles.column_value_overlap(spark, odd_data).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 88
    for legacy_column, lead_column, overlap in rows:
        legacy_values = normalize_values(legacy[legacy_column])
        lead_values = normalize_values(leads[lead_column])
        assert overlap == pytest.approx(
            len(legacy_values & lead_values) / len(legacy_values | lead_values),
            abs=0.05,
        )


def test_load_lag_percentiles_are_within_rank_error(spark, odd_data):
    lags = defaultdict(list)
    for table in LANDING_TABLES:
        for row in read_table(odd_data, table).to_pylist():
            if (loaded_at := row["load_datetime"]) and (
                updated_at := row["sfk_record_update_dt"]
            ):
                lags[table, loaded_at.date().replace(day=1)].append(
                    (loaded_at - updated_at) // timedelta(seconds=1)
                )
    report = {
        (table, month): metrics
        for table, month, *metrics in arrivals.approx_load_lag(
            spark, odd_data
        ).collect()
    }
    assert report.keys() == lags.keys()
    for group, (count, *percentiles, max_lag) in report.items():
        sorted_lags = sorted(lags[group])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_rolling_distinct_leads_over_1_7_and_28_days(spark, odd_data, leads):
    loads = [
        (loaded_at.date(), lead_id)
        for loaded_at, lead_id in zip(leads["load_datetime"], leads["id"])
        if loaded_at and lead_id is not None
    ]

    def get_expected_distinct(end_day, window_days):
        return about(
            len(
                {
                    lead_id
                    for day, lead_id in loads
                    if 0 <= (end_day - day).days < window_days
                }
            )
        )

    report = {
        day: metrics
        for day, *metrics in arrivals.rolling_distinct_leads(spark, odd_data).collect()
    }
    counts = Counter(day for day, _ in loads)
    assert report == {
        day: [
            count,
            get_expected_distinct(day, 1),
            get_expected_distinct(day, 7),
            get_expected_distinct(day, 28),
        ]
        for day, count in counts.items()
    }


def test_estimates_are_zero_for_empty_table(frame):
    empty_df = frame("a string")
    columns = {"a": F.col("a")}
    assert_rows(profile_cardinality(empty_df), ("a", 0, 0))
    assert_rows(find_frequent_values(empty_df, ["a"], 0.01))
    assert_rows(
        estimate_value_overlap(empty_df, columns, empty_df, columns), ("a", "a", 0.0)
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, '', string(id)) AS text", "string(NULL) AS nothing"
    )
    profile = dict(
        profile_cardinality(df).select("column_name", "approx_distinct").collect()
    )
    assert profile == {"id": about(300_000), "text": about(200_001), "nothing": 0}

    ((*key, count, total),) = find_frequent_values(df, df.columns, 0.0075).collect()
    assert (key, count, total) == (
        ["text", ""],
        pytest.approx(100_000, abs=225),
        300_000,
    )

    id_col = F.col("id")
    overlaps = estimate_value_overlap(
        df, {"id": id_col}, df, {"later": id_col + 100_000, "nothing": F.col("nothing")}
    )
    assert dict(overlaps.drop("left_name").collect()) == {
        "later": pytest.approx(0.5, abs=0.05),
        "nothing": 0,
    }

    loads = df.selectExpr(
        "date_add(DATE '2024-01-01', int(id / 150000)) AS day", "id % 200000 AS value"
    )
    rolling_counts = estimate_rolling_distinct(
        build_daily_sketches(loads, "day", "value"), "day", {"two_days": 2}
    )
    assert_rows(
        rolling_counts.select("day", "row_count"),
        (date(2024, 1, 1), 150_000),
        (date(2024, 1, 2), 150_000),
    )
    assert [row.two_days for row in rolling_counts.orderBy("day").collect()] == [
        about(150_000),
        about(200_000),
    ]
