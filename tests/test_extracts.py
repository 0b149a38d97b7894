"""Tests for ingesting CSV lines into landing tables. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows, day
from zonewright.sources.extracts import (
    LINE_SCHEMA,
    LOAD_DATE_COLUMNS,
    ExtractLanding,
    land_by_header,
)


@pytest.fixture
def file(frame):
    """Return a factory that builds a DataFrame of one file's lines, with every line duplicated."""

    def make_lines(file_name, *bodies, first_line=1):
        return frame(
            LINE_SCHEMA,
            *[
                (file_name, line_no, day(5), body)
                for line_no, body in enumerate(bodies, first_line)
            ]
            * 2,
        )

    return make_lines


def test_redelivered_lines_are_landed_or_rejected_exactly_once(warehouse, file):
    rejection_reasons = {
        '"a,""b""\\",007,TRUE,2024-02-29 23:59:59,ignored': None,
        '"",,,': None,
        None: "null_body",
        'a"b,1,true,': "broken_quoting",
        "a,1,true": "too_few_fields",
        "a, 1,true,": "malformed_n",
        f"a,{'1' * 39},true,": "malformed_n",
        "a,1,yes,": "malformed_flag",
        "a,1,true,2023-02-29 00:00:00": "malformed_at",
        "a,1,true,2024-01-01": "malformed_at",
    }
    schema = StructType.fromDDL(
        "id string, n decimal(38,0), flag boolean, at timestamp_ntz"
    )
    landing = ExtractLanding(
        schema,
        warehouse.table("landed", LOAD_DATE_COLUMNS),
        warehouse.table("rejected", LOAD_DATE_COLUMNS),
    )
    landing.land(file("f", "header", *list(rejection_reasons)[:4]))
    for _ in range(2):
        landing.land(file("f", "header", *rejection_reasons))
    assert_rows(
        landing.rejected.read().select("body", "reason"),
        *[item for item in rejection_reasons.items() if item[1]],
    )
    assert_rows(
        landing.landed.read(),
        (
            "f",
            2,
            'a,"b"\\',
            7,
            True,
            datetime(2024, 2, 29, 23, 59, 59),
            day(5),
            2024,
            1,
            5,
        ),
        ("f", 3, None, None, None, None, day(5), 2024, 1, 5),
    )
    assert (
        "partition_year=2024/partition_month=1/partition_day=5"
        in landing.landed.read().inputFiles()[0]
    )


def test_schema_drift_is_resolved_by_normalized_header_name(warehouse, file):
    lines = (
        file("plain", "Id,Revenue ($)", "a, 1", "b", "c,2,3")
        .union(file("drifted", 'REVENUE - ($),"Line No",ID', '"",x,d'))
        .union(file("colliding", "a b,A-B", "1,2"))
        .union(file("headless", "1,2", first_line=2))
    )
    landed = warehouse.table("landed")
    rejected = warehouse.table("rejected")
    land_by_header(lines, landed, rejected)
    assert landed.read().columns == [
        "file_name",
        "line_no",
        "id",
        "revenue_",
        "field-line_no",
    ]
    assert_rows(
        landed.read(), ("plain", 2, "a", " 1", None), ("drifted", 2, "d", None, "x")
    )
    assert_rows(
        rejected.read().select("file_name", "line_no", "reason"),
        ("plain", 3, "wrong_field_count"),
        ("plain", 4, "wrong_field_count"),
        ("colliding", 1, "colliding_header_names"),
        ("colliding", 2, "colliding_header_names"),
        ("headless", 2, "no_readable_header"),
    )
