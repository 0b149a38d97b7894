"""Tests for loading and retracting deliveries and erasing personal data. All leads and addresses are synthetic."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows,
    bag,
    day,
    get_physical_plan,
    stopping_at_commit,
)
from zonewright import Environment, Run, Warehouse
from zonewright.errors import MissingTableError, SchemaError
from zonewright.jobs.ingest.landing import replace_lead_landing
from zonewright.jobs.ingest.staging import staged_leads
from zonewright.jobs.loading.removals import erase_persons, retract_deliveries
from zonewright.jobs.modelling.sales_lead import (
    CURATED_VIEW,
    deliveries_to_curated_view,
    load_lead_deliveries,
)
from zonewright.jobs.raw import RawTables
from zonewright.jobs.schedule import Load

MARCH, MAY, JUNE = (datetime(2024, month, 10) for month in (3, 5, 6))


@pytest.fixture
def environment(tmp_path):
    return Environment(f"env{abs(hash(tmp_path))}", str(tmp_path / "warehouse"))


def test_curated_views_are_isolated_by_environment(spark, landed):
    leads = [
        dict(id="first", status="New", at=day(5), loaded=day(5)),
        dict(id="late", status="New", at=day(4), loaded=MARCH),
        dict(id="first", status="Set aside", at=JUNE, loaded=MARCH, is_active="YES"),
        dict(id="first", status="Won", at=MAY, annualrevenue=" 2.5 "),
        dict(at=MARCH, loaded=MARCH),
    ]
    views = deliveries_to_curated_view(spark, landed(lead=leads))
    actual = views.select(
        "environment", "lead_source_id", "lead_status", "annual_revenue"
    )
    assert len(views.columns) == 35
    assert_rows(actual, ("prod", "first", "Won", 3), ("dev", "late", "New", None))


def test_replayed_incomplete_or_type_mismatched_delivery_leaves_tables_unchanged(
    spark, landed, environment
):
    data_dir = Path(landed(lead=[dict(id="a", at=day(1))] * 2))
    loads = [Load(Run("b1"))] * 2
    assert load_lead_deliveries(spark, str(data_dir), environment, loads).count() == 1
    leads = pq.read_table(data_dir / "lead_landing.parquet")
    for invalid_leads in (
        leads.drop("city"),
        leads.drop("latitude").append_column("latitude", pa.array(["1", "2"])),
    ):
        pq.write_table(invalid_leads, data_dir / "lead_landing.parquet")
        for job in (replace_lead_landing, load_lead_deliveries):
            with pytest.raises(SchemaError, match="(city|latitude) should be"):
                job(spark, str(data_dir), environment)
    pq.write_table(leads, data_dir / "lead_landing.parquet")
    (data_dir / "user_landing.parquet").unlink()
    with pytest.raises(MissingTableError):
        load_lead_deliveries(spark, str(data_dir), environment, [Load(Run("b2"))])
    reopened = Warehouse(
        spark, environment.root, environment.name, catalog_prefix="unused_"
    )
    assert (
        reopened.read("{Environment}_landing.lead").count(),
        reopened.read(CURATED_VIEW).count(),
    ) == (2, 1)


def test_staging_prunes_landing_partitions_to_load_window(
    spark, landed, environment, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    leads = [
        dict(id=str(n), loaded=day(n), is_active="NO" if n == 3 else "N")
        for n in range(1, 6)
    ]
    replace_lead_landing(spark, landed(lead=leads), environment)
    raw = RawTables(spark, landed()).narrowed(Load(Run(), day(2), day(5)).delivered)
    staged = (
        raw.attach_to(environment.open(spark))
        .read("{Environment}_staging.lead")
        .select("id")
    )
    assert_rows(staged, ("2",), ("4",))
    assert (
        ">= 2024-01-02"
        in get_physical_plan(staged)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_staging_includes_column_added_by_later_delivery(spark, landed, tmp_path):
    leads = pq.read_table(
        f"{landed(lead=[dict(id='old'), dict(id='new')])}/lead_landing.parquet"
    )
    (table_dir := tmp_path / "lead_landing.parquet").mkdir()
    pq.write_table(leads.slice(0, 1), table_dir / "1.parquet")
    pq.write_table(
        leads.slice(1).append_column("newfield__c", pa.array(["x"])),
        table_dir / "2.parquet",
    )
    assert_rows(
        staged_leads(spark, str(tmp_path)).select("id", "newfield__c"),
        ("old", None),
        ("new", "x"),
    )


def run_with_restarts(job, commits_per_attempt):
    """Return a job's result, simulating a crash and restart after every ``commits_per_attempt`` commits."""
    for attempt in count():
        try:
            with stopping_at_commit(commits_per_attempt + 1):
                return job()
        except SimulatedCrash:
            assert attempt < 20


def test_retraction_reverts_or_removes_leads_despite_crashes(
    spark, landed, environment
):
    leads = [
        dict(id="back", status="Old"),
        *[dict(id="back", status="Bad", at=MAY, loaded=MAY, row_seq=9)] * 2,
    ]
    leads += [
        dict(id="gone", loaded=MAY),
        dict(id="fine", loaded=MAY),
        dict(id="fine", loaded=JUNE),
        dict(loaded=MAY),
    ]
    data_dir = landed(lead=leads)
    date_range = (date(2024, 5, 1), MAY.date())
    report = run_with_restarts(
        lambda: retract_deliveries(spark, data_dir, environment, *date_range), 1
    )
    assert_rows(
        report.drop("ownerid", "landing_updated_date_time"),
        ("back", "reverted", 2, 9, "Bad", 0, "Old"),
        ("gone", "removed", 1, 3, None, None, None),
        ("fine", "kept", 1, 5, None, 5, None),
    )
    assert bag(retract_deliveries(spark, data_dir, environment, *date_range)) == bag(
        report
    )
    assert_rows(
        environment.open(spark)
        .read("{Environment}_landing.lead_by_day")
        .select("row_seq"),
        (0,),
        (5,),
    )


@pytest.mark.parametrize("commits_between", [7, 100])
def test_erasure_purges_personal_data_and_blocks_reingestion(
    spark, landed, environment, commits_between, caplog
):
    opted_out_email = "out@made-up.example"
    other_email = "other@made-up.example"
    leads = [
        dict(
            id="a", email=" OUT@made-up.example", hasoptedoutofemail=True, loaded=day(1)
        ),
        dict(id="a", email=other_email),
        dict(id="b", email=other_email, loaded=day(1)),
        dict(id="b", email=opted_out_email),
        dict(
            id="c", email="noemail@none.example", hasoptedoutofemail=True, loaded=day(1)
        ),
        dict(id="d", email=other_email, hasoptedoutofemail=True),
    ]
    prospects = [
        dict(email=opted_out_email, loaded=day(1)),
        dict(email=other_email, loaded=day(1)),
    ]
    activities = [
        dict(id=1, whoid="b", loaded=day(1)),
        dict(id=1, whoid="c"),
        dict(id=2, whoid="A"),
    ]
    data_dir = landed(lead=leads, prospect=prospects, activity=activities)
    assert_rows(
        run_with_restarts(
            lambda: erase_persons(spark, data_dir, environment), commits_between
        ),
        ("lead_landing", "a", 0, 1, 1, "b1"),
        ("lead_landing", "b", 0, 1, 1, "b2"),
        ("lead_landing", "c", 1, 0, 0, None),
        ("lead_landing", "d", 1, 0, 0, None),
        ("prospect_landing", None, 1, 1, 0, "b1"),
        ("activity_landing", "1", 0, 1, 1, "b2"),
        ("activity_landing", "2", 1, 0, 0, None),
    )
    files = Path(environment.root).rglob("*.parquet")
    unpurged_files = [
        file
        for file in files
        if opted_out_email in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]
    assert all(str(file.parent) in caplog.text for file in unpurged_files)
    assert commits_between < 100 or not unpurged_files
