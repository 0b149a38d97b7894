"""Job tests that use small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from tests.support import assert_rows, day
from zonewright.jobs.registry import all_jobs

MARCH, MAY, JUNE = (datetime(2024, month, 1) for month in (3, 5, 6))


@pytest.fixture
def run(spark, landed):
    """Return a function that runs a job on the given landing rows."""
    return lambda job_name, **rows: all_jobs()[job_name](spark, landed(**rows))


def key(record_id):
    return md5(f"sfdc-{record_id}".encode()).hexdigest()


def test_lead_mapping_resolves_foreign_keys_and_l4_manager(run):
    managers = {
        "a": "b",
        "b": "c",
        "c": "d",
        "d": "e",
        "e": None,
        "x": "y",
        "y": "z",
        "z": "x",
    }
    users = [
        dict(id=user, name=user.upper(), managerid=manager, at=day(2))
        for user, manager in managers.items()
    ]
    leads = [
        dict(id=f"of {owner}", ownerid=owner, createdbyid="e")
        for owner in ("a", "b", "x", "A")
    ]
    leads += [
        dict(id="won", convertedaccountid="firm"),
        dict(id="lost", convertedaccountid="FIRM"),
        dict(ownerid="a"),
    ]
    mapped_df = run(
        "map_sales_lead",
        lead=leads,
        user=[*users, dict(id="a", managerid="x")],
        account=[dict(id="firm")],
    )
    assert_rows(
        mapped_df.select(
            "lead_id",
            "owner_id",
            "owner_l4_manager",
            "source_system_created_by_id",
            "converted_account_id",
        ),
        (key("of a"), key("a"), "E", key("e"), None),
        (key("of b"), key("b"), None, key("e"), None),
        (key("of x"), key("x"), "Y", key("e"), None),
        (key("of A"), None, None, key("e"), None),
        (key("won"), None, None, None, key("firm")),
        (key("lost"), None, None, None, None),
    )


def test_batch_key_check_classifies_null_and_duplicate_keys(run):
    leads = (
        [dict(id="copy", row_seq=99)] * 2
        + [dict(id="tie")] * 2
        + [dict(), dict(id="one"), dict(id="One")]
    )
    leads += [dict(id="new", at=day(1))] * 2 + [
        dict(id="new", at=day(2)),
        dict(id="one", input_file_name="other"),
    ]
    assert_rows(
        run("check_batch_keys", lead=leads),
        (None, None, "null_key", 1, 1),
        (None, "copy", "repeated_row", 2, 1),
        (None, "tie", "tied_versions", 2, 2),
        (None, "new", "several_versions", 3, 3),
    )


def test_orphan_check_uses_latest_versions_and_flags_empty_strings(run):
    leads = [
        dict(id="1", ownerid="gone"),
        dict(id="1", ownerid="u"),
        dict(id="2", ownerid=""),
        dict(id="3"),
    ]
    leads += [
        dict(id=lead_id, ownerid="U", loaded=day(n))
        for lead_id, n in (("4", 5), ("5", 3), ("6", None))
    ]
    assert_rows(
        run(
            "orphan_references",
            lead=leads,
            user=[dict(id="u")],
            activity=[dict(id=1, whoid="1 ")],
        ),
        ("lead_landing.ownerid", "", 1, None),
        ("lead_landing.ownerid", "U", 3, day(3)),
        ("activity_landing.whoid", "1 ", 1, None),
    )


def test_column_profile_distinguishes_nulls_blanks_and_padding(run):
    leads = [dict(city=city) for city in (None, "", "  ", " 𝒜b")]
    profile = run(
        "profile_lead_columns", lead=[*leads, dict(city="x", isdeleted=False)]
    ).collect()
    stats_by_column = {row.column_name: row[1:] for row in profile}
    assert len(stats_by_column) == 204
    assert stats_by_column["city"] == (5, 1, 0.8, False, 2, 1, 3)
    assert stats_by_column["isdeleted"] == (5, 4, 0.2, True, None, None, None)
    assert stats_by_column["fax"] == (5, 5, 0.0, False, 0, 0, None)


def test_snapshot_diff_compares_only_leads_in_old_snapshot(run):
    changes = [(None, None), ("a", "a"), ("a", None), (None, ""), ("a", "A")]
    leads = [
        dict(id=str(n), city=old, loaded=MAY) for n, (old, _) in enumerate(changes)
    ]
    leads += [
        dict(id=str(n), city=new, loaded=JUNE) for n, (_, new) in enumerate(changes)
    ]
    diffs = {
        row[0]: row[1:]
        for row in run("diff_staged_snapshots", lead=[*leads, dict(id="new")]).collect()
    }
    assert (len(diffs), diffs["city"], diffs["fax"]) == (
        195,
        (2, 1, 1, 1),
        (5, 0, 0, 0),
    )


def test_month_end_snapshots_restate_late_rows_and_use_exclusive_cutoff(run):
    leads = [
        dict(id="late", status="New", at=MAY, loaded=JUNE),
        dict(id="undated", ownerid="u", loaded=JUNE),
    ]
    assert_rows(
        run("month_end_snapshots", lead=[*leads, dict(id="timeless")]),
        (date(2024, 6, 1), "late", None, None, "New", None, True),
        (date(2024, 7, 1), "late", "New", None, "New", None, False),
        (date(2024, 7, 1), "undated", None, "u", None, None, True),
    )


def test_status_transitions_ignore_blank_statuses_and_null_timestamps(run):
    history = [
        ("New", 1),
        (" new ", 2),
        ("", 3),
        ("Lost", None),
        ("Working", 4),
        ("New", 4),
        ("Working", 5),
    ]
    assert_rows(
        run(
            "status_transitions",
            lead=[dict(id="1", status=status, at=day(n)) for status, n in history],
        ),
        ("new", "working", 2, 1, 2 * 86400.0, 3 * 86400.0),
        ("working", "new", 1, 1, 0.0, 0.0),
    )


def test_load_health_forward_fills_watermark_and_counts_rows_at_watermark_as_late(run):
    users = [
        dict(loaded=day(loaded), at=day(at))
        for loaded, at in ((1, None), (2, 2), (9, 2), (9, 3), (None, 9))
    ]
    assert_rows(
        run("daily_load_health", user=users).drop("table_name"),
        (day(1).date(), 1, None, 0, None),
        *[(day(n).date(), int(n == 2), day(2), 0, None) for n in range(2, 8)],
        (day(8).date(), 0, day(2), 0, 0.0),
        (day(9).date(), 2, day(3), 1, 14.0),
    )


def test_validation_rules_fail_independently_and_most_allow_nulls(run):
    violations = {
        "unknown_status": dict(status="new"),
        "missing_owner": dict(ownerid=" "),
        "incomplete_conversion": dict(isconverted=True, converteddate=day(1)),
        "milestones_out_of_order": dict(createddate=day(2), saldate__c=day(1)),
        "bad_email": dict(email="a@b@made-up.example"),
        "bad_employee_count": dict(numberofemployees=0),
    }
    valid_lead = dict(status="New", ownerid="u")
    leads = [
        valid_lead | overrides | dict(id=rule) for rule, overrides in violations.items()
    ]
    leads.append(
        valid_lead
        | dict(
            id="fine",
            email=" a@made-up.example ",
            createddate=day(1),
            mqldate__c=day(1),
        )
    )
    assert_rows(
        run("lead_rule_violations", lead=leads),
        *[(rule, rule, n) for n, rule in enumerate(violations)],
    )


def test_zone_reconciliation_accounts_for_every_landing_row(run):
    users = [dict(id="a", at=day(1), row_seq=50)] * 2 + [
        dict(id="a", at=day(2)),
        dict(id="A"),
        dict(at=day(9)),
    ]
    counts_by_table = {
        row[0]: row[1:] for row in run("reconcile_zone_counts", user=users).collect()
    }
    assert counts_by_table.pop("user_landing") == (5, 1, 1, 1, 2, 1, day(2))
    assert list(counts_by_table.values()) == [(0, 0, 0, 0, 0, 0, None)] * 5


def test_account_matching_uses_first_rule_with_non_deleted_candidate(run):
    accounts = [
        dict(id=account_id, dunsnumber="07", ownerid=f"of {account_id}")
        for account_id in ("a", "B")
    ]
    accounts += [
        dict(id="c", name="Émile", domain__c=" "),
        dict(id="d", domain__c="d.example", isdeleted=True),
    ]
    leads = [dict(id="1", dnbconnectduns__c=" 07", company="Émile")]
    leads += [dict(id="2", domain__c="d.example", company="éMILE")]
    leads += [
        dict(id="3", domain__c="", company="Emile"),
        dict(id="4", company="Émile", isconverted=True),
    ]
    assert_rows(
        run("match_leads_to_accounts", lead=leads, account=accounts),
        ("1", "duns", 2, "B", "of B"),
        ("2", "name", 1, "c", None),
        ("3", None, 0, None, None),
    )


def test_migration_reconciliation_classifies_each_lead_pair(run):
    legacy_leads = [dict(id="twice", company="Acme", email=""), dict(id="left")]
    leads = [
        dict(id="1", bf_leadid__c="twice", company=" ACME", email=" "),
        dict(id="2", bf_leadid__c="twice"),
    ]
    leads += [dict(id="3", bf_leadid__c="Left"), dict(id="4")]
    assert_rows(
        run("reconcile_migrated_leads", legacy_lead=legacy_leads, lead=leads),
        ("twice", "1", "same", None, 2),
        ("twice", "2", "different", "company,email", 2),
        ("Left", "3", "unknown_legacy_id", None, 1),
        ("left", None, "not_migrated", None, 0),
    )


def test_email_is_opted_out_if_any_current_record_opts_out(run):
    flags = [
        ("1", "A@x ", False),
        ("2", "a@x", None),
        ("3", "b@x", True),
        ("4", "c@x", True),
        ("4", "c@x", False),
    ]
    leads = [
        dict(id=lead, email=email, hasoptedoutofemail=flag)
        for lead, email, flag in [*flags, ("5", " ", True)]
    ]
    merged_df = run(
        "merge_opt_outs", lead=leads, prospect=[dict(id=1, email="a@x", opted_out=True)]
    )
    assert_rows(merged_df, ("a@x", False, True, 3, 2), ("b@x", True, None, 1, 0))


def test_activity_summary_breaks_ties_by_id_and_ignores_responses_before_lead_creation(
    run,
):
    base_activity = dict(whoid="1", status="Completed")
    response_ts = day(2) + timedelta(seconds=90.9)
    activities = [
        base_activity | dict(id=1, activitydatetime=day(1), duration_seconds=5),
        base_activity | dict(id=9, activitydatetime=response_ts, activity_type="Email"),
        base_activity | dict(id=10, activitydatetime=response_ts, activity_type="Call"),
        base_activity | dict(id=11, activitydatetime=day(9), status="completed"),
        base_activity | dict(id=12, duration_seconds=7),
    ]
    summary_df = run(
        "lead_activity_summary",
        lead=[dict(id="1", createddate=day(2)), dict(id="2")],
        activity=activities,
    )
    assert_rows(
        summary_df, ("1", 3, 5, response_ts, "Call", 90), ("2", 0, 0, None, None, None)
    )


def test_exclusive_watermark_misses_equal_late_and_null_timestamps(run):
    initial = [
        dict(id="top", at=day(9)),
        dict(id="stale", at=day(1), status="New"),
        dict(id="undated but first"),
    ]
    incremental = [
        dict(id="equal", at=day(9)),
        dict(id="stale", at=day(5), status="Won"),
        dict(id="undated"),
    ]
    leads = [row | dict(loaded=day(9)) for row in initial] + [
        row | dict(loaded=MARCH) for row in incremental
    ]
    assert_rows(
        run("leads_missed_by_mark", lead=[*leads, dict(id="new", at=day(10))]),
        ("equal", "missing", "not_above_mark", None, None, None, day(9)),
        ("stale", "stale", "not_above_mark", "New", day(1), "Won", day(5)),
        ("undated", "missing", "undated", None, None, None, None),
    )


def test_cohort_funnel_counts_each_non_deleted_lead_once(run):
    leads = [
        dict(id="1", createddate=MAY),
        dict(id="1", createddate=day(31), saldate__c=day(1), isconverted=True),
    ]
    leads += [dict(id="2", createddate=day(2)), dict(id="3", leadsource="Web")]
    funnel_df = run(
        "funnel_by_cohort", lead=[*leads, dict(id="4"), dict(id="4", isdeleted=True)]
    )
    assert_rows(
        funnel_df,
        (date(2024, 1, 1), None, 2, 0, 0, 1, 1, 0.5),
        (None, "Web", 1, 0, 0, 0, 0, 0.0),
    )


def test_rollup_level_distinguishes_subtotals_from_null_values(run):
    leads = [
        dict(id="1", ownerid="u", isconverted=True),
        dict(id="2", subsegment__c="s", ownerid="u"),
    ]
    assert_rows(
        run(
            "segment_subtotals",
            lead=[
                *leads,
                dict(id="3", ownerid="U"),
                dict(id="4", region__c="r", isdeleted=True),
            ],
        ),
        (3, None, None, None, 2, 1, 2),
        (3, None, None, "s", 1, 0, 1),
        *[(level, None, None, None, 3, 1, 2) for level in range(3)],
    )


def test_partners_rank_by_conversions_then_leads_then_code_point(run):
    partners = enumerate([*"zyyZabcdefgh", None])
    leads = [
        dict(id=str(n), channelpartneraccount__c=partner, isconverted=partner == "z")
        for n, partner in partners
    ]
    top_partners_df = run(
        "top_channel_partners",
        lead=leads,
        account=[dict(id="z", name="Zed", isdeleted=True)],
    )
    tied_rows = [
        (None, rank, partner, None, 1, 0)
        for rank, partner in enumerate("Zabcdefg", start=3)
    ]
    assert_rows(
        top_partners_df,
        (None, 1, "z", "Zed", 1, 1),
        (None, 2, "y", None, 2, 0),
        *tied_rows,
    )
