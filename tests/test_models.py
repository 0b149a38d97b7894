"""Tests for parsing, validating and running mapping specs."""

import copy
import json
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pandas as pd
import pytest

from tests.support import assert_rows, bag, day, get_physical_plan
from zonewright import (
    Environment,
    ModelSpec,
    Run,
    run_model,
    run_models,
    run_with_upstream,
)
from zonewright.cli import main
from zonewright.errors import BatchKeyError, MissingTableError, SpecError
from zonewright.functions.merge_rules import merge_precedence
from zonewright.jobs.modelling.dry_runs import spec_column_report, spec_join_report
from zonewright.jobs.modelling.firms import sanitized_firm_batch
from zonewright.jobs.modelling.spec_models import (
    read_mapping_specs,
    run_all_models,
    run_plain_model,
    run_sanitized_model,
    run_spec_model,
)
from zonewright.jobs.raw import RawTables
from zonewright.jobs.schedule import SINGLE_LOAD
from zonewright.operators.changes import diff_snapshots
from zonewright.operators.mapping import run_source_query, union_sources
from zonewright.plans.models import build_model
from zonewright.plans.relations import build_derived_relations
from zonewright.plans.runner import dry_run
from zonewright.plans.spec import ColumnMapping, Input, Join
from zonewright.plans.spec_files import read_spec_folder, spec_from_workbook
from zonewright.plans.spec_reports import column_reports, join_reports
from zonewright.sources.warehouse import PROD

PARTY_SPEC = {
    "name": "Party",
    "zone": "sanitized",
    "primary_key": "party_row_id",
    "materialization": "incremental",
    "inputs": [
        {
            "alias": "c",
            "table": "{Environment}_staging.customer",
            "filter": "WHERE id > 0",
        },
        {"alias": "s", "table": "{Environment}_staging.supplier"},
        {"alias": "nations", "table": "nation"},
    ],
    "branches": [
        {
            "name": "customers",
            "system": "crm",
            "relation": "c",
            "joins": [
                {"relation": "nations", "alias": "n", "condition": "c.nation = n.id"}
            ],
        },
        {
            "name": "suppliers",
            "system": "erp",
            "relation": "s",
            "joins": [
                {
                    "relation": "nations",
                    "alias": "n",
                    "condition": "s.nation = n.id",
                    "type": "Inner  Join",
                }
            ],
        },
    ],
    "columns": [
        {
            "target": "source_system_name",
            "data_type": "VARCHAR",
            "expressions": {"crm": "'crm'", "erp": "'erp'"},
        },
        {
            "target": "source_system_record_id",
            "data_type": "VARCHAR",
            "expressions": {"crm": "c.id", "erp": "s.id"},
        },
        {
            "target": "Balance ($)",
            "ordinal": 9,
            "data_type": "NUMBER(38,1)",
            "expressions": {"crm": "c.balance"},
        },
        {
            "target": "Party Name",
            "data_type": "VARCHAR",
            "expressions": {"crm": "upper(c.name)", "erp": "s.name"},
        },
        {
            "target": "country",
            "data_type": "VARCHAR",
            "expressions": {"crm": "n.name", "erp": "n.name"},
        },
    ],
}

SYSTEMS = ("crm", "erp")

ERP_THEN_CRM = [
    {
        "precedence": 2,
        "comparison_column": "source_system_name",
        "comparison_value": "crm",
    },
    {
        "precedence": 1,
        "comparison_column": "source_system_name",
        "comparison_value": "erp",
        "operator": "min",
    },
]

COUNTRY = {
    "name": "country",
    "zone": "conformed",
    "primary_key": "country",
    "inputs": [{"alias": "p", "table": "party", "filter": "country IS NOT NULL"}],
    "branches": [{"name": "parties", "system": "dw", "relation": "p"}],
    "columns": [
        {
            "target": "country",
            "data_type": "TEXT",
            "merge_rule": "group by",
            "expressions": {"dw": "lower(country)"},
        },
        {
            "target": "name",
            "data_type": "VARCHAR",
            "merge_rule": ERP_THEN_CRM,
            "expressions": {"dw": "party_name"},
        },
        {
            "target": "balance",
            "data_type": "NUMBER",
            "merge_rule": " MAX ",
            "expressions": {"dw": "p.balance_"},
        },
        {
            "target": "parties",
            "data_type": "INTEGER",
            "expressions": {"dw": "count(p.party_row_id)"},
        },
    ],
}


def spec(base, path=(), value=None):
    """Build a ``ModelSpec`` from a copy of ``base``, optionally setting the item at ``path`` to ``value``."""
    spec_dict = node = copy.deepcopy(base)
    if path:
        for key in path[:-1]:
            node = node[key]
        node[path[-1]] = value
    return ModelSpec.from_dict(spec_dict)


@pytest.fixture
def sources(warehouse, frame):
    """Define the source tables and return a function that redefines a table with new rows."""
    schemas = {
        "dev_staging.customer": "id int, name string, nation int, balance string",
        "dev_staging.supplier": "id string, name string, nation int",
        "nation": "id int, name string",
    }

    def define_source(name, *rows):
        warehouse.define(name, lambda: frame(schemas[name], *rows))

    define_source(
        "dev_staging.customer",
        (1, "Acme", 1, "2.55"),
        (2, "Bolt", None, None),
        (-1, "Gone", 1, "n/a"),
    )
    define_source("dev_staging.supplier", ("x", "Core", 1), ("y", "Dune", 7))
    define_source("nation", (1, "Peru"))
    return define_source


def test_sanitized_model_applies_filters_joins_casts_key_and_column_order(
    warehouse, sources
):
    result_df = run_model(warehouse, spec(PARTY_SPEC), Run("b1", day(1)))
    assert result_df.columns[3:7] == [
        "party_name",
        "country",
        "balance_",
        "sanitized_created_batch_id",
    ]
    parties = [
        ("crm", "1", "ACME", "Peru", Decimal("2.6")),
        ("crm", "2", "BOLT", None, None),
    ]
    parties.append(("erp", "x", "Core", "Peru", None))
    audit = ("b1", day(1), "b1", day(1), 1)
    assert_rows(
        result_df,
        *[
            (md5("-".join(party[:2]).encode()).hexdigest(), *party, *audit)
            for party in parties
        ],
    )


@pytest.mark.parametrize(
    ("stored_as", "kept"), [("incremental", [("2", "b1", "b1", 1)]), ("table", [])]
)
def test_rerun_updates_audit_columns_and_only_table_materialization_drops_rows(
    warehouse, sources, stored_as, kept
):
    party_spec = spec(PARTY_SPEC, ["materialization"], stored_as)
    run_model(warehouse, party_spec, Run("b1"))
    sources("dev_staging.customer", (1, "Acme", 1, "2.55"), (3, "Echo", 1, None))
    result_df = run_model(warehouse, party_spec, Run("b2"))
    audit_columns = [
        f"sanitized_{name}"
        for name in ("created_batch_id", "updated_batch_id", "record_version")
    ]
    written_rows = [("1", "b1", "b2", 2), ("x", "b1", "b2", 2), ("3", "b2", "b2", 1)]
    assert_rows(
        result_df.select("source_system_record_id", *audit_columns),
        *written_rows,
        *kept,
    )


def test_model_uses_no_python_udfs_and_scans_target_once(warehouse, sources):
    party_spec = spec(PARTY_SPEC)
    target_df = run_model(warehouse, party_spec, Run())
    plan = get_physical_plan(
        build_model(
            party_spec,
            {name: warehouse.read(name) for name in party_spec.table_names},
            target_df,
            Run(),
        )
    )
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_view_model_is_not_materialized_and_reflects_new_loads_after_reopen(
    warehouse, sources
):
    view_spec = spec(COUNTRY, ["materialization"], "view")
    run_with_upstream(warehouse, [view_spec, spec(PARTY_SPEC)], "country", Run())
    sources("dev_staging.customer", (3, "Echo", 1, None))
    run_model(warehouse, spec(PARTY_SPEC), Run())
    assert not warehouse.table("country").exists
    assert_rows(warehouse.reopened().read("country"), ("peru", "Core", 3, 3))
    run_model(warehouse, spec(COUNTRY), Run())
    assert "conformed_record_version" in warehouse.reopened().read("country").columns


def test_table_with_duplicate_keys_does_not_grow_across_runs(warehouse, sources):
    run_model(warehouse, spec(PARTY_SPEC), Run())
    duplicate_branch_spec = spec(COUNTRY, ["branches"], COUNTRY["branches"] * 2)
    for version in range(1, 5):
        result_df = run_model(warehouse, duplicate_branch_spec, Run()).select(
            "country", "conformed_record_version"
        )
        assert_rows(result_df, *[("peru", version)] * 2)


def test_full_refresh_rejects_duplicate_keys_and_leaves_table_unchanged(
    warehouse, sources
):
    original_rows = bag(run_model(warehouse, spec(PARTY_SPEC), Run()))
    sources("nation", (1, "Peru"), (1, "Perú"))
    with pytest.raises(BatchKeyError):
        run_model(warehouse, spec(PARTY_SPEC), Run(), full_refresh=True)
    assert bag(warehouse.read("party")) == original_rows


def test_model_supports_range_join_with_many_ranges(spark, warehouse, sources):
    warehouse.define(
        "nation", lambda: spark.range(10_001).selectExpr("id", "string(id) AS name")
    )
    range_spec = spec(
        PARTY_SPEC,
        ["branches", 0, "joins", 0, "condition"],
        "c.nation >= n.id AND c.nation < n.id + 1",
    )
    result_df = run_model(warehouse, range_spec, Run()).select("party_name", "country")
    assert_rows(result_df, ("ACME", "1"), ("BOLT", None), ("Core", "1"), ("Dune", "7"))


def test_watermarks_are_independent_per_source_system(warehouse, sources):
    watermarks = [
        {
            "column": "name",
            "stored_as": "party_name",
            "filter": f"source_system_name = '{s}'",
        }
        for s in SYSTEMS
    ]
    party_spec = spec(
        PARTY_SPEC,
        ["branches"],
        [
            branch | {"mark": watermark}
            for branch, watermark in zip(PARTY_SPEC["branches"], watermarks)
        ],
    )
    run_model(warehouse, party_spec, Run())
    sources("dev_staging.customer", (1, "ACME 2", 1, None), (3, "BOX", 1, None))
    result_df = run_model(warehouse, party_spec, Run()).select(
        "party_name", "sanitized_record_version"
    )
    assert_rows(result_df, ("ACME", 1), ("BOLT", 1), ("BOX", 1), ("Core", 1))


def test_watermark_filters_are_pushed_down_to_landing_table_scans(
    spark, tiny_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        get_physical_plan(sanitized_firm_batch(spark, tiny_data)).count(
            "GreaterThan(sfk_record_update_dt"
        )
        == 2
    )


def test_missing_table_fails_job_but_invalid_spec_returns_no_rows(
    spark, warehouse, sources, landed
):
    with pytest.raises(
        MissingTableError, match=r"no table, model or view called dev\.nowhere"
    ):
        run_model(warehouse, spec(PARTY_SPEC, ["inputs", 2, "table"], "nowhere"), Run())
    raw = RawTables(spark, landed())
    assert run_spec_model(
        raw, read_mapping_specs(raw), "team_roster", PROD, SINGLE_LOAD
    ).isEmpty()
    with pytest.raises(SpecError):
        run_spec_model(
            raw,
            read_mapping_specs(raw),
            "team_roster",
            Environment(strict=True),
            SINGLE_LOAD,
        )
    Path(raw.folder, "prospect_landing.parquet").unlink()
    with pytest.raises(MissingTableError, match="prospect_landing"):
        run_sanitized_model(spark, raw.folder)
    assert main(["job", "run_sanitized_model", "--data", raw.folder]) == 1


def test_join_fan_out_fails_primary_key_check(warehouse, sources):
    sources("nation", (1, "Peru"), (1, "Perú"))
    with pytest.raises(BatchKeyError, match="2 keys are repeated"):
        run_model(warehouse, spec(PARTY_SPEC), Run())
    assert not warehouse.table("party").exists


def test_conformed_model_groups_by_expressions_and_applies_each_merge_rule_type(
    warehouse, sources
):
    result_df = run_with_upstream(
        warehouse, [spec(COUNTRY), spec(PARTY_SPEC)], "COUNTRY", Run()
    )
    assert_rows(result_df.select(result_df.columns[:4]), ("peru", "Core", 3, 2))


def test_precedence_tier_supports_any_comparison_column_type(frame):
    df = frame(
        "code string, rank int, flag boolean, v int",
        ("x", 1, True, 10),
        ("1", 2, False, 20),
    )

    def build_merge_expr(column, value):
        rule = json.dumps(
            [{"precedence": 1, "comparison_column": column, "comparison_value": value}]
        )
        return merge_precedence(
            "v", ColumnMapping("v", 1, "INTEGER", merge_rule=rule).rule()
        )

    assert_rows(
        df.agg(
            build_merge_expr("code", 1),
            build_merge_expr("rank", 1),
            build_merge_expr("flag", False),
        ),
        (20, 10, 20),
    )


def test_existing_row_overlay_applies_only_to_precedence_rules(
    warehouse, frame, sources
):
    existing_rows = [
        ("Peru", "crm", "Old", Decimal(99)),
        ("Chad", "crm", "Other", None),
    ]
    schema = "country string, source_system_name string, party_name string, balance_ decimal(38,1)"
    warehouse.define("known", lambda: frame(schema, *existing_rows))
    existing_input = {
        "alias": "p_existing",
        "table": "known",
        "filter": "WHERE country IN (SELECT country FROM p)",
    }
    country_spec = spec(COUNTRY, ["inputs"], [*COUNTRY["inputs"], existing_input])
    result_df = run_with_upstream(
        warehouse, [country_spec, spec(PARTY_SPEC)], "country", Run()
    )
    assert_rows(result_df.select(result_df.columns[:4]), ("peru", "Old", 3, 2))


def test_input_filter_can_reference_target_table(warehouse, sources):
    new_ids_filter = (
        "WHERE string(id) NOT IN (SELECT source_system_record_id FROM this) AND id > 0"
    )
    for batch_id in ("b1", "b2"):
        result_df = run_model(
            warehouse,
            spec(PARTY_SPEC, ["inputs", 0, "filter"], new_ids_filter),
            Run(batch_id),
        )
    assert_rows(
        result_df.select("source_system_record_id", "sanitized_record_version"),
        ("1", 1),
        ("2", 1),
        ("x", 2),
    )


@pytest.mark.parametrize(
    "new_only",
    [
        (["branches", 0, "mark"], {"column": "name", "stored_as": "party_name"}),
        (
            ["inputs", 0, "filter"],
            "id > 0 AND name > (SELECT coalesce(max(party_name), '') FROM this)",
        ),
    ],
    ids=["by_mark", "by_filter"],
)
def test_full_refresh_loads_rows_skipped_by_watermark(warehouse, sources, new_only):
    party_spec = spec(PARTY_SPEC, *new_only)
    run_model(warehouse, party_spec, Run())
    sources(
        "dev_staging.customer",
        (1, "Acme", 1, None),
        (3, "Able", 1, None),
        (4, "Zest", 1, None),
    )
    names = ["ACME", "Core", "ZEST"]
    assert_rows(
        run_model(warehouse, party_spec, Run()).select("party_name"),
        *zip([*names, "BOLT"]),
    )
    assert_rows(
        run_model(warehouse, party_spec, Run(), full_refresh=True).select("party_name"),
        *zip([*names, "ABLE"]),
    )


@pytest.mark.parametrize(
    ("base", "path", "value", "fault"),
    [
        (
            PARTY_SPEC,
            ["branches", 0, "joins", 0, "type"],
            "FULL JOIN",
            "unknown join type 'FULL JOIN'",
        ),
        (
            PARTY_SPEC,
            ["branches", 0, "joins", 0, "condition"],
            " ",
            "the join to n has no condition",
        ),
        (
            PARTY_SPEC,
            ["branches", 0, "joins", 0, "relation"],
            "lands",
            "'lands' is neither an input",
        ),
        (
            PARTY_SPEC,
            ["branches", 1, "system"],
            "web",
            "no column is mapped for system web",
        ),
        (
            PARTY_SPEC,
            ["inputs", 2, "alias"],
            "C",
            "alias c has conflicting definitions",
        ),
        (
            PARTY_SPEC,
            ["columns", 4, "target"],
            "party-name",
            "several columns are called party_name",
        ),
        (
            PARTY_SPEC,
            ["columns", 1, "target"],
            "id",
            "the key needs a column source_system_record_id",
        ),
        (
            PARTY_SPEC,
            ["columns", 2, "data_type"],
            "MONEY",
            "column balance_: unknown data type",
        ),
        (
            PARTY_SPEC,
            ["columns", 2, "expressions"],
            {"crm": "c.missing"},
            "cannot be resolved",
        ),
        (
            PARTY_SPEC,
            ["columns", 2, "expressions"],
            {"crm": "1 +"},
            "PARSE_SYNTAX_ERROR",
        ),
        (PARTY_SPEC, ["materialization"], "snapshot", "unknown materialization"),
        (
            COUNTRY,
            ["columns", 1, "merge_rule"],
            '[{"precedence": 1',
            "column name: unparsable merge rule",
        ),
        (
            COUNTRY,
            ["columns", 1, "merge_rule"],
            [{"precedence": 1}],
            "column name: unparsable merge rule",
        ),
        (
            COUNTRY,
            ["columns", 2, "merge_rule"],
            "newest",
            "column balance: unknown merge rule",
        ),
        (COUNTRY, ["columns", 0, "merge_rule"], "max", "at least one 'group by'"),
    ],
)
def test_invalid_spec_raises_descriptive_error_and_writes_nothing(
    warehouse, sources, base, path, value, fault
):
    with pytest.raises(SpecError, match=fault):
        run_model(warehouse, spec(base, path, value), Run())
    assert warehouse.table(base["name"]).unused_folders() == []
    assert not warehouse.table(base["name"]).exists


@pytest.mark.parametrize(
    "ending",
    [
        "at, a.id) as n from a",
        "at ASC, a.id ASC) n FROM a",
        "at DESC, id) AS n FROM a",
        "at desc nulls first, id desc) n FROM a AS a",
    ],
)
def test_row_number_relation_matches_sql_and_range_partitions_skewed_key(
    spark, configure, caplog, ending
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(600).selectExpr(
        "id", "nullif(greatest(id % 9, 5), 5) AS who", "nullif(id % 7, 0) AS at"
    )
    query = f"select a.*, ROW_NUMBER() over (partition by a.who\n order by {ending}"
    numbered_df = build_derived_relations(f"Numbered as ({query}),", {"a": df}, "dev")[
        "numbered"
    ]
    expected_df = run_source_query({"a": df}, query)
    assert (numbered_df.dtypes, bag(numbered_df)) == (
        expected_df.dtypes,
        bag(expected_df),
    )
    assert (
        "windowspecdefinition(_range" in get_physical_plan(numbered_df)
        and "window" not in caplog.text
    )


def test_derived_relations_support_multiple_ctes_nested_queries_and_comments(
    spark, caplog
):
    definition = """-- first (of two
        one AS (WITH x AS (SELECT id FROM a), y AS (SELECT id, '), z AS (' AS text FROM x) SELECT * FROM y),
        /* last, */ two AS (SELECT *, row_number() OVER (PARTITION BY text ORDER BY id DESC) AS n FROM one)"""
    relations = build_derived_relations(definition, {"a": spark.range(2)}, "dev")
    assert (
        list(relations) == ["one", "two"]
        and "has a window that runs as written" in caplog.text
    )
    assert_rows(relations["two"].select("id", "n"), (1, 1), (0, 2))


def test_runtime_failure_skips_only_downstream_models(warehouse, sources):
    failing_spec = spec(PARTY_SPEC, ["inputs", 0, "filter"], None)
    cyclic_spec = spec({**COUNTRY, "name": "loop"}, ["inputs", 0, "table"], "loop")
    outcomes = run_models(
        warehouse,
        [spec(COUNTRY), failing_spec, cyclic_spec, spec(PARTY_SPEC, ["name"], "fine")],
        Run(),
    )
    assert [
        (outcome.model_name, outcome.status, outcome.row_count) for outcome in outcomes
    ] == [
        ("Party", "failed", None),
        ("country", "skipped", None),
        ("loop", "skipped", None),
        ("fine", "built", 3),
    ]
    assert "'n/a'" in outcomes[0].message
    assert not warehouse.table("party").exists


def test_rejects_unknown_model(warehouse):
    with pytest.raises(MissingTableError, match="ghost"):
        run_with_upstream(warehouse, [spec(PARTY_SPEC)], "ghost", Run())


def test_run_all_models_continues_after_failures(spark, tiny_data):
    outcomes = {
        row.model_name: row for row in run_all_models(spark, tiny_data).collect()
    }
    assert {name: row.status for name, row in outcomes.items()} == {
        **dict.fromkeys(
            ["all_leads", "golden_contact", "lead_touch", "all_accounts"], "built"
        ),
        **dict.fromkeys(["all_users", "golden_account", "campaign_member"], "failed"),
        "team_roster": "skipped",
    }
    assert all(
        bool(row.row_count) == (row.status == "built") for row in outcomes.values()
    )
    assert "account_name" in outcomes["golden_account"].message


def test_dry_run_reports_join_and_cast_counts_without_writing(warehouse, sources):
    sources("nation", (1, "Peru"), (1, "Perú"))
    ((party_spec, relations),) = dry_run(
        warehouse, [spec(PARTY_SPEC, ["inputs", 0, "filter"], None)]
    )
    assert_rows(
        union_sources(join_reports(party_spec, relations)),
        ("Party", "customers", "n", "left", 3, 1, 2, 5),
        ("Party", "suppliers", "n", "inner", 2, 1, 1, 2),
    )
    assert_rows(
        union_sources(column_reports(party_spec, relations)).where(
            "column_name = 'balance_'"
        ),
        ("Party", "customers", "balance_", True, 5, 4, 2),
        ("Party", "suppliers", "balance_", False, 2, 0, 0),
    )
    assert not warehouse.table("party").exists


def test_diff_snapshots_detects_inserts_updates_and_deletes(frame):
    schema = "a string, k int, b string"
    old_df = frame(schema, (None, 1, None), ("x", 2, None), ("x", 3, "y"))
    new_df = frame(schema, (None, 1, None), ("x", 2, ""), (None, 4, None))
    assert_rows(
        diff_snapshots(old_df, new_df, "k"),
        ("x", 2, "", "update", "b"),
        ("x", 3, "y", "delete", None),
        (None, 4, None, "insert", None),
    )


def test_reads_specs_from_folder(tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "party.json").write_text(json.dumps(PARTY_SPEC))
    (tmp_path / "notes.txt").write_text("not a spec")
    assert read_spec_folder(tmp_path) == [spec(PARTY_SPEC)]
    with pytest.raises(SpecError, match="colour"):
        spec(PARTY_SPEC, ["colour"], "red")


@pytest.mark.parametrize(
    "text",
    ["name: [unclosed", "- a list", "name: x", json.dumps(PARTY_SPEC | {"zone": 5})],
)
def test_malformed_spec_file_does_not_block_other_models(
    warehouse, sources, tmp_path, text
):
    (tmp_path / "broken.yaml").write_text(text)
    (tmp_path / "party.json").write_text(
        json.dumps(PARTY_SPEC | {"materialization": "view"})
    )
    broken_outcome, party_outcome = run_models(
        warehouse, read_spec_folder(tmp_path), Run()
    )
    assert (broken_outcome.model_name, broken_outcome.status, party_outcome.status) == (
        "broken",
        "failed",
        "built",
    )
    assert "broken.yaml" in broken_outcome.message


def test_parses_workbook_by_column_headers():
    model = {
        "Model Name": "m",
        "Table Zone": "mart",
        "Model Primary Key Name": "Id",
        "Materialized": "table",
    }
    branch = {
        "Source System Alias": "b",
        "Source System": "Big CRM",
        "Primary Table Name": "t",
    }
    join = {
        "Joined Table Name": "u",
        "Joined Table Alias": "o",
        "Join Type": "JOIN",
        "Join Condition": "x.o = o.id",
    }
    column = {
        "Target Column": "Id",
        "Ordinal Position": "1",
        "Data Type": "VARCHAR",
        "Big CRM": " x.id ",
    }
    sheets = {
        "Model": pd.DataFrame([model]),
        "Table Setup": pd.DataFrame(
            [
                {
                    **branch,
                    "Primary Table Alias": "x",
                    "Filter Specification2": "ok",
                    **join,
                }
            ]
        ),
        "Column Mappings": pd.DataFrame([column, {}]),
    }
    parsed_spec = spec_from_workbook(sheets)
    assert parsed_spec.inputs == [Input("x", "t"), Input("o", "u", "ok")]
    assert parsed_spec.branches[0].joins == [Join("o", "o", "x.o = o.id", "JOIN")]
    assert [(column.name, column.expressions) for column in parsed_spec.columns] == [
        ("id", {"Big CRM": "x.id"})
    ]
    assert (parsed_spec.key, parsed_spec.stored_as) == ("id", "table")
    with pytest.raises(SpecError, match="sheet Table Setup is missing"):
        spec_from_workbook({"Model": sheets["Model"]})
