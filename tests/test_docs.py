"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

import yaml

from zonewright import ModelSpec, Run, run_model
from zonewright.jobs.raw import RawTables
from zonewright.jobs.registry import all_jobs

ROOT = Path(__file__).parent.parent


def test_readme_example_model_runs(spark, warehouse, tiny_data):
    example = re.search(
        r"```yaml\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )[1]
    RawTables(spark, tiny_data).attach_to(warehouse)
    parties = run_model(warehouse, ModelSpec.from_dict(yaml.safe_load(example)), Run())
    assert {row.source_system_name for row in parties.collect()} == {
        "sfdc",
        "marketing",
    }


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(all_jobs())
