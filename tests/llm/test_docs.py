"""Check that the README example runs as documented."""

import re
from importlib import resources

from zonewright.llm.jobs import read_table


def test_readme_example_writes_shards(spark, tiny_data, tmp_path):
    readme = (resources.files("zonewright.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    tables = {
        name: read_table(spark, tiny_data, name)
        for name in ("documents", "labels", "benchmark")
    }
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {**tables, "output": str(tmp_path / "shards")},
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24
