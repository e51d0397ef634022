"""Tests that the documentation lists every command and query and that its example runs."""

import re
from pathlib import Path

from skiprank import cli, queries
from skiprank.queries.tables import load

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text("utf-8")
    assert [
        job for job in cli.JOBS if job.__name__.replace("_", "-") not in readme
    ] == []


def test_docs_list_every_query():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text("utf-8"), re.M
    )
    assert sorted(documented) == sorted(queries.get_queries_by_name())


def test_readme_python_example_runs(spark, odd, capsys):
    example = re.search(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.S
    )[1]
    click_log_df = load(spark, odd, "click_log")
    features_df = load(spark, odd, "feature_rows")
    exec(example, {"spark": spark, "click_log": click_log_df, "features": features_df})
    assert "position" in capsys.readouterr().out
