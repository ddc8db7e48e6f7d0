"""Tests that the documentation stays in sync with the queries."""

import inspect
from pathlib import Path

from evenkeel.cli.named_queries import all_queries

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_readme_lists_every_query():
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []


def test_every_query_is_documented_with_summary_and_parameters():
    _, *sections = (REPO_ROOT / "docs/queries.md").read_text().split("\n### ")
    docs_by_query = dict(section.split("\n", 1) for section in sections)
    assert docs_by_query.keys() == all_queries().keys()
    for name, query in all_queries().items():
        assert inspect.getdoc(query).splitlines()[0] in docs_by_query[name]
        for parameter in list(inspect.signature(query).parameters)[2:]:
            assert f"`{parameter}" in docs_by_query[name], f"{name} lacks {parameter}"
