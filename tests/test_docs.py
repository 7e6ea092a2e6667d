"""Test that every query and CLI command is documented."""

from pathlib import Path

from tillbook import cli
from tillbook.queries.catalog import all_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    text = (ROOT / "docs/queries.md").read_text()
    assert not [name for name in all_queries() if f"| `{name}` |" not in text]


def test_every_command_is_documented():
    text = (ROOT / "README.md").read_text()
    names = (command.__name__.replace("_", "-") for command in cli.COMMANDS)
    assert not [name for name in names if f"`{name} " not in text]
