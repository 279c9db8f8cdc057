"""Check that package layering matches the README and that all queries and commands are documented."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tapeline.cli import COMMANDS
from tapeline.plans.catalog import QUERIES

ROOT = Path(__file__).resolve().parents[1]
# Ordered from the lowest layer up: each package may import only those before it.
PACKAGES = re.findall(
    r"^\| `(\w+)` \|", (ROOT / "README.md").read_text("utf-8"), re.MULTILINE
)


@pytest.mark.parametrize("package", PACKAGES)
def test_package_does_not_import_higher_layers(package):
    higher_layers = PACKAGES[PACKAGES.index(package) + 1 :]
    for file in (ROOT / "tapeline" / package).glob("*.py"):
        imported = re.findall(
            r"^from tapeline\.(\w+)", file.read_text("utf-8"), re.MULTILINE
        )
        assert not set(imported) & set(higher_layers), file


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text("utf-8"), re.MULTILINE
    )
    assert sorted(documented) == sorted(QUERIES)


def test_every_command_is_documented():
    text = (ROOT / "docs/jobs.md").read_text("utf-8")
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in text
    ] == []
