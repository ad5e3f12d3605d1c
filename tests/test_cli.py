from __future__ import annotations

import re

import pytest
from thermotill import cli
from thermotill.catalog import discover_entry_points
from thermotill.reports.sql import REVENUE_BY_BAND


def test_list_describes_every_entry_point(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_entry_points())
