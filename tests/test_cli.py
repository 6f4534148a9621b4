"""The command line runs all stages on small folders and logs each step."""

from __future__ import annotations

import os

import pytest

from tavola.__main__ import main, parse_args


def test_a_stage_asks_for_its_own_paths_only(capsys):
    assert parse_args(["--stage", "2", "--database", "d", "--staged", "s", "--country-file", "c"]).landing is None
    with pytest.raises(SystemExit):
        parse_args(["--stage", "ingest", "--database", "d", "--landing", "l"])
    assert "needs --checkpoint, --archive" in capsys.readouterr().err
