"""Tests for ingesting landing files. The malformed records are synthetic test data."""

import json

import pytest
from patronlens.sources.readers import read_landing_folders
from patronlens.sources.store import Table
from tests.shops import delivered


def test_warns_about_empty_file_until_it_has_content(spark, tmp_path, caplog):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a file.csv").write_text("header")
    (tmp_path / "orders" / "late.csv").touch()
    loaded_paths_df = read_landing_folders(spark, str(tmp_path)).select("file_path")
    (warning,) = caplog.messages
    assert "content: 1," in warning and warning.endswith("orders/late.csv")

    (tmp_path / "orders" / "late.csv").write_text("header")
    (row,) = read_landing_folders(spark, str(tmp_path), loaded_paths_df).collect()
    assert row.file_path.endswith("late.csv") and caplog.messages == [warning]
