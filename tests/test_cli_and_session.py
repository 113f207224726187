"""Command-line options and where jobs put their working folders."""

from __future__ import annotations

import pytest

from edusignal.__main__ import parse_args
from edusignal.session import fresh_folder, shared_root


def test_cli_options():
    args = parse_args(["refresh", "--raw", "r", "--layers", "l"])
    assert (args.command, args.raw, args.layers, args.stage) == ("refresh", "r", "l", "all")
    args = parse_args(["silver", "--raw", "r", "--layers", "l", "--dataset", "sales", "--format", "csv"])
    assert (args.dataset, args.format) == ("sales", "csv")
    with pytest.raises(SystemExit):
        parse_args(["silver", "--raw", "r", "--layers", "l", "--format", "json"])
    with pytest.raises(SystemExit):
        parse_args(["refresh", "--raw", "r", "--layers", "l", "--stage", "bronze"])


def test_work_folders_live_under_the_session_checkpoint_dir(spark):
    root = shared_root(spark)
    assert root.rstrip("/") in spark.sparkContext.getCheckpointDir()
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
