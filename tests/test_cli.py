"""The command line runs the maintenance jobs in the current session."""

from __future__ import annotations

from tidemark.__main__ import main
from tidemark.sources.sinks import new_output_dir


def test_catch_up_then_nothing_left(spark, small_dir, capsys):
    store = new_output_dir(spark, "cli_store")
    main(["catch-up", "--tables", small_dir, "--store", store])
    first = capsys.readouterr().out
    main(["catch-up", "--tables", small_dir, "--store", store])
    second = capsys.readouterr().out
    assert "snapshots caught up:" in first and not first.strip().endswith(": 0")
    assert second.strip().endswith(": 0")


def test_refresh_prints_gold_rows(spark, small_dir, capsys):
    main(["refresh", "--tables", small_dir, "--root", new_output_dir(spark, "cli_refresh")])
    out = capsys.readouterr().out
    assert out.startswith("gold rows: ") and int(out.split(":")[1]) > 0
