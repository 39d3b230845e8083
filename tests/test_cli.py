"""The command line: report and generate, exit codes and printed counters."""

from __future__ import annotations

from footfall.cli import main


def test_generate_then_report(spark, workdir, capsys):
    assert main(["generate", str(workdir / "stores"), "--rows", "500", "--seed", "2"]) == 0
    assert main(["report", str(workdir / "stores"), str(workdir / "report")]) == 0
    printed = capsys.readouterr().out
    assert "records processed: 500" in printed and "records skipped: 0" in printed
    routes = sorted(p.name for p in (workdir / "report").glob("route=*"))
    assert routes == ["route=0", "route=1", "route=2", "route=3"]


def test_bad_paths_exit_1_and_keep_output(spark, workdir, capsys):
    assert main(["generate", str(workdir / "stores"), "--rows", "50"]) == 0
    assert main(["report", str(workdir / "stores"), str(workdir / "report"), "--routes", "2"]) == 0
    assert main(["report", str(workdir / "missing"), str(workdir / "report")]) == 1
    assert main(["report", str(workdir / "stores"), str(workdir / "stores" / "inside")]) == 1
    assert "does not exist" in capsys.readouterr().err
    assert sorted(p.name for p in (workdir / "report").glob("route=*")) == ["route=0", "route=1"]


def test_validate_and_replay_feed_tables(spark, workdir, data_dir):
    tables = str(data_dir / "sf0.001")
    assert main(["validate", tables, str(workdir / "validated")]) == 0
    kinds = sorted(p.name for p in (workdir / "validated").glob("kind=*"))
    assert kinds == ["kind=clean", "kind=quarantine"]
    assert main(["replay", tables, str(workdir / "replay")]) == 0
    assert (workdir / "replay" / "counters").exists() and (workdir / "replay" / "reports").exists()
