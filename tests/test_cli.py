import pytest

from larder.cli import main
from larder.layers.lakehouse import Lakehouse
from tests.support import make_dump_text, raw, collect_tuples


def test_lakehouse_commands_end_to_end(spark, tmp_path, capsys):
    root, initial_path, backfill_path = (
        str(tmp_path / name) for name in ("lakehouse", "monday.tsv", "friday.tsv")
    )
    (tmp_path / "monday.tsv").write_text(
        make_dump_text(raw("1", 50, countries_en="North"))
    )
    (tmp_path / "friday.tsv").write_text(
        make_dump_text(raw("2", 40, countries_en="North"))
    )
    for command in (
        ["run", initial_path],
        ["compact"],
        ["backfill", backfill_path],
        ["gold"],
        ["show"],
    ):
        main([*command, root])
    assert collect_tuples(
        Lakehouse(spark, root).gold.table("gold_grade_by_country").read()
    ) == [("North", None, 2)]
    assert "array<string>" in capsys.readouterr().out
    main(["restore", root, "silver", "0"])
    assert collect_tuples(Lakehouse(spark, root).silver.read(), "code") == [("1",)]


def test_watch_after_batch_run_ingests_late_revisions_exactly_once(spark, tmp_path):
    root = str(tmp_path / "lakehouse")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (tmp_path / "weekly.tsv").write_text(make_dump_text(raw("1", 50)))
    (landing_dir / "edits.tsv").write_text(make_dump_text(raw("1", 40), raw("2", 40)))
    for command in (
        ["run", str(tmp_path / "weekly.tsv")],
        ["watch", str(landing_dir)],
        ["watch", str(landing_dir)],
    ):
        main([*command, root])
    lakehouse = Lakehouse(spark, root)
    assert collect_tuples(lakehouse.silver.read(), "code", "last_modified_t") == [
        ("1", 50),
        ("2", 40),
    ]
    assert lakehouse.bronze.current().n_rows == 3


def test_exits_with_error_on_no_valid_files_or_missing_table(spark, tmp_path):
    (tmp_path / "dump.tsv").write_text("code\n1\n")
    with pytest.raises(SystemExit, match="no file in .* could be loaded"):
        main(["run", str(tmp_path / "dump.tsv"), str(tmp_path / "lakehouse")])
    with pytest.raises(SystemExit, match="no table at"):
        main(["gold", str(tmp_path / "elsewhere")])


def test_explore_prints_formatted_timestamps_and_tags(spark, tmp_path, capsys):
    (tmp_path / "dump.tsv").write_text(
        make_dump_text(raw("1", 1_710_003_900, ingredients_tags="en:oat,en:fig"))
    )
    main(["explore", str(tmp_path / "dump.tsv")])
    stdout = capsys.readouterr().out
    assert "2024-03-09 17:05:00" in stdout and " oat,fig" in stdout


def test_lists_and_runs_jobs(spark, tmp_path, sample_dir, capsys):
    main(["jobs"])
    assert "outlier_report" in capsys.readouterr().out
    main(["job", "outlier_report", sample_dir, "--output", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 7
