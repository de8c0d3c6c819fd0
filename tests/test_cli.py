"""Tests for the command-line interface."""

import pytest

from snapgrid import CsvSheet
from snapgrid.catalog import JOBS
from snapgrid.cli import main


def test_export_writes_sheet_and_prints_row_count(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "export",
            "--data",
            awkward_dir,
            "--period",
            "20250805",
            "--folder",
            str(tmp_path),
        ]
    )
    exported_df = CsvSheet(str(tmp_path)).read(spark)
    assert capsys.readouterr().out == f"{exported_df.count()} rows exported\n"


def test_run_passes_options_and_saves_the_result(spark, awkward_dir, tmp_path):
    options = ["--set", "days=20250801,20250804", "--save", str(tmp_path)]
    main(["run", "filter_date_list", "--data", awkward_dir, *options])
    assert (
        spark.read.parquet(str(tmp_path)).select("target_date").distinct().count() == 2
    )


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["export", "--period", "2025-08-01", "--folder", "unused"],
            "Invalid date range",
        ),
        (["run", "merged_long", "--set", "colour=red"], "no option 'colour'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", "unused"])
    assert message in capsys.readouterr().err
