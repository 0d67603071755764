"""Tests for resumable report runs and the CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.catalog import JOBS
from tallyhouse.plans import queries
from tallyhouse.plans.runner import ReportRun, RunMismatchError
from tallyhouse.sources import files
from tallyhouse.sources.tables import SchemaError, read_table
from tests.builders import append_table_file, to_arrow, write_input_folder
from tests.comparison import assert_matches_sql, assert_rows_equal

RUNS = [queries.sales_report_run, queries.web_report_run, queries.epidemic_report_run]


def assert_stored_results(spark, row_counts, input_folder, output_folder):
    row_counts = dict(row_counts.collect())
    assert len(row_counts) == 8
    for name, count in row_counts.items():
        assert (
            assert_matches_sql(
                spark.read.parquet(str(output_folder / name)), JOBS[name], input_folder
            )
            == count
        )


def test_parameters_are_passed_to_report_and_cannot_change_on_resume(
    spark, rough_folder, tmp_path
):
    queries.epidemic_report_run(
        spark,
        rough_folder,
        str(tmp_path),
        case_fatality_rate={"location_contains": "Flat"},
    )
    stored_df = spark.read.parquet(str(tmp_path / "case_fatality_rate"))
    assert_rows_equal(stored_df.select("location").distinct(), [("Flatland",)])
    with pytest.raises(RunMismatchError):
        queries.epidemic_report_run(spark, rough_folder, str(tmp_path))


@pytest.mark.parametrize(
    "parameters", [{"no_such_report": {}}, {"cohort_retention": {"yaer": 2013}}]
)
def test_misspelled_parameters_fail_before_any_write(
    spark, rough_folder, tmp_path, parameters
):
    with pytest.raises(TypeError):
        queries.sales_report_run(
            spark, rough_folder, str(tmp_path / "out"), **parameters
        )
    assert not (tmp_path / "out").exists()


def test_nested_schema_mismatch_fails_before_any_write(spark, rough_folder, tmp_path):
    totals = F.col("totals").withField("bounces", F.lit("none")).dropFields("visits")
    sessions = read_table(spark, rough_folder, "sessions")
    sessions.withColumn("totals", totals).write.parquet(f"{tmp_path}/sessions.parquet")
    with pytest.raises(
        SchemaError, match="totals.visits is missing; totals.bounces is string"
    ):
        queries.web_report_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("run", "table", "column"),
    list(
        zip(
            RUNS,
            ["order_detail", "sessions", "cases"],
            ["linetotal", "totals", "new_cases"],
        )
    ),
)
def test_one_file_missing_required_column_fails_before_any_write(
    spark, rough, tmp_path, run, table, column
):
    folder = write_input_folder(
        tmp_path, **{name: rows for name, rows in rough.items() if name != table}
    )
    for offset in (0, 1):
        append_table_file(tmp_path, table, rough[table][offset::2])
    invalid_table = to_arrow(table, rough[table][:1]).drop_columns(column)
    pq.write_table(invalid_table, tmp_path / f"{table}.parquet/lacking.parquet")
    with pytest.raises(
        SchemaError, match=rf"{column}\S* is missing in \S+/lacking.parquet$"
    ):
        run(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_changed_input_with_same_file_size_is_rejected(spark, rough, tmp_path):
    def start_run(new_cases):
        folder = write_input_folder(
            tmp_path, cases=[rough["cases"][0] | {"new_cases": new_cases}]
        )
        file_sizes.add((tmp_path / "cases.parquet").stat().st_size)
        return ReportRun(
            spark, queries.EPIDEMIC_REPORTS[:1], folder, str(tmp_path / "out"), {}
        )

    file_sizes = set()
    start_run(5).finish()
    with pytest.raises(RunMismatchError):
        start_run(7)
    assert len(file_sizes) == 1


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_writes_result_and_refuses_to_overwrite(spark, rough_folder, tmp_path):
    output = str(tmp_path / "pending")
    job_args = ["run", "pending_purchase_orders", "--options", '{"year": 2011}']
    cli.main([*job_args, "--input", rough_folder, "--output", output])
    assert_rows_equal(spark.read.parquet(output).select("year", "status"), [(2011, 1)])
    with pytest.raises(SystemExit, match="already exists"):
        cli.main([*job_args, "--input", rough_folder, "--output", output])
