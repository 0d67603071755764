"""Test that merges and streams produce the same result regardless of input order or where they are interrupted.

The dirty tables are in random order, so splitting them in two puts late-arriving rows, stale revisions and duplicates
in both halves.
"""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tallyhouse.catalog import JOBS
from tallyhouse.operators.merges import merge_batches
from tallyhouse.sales import summary
from tallyhouse.sources import files
from tallyhouse.sources.batches import read_batches
from tallyhouse.sources.shards import read_shards
from tallyhouse.sources.store import Store
from tallyhouse.streaming import epidemic, sales, web
from tallyhouse.streaming.job import FileSource
from tallyhouse.web.ingest import load_export
from tests.builders import (
    append_table_file,
    make_hit,
    make_records,
    session,
    make_table_df,
    write_input_folder,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows

INCREMENTAL_INPUTS = {
    "case_revision_upsert": ["cases"],
    "sales_summary_refresh": ["order_detail"],
    "purchase_order_history": ["purchase_order"],
    "session_shard_load": ["sessions"],
    "stream_daily_traffic": ["sessions"],
    "stream_revenue_by_source": ["sessions"],
    "stream_visits_from_hits": ["sessions"],
    "stream_subcategory_sales": ["order_detail"],
    "stream_order_line_match": ["order_detail", "order_header"],
    "stream_pending_purchases": ["purchase_order"],
    "stream_vaccination_totals": ["vaccinations"],
}


class IncrementalJobHarness:
    """Run a job against an input folder that receives each input table in two batches."""

    def __init__(self, spark, name, tables, root):
        self.spark = spark
        self.name = name
        self.tables = tables
        self.folder = root / "in"
        self.output = root / "out"
        write_input_folder(
            self.folder,
            **{
                lookup: tables[lookup]
                for lookup in ("product", "subcategory", "special_offer")
            },
        )

    def deliver_half(self, half):
        for table_name in INCREMENTAL_INPUTS[self.name]:
            append_table_file(self.folder, table_name, self.tables[table_name][half::2])

    def run_and_check(self):
        result_df = JOBS[self.name](
            self.spark, str(self.folder), str(self.output), batches=1
        )
        assert assert_matches_sql(result_df, JOBS[self.name], str(self.folder)) > 0


@pytest.fixture(scope="module")
def trials(request, spark, rough, tmp_path_factory):
    """Run the selected jobs concurrently over two batches each, optionally injecting a failure at the first commit."""
    original_write_json = files.write_json
    failure_points = {}

    def write_json_or_fail(spark_session, path, document):
        failure_point = failure_points.pop(path.partition("/out/")[0], None)
        if failure_point != "before":
            original_write_json(spark_session, path, document)
        if failure_point:
            raise InterruptedError("stopped")

    def run_scenario(root, name, stop=None):
        harness, failure_points[str(root)] = (
            IncrementalJobHarness(spark, name, rough, root),
            stop,
        )
        harness.deliver_half(0)
        with (
            pytest.raises((InterruptedError, StreamingQueryException), match="stopped")
            if stop
            else nullcontext()
        ):
            harness.run_and_check()
        harness.deliver_half(1)
        harness.run_and_check()

    selected_tests = [
        test for test in request.session.items if "trials" in test.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as executor:
        patch.setattr(files, "write_json", write_json_or_fail)
        return {
            test: executor.submit(
                run_scenario, tmp_path_factory.mktemp("trial"), **test.callspec.params
            )
            for test in selected_tests
        }


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_stored_result_matches_sql_after_each_batch(request, trials, name):
    trials[request.node].result()


@pytest.mark.parametrize("stop", ["before", "after"])
@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_batch_is_applied_exactly_once_after_failure_at_commit(
    request, trials, name, stop
):
    trials[request.node].result()


def count_stored_rows(*folders):
    paths = [Path(str(folder).removeprefix("file:")) for folder in folders]
    parquet_files = {
        file
        for path in paths
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    }
    return sum(pq.read_metadata(file).num_rows for file in parquet_files)


def generate_history_rows(table_name, num_rows, version=0):
    """Generate rows spanning ten months, ten ID ranges and forty locations or visitors."""
    rows = []
    for i in range(num_rows):
        key = i % 10 * 2**16 + i
        day = datetime(2021, 10 - i % 10, 1 + i // 400)
        ids = dict.fromkeys(["salesorderid", "purchaseorderid", "productid"], key)
        timestamps = dict.fromkeys(
            ["modifieddate", "orderdate", "reportedat"], day + timedelta(version)
        )
        row = {
            "location": f"P{i // 10 % 40}",
            "date": day.date(),
            "new_vaccinations": version,
            "orderqty": 1,
        }
        session_row = session(
            row["location"],
            f"{day:%Y%m%d}",
            make_hit("0"),
            start=day.toordinal() * 86_400 + version,
        )
        row |= {
            **ids,
            **timestamps,
            "revisionnumber": version,
            "salesorderdetailid": 2 * key + version,
        }
        rows.append(session_row if table_name == "sessions" else row)
    return rows


@pytest.mark.parametrize(
    "name",
    [
        *list(INCREMENTAL_INPUTS)[:4],
        "stream_visits_from_hits",
        "stream_order_line_match",
        "stream_vaccination_totals",
    ],
)
def test_late_row_reads_and_rewrites_small_fraction_of_history(
    spark, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    history_size = 4000
    for table_name in INCREMENTAL_INPUTS[name]:
        append_table_file(
            input_dir, table_name, generate_history_rows(table_name, history_size)
        )
    JOBS[name](spark, str(input_dir), str(output_dir), batches=1)
    append_table_file(
        input_dir,
        INCREMENTAL_INPUTS[name][0],
        generate_history_rows(INCREMENTAL_INPUTS[name][0], 1, version=1),
    )

    count_before = count_stored_rows(output_dir)
    read_calls = []
    original_read = DataFrameReader.parquet
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: read_calls.append(paths)
            or original_read(reader, *paths),
        )
        result_df = JOBS[name](spark, str(input_dir), str(output_dir), batches=1)
    # Skip the last read, which loads the full result. Streams select input files via their own log, not this reader.
    read_paths = {path for paths in read_calls[:-1] for path in paths}
    assert (
        name.startswith("stream")
        or count_stored_rows(*(path for path in read_paths if str(input_dir) in path))
        == 1
    )
    assert (
        count_stored_rows(*(path for path in read_paths if str(output_dir) in path))
        <= 0.11 * count_before
    )
    assert 0 < count_stored_rows(output_dir) - count_before <= 0.11 * history_size
    assert assert_matches_sql(result_df, JOBS[name], str(input_dir))


def test_refresh_without_new_files_is_noop(spark, rough_folder, tmp_path):
    listings = []
    for _ in range(2):
        JOBS["case_revision_upsert"](spark, rough_folder, str(tmp_path), batches=1)
        listings.append(sorted(tmp_path.rglob("*")))
    assert listings[0] == listings[1]


def test_restarted_backfill_merges_only_uncommitted_batches(
    spark, rough, rough_folder, tmp_path
):
    merged_counts = []

    def run_backfill(stop_after):
        def merge(store, batch_df):
            if len(merged_counts) == stop_after:
                raise InterruptedError
            merged_counts.append(batch_df.count())

        merge_batches(
            Store(spark, str(tmp_path)),
            merge,
            read_batches(spark, rough_folder, "cases", "reportedat", 4),
        )

    with pytest.raises(InterruptedError):
        run_backfill(stop_after=2)
    run_backfill(stop_after=None)
    assert (
        len(merged_counts) == 4
        and min(merged_counts) > 0
        and sum(merged_counts) == len(rough["cases"])
    )


def test_stream_ingests_late_file_regardless_of_modification_time(
    spark, rough, tmp_path
):
    harness = IncrementalJobHarness(spark, "stream_pending_purchases", rough, tmp_path)
    harness.deliver_half(0)
    harness.run_and_check()
    harness.deliver_half(1)
    os.utime(max(harness.folder.glob("purchase_order.parquet/*")), (86_400, 86_400))
    harness.run_and_check()


def test_running_stream_updates_result_as_files_arrive(spark, rough, tmp_path):
    append_table_file(tmp_path, "vaccinations", [])
    job = epidemic.VACCINATION_TOTALS_JOB
    output_dir = str(tmp_path / "out")
    query = job.start(
        {"vaccinations": FileSource(f"{tmp_path}/vaccinations.parquet")},
        Store(spark, output_dir),
        "1 second",
    )
    try:
        for half in (0, 1):
            append_table_file(tmp_path, "vaccinations", rough["vaccinations"][half::2])
            # Wait twice: the first call can return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            stored_df = job.result(Store(spark, output_dir))
            assert assert_matches_sql(
                stored_df, JOBS["stream_vaccination_totals"], str(tmp_path)
            )
    finally:
        query.stop()


def test_stream_rejects_existing_store_without_checkpoint(spark, tmp_path):
    store = Store(spark)
    with store.transaction("by another job"):
        pass
    with pytest.raises(FileNotFoundError, match="_stream"):
        web.DAILY_TRAFFIC_JOB.start({"sessions": FileSource(str(tmp_path))}, store)


def test_stream_raises_when_single_input_file_is_overwritten(spark, rough, tmp_path):
    job = JOBS["stream_vaccination_totals"]
    output_dir = str(tmp_path / "out")
    input_dir = write_input_folder(tmp_path, vaccinations=rough["vaccinations"][:1])
    assert [job(spark, input_dir, output_dir).count() for _ in range(2)] == [1, 1]
    write_input_folder(tmp_path, vaccinations=rough["vaccinations"])
    with pytest.raises(FileExistsError, match="deliver files to a folder"):
        job(spark, input_dir, output_dir)


def test_summary_does_not_rewrite_months_without_new_lines(spark):
    def make_lines_df(*rows):
        columns = "salesorderdetailid salesorderid productid orderqty modifieddate"
        return make_table_df(
            spark, "order_detail", make_records("order_detail", columns, *rows)
        )

    january_row = (1, 1, 7, 2, "2014-01-05")
    february_row = (2, 2, 7, 3, "2014-02-05")
    store = merge_batches(
        Store(spark),
        summary.merge_lines,
        {"first": make_lines_df(january_row, february_row)},
    )
    files_before = store.read(summary.SALES_SUMMARY, ["2014-01-01"]).inputFiles()
    merge_batches(
        store,
        summary.merge_lines,
        {"second": make_lines_df(january_row, (3, 2, 7, 4, "2014-02-06"))},
    )

    assert (
        files_before
        and store.read(summary.SALES_SUMMARY, ["2014-01-01"]).inputFiles()
        == files_before
    )
    assert_rows_equal(
        summary.read_sales_summary(store).drop("month"),
        [(7, 1, 1, 2, None), (7, 2, 1, 7, None)],
    )


def test_shard_load_preserves_nested_values_and_appends_only_new_sessions(
    spark, rough, tmp_path
):
    export_df = make_table_df(spark, "sessions", rough["sessions"])
    load_export(export_df, str(tmp_path))
    assert_rows_equal(
        read_shards(spark, str(tmp_path)), collect_rows(export_df.distinct())
    )

    files_before = set(tmp_path.glob("date=*/*.parquet"))
    load_export(
        make_table_df(
            spark, "sessions", [*rough["sessions"], session("late", "20170101")]
        ),
        str(tmp_path),
    )
    files_after = set(tmp_path.glob("date=*/*.parquet"))
    assert files_before < files_after and [
        path.parent.name for path in files_after - files_before
    ] == ["date=20170101"]


def test_shard_load_ignores_orphaned_task_output_from_killed_load(spark, tmp_path):
    export_df = make_table_df(spark, "sessions", [session("a", "20170101")])
    load_export(export_df, str(tmp_path / "elsewhere"))
    orphaned_dir = (
        tmp_path
        / "shards"
        / "_temporary"
        / "0"
        / "task_202001010000_0001_m_000000"
        / "date=20170101"
    )
    shutil.copytree(tmp_path / "elsewhere" / "date=20170101", orphaned_dir)

    load_export(export_df, str(tmp_path / "shards"))
    assert read_shards(spark, str(tmp_path / "shards")).count() == 1


def test_late_hit_merges_two_stored_visits(spark):
    def make_batch_df(*start_times):
        return make_table_df(
            spark,
            "sessions",
            [
                session("a", "19700108", make_hit("0"), start=start_ts)
                for start_ts in start_times
            ],
        )

    week_seconds = 7 * 86_400
    store = merge_batches(
        Store(spark),
        web.merge_visits,
        {
            "early": make_batch_df(
                week_seconds - 1_800, week_seconds + 1_800, week_seconds + 3_601
            )
        },
    )
    assert web.stored_visits(store).count() == 3
    merge_batches(store, web.merge_visits, {"late": make_batch_df(week_seconds)})
    visits_df = web.stored_visits(store).selectExpr(
        f"start_ms DIV 1000 - {week_seconds}",
        f"end_ms DIV 1000 - {week_seconds}",
        "hit_cnt",
    )
    assert_rows_equal(visits_df, [(-1_800, 1_800, 3), (3_601, 3_601, 1)])


def test_backlog_excludes_orders_that_are_no_longer_pending(spark):
    def make_batch_df(*rows):
        columns = "purchaseorderid revisionnumber vendorid status totaldue"
        return make_table_df(
            spark, "purchase_order", make_records("purchase_order", columns, *rows)
        )

    first_batch_df = make_batch_df(
        (1, 1, 10, 1, 5), (2, 5, 20, 1, 7), (3, 4, 20, 1, None)
    )
    second_batch_df = make_batch_df(
        (1, 2, 10, 4, 5), (2, 6, 30, 1, 8), (3, 3, 20, 4, 1)
    )
    store = merge_batches(
        Store(spark),
        sales.merge_purchase_revisions,
        {"first": first_batch_df, "second": second_batch_df},
    )
    assert_rows_equal(sales.vendor_backlog(store), [(20, 1, None), (30, 1, 8.0)])


def test_revision_updates_later_totals_without_rewriting_earlier_months_or_other_locations(
    spark,
):
    def make_batch_df(*rows):
        columns = "location date new_vaccinations reportedat"
        return make_table_df(
            spark, "vaccinations", make_records("vaccinations", columns, *rows)
        )

    reports = [("Isle", f"2021-0{month}-10", 10, "2021-04-01") for month in (1, 2, 3)]
    job = epidemic.VACCINATION_TOTALS_JOB
    store = merge_batches(
        Store(spark),
        job.merge,
        {"first": make_batch_df(*reports, ("Cape", "2021-03-10", 1, "2021-04-01"))},
    )
    files_before = set(job.result(store).inputFiles())
    merge_batches(
        store,
        job.merge,
        {"revision": make_batch_df(("Isle", "2021-02-10", None, "2021-04-02"))},
    )

    totals_df = job.result(store)
    assert_rows_equal(
        totals_df.selectExpr("month(date)", "people_vac"),
        [(1, 10), (2, 10), (3, 20), (3, 1)],
    )
    unchanged_df = spark.read.parquet(*files_before & set(totals_df.inputFiles()))
    assert_rows_equal(
        unchanged_df.selectExpr("location", "month(date)"), [("Isle", 1), ("Cape", 3)]
    )
