"""Tests for schemas, shards, text file I/O, scratch directories and the incremental store."""

import dataclasses
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.epidemic.queries import load_case_csv
from tallyhouse.sources import files, shards, text_files
from tallyhouse.sources.batches import read_batches
from tallyhouse.sources.schemas import SCHEMAS, get_schema
from tallyhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
)
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.sources.tables import (
    SchemaError,
    check_table,
    publish_table,
    read_table,
)
from tallyhouse.web.queries import load_session_json
from tests.builders import append_table_file, make_df, session, make_table_df
from tests.comparison import assert_rows_equal, collect_rows

NUMBERS = StoredTable("numbers", "n bigint", key=("n",), partition_by="n DIV 10")


def test_get_schema_prunes_nested_structs_and_arrays():
    pruned_schema = get_schema(
        "sessions", ["hits.product.productsku", "date", "hits.time"]
    )
    expected = "struct<date:string,hits:array<struct<time:bigint,product:array<struct<productsku:string>>>>>"
    assert pruned_schema.simpleString() == expected
    with pytest.raises(KeyError, match="colour"):
        get_schema("sessions", ["hits.product.colour"])


def test_declared_schemas_match_sample_tables(spark, sample_folder):
    for name in SCHEMAS:
        check_table(spark, sample_folder, name)


def test_check_table_reports_missing_and_mistyped_columns_only_when_required(
    spark, tmp_path
):
    make_df(spark, "ProductID productsubcategoryid", [(1, 2)]).write.parquet(
        str(tmp_path / "product.parquet")
    )
    check_table(spark, str(tmp_path), "product", ["productid"])
    with pytest.raises(
        SchemaError, match="name is missing; productsubcategoryid is bigint, not string"
    ):
        check_table(spark, str(tmp_path), "product")


def test_publish_table_is_atomic_and_never_overwrites(spark, tmp_path):
    path = tmp_path / "result"
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        publish_table(failing_df, str(path))
    assert not path.exists()
    assert publish_table(spark.range(3), str(path)).count() == 3
    with pytest.raises(FileExistsError):
        publish_table(spark.range(5), str(path))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    input_df = materialize(spark.range(3))
    first_df = checkpointer.store(input_df)
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (input_df, first_df, second_df)
    ] == [True, False, True]
    assert_rows_equal(second_df, [(1,), (2,), (3,)])


def test_read_batches_discovers_partition_columns_and_escapes_glob_characters(
    spark, rough, tmp_path
):
    shards.write_shards(
        make_table_df(spark, "sessions", [session("a", "20170101")]),
        str(tmp_path / "sessions.parquet"),
    )
    (file,) = tmp_path.rglob("part-*.parquet")
    file.with_name("[copy]{1}.parquet").write_bytes(file.read_bytes())
    (batch,) = read_batches(spark, str(tmp_path), "sessions", "exportedat", 3).values()
    assert_rows_equal(batch.select("date"), [("20170101",)] * 2)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_spark, "step")


def test_read_batches_returns_each_row_once_in_arrival_order(spark, rough, tmp_path):
    input_dir = tmp_path / "a folder with spaces, é and 100%"
    reports = sorted(rough["vaccinations"], key=lambda report: report["reportedat"])
    for start in range(0, len(reports), 250):
        append_table_file(input_dir, "vaccinations", reports[start : start + 250])
    batches = read_batches(spark, str(input_dir), "vaccinations", "reportedat", 3)
    batch_timestamps = [
        sorted(collect_rows(batch.select("reportedat"))) for batch in batches.values()
    ]
    assert len(batch_timestamps) == 3 and sum(batch_timestamps, []) == [
        (report["reportedat"],) for report in reports
    ]


def test_read_shards_by_prefix_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "shards")
    dates = ["20161231", "20170101", "20170101", "20170331", "20170401"]
    shards.write_shards(
        make_table_df(spark, "sessions", [session("007", day) for day in dates]), path
    )

    selected_df = shards.read_shards_by_prefix(spark, path, "2017", ("0101", "0331"))
    assert_rows_equal(
        selected_df.select("table_suffix", "fullvisitorid"),
        [("0101", "007"), ("0101", "007"), ("0331", "007")],
    )
    assert {Path(file).parent.name for file in selected_df.inputFiles()} == {
        "date=20170101",
        "date=20170331",
    }
    empty_df = shards.read_shards_by_prefix(spark, path, "2030")
    assert (empty_df.schema, empty_df.count()) == (selected_df.schema, 0)


def test_ensure_shards_reuses_date_partitioned_sessions(spark, rough_folder, tmp_path):
    original_df = read_table(spark, rough_folder, "sessions")
    path = str(tmp_path / "sessions.parquet")
    shards.write_shards(original_df, path)
    check_table(spark, str(tmp_path), "sessions")
    assert shards.ensure_shards(spark, str(tmp_path)) == path
    assert_rows_equal(shards.read_shards(spark, path), collect_rows(original_df))


@pytest.mark.parametrize(
    ("name", "write", "load"),
    [
        ("cases", text_files.write_csv, text_files.load_csv),
        ("order_detail", text_files.write_csv, text_files.load_csv),
        ("product", text_files.write_csv, text_files.load_csv),
        ("sessions", text_files.write_json_lines, text_files.load_json_lines),
    ],
)
def test_text_files_round_trip_losslessly(
    spark, rough_folder, tmp_path, name, write, load
):
    original_df = read_table(spark, rough_folder, name)
    write(original_df, str(tmp_path / "export"))
    load_result = load(spark, str(tmp_path / "export"), name)
    assert_rows_equal(load_result.accepted, collect_rows(original_df))
    assert load_result.rejected.isEmpty()


def test_mistyped_csv_rows_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed rows are synthetic test data.
    malformed_lines = [
        "Isle,2021-01-02,,,,5,,n/a,2021-01-03T00:00:00",
        '"Cape, East",someday,,,,1,,1,2021-01-03T00:00:00',
    ]
    lines = [
        ",".join(SCHEMAS["cases"].names),
        malformed_lines[0],
        "Isle,2021-01-01,,,,4,,1,2021-01-02T00:00:00",
        malformed_lines[1],
    ]
    (tmp_path / "cases.csv").write_text("\n".join(lines) + "\n")

    summary_df = load_case_csv(
        spark, str(tmp_path / "cases.csv"), str(tmp_path / "out")
    )
    day = date(2021, 1, 1)
    assert_rows_equal(
        summary_df,
        [("Isle", 1, 1, day, day, 4, 1), ("Cape, East", 0, 1, None, None, None, None)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "outcome=rejected")).select(
            "raw_text"
        ),
        zip(malformed_lines),
    )


def test_malformed_json_lines_are_quarantined_with_raw_text(spark, tmp_path):
    valid_line = json.dumps(
        {
            "date": "20170105",
            "hits": [{"product": [{"productrevenue": 7}, {}]}, {"product": None}],
        }
    )
    # The malformed lines are synthetic test data.
    malformed_lines = [valid_line[:-1], valid_line.replace(": 7", ': "seven"')]
    (tmp_path / "sessions.json").write_text(
        "\n".join([malformed_lines[0], valid_line, malformed_lines[1]])
    )

    summary_df = load_session_json(
        spark, str(tmp_path / "sessions.json"), str(tmp_path / "out")
    )
    assert_rows_equal(summary_df, [("201701", 1, 2, 2, 7), (None, 2, 0, 0, 0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "outcome=rejected")).select(
            "raw_text"
        ),
        zip(malformed_lines),
    )


def test_store_transactions_are_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction("first"):
        store.append(NUMBERS, make_df(spark, "n", [(1,), (11,), (21,)]))
        assert Store(spark, str(tmp_path)).read(NUMBERS).isEmpty()
    snapshot_df = store.read(NUMBERS)

    with pytest.raises(InterruptedError), store.transaction("failed"):
        store.replace(NUMBERS, ["2"], make_df(spark, "n", [(22,)]))
        raise InterruptedError
    with store.transaction("second"):
        store.replace(NUMBERS, ["0", "1"], make_df(spark, "n", [(2,)]))

    assert_rows_equal(Store(spark, str(tmp_path)).read(NUMBERS), [(2,), (21,)])
    assert [store.has_merged(name) for name in ("first", "failed", "second")] == [
        True,
        False,
        True,
    ]
    assert_rows_equal(snapshot_df, [(1,), (11,), (21,)])
    assert sorted(
        Path(folder).name for folder in store.superseded_folders(NUMBERS)
    ) == ["part=0", "part=1", "part=2"]


def test_store_compacts_partition_after_repeated_appends(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark)
    with store.transaction("three appends"):
        append_results = [
            store.append(NUMBERS, make_df(spark, "n", [(n,)])) for n in range(3)
        ]
    assert len(store.read(NUMBERS).inputFiles()) == 1
    assert_rows_equal(store.read(NUMBERS), [(0,), (1,), (2,)])
    assert_rows_equal(append_results[-1].rows, [(2,)])


def test_store_rejects_rows_outside_replaced_partitions(spark):
    store = Store(spark)
    with pytest.raises(ValueError, match="not being replaced"), store.transaction(
        "stray"
    ):
        store.replace(NUMBERS, ["0"], make_df(spark, "n", [(1,), (11,)]))


def test_store_rejects_changed_partitioning(spark):
    store = Store(spark)
    with store.transaction("first"):
        store.append(NUMBERS, make_df(spark, "n", [(1,)]))
    with pytest.raises(ValueError, match="new layout"):
        Store(spark, store.path).read(
            dataclasses.replace(NUMBERS, partition_by="n DIV 5")
        )


def test_store_rejects_commit_from_stale_writer(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.transaction("one"):
        first_writer.append(NUMBERS, make_df(spark, "n", [(1,)]))
    with pytest.raises(FileExistsError), stale_writer.transaction("other"):
        stale_writer.append(NUMBERS, make_df(spark, "n", [(2,)]))
    assert_rows_equal(Store(spark, str(tmp_path)).read(NUMBERS), [(1,)])
