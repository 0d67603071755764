"""Parquet table I/O. An input folder holds each table as a file or folder named ``<table>.parquet``."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.schemas import iter_leaf_fields, get_schema
from tallyhouse.sources.scratch import new_scratch_path


class SchemaError(ValueError):
    """Raised when stored data is missing a required column or has a mismatched column type."""


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within an input folder."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read a table using its declared schema.

    Spark prunes top-level columns and struct fields automatically, but not fields nested under two levels of arrays.
    List those in ``columns`` so that the scan skips the rest.
    """
    return spark.read.schema(get_schema(table, columns)).parquet(
        table_path(folder, table)
    )


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables using their declared schemas."""
    return [read_table(spark, folder, table) for table in tables]


def read_folders(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str], **options
) -> DataFrame:
    """Read Parquet folders as one DataFrame. With no folders, return an empty one that Spark prunes from query plans."""
    if not folders:
        return spark.createDataFrame([], schema).filter("false")
    return spark.read.schema(schema).options(**options).parquet(*folders)


def read_table_files(
    spark: SparkSession, folder: str, table: str, data_files: Sequence[files.DataFile]
) -> DataFrame:
    """Read a subset of a table's files using its declared schema, including partition columns."""
    path = table_path(folder, table)
    options = {} if files.is_file(spark, path) else {"basePath": path}
    return read_folders(
        spark,
        get_schema(table),
        [files.escape_glob(file.path) for file in data_files],
        **options,
    )


def check_table(
    spark: SparkSession, folder: str, table: str, columns: Iterable[str] | None = None
) -> str:
    """Raise :class:`SchemaError` unless every data file contains the given columns with their declared types.

    Applying the declared schema alone would read a missing column as nulls. Only Parquet footers are read. Returns a
    fingerprint of the paths, sizes and modification times of the validated files.
    """
    path = table_path(folder, table)
    if not files.exists(spark, path):
        raise SchemaError(f"{table}: nothing at {path}")
    data_files = files.list_data_files(spark, path)
    partition_cols = partition_columns(spark, path)
    errors = []
    if not data_files:
        raise SchemaError(f"{table}: no data files at {path}")
    required_fields = list(iter_leaf_fields(get_schema(table, columns)))
    for sample_path, count in _find_distinct_schemas(
        spark, [file.path for file in data_files]
    ):
        actual_types = dict(
            iter_leaf_fields(spark.read.parquet(files.escape_glob(sample_path)).schema)
        )
        mismatches = []
        for name, expected_type in required_fields:
            if name in actual_types and actual_types[name] != expected_type:
                mismatches.append(
                    f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
                )
            elif name not in actual_types and name not in partition_cols:
                mismatches.append(f"{name} is missing")
        if mismatches:
            errors.append(
                f"{'; '.join(mismatches)} in {sample_path}"
                + f" and {count - 1} more like it" * (count > 1)
            )
    if errors:
        raise SchemaError(f"{table}: {'. '.join(errors)}")
    return files.fingerprint(data_files)


def _find_distinct_schemas(
    spark: SparkSession, paths: list[str]
) -> list[tuple[str, int]]:
    """Return a sample path and a file count for each distinct schema. Footers are read on the executors."""

    # A closure is serialized with the job, so the executors don't need this package installed.
    def read_schema_signature(path: str) -> str:
        try:
            filesystem, fs_path = fs.FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", path), safe="/:@")
            )
            footer = pq.read_metadata(fs_path, filesystem=filesystem)
        except (OSError, pa.ArrowException):
            # Give a file that PyArrow can't open a unique signature, so that Spark's reader checks it instead.
            return path
        return repr([footer.schema.column(i) for i in range(footer.num_columns)])

    if len(paths) == 1:
        return [(paths[0], 1)]
    signature_udf = F.arrow_udf(
        lambda batch: pa.array(
            map(read_schema_signature, batch.to_pylist()), pa.string()
        ),
        "string",
    )
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    return sorted(
        row[1:]
        for row in paths_df.groupBy(signature_udf("path"))
        .agg(F.min("path"), F.count("*"))
        .collect()
    )


def partition_columns(spark: SparkSession, path: str) -> set[str]:
    """Return the partition column names found in a table's top-level ``column=value`` folders."""
    return {
        name.partition("=")[0].lower()
        for name in files.list_names(spark, path)
        if "=" in name
    }


def publish_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as a new table and read it back.

    The table appears at its path only once the write is complete, and an existing table is never overwritten.
    ``path`` defaults to a new scratch folder.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with files.creating(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)
