"""CSV and JSON Lines files: lossless export, and loading that quarantines malformed records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources import files
from tallyhouse.sources.schemas import get_schema
from tallyhouse.sources.scratch import new_scratch_path

CORRUPT_RECORD_COLUMN = "raw_text"

# Spark's default write format truncates timestamps to milliseconds.
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default null marker is the empty string, which would also turn a quoted "" into null. With a marker that
# never occurs (a Unicode noncharacter), only an unquoted empty field is null.
_UNUSED_NULL_MARKER = chr(0xFFFF)


class LoadResult(NamedTuple):
    """The accepted and rejected records written by a load."""

    accepted: DataFrame
    """Records that match the declared schema."""
    rejected: DataFrame
    """Malformed records, with their ``raw_text`` and any fields that could be parsed."""


def write_csv(rows: DataFrame, path: str) -> None:
    """Write flat rows as CSV with a header. Nulls are written as empty fields, and empty strings are quoted."""
    rows.write.options(**_CSV_DIALECT, **TIMESTAMP_OPTIONS).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write rows as one JSON object per line."""
    rows.write.options(**TIMESTAMP_OPTIONS).json(path)


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    output: str | None = None,
    multiline: bool = True,
) -> LoadResult:
    """Load CSV files using the schema of ``table``. The load fails if a header doesn't match the schema.

    Supporting quoted line breaks forces each file to be read by a single task. If there are none,
    ``multiline=False`` lets Spark split large files.
    """
    reader = _permissive_reader(spark, table).options(
        **_CSV_DIALECT, nullValue=_UNUSED_NULL_MARKER, multiLine=multiline
    )
    return _write_by_outcome(reader.option("enforceSchema", False).csv(path), output)


def load_json_lines(
    spark: SparkSession, path: str, table: str, output: str | None = None
) -> LoadResult:
    """Load JSON Lines files using the schema of ``table``."""
    return _write_by_outcome(_permissive_reader(spark, table).json(path), output)


def _permissive_reader(spark: SparkSession, table: str) -> DataFrameReader:
    schema = StructType(
        [*get_schema(table), StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return spark.read.schema(schema).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )


def _write_by_outcome(parsed_df: DataFrame, output: str | None) -> LoadResult:
    """Write ``outcome=accepted`` and ``outcome=rejected`` in one pass, so the text is parsed only once."""
    spark = parsed_df.sparkSession
    output = output or new_scratch_path(spark, "load")
    tagged_df = parsed_df.withColumn(
        "outcome",
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNull(), "accepted").otherwise("rejected"),
    )
    with files.creating(spark, output) as staging_path:
        tagged_df.write.partitionBy("outcome").parquet(staging_path)

    stored_df = spark.read.schema(tagged_df.schema).parquet(output)
    return LoadResult(
        accepted=stored_df.filter(F.col("outcome") == "accepted").drop(
            "outcome", CORRUPT_RECORD_COLUMN
        ),
        rejected=stored_df.filter(F.col("outcome") == "rejected").drop("outcome"),
    )
