"""Builders for small test input tables. Rows are dictionaries, and omitted fields are null."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import SCHEMAS


def to_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), SCHEMAS[table_name])


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from space-separated column names, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def make_records(table_name: str, columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to records of a flat table. Dates, timestamps and monetary amounts may be strings or numbers."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def cast_value(column: str, value: object) -> object:
        return (
            None
            if value is None
            else pa.scalar(str(value)).cast(schema.field(column).type).as_py()
        )

    return [
        {
            column: cast_value(column, value)
            for column, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]


def write_input_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each table to ``folder`` as a single Parquet file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Atomically add a file to a table directory, so that a running stream never reads a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_arriving"
    pq.write_table(to_arrow(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


def make_item(
    sku: str | None,
    revenue: int | None = None,
    quantity: int | None = None,
    price: int | None = None,
) -> dict:
    """Build a product record that uses its SKU as the product name."""
    return {
        "productsku": sku,
        "v2productname": sku,
        "productquantity": quantity,
        "productrevenue": revenue,
        "productprice": price,
    }


def make_hit(action_type: str, *items: dict, time: int = 0, page: str = "/") -> dict:
    return {
        "time": time,
        "type": "PAGE",
        "page": {"pagepath": page},
        "ecommerceaction": {"action_type": action_type},
        "product": list(items),
    }


def session(
    visitor_id: str,
    date: str,
    *hits: dict,
    start: int = 0,
    source: str | None = "search",
    **totals,
) -> dict:
    return {
        "fullvisitorid": visitor_id,
        "visitstarttime": start,
        "date": date,
        "trafficsource": {"source": source},
        "totals": {"visits": 1, **totals},
        "hits": list(hits),
        "exportedat": datetime.strptime(date, "%Y%m%d"),
    }
