"""Running Arrow and NumPy code over a text column on the executors."""

import functools
import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import unique_column_name
from tallyhouse.llm.texts import Texts, iter_slices
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

Columns = Mapping[str, object]
"""Equally long Arrow arrays, NumPy arrays or lists, by column name."""

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()
_WORKER_CACHE = {}


def with_text_features(
    docs: DataFrame, measure: Callable[[Texts], Columns], fields: str
) -> DataFrame:
    """Add the columns that ``measure`` computes from batches of ``text``, replacing columns of the same names.

    Only the text goes to Python. Nothing is shuffled, and Spark still prunes the columns that nobody reads.
    """
    distribute_package(docs.sparkSession)
    kind = StructType.fromDDL(fields)
    schema = to_arrow_schema(kind)

    @F.arrow_udf(kind)
    def measure_texts(column: pa.Array) -> pa.Array:
        parts = [
            _to_record_batch(measure(Texts.of(column[rows])), schema)
            for rows in iter_slices(column)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Spark would evaluate a deterministic function again for a filter on its result.
    result = unique_column_name(docs, "measured")
    measured = docs.withColumn(result, measure_texts.asNondeterministic()("text"))
    return measured.drop(*kind.names).select("*", f"{result}.*").drop(result)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
) -> DataFrame:
    """Replace each partition by the rows that ``transform`` yields for its batches."""
    distribute_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, schema) for columns in transform(batches))
        pa.default_memory_pool().release_unused()

    batches_of.__name__ = transform.__name__
    return rows.mapInArrow(batches_of, fields)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """A partition's rows in slices of bounded size, each with its ``text`` column as a batch of texts."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            yield batch[rows], Texts.of(batch["text"][rows])


def resident(load: Callable) -> Callable:
    """Keep what a function loads in its process from task to task, until any other such load replaces it.

    Spark reuses its Python workers, so with a cache each, a pipeline's stages would pile up their vocabularies.
    """

    @functools.wraps(load)
    def cached(*arguments: object) -> object:
        if (loaded := _WORKER_CACHE.get((load, arguments))) is None:
            _WORKER_CACHE.clear()
            loaded = _WORKER_CACHE[load, arguments] = load(*arguments)
        return loaded

    return cached


def distribute_package(spark: SparkSession) -> None:
    """Send this library's modules to the executors through the shared folder, once per application."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zipped:
        pending = [("tallyhouse", resources.files("tallyhouse"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                zipped.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark, 'modules')}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
