"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_shared_dir(spark).rstrip('/')}/tallyhouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    The copy survives executor loss and truncates the lineage. Parquet also provides a size estimate, which Spark uses
    to decide whether to broadcast the DataFrame.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self):
        self._latest = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame as :func:`materialize` does, then delete this instance's previous checkpoint."""
        path = new_scratch_path(rows.sparkSession, "step")
        checkpointed_df = _write(rows, path)
        if self._latest:
            fs, previous_path = files.resolve_hadoop_path(
                rows.sparkSession, self._latest
            )
            fs.delete(previous_path, True)
        self._latest = path
        return checkpointed_df


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_temp_dir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
