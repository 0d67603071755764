"""File system helpers for any Hadoop-compatible file system that Spark can access.

These helpers never delete or overwrite: new content is written to a staging path and then renamed into place.
"""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class DataFile(NamedTuple):
    """Metadata that identifies a specific version of a file."""

    path: str
    length: int
    modified_ms: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the files that Spark would read from a path, in sorted order, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_df = files_df.select("path", "length", F.unix_millis("modificationTime"))
    return sorted(
        DataFile(*row)
        for row in metadata_df.coalesce(spark.sparkContext.defaultParallelism).collect()
    )


def fingerprint(document: Any) -> str:
    """Return a short hash of a JSON-serialisable value, such as a list of data files."""
    return hashlib.sha256(json.dumps(document).encode()).hexdigest()[:32]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


@contextmanager
def creating(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path and rename it to ``path`` on success. ``path`` must not already exist."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    parent, name = posixpath.split(path.rstrip("/"))
    staged = posixpath.join(parent, f"_staging-{name}-{uuid.uuid4().hex}")
    yield staged
    commit_staged_path(spark, staged, path)


def commit_staged_path(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(resolve_hadoop_path(spark, staged)[1], target):
        raise OSError(f"could not rename {staged} to {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    with creating(spark, path) as staged:
        fs, hadoop_path = resolve_hadoop_path(spark, staged)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a small JSON document atomically."""
    write_bytes(spark, path, json.dumps(document, indent=1, sort_keys=True).encode())
