"""Strategies for merging a batch into a stored table. Each reads only the ``partitions`` that the batch affects."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.sources.batches import new_batches
from tallyhouse.sources.store import Store, StoredTable

MergeFunction = Callable[[Store, DataFrame], None]
"""Applies one batch to a store. The caller opens the transaction."""


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def upsert_latest(
    store: Store,
    table: StoredTable,
    rows: DataFrame,
    partitions: Collection[str],
    version_col: str,
) -> None:
    """Insert new keys and update existing keys whose incoming ``version_col`` is greater."""
    existing = store.read(table, partitions)
    combined = existing.union(rows.select(existing.columns))
    store.replace(
        table, partitions, get_latest_records(combined, table.key, version_col)
    )


def increment_totals(
    store: Store,
    table: StoredTable,
    deltas: DataFrame,
    partitions: Collection[str],
    keep: Column | None = None,
) -> None:
    """Add ``deltas`` to every stored non-key column, then drop rows that don't satisfy ``keep``.

    A key may have multiple deltas. A null or missing column leaves the stored value unchanged.
    """
    existing = store.read(table, partitions)
    sums = [
        F.sum(name).alias(name) for name in existing.columns if name not in table.key
    ]
    totals = (
        existing.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(*sums)
    )
    store.replace(table, partitions, totals if keep is None else totals.filter(keep))


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, deduplicated by key."""
    key_cols = list(key_cols)
    existing_keys = existing.select(key_cols)
    if not fits_broadcast(existing_keys):
        # Semi-join with the batch first, so that a small batch only scans the existing keys instead of shuffling them.
        existing_keys = existing_keys.join(
            rows.select(key_cols).distinct(), key_cols, "left_semi"
        )
    return rows.dropDuplicates(key_cols).join(existing_keys, key_cols, "left_anti")


def merge_batches(
    store: Store, merge_fn: MergeFunction, batches: Mapping[str, DataFrame]
) -> Store:
    """Apply named batches in order, one transaction each, skipping those that the store has already merged."""
    for name, batch in batches.items():
        if not store.has_merged(name):
            with store.transaction(name):
                merge_fn(store, batch)
    return store


def merge_new_files(
    store: Store,
    merge_fn: MergeFunction,
    source_dir: str,
    table: str,
    arrival_col: str,
    max_batches: int,
) -> Store:
    """Merge a table's unprocessed files into the store, in up to ``max_batches`` batches ordered by ``arrival_col``."""
    with new_batches(
        store.spark, source_dir, table, arrival_col, max_batches, store.path
    ) as batches:
        return merge_batches(store, merge_fn, batches)
