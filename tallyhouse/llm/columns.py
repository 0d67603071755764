"""Helpers for avoiding name collisions between a caller's columns and an operator's temporary columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Passes columns through an operator under numbered aliases that no operator uses for its own columns."""

    def __init__(self, names: Iterable[str]):
        self._aliases = {name: f"_carried_{index}" for index, name in enumerate(names)}

    def hidden(self) -> list[Column]:
        """Return the columns renamed to their temporary aliases."""
        return [
            F.col(f"`{name.replace('`', '``')}`").alias(alias)
            for name, alias in self._aliases.items()
        ]

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the columns under their original names, followed by ``result_cols``, which replace any of the same name."""
        original_cols = [
            F.col(alias).alias(name)
            for name, alias in self._aliases.items()
            if name.lower() not in result_cols
        ]
        return df.select(*original_cols, *result_cols)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
