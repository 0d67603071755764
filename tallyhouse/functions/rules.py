"""Data quality rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def violated_rules(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true for a row. A null condition is not a violation."""
    return F.concat(
        *(
            F.when(is_violated, F.array(F.lit(name))).otherwise(F.array())
            for name, is_violated in conditions.items()
        )
    )
