"""Runs a set of reports as one job that can be interrupted at any point and resumed.

Each result is published atomically as the table ``<output>/<report name>``. The output tables therefore act as
checkpoints, and a restart computes only the missing ones.
"""

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.tables import check_table, publish_table, read_table

Parameters = Mapping[str, Mapping[str, Any]]
"""Arguments keyed by report name, such as ``{"cohort_retention": {"year": 2013}}``."""

TableReader = Callable[[str, Sequence[str], Mapping[str, Any]], DataFrame]
"""Reads an input table, given its name, the required columns and the report's arguments."""


class RunMismatchError(RuntimeError):
    """Raised when the output folder belongs to a run with different inputs or parameters."""


@dataclass(frozen=True)
class Report:
    """An analysis function and its required columns per input table. Table names must match its parameter names."""

    analysis: Callable[..., DataFrame]
    inputs: Mapping[str, Sequence[str]]

    @property
    def name(self) -> str:
        return self.analysis.__name__

    def arguments(self, overrides: Mapping[str, Any]) -> dict[str, Any]:
        """Merge ``overrides`` with the analysis function's defaults. Raises ``TypeError`` for an unknown argument."""
        bound = inspect.signature(self.analysis).bind(
            **dict.fromkeys(self.inputs), **overrides
        )
        bound.apply_defaults()
        return {
            name: value
            for name, value in bound.arguments.items()
            if name not in self.inputs
        }


class ReportRun:
    """A resumable run of a set of reports. The constructor validates parameters and inputs before writing anything."""

    def __init__(
        self,
        spark: SparkSession,
        reports: Sequence[Report],
        folder: str,
        output: str,
        parameters: Parameters,
    ):
        self.spark = spark
        self.reports = reports
        self.folder = folder
        self.output = output.rstrip("/")
        if unknown := set(parameters) - {report.name for report in reports}:
            raise TypeError(f"parameters for unknown reports: {sorted(unknown)}")
        self.arguments = {
            report.name: report.arguments(parameters.get(report.name, {}))
            for report in reports
        }

        required_cols: dict[str, set[str]] = {}
        for report in reports:
            for table, columns in report.inputs.items():
                required_cols.setdefault(table, set()).update(columns)
        fingerprints = run_concurrently(
            spark,
            lambda table: check_table(spark, folder, table, required_cols[table]),
            required_cols,
        )
        self._claim_output(dict(zip(required_cols, fingerprints)))

    def finish(self, reader: TableReader | None = None) -> DataFrame:
        """Compute and write any missing results. Returns each ``analysis`` with the ``row_cnt`` of its output table."""
        reader = reader or (
            lambda table, columns, _: read_table(
                self.spark, self.folder, table, columns
            )
        )

        def publish_and_count(report: Report) -> DataFrame:
            path = f"{self.output}/{report.name}"
            arguments = self.arguments[report.name]
            if files.exists(self.spark, path):
                result = self.spark.read.parquet(path)
            else:
                tables = {
                    table: reader(table, columns, arguments)
                    for table, columns in report.inputs.items()
                }
                result = publish_table(report.analysis(**tables, **arguments), path)
            return result.agg(
                F.lit(report.name).alias("analysis"), F.count("*").alias("row_cnt")
            )

        return reduce(
            DataFrame.union,
            run_concurrently(self.spark, publish_and_count, self.reports),
        )

    def _claim_output(self, fingerprints: Mapping[str, str]) -> None:
        """Write or verify the run manifest, so a restart can't mix results from different inputs or parameters."""
        manifest = {"inputs": fingerprints, "reports": self.arguments}
        manifest_path = f"{self.output}/_run.json"
        if not files.exists(self.spark, manifest_path):
            files.write_json(self.spark, manifest_path, manifest)
        elif files.read_json(self.spark, manifest_path) != json.loads(
            json.dumps(manifest)
        ):
            raise RunMismatchError(
                f"{manifest_path} describes another run; choose a new output folder"
            )
