"""Job outputs. The tables, models and report of a run are published atomically."""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import case_sensitive_if_needed
from foldwise.sources import files
from foldwise.sources.csv_files import write_csv
from foldwise.sources.published import latest, publishing
from foldwise.sources.saved import Saveable

log = logging.getLogger(__name__)

Saved = TypeVar("Saved", bound=Saveable)


@dataclass
class Outputs:
    """A run's output directory and the metrics to write to its ``report.json``."""

    folder: str
    figures: dict = field(default_factory=dict)

    def part(self, name: str) -> "Outputs":
        """Return the outputs for a subdirectory, with its own section of the report."""
        return Outputs(f"{self.folder}/{name}", self.figures.setdefault(name, {}))

    def note(self, **metrics: object) -> None:
        log.info("%s", metrics)
        self.figures.update(metrics)

    def write_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        with case_sensitive_if_needed(df):
            df.write.parquet(f"{self.folder}/{name}")
            return df.sparkSession.read.schema(df.schema).parquet(
                f"{self.folder}/{name}"
            )

    def write_summary(
        self, name: str, summary: DataFrame, sort_by: Sequence[str]
    ) -> None:
        """Write a single sorted CSV file. Use for tables sized by config, not by data volume."""
        write_csv(
            summary.coalesce(1).sortWithinPartitions(*sort_by), f"{self.folder}/{name}"
        )

    def keep(self, name: str, artifact: Saved) -> Saved:
        """Save a fitted artifact and return it reloaded, so the job uses the persisted version."""
        artifact.save(f"{self.folder}/{name}")
        return type(artifact).load(f"{self.folder}/{name}")


@contextmanager
def job_outputs(spark: SparkSession, output: str) -> Iterator[Outputs]:
    """Collect a run's outputs and publish them on success, superseding the previous run's."""
    with publishing(spark, output) as run_dir:
        outputs = Outputs(run_dir)
        yield outputs
        report = json.dumps(outputs.figures, indent=2)
        files.write_bytes(spark, f"{run_dir}/report.json", report.encode())


def read_report(spark: SparkSession, output: str) -> dict:
    return json.loads(files.read_bytes(spark, f"{latest(spark, output)}/report.json"))
