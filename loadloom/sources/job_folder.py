"""The output folder for a job's tables, reports and completed stages."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from loadloom.sources.scratch import unique_path
from loadloom.sources.storage import KeyedTable, StoredTable, Verifier

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a job stage fails. Earlier stages remain stored and later stages have not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


class JobFolder:
    """Named tables under one base path, which defaults to a new unique path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or unique_path(spark, "job")
        log.info("Writing to %s", self.path)

    def table(
        self, name: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a Parquet table."""
        return StoredTable(self.spark, f"{self.path}/{name}", partition_by, sort_by)

    def csv_table(self, name: str) -> StoredTable:
        """Return a CSV table with a header and no index column, read back with the schema it was written with."""
        return StoredTable(self.spark, f"{self.path}/{name}", file_format="csv")

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        time: str | None = None,
        cell: Sequence[Column] = (),
    ) -> KeyedTable:
        """Return a Parquet table that supports upserts."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, time, cell)

    def stage(
        self, name: str, build: Callable[[], DataFrame], verify: Verifier | None = None
    ) -> DataFrame:
        """Return a stage's stored output, building it unless an earlier run completed it and passed ``verify``."""
        table = self.table(name)
        if table.exists():
            log.info("Stage '%s' is already finished", name)
            return table.read()
        log.info("Running stage '%s'", name)
        try:
            return table.replace(build(), verify)
        except StageFailed:
            raise
        except Exception as error:
            raise StageFailed(name, error) from error

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report to a table, since one line per series would be too verbose to log."""
        table = self.table(f"reports/{name}")
        report_df = table.replace(df)
        log.info("Report '%s' is at %s", name, table.path)
        return report_df
