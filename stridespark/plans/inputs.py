"""The stored input tables of the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridespark.session import use_utc
from stridespark.sources.tables import read_table, table_path


@dataclass
class Inputs:
    """Lazy handles on the input tables under one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @property
    def snapshot_files(self) -> DataFrame:
        return self.table("snapshot_files")

    @property
    def snapshot_rows(self) -> DataFrame:
        return self.table("snapshot_rows")

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def global_activity(self) -> DataFrame:
        return self.table("global_activity")


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Pin the session to UTC and open the tables under ``data_dir``."""
    use_utc(spark)
    return Inputs(spark, data_dir)
