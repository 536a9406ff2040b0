"""Readers for the six Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as ``<name>.parquet``, either a file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def reports(self) -> DataFrame:
        """Read the report archive: ``seq``, ``received_at`` and the flat flight record."""
        return self._read("flight_reports")

    def messages(self) -> DataFrame:
        """Read topic messages: ``seq``, ``sent_at`` and the raw ``value``. Rows sharing a ``seq`` are duplicates."""
        return self._read("flight_messages")

    def snapshots(self) -> DataFrame:
        """Read API snapshots: ``snapshot_id``, ``poller_id``, ``polled_at``, ``http_status`` and ``body``."""
        return self._read("api_snapshots")

    def flight_csv_lines(self) -> DataFrame:
        """Read the raw flight CSV lines: ``file_id``, ``line_no`` and ``line``."""
        return self._read("flight_csv_lines")

    def airports(self) -> DataFrame:
        """Read the current airport file: ``line_no`` and its five fields as strings."""
        return self._read("airports")

    def airport_csv_lines(self) -> DataFrame:
        """Read the raw lines of the updated airport file: ``line_no`` and ``line``."""
        return self._read("airport_csv_lines")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))
