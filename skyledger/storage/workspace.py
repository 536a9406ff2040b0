"""Working folders under the cluster's shared ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return context.getCheckpointDir()


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for one run's outputs, which persist after the application ends."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a directory for intermediate data that is deleted when the application ends."""
    folder = ManagedFolder(spark, new_run_path(spark, "scratch"))
    folder.remove_on_exit()
    return folder


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet, and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet, which survives executor loss.

    Unlike an RDD checkpoint, a written table gives the optimizer accurate size statistics, so
    estimation errors do not compound across loop iterations.
    """
    return write_and_read(
        rows, create_scratch_folder(rows.sparkSession) / "rows", *partition_by
    )


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete them on context exit, so long-running jobs do not leak scratch data."""
    folder = ManagedFolder(
        rows.sparkSession, new_run_path(rows.sparkSession, "scratch")
    )
    try:
        yield write_and_read(rows, folder / "rows")
    finally:
        folder.remove()


class IterationStore:
    """Stores the state of an iterative computation, keeping only the latest iteration."""

    def __init__(self):
        self._folder = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous iteration's data."""
        folder = create_scratch_folder(rows.sparkSession)
        stored_df = write_and_read(rows, folder / "rows")
        self.clear()
        self._folder = folder
        return stored_df

    def clear(self) -> None:
        """Delete the latest iteration's data."""
        if self._folder:
            self._folder.remove()
        self._folder = None
