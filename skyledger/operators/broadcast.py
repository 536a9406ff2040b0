"""Broadcast join hints based on measured data size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.workspace import materialize

MAX_BYTES_SETTING = "spark.skyledger.broadcast.maxBytes"
DEFAULT_MAX_BYTES = 64 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the lookup side of a join, adding a broadcast hint if it fits the size limit.

    Larger inputs are materialized and shuffled as usual, which lets adaptive query execution split
    skewed partitions on the other side. Size is measured by serializing the rows to JSON. This
    executes the plan once, so materialize expensive plans first. The hint carries over to
    projections and filters of the result.
    """
    max_bytes = int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else materialize(df)
