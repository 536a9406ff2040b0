"""Group aircraft registrations that are linked by shared transponder addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.graphs import symmetrize_edges, connected_components
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

_HEX_ADDRESS_PATTERN = r"\A[0-9A-Fa-f]{6}\z"


def identity_groups(reports: DataFrame) -> DataFrame:
    """Return each registration's connected component in the registration-address graph.

    The graph is bipartite, which avoids generating all pairs of registrations that share an address.
    """
    valid_reports = reports.filter(
        (F.col("reg_number") != "") & F.col("hex").rlike(_HEX_ADDRESS_PATTERN)
    )
    edges = valid_reports.select(
        F.struct(F.lit(True).alias("is_reg"), F.col("reg_number").alias("name")).alias(
            "source"
        ),
        F.struct(F.lit(False).alias("is_reg"), F.upper("hex").alias("name")).alias(
            "target"
        ),
    )
    symmetric_edges = materialize(symmetrize_edges(edges))
    components = connected_components(symmetric_edges)
    is_reg = F.col("node.is_reg")
    component_stats = components.groupBy("component").agg(
        F.min(F.when(is_reg, F.col("node.name"))).alias("group_reg"),
        F.count_if(is_reg).alias("group_regs"),
        F.count_if(~is_reg).alias("group_hexes"),
    )
    address_counts = (
        symmetric_edges.filter("source.is_reg")
        .groupBy(F.col("source").alias("node"))
        .count()
    )
    return (
        address_counts.join(components, "node")
        .join(materialize(component_stats), "component")
        .selectExpr(
            "node.name AS reg_number",
            "group_reg",
            "group_regs",
            "group_hexes",
            "count AS own_hexes",
        )
    )


def aircraft_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups showing where keying the serving table by registration may split or merge aircraft."""
    return identity_groups(Dataset(spark, data_dir).reports())
