"""Groups of linked ids, such as copies of one text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.operators.graph import component_stars


def star_components(links: DataFrame) -> DataFrame:
    """``links`` has src and dst; returns id and component, the least id it is
    linked with over any number of steps. Ids without a link to another id are
    left out."""
    edges = component_stars(links)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
