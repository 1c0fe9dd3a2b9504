"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.ranking import checkpointed


def _toward_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang each vertex's neighbours (and itself) on the smallest of them. With
    ``smaller_only`` that is done for smaller neighbours, else for larger ones."""
    if not smaller_only:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    hubs = links.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("hub"), F.least("high", "least").alias("least"))
    met = links.join(hubs, F.col("high") == F.col("hub"))
    if smaller_only:
        moved = met.select("low", "least").union(hubs.select("hub", "least"))
    else:
        moved = met.where("low > high").select("low", "least")
    return moved.toDF("high", "low").where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every vertex of ``links`` (columns a and b) but the smallest of its
    component: id, component (the smallest id that links reach).

    Alternates between hanging larger and smaller neighbours on the smallest
    vertex around, until nothing changes; long chains take few rounds. Every
    round's links are checkpointed, and none are gathered on the driver.
    """
    stars = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    sign = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before = sign(stars)
    while before[0]:
        stars = checkpointed(_toward_smallest(_toward_smallest(stars, False), True))
        now = sign(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
