"""Connected components of links between numbered nodes, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.session import run_folder


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """The rows of `df`, written once to the shared folder and read from there.

    Later steps then read files that outlive any executor, instead of
    computing the rows again.
    """
    folder = run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    `links` has two columns of one orderable type. A component is named by its
    smallest node, which is a row of its own. Links to oneself and links with
    a NULL are left out. Each round writes its links to the shared folder; a
    round costs two joins on the links alone, and the number of rounds grows
    with the logarithm of the largest component.
    """
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    links = stored(spark, links, "links")
    before = None
    while True:
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sums == before:
            break
        before = sums
        links = stored(spark, _small_star(_large_star(links)), "links")
    return links.toDF("node", "component").union(links.select("low", "low").distinct())
