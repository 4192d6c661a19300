"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerbook.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which also cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns, ``a`` and ``b``, in any direction; repeats and links
    to oneself do no harm. Returns (node, root). In each round a node takes the smallest
    label among its neighbours and then the label of that node, so distances halve; the
    driver only learns whether anything changed.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = stored(both.where("a != b").distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("root")
        ),
        "labels",
    )
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        better = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        jump = labels.select(F.col("node").alias("at"), F.col("root").alias("further"))
        following = better.join(jump, better["root"] == jump["at"]).select(
            "node", "old", F.least("root", "further").alias("root")
        )
        following = stored(following, "labels")
        settled = following.where("root != old").isEmpty()
        labels = following.select("node", "root")
        if settled:
            return labels
