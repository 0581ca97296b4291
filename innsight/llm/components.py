"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node that has an edge.

    Each round joins every node with the one around it, or itself, that a hash ranks first, and goes on with the edges
    between what is left. About half of the nodes go in a round, in long chains too, so all rounds together read little
    more than the first. A node with very many edges only meets combinable minima and joins.
    """
    left, images = edges.select(column(a).alias("a"), column(b).alias("b")), []
    while not images or not left.isEmpty():

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(images)), node).alias("rank"), F.col(node).alias("id"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        images.append(stored(both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                             .select(F.col("a").alias("id"), F.least("near", ranked("a"))["id"].alias("image")), "images"))
        of_a, of_b = (images[-1].select(F.col("id").alias(c), F.col("image").alias(f"image_{c}")) for c in "ab")
        left = stored(left.join(of_a, "a").join(of_b, "b").where("image_a != image_b")
                      .select(F.col("image_a").alias("a"), F.col("image_b").alias("b")).distinct(), "joined-edges")
    roots = images[-1].withColumnRenamed("image", "root")
    for earlier in reversed(images[:-1]):  # an image that had no edges left is a root
        roots = (earlier.join(roots.withColumnRenamed("id", "image"), "image", "left")
                 .select("id", F.coalesce("root", "image").alias("root")))
    roots = stored(roots, "roots")
    return roots.join(roots.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")
