"""How tightly the members of a community link to each other.

Triangles are counted from their member with fewest links: each link points from the end
with fewer links to the one with more.  However popular a hub is, few links then start at
it, at most the square root of twice the number of links, so no vertex has many pairs to check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.operators.communities import community_sizes
from webhealth.operators.util import materialize


def community_cohesion(subgraph: DataFrame, communities: DataFrame) -> DataFrame:
    """``label, size, n_links, n_mutual, n_triangles, clustering`` of each community.

    ``subgraph`` holds the edges within communities as ``label, src, dst``.  ``clustering`` is
    the share of pairs of links with a common member whose other ends are linked, too.
    """
    links = materialize(
        subgraph.where("src != dst").distinct()
        .groupBy("label", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg((F.count("*") > 1).alias("mutual")))
    degrees = materialize(links.select("label", F.explode(F.array("a", "b")).alias("id"))
                          .groupBy("label", "id").agg(F.count("*").alias("degree")))
    lower, higher = (degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"at_{end}"))
                     for end in ("a", "b"))
    ends = F.struct(F.least("at_a", "at_b").alias("low"), F.greatest("at_a", "at_b").alias("high"))
    upward = materialize(links.join(lower, "a").join(higher, "b").select("label", ends.alias("e"))
                         .select("label", F.col("e.low.id").alias("low"), F.col("e.high").alias("high")))
    # Two links that start at one member make a triangle if their other ends are linked.
    other = upward.select("low", F.col("high").alias("higher"))
    corners = (upward.join(other, "low").where("high < higher")
               .select("label", F.col("high.id").alias("low"), F.col("higher.id").alias("end")))
    closed = corners.join(upward.select("low", F.col("high.id").alias("end")), ["low", "end"])
    triangles = closed.groupBy("label").agg(F.count("*").alias("n_triangles"))
    pairs = degrees.groupBy("label").agg(
        F.sum(F.col("degree") * (F.col("degree") - 1) / 2).alias("n_pairs"))
    counts = links.groupBy("label").agg(F.count("*").alias("n_links"), F.count_if("mutual").alias("n_mutual"))
    none = F.lit(0).cast("bigint")
    return (community_sizes(communities).join(counts, "label", "left").join(pairs, "label", "left")
            .join(triangles, "label", "left")
            .select("label", "size", *(F.coalesce(c, none).alias(c)
                                       for c in ("n_links", "n_mutual", "n_triangles")),
                    F.when(F.col("n_pairs") > 0, 3.0 * F.coalesce("n_triangles", none) / F.col("n_pairs"))
                    .alias("clustering")))
