"""Groups of HCPs with similar scores, found without the persona rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import reliable_checkpoint

SCORES = ("Sales_Score", "Email_Engagement_Score", "Call_Attainment_Score", "KOL_Score")
#: K-means ends in a local optimum, so the best of several starts is taken.
STARTS = 8


def behaviour_segments(personas: DataFrame, k: int) -> DataFrame:
    """(HCP_ID, persona, segment, distance) for each row of a persona table.

    Scores are limited to 0 to 100, and null counts as 0. ``segment`` runs from 1 to ``k``,
    or to the number of different points if there are fewer; ``distance`` is that to the
    mean of the segment. HCPs with equal scores share a segment.
    """
    limited = [F.least(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(100.0)).alias(c)
               for c in SCORES]
    hcps = reliable_checkpoint(personas.select("HCP_ID", "persona", *limited), "scores")
    to_points = VectorAssembler(inputCols=list(SCORES), outputCol="point")
    weighted = hcps.groupBy(*SCORES).agg(F.count("*").cast("double").alias("hcps"))
    points = to_points.transform(reliable_checkpoint(weighted, "points")).select("point", "hcps").persist()
    different = points.count()
    if different > 1:
        means = KMeans(k=min(k, different), featuresCol="point", weightCol="hcps", predictionCol="segment", maxIter=100)
        fits = [means.copy({means.seed: seed}).fit(points) for seed in range(STARTS)]
        best = min(fits, key=lambda fit: (0 in fit.summary.clusterSizes, fit.summary.trainingCost))
        found = best.transform(to_points.transform(hcps)).withColumn("segment", F.col("segment") + 1)
    else:
        found = hcps.withColumn("segment", F.lit(1))
    points.unpersist()
    centres = found.groupBy("segment").agg(*[F.avg(c).alias(f"centre_{c}") for c in SCORES])  # k rows at most
    squares = [F.pow(F.col(c) - F.col(f"centre_{c}"), 2) for c in SCORES]
    return (found.join(F.broadcast(centres), "segment")
            .select("HCP_ID", "persona", "segment", F.sqrt(sum(squares[1:], squares[0])).alias("distance")))
