"""Groups of vectors that point the same way."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.vectors import list_matrix, normalize
from strata.operators.search import WORD_DIM, valid_vectors
from strata.session import materialize, ship_to_executors


def nearest_centre(vector: str, centres: np.ndarray) -> Column:
    """``(cluster, distance)``: the number of the centre nearest to a vector, ties to the smaller number."""
    @F.arrow_udf("cluster int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        rows = list_matrix(vectors, centres.shape[1])
        away = np.stack([np.sqrt(np.square(rows - centre).sum(axis=1)) for centre in centres], axis=1)
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                                          ["cluster", "distance"])

    return nearest(vector)


def distance_to_own(vector: str, cluster: str, centres: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        own = centres[clusters.to_numpy(zero_copy_only=False)]
        return pa.array(np.sqrt(np.square(list_matrix(vectors, centres.shape[1]) - own).sum(axis=1)))

    return distance(vector, cluster)


def direction_clusters(vectors: DataFrame, k: int = 20, dim: int = WORD_DIM, strays: float = 0.005,
                       seed: int = 1) -> DataFrame:
    """``(vec_id, word, cluster, distance)``: valid vectors, scaled to length 1, in ``k`` groups.

    ``distance`` leads to the mean of the vector's own group. Spark's k-means finds the groups; they are
    then settled until at most a share of ``strays`` lies nearer to another mean. No group is empty: one
    that would be starts anew at the vector furthest from its mean. With fewer than ``k`` different
    directions each is a group of its own. Only the means pass through the driver.
    """
    ship_to_executors(vectors.sparkSession)
    units = materialize(valid_vectors(vectors, dim).select("vec_id", "word", normalize("vector").alias("unit")))
    different = units.select("unit").distinct().limit(k).collect()
    if len(different) < k:
        centres = np.array([row.unit for row in different]).reshape(-1, dim)
        near = F.lit(None).cast("struct<cluster:int,distance:double>") if not different else nearest_centre("unit", centres)
        return units.select("vec_id", "word", near.alias("near")).select("vec_id", "word", "near.*")

    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=40).fit(units.select(array_to_vector("unit").alias("features")))
    before, centres = None, np.array(model.clusterCenters())
    means = [F.avg(F.get("unit", F.lit(i))) for i in range(dim)]
    while True:
        now = units.withColumn("near", nearest_centre("unit", centres))
        was = nearest_centre("unit", centres if before is None else before)["cluster"]
        groups = (now.withColumn("was", was).groupBy("near.cluster")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("was") != F.col("near.cluster")).alias("moved"), *means)
                  .collect())
        if before is not None and sum(g.moved for g in groups) <= strays * sum(g.rows for g in groups):
            placed = units.withColumn("cluster", nearest_centre("unit", before)["cluster"])
            return placed.select("vec_id", "word", "cluster", distance_to_own("unit", "cluster", centres).alias("distance"))
        following = np.array([g[3:] for g in groups], float)
        empty = k - len(groups)
        if empty:
            far = now.groupBy("unit").agg(F.max("near.distance").alias("away")).orderBy(F.desc("away")).limit(empty).collect()
            before, centres = None, np.concatenate([following, [row.unit for row in far]])
        else:
            by_number = np.argsort([g.cluster for g in groups])
            before, centres = centres, following[by_number]
