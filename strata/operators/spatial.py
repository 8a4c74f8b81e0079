"""Exact k-nearest-neighbour search between 2-D points, by grid cells.

For large inputs the quadratic broadcast search in
``strata.operators.neighbors`` is replaced by a grid:

1. queries fall into square cells, each into one; the cells are ``CELL_REACHES``
   times as wide as the reach, a distance within which an average query has
   most of ``per_cell`` points (from one pass of bounds and counts);
2. each point is sent to its own cell and to the few others that it is within
   reach of, so a query meets all points within reach in its one cell;
3. every cell's points and every cell's queries are cut into blocks of at
   most about ``block_rows`` rows (a crowded cell is split by hashing ids, so
   no group grows with the data), and each query block meets each point
   block of the same cell once; the NumPy kernel keeps a partial top k;
4. one shuffle by query merges the partial lists.

A query with k points within reach is exact. The rest (isolated queries, or
fewer than k points nearby) are answered by the exact broadcast search over
all points; they are few when the reach is sized from the data.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.vectors import top_k_block
from strata.operators.common import ranked
from strata.operators.neighbors import RESULT_SCHEMA, _result_batch, nearest_neighbors
from strata.session import materialize, ship_to_executors

# Below this many query-point pairs the broadcast search is cheaper.
BRUTE_FORCE_PAIRS = 1 << 29

# Wider cells send fewer points to more than one cell, but compare more of them with each query.
CELL_REACHES = 4

# Queries of a block that are compared together, from left to right.
STRIP_QUERIES = 256


def _cell(col: str, size: float):
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def _cells_within(col: str, reach: float, size: float):
    """One row per cell that holds a coordinate within ``reach`` of this one."""
    return F.explode(F.sequence(F.floor((F.col(col) - reach) / size), F.floor((F.col(col) + reach) / size)))


def _blocks(df: DataFrame, cell_cols: list[str], id_col: str, block_rows: int,
            payload: list[str], name: str) -> DataFrame:
    """Group rows into blocks of at most about ``block_rows`` per cell."""
    counts = df.groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("_n"))
    with_sub = (df.join(counts, cell_cols)
                .withColumn("_sub", F.pmod(F.xxhash64(id_col),
                                           F.ceil(F.col("_n") / F.lit(block_rows)))))
    return with_sub.groupBy(*cell_cols, "_sub").agg(
        F.collect_list(F.struct(*payload)).alias(name))


def nearest_points(queries: DataFrame, points: DataFrame, k: int = 1,
                   query_id: str = "query_id", exclude_id: str | None = None,
                   per_cell: int = 32, block_rows: int = 2048,
                   brute_force_pairs: int = BRUTE_FORCE_PAIRS) -> DataFrame:
    """Top k points by Euclidean distance per query: ``(query_id, rank, id, score)``.

    ``queries`` has ``query_id`` and ``vector`` (``[x, y]``) and optionally
    ``exclude_id``; ``points`` has ``id`` and ``vector``; coordinates must be
    finite. Ties go to the smaller id; ``score`` is the distance.
    """
    spark = points.sparkSession
    ship_to_executors(spark)
    q = queries.select(F.col(query_id).alias("qid"),
                       F.col("vector")[0].alias("qx"), F.col("vector")[1].alias("qy"),
                       (F.col(exclude_id) if exclude_id else F.lit(None).cast("long")).alias("qex"))
    p = points.select("id", F.col("vector")[0].alias("x"), F.col("vector")[1].alias("y"))
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    n_points = stats[0]
    n_query = q.count()
    if n_points == 0 or n_query == 0:
        return spark.createDataFrame([], RESULT_SCHEMA).select("query_id", "rank", "id", "score")
    if n_points * n_query <= brute_force_pairs:
        return nearest_neighbors(queries.select(F.col(query_id).alias("query_id"), "vector",
                                                *([exclude_id] if exclude_id else [])),
                                 points.select("id", "vector"), k=k, dim=2, metric="euclidean",
                                 exclude_id=exclude_id, n_data=n_points, n_query=n_query)
    # The reach should cover several times k points, or few queries settle.
    per_cell = max(per_cell, 4 * k)
    width = max(stats[2] - stats[1], 0.0)
    height = max(stats[4] - stats[3], 0.0)
    area = max(width * height, (max(width, height) or 1.0) ** 2 / max(n_points, 1))
    reach = (math.sqrt(area * per_cell / n_points) or 1.0) / 2.0
    size = CELL_REACHES * reach

    near = p.withColumn("cx", _cells_within("x", reach, size)).withColumn("cy", _cells_within("y", reach, size))
    data_blocks = _blocks(near, ["cx", "cy"], "id", block_rows, ["id", "x", "y"], "drows")
    placed = q.withColumn("cx", _cell("qx", size)).withColumn("cy", _cell("qy", size))
    query_blocks = _blocks(placed, ["cx", "cy"], "qid", block_rows, ["qid", "qx", "qy", "qex"], "qrows")
    pairs = query_blocks.join(data_blocks, ["cx", "cy"])

    nobody = np.iinfo(np.int64).min

    def score_cells(batches):
        for b in batches:
            qrows, drows = b.column("qrows"), b.column("drows")
            for i in range(b.num_rows):
                qs, ds = qrows[i].values, drows[i].values
                q_ids = np.asarray(qs.field("qid").to_numpy(zero_copy_only=False), np.int64)
                q_xy = np.column_stack([qs.field("qx").to_numpy(zero_copy_only=False),
                                        qs.field("qy").to_numpy(zero_copy_only=False)]).astype(np.float64)
                q_ex = np.asarray(qs.field("qex").fill_null(nobody).to_numpy(zero_copy_only=False), np.int64)
                d_ids = np.asarray(ds.field("id").to_numpy(zero_copy_only=False), np.int64)
                d_xy = np.column_stack([ds.field("x").to_numpy(zero_copy_only=False),
                                        ds.field("y").to_numpy(zero_copy_only=False)]).astype(np.float64)
                by_x = np.argsort(d_xy[:, 0], kind="stable")
                d_ids, d_xy = d_ids[by_x], d_xy[by_x]
                strips = np.array_split(np.argsort(q_xy[:, 0], kind="stable"), math.ceil(len(q_ids) / STRIP_QUERIES))
                for strip in strips:
                    left, right = q_xy[strip[0], 0] - reach, q_xy[strip[-1], 0] + reach
                    beside = slice(np.searchsorted(d_xy[:, 0], left), np.searchsorted(d_xy[:, 0], right, side="right"))
                    found = top_k_block(q_ids[strip], q_xy[strip], d_ids[beside], d_xy[beside], k, "euclidean", q_ex[strip])
                    within = found[2] < reach * (1 - 1e-9)
                    yield _result_batch(*(column[within] for column in found))

    partials = pairs.select("qrows", "drows").mapInArrow(score_cells, RESULT_SCHEMA)
    best = ranked(partials, ["query_id"], [F.col("score"), F.col("id")], k)
    # Both the answered rows and the list of queries still open read these
    # per-query lists (k rows per query), so they are computed once.
    resolved = materialize(best.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("query_id")))
                           .where(F.col("_n") == k).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score"))
    answered = resolved.where(F.col("rank") == 1).select("query_id")
    pending = q.join(answered, q["qid"] == answered["query_id"], "left_anti").select(
        F.col("qid").alias("query_id"), F.array("qx", "qy").alias("vector"), F.col("qex"))
    if pending.isEmpty():
        return resolved
    fallback = nearest_neighbors(pending, points.select("id", "vector"), k=k, dim=2,
                                 metric="euclidean", exclude_id="qex", split_queries=False,
                                 n_data=n_points)
    return resolved.unionByName(fallback.select("query_id", "rank", "id", "score"))

