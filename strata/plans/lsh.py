"""Approximate cosine search over word vectors with random-hyperplane hashing.

Defaults: 128 planes, 16 sampled bits per table, 24 tables, seed 1234. Buckets
are small, and each query searches 64 of them per table: its own and those
across the planes nearest to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lsh as ops
from strata.operators.search import WORD_DIM, lookup_vectors, valid_vectors, word_neighbor_report
from strata.sources.tables import read_table


def default_index(dim: int = WORD_DIM) -> ops.HyperplaneIndex:
    return ops.HyperplaneIndex(dim=dim, n_planes=128, bits=16, tables=24, seed=1234, probes=64)


def _valid(spark, tables_dir):
    return valid_vectors(read_table(spark, tables_dir, "word_vectors"))


def _queries(spark, tables_dir, valid):
    qw = read_table(spark, tables_dir, "query_words")
    return lookup_vectors(qw, valid).select(
        "query_id", F.col("word").alias("query_word"), F.col("vec_id").alias("own_id"), "vector")


def hyperplane_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, word, signature)``: one bit per plane for every valid word vector."""
    valid = _valid(spark, tables_dir)
    return ops.hyperplane_signatures(valid, default_index()).select("vec_id", "word", "signature")


def lsh_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(table_id, bucket, vec_id)``: every valid vector filed in each of the 24 tables."""
    return ops.lsh_index(_valid(spark, tables_dir), default_index())


def lsh_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, query_word, vec_id, word)``: vectors in a bucket that each query word searches."""
    valid = _valid(spark, tables_dir)
    index = default_index()
    queries = _queries(spark, tables_dir, valid)
    cand = ops.lsh_candidates(queries, ops.lsh_index(valid, index), index)
    return (cand.join(queries.select("query_id", "query_word"), "query_id")
            .join(valid.select("vec_id", "word"), "vec_id")
            .select("query_id", "query_word", "vec_id", "word"))


def lsh_neighbor_report(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``(query_id, query_word, rank, vec_id, word, similarity)`` among hashed candidates.

    The query's own line is left out, as in the exact report.
    """
    valid = _valid(spark, tables_dir)
    index = default_index()
    queries = _queries(spark, tables_dir, valid)
    nn = ops.lsh_neighbors(queries, valid, None, index, k=k, exclude_id="own_id")
    return (nn.join(queries.select("query_id", "query_word"), "query_id")
            .join(valid.select("vec_id", "word"), "vec_id")
            .select("query_id", "query_word", "rank", "vec_id", "word", "similarity"))


def lsh_recall(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``(query_id, query_word, exact, found, recall)``: share of the exact top k the hashed search returns."""
    exact = word_neighbor_report(read_table(spark, tables_dir, "query_words"),
                                 read_table(spark, tables_dir, "word_vectors"), k=k)
    approx = lsh_neighbor_report(spark, tables_dir, k=k)
    hits = (exact.select("query_id", "query_word", "vec_id")
            .join(approx.select("query_id", "vec_id", F.lit(1).alias("hit")), ["query_id", "vec_id"], "left"))
    return (hits.groupBy("query_id", "query_word")
            .agg(F.count(F.lit(1)).alias("exact"), F.count("hit").alias("found"))
            .withColumn("recall", F.col("found") / F.col("exact")))
