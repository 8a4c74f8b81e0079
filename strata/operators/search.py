"""Vector search jobs over word vectors, query words, query vectors and map points.

Word vectors arrive as ``(vec_id, word, vector array<float>)``. A vector is
valid when it has exactly ``dim`` values, all finite; invalid rows are set
aside (``invalid_vectors``) and never scored. Scores are computed in double:
cosine is dot(a, b) / (|a| |b|), 0 when either vector is zero; distance is
the Euclidean length of the difference. Ranking ties go to the smaller id.

The pairwise work runs in ``strata.operators.neighbors`` (a broadcast of the
size-checked side and a map over the other side, never a cross join) and,
for map points, in ``strata.operators.spatial`` (grid cells).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.vectors import (all_finite, as_double_vector, is_valid_vector,
                                      normalize)
from strata.operators.neighbors import all_cosines, nearest_neighbors
from strata.operators.spatial import nearest_points
from strata.session import materialize

WORD_DIM = 50


def valid_vectors(vectors: DataFrame, dim: int = WORD_DIM, vector: str = "vector") -> DataFrame:
    """Rows whose vector has ``dim`` finite values, widened to ``array<double>``."""
    return (vectors.where(is_valid_vector(F.col(vector), dim))
            .withColumn(vector, as_double_vector(vector)))


def invalid_vectors(vectors: DataFrame, dim: int = WORD_DIM) -> DataFrame:
    """``(vec_id, word, dim, reason)`` for rows unfit for search.

    ``reason`` is ``dimension`` when the length is not ``dim``, otherwise
    ``not_finite`` for a NaN or infinite value. Zero vectors are valid.
    """
    n = F.size("vector")
    bad_dim = n != dim
    return (vectors.where(bad_dim | ~all_finite(F.col("vector")))
            .select("vec_id", "word", n.cast("int").alias("dim"),
                    F.when(bad_dim, F.lit("dimension")).otherwise(F.lit("not_finite")).alias("reason")))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, word, vector)`` scaled to unit length; zero stays zero, NaN spreads."""
    return vectors.select("vec_id", "word", normalize("vector").alias("vector"))


def lookup_vectors(query_words: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(query_id, word, vec_id, vector)``: each query word's vector, the largest vec_id winning.

    Words match exactly (case and spaces count). Vectors are first reduced to
    the words asked for (a semi-join, with the query list broadcast when its
    size allows), so only their lines are shuffled to pick the latest one.
    """
    asked = query_words.select("word").distinct()
    latest = (vectors.join(asked, "word", "left_semi").groupBy("word")
              .agg(F.max_by(F.struct("vec_id", as_double_vector("vector").alias("vector")),
                            F.col("vec_id")).alias("v"))
              .select("word", F.col("v.vec_id").alias("vec_id"), F.col("v.vector").alias("vector")))
    return query_words.select("query_id", "word").join(latest, "word").select(
        "query_id", "word", "vec_id", "vector")


def unknown_query_words(query_words: DataFrame, vectors: DataFrame, dim: int = WORD_DIM) -> DataFrame:
    """``(query_id, word)`` of query words with no valid vector (exact match).

    The vectors are first cut down to the words asked for (a semi-join with
    the small query list), so the anti-join never shuffles the whole table.
    """
    asked = query_words.select("word").distinct()
    known = valid_vectors(vectors, dim).select("word").join(asked, "word", "left_semi").distinct()
    return query_words.join(known, "word", "left_anti").select("query_id", "word")


def query_word_vectors(query_words: DataFrame, vectors: DataFrame, dim: int = WORD_DIM) -> DataFrame:
    """Lookup restricted to valid vectors: ``(query_id, word, vec_id, vector)``."""
    return lookup_vectors(query_words, valid_vectors(vectors, dim))


def cosine_scores(query_words: DataFrame, vectors: DataFrame, dim: int = WORD_DIM) -> DataFrame:
    """``(query_id, vec_id, similarity)`` for every query with a vector and every valid row."""
    valid = valid_vectors(vectors, dim)
    queries = lookup_vectors(query_words, valid)
    scored = all_cosines(queries, valid, dim=dim, data_id="vec_id")
    return scored.select("query_id", F.col("id").alias("vec_id"), F.col("score").alias("similarity"))


def word_neighbor_report(query_words: DataFrame, vectors: DataFrame, k: int = 3,
                         dim: int = WORD_DIM, skip: int = 0) -> DataFrame:
    """``(query_id, query_word, rank, vec_id, word, similarity)``.

    Each query word's vector (its latest valid line) is scored against every
    valid row except that line itself. With ``skip`` greater than 0 the own
    line is not singled out; instead the first ``skip`` ranked rows are dropped
    (a positional rule: with duplicate vectors it can keep the own line and
    drop a copy) and ranks start again from 1.
    """
    valid = valid_vectors(vectors, dim)
    queries = lookup_vectors(query_words, valid).withColumnRenamed("vec_id", "own_id")
    if skip > 0:
        nn = nearest_neighbors(queries, valid, k=k + skip, dim=dim, metric="cosine",
                               data_id="vec_id")
        nn = nn.where(F.col("rank") > skip).withColumn("rank", F.col("rank") - skip)
    else:
        nn = nearest_neighbors(queries, valid, k=k, dim=dim, metric="cosine",
                               exclude_id="own_id", data_id="vec_id")
    words = valid.select(F.col("vec_id").alias("id"), "word")
    qw = queries.select("query_id", F.col("word").alias("query_word"))
    return (nn.join(qw, "query_id").join(words, "id")
            .select("query_id", "query_word", F.col("rank").cast("int"),
                    F.col("id").alias("vec_id"), "word", F.col("score").alias("similarity")))


def vector_query_neighbors(vector_queries: DataFrame, vectors: DataFrame, k: int = 3,
                           dim: int = WORD_DIM) -> DataFrame:
    """``(query_id, rank, vec_id, word, similarity)`` for every valid query vector."""
    valid = valid_vectors(vectors, dim)
    queries = valid_vectors(vector_queries, dim)
    nn = nearest_neighbors(queries, valid, k=k, dim=dim, metric="cosine", data_id="vec_id")
    words = valid.select(F.col("vec_id").alias("id"), "word")
    return nn.join(words, "id").select("query_id", F.col("rank").cast("int"),
                                       F.col("id").alias("vec_id"), "word",
                                       F.col("score").alias("similarity"))


def word_neighbor_graph(vectors: DataFrame, k: int = 3, dim: int = WORD_DIM) -> DataFrame:
    """``(vec_id, rank, neighbor_id, similarity)``: exact k-nearest-neighbour graph by cosine."""
    valid = vectors.where(is_valid_vector(F.col("vector"), dim))   # not widened, as all vectors may be shuffled
    queries = valid.select(F.col("vec_id").alias("query_id"), "vector",
                           F.col("vec_id").alias("own_id"))
    nn = nearest_neighbors(queries, valid, k=k, dim=dim, metric="cosine",
                           exclude_id="own_id", data_id="vec_id")
    return nn.select(F.col("query_id").alias("vec_id"), F.col("rank").cast("int"),
                     F.col("id").alias("neighbor_id"), F.col("score").alias("similarity"))


def nearest_word_report(vector_queries: DataFrame, vectors: DataFrame,
                        dim: int = WORD_DIM) -> DataFrame:
    """``(query_id, vec_id, word, distance)``: the nearest valid word vector by Euclidean distance."""
    valid = valid_vectors(vectors, dim)
    queries = valid_vectors(vector_queries, dim)
    nn = nearest_neighbors(queries, valid, k=1, dim=dim, metric="euclidean", data_id="vec_id")
    words = valid.select(F.col("vec_id").alias("id"), "word")
    return nn.join(words, "id").select("query_id", F.col("id").alias("vec_id"), "word",
                                       F.col("score").alias("distance"))


def rejected_query_vectors(vector_queries: DataFrame, dim: int = WORD_DIM) -> DataFrame:
    """``(query_id, dim)`` of query vectors that are not ``dim`` finite values."""
    return (vector_queries.where(~is_valid_vector(F.col("vector"), dim))
            .select("query_id", F.size("vector").cast("int").alias("dim")))


# ------------------------------------------------------------------ places


def distinct_places(places: DataFrame) -> DataFrame:
    """One row per place id with both coordinates, as ``(id, name, vector [easting, northing])``."""
    located = places.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    one = located.dropDuplicates(["place_id"])
    return one.select(F.col("place_id").alias("id"), "name",
                      F.array(F.col("easting").cast("double"),
                              F.col("northing").cast("double")).alias("vector"))


def nearest_place_report(point_queries: DataFrame, places: DataFrame) -> DataFrame:
    """``(query_id, place_id, name, distance)``: the nearest place to each query point."""
    pts = distinct_places(places)
    queries = point_queries.select("query_id", F.array(F.col("easting").cast("double"),
                                                       F.col("northing").cast("double")).alias("vector"))
    nn = nearest_points(queries, pts, k=1)
    return nn.join(pts.select("id", "name"), "id").select(
        "query_id", F.col("id").alias("place_id"), "name", F.col("score").alias("distance"))


def verify_place_labels(places: DataFrame) -> DataFrame:
    """``(place_id, name, nearest_id, nearest_name, is_error)`` against each place's nearest other place."""
    pts = materialize(distinct_places(places))   # read by the search and for the names of both places
    queries = pts.select(F.col("id").alias("query_id"), "vector", F.col("id").alias("own_id"))
    nn = nearest_points(queries, pts, k=1, exclude_id="own_id")
    names = pts.select("id", "name")
    return (nn.join(names.withColumnRenamed("id", "query_id"), "query_id")
            .join(names.select("id", F.col("name").alias("nearest_name")), "id")
            .select(F.col("query_id").alias("place_id"), "name", F.col("id").alias("nearest_id"),
                    "nearest_name", (F.col("name") != F.col("nearest_name")).alias("is_error")))


def verify_neighbors(found: DataFrame, expected: DataFrame) -> DataFrame:
    """``(query_id, got, expected, is_error)``: found labels against expected labels per query.

    ``found`` has ``(query_id, label)``, ``expected`` has ``(query_id,
    label)``. A full outer join keeps queries missing on either side; a row is
    correct only when both labels are present and exactly equal, so a missing
    answer or a missing expectation is an error.
    """
    f = found.select("query_id", F.col("label").alias("got"))
    e = expected.select("query_id", F.col("label").alias("expected"))
    return (f.join(e, "query_id", "full")
            .select("query_id", "got", "expected",
                    F.coalesce(F.col("got") != F.col("expected"), F.lit(True)).alias("is_error")))


def error_count(checked: DataFrame) -> DataFrame:
    """``(errors, checked)``: how many rows have ``is_error`` out of all rows."""
    return checked.agg(F.count_if("is_error").alias("errors"), F.count(F.lit(1)).alias("checked"))
