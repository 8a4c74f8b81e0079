"""Random-hyperplane locality-sensitive hashing for cosine similarity (Charikar, 2002).

A vector's signature records, for each of D random Gaussian hyperplanes, on
which side it lies (1 when the projection is positive, 0 otherwise, so a
zero projection gives 0). Each of L hash tables keys a vector by ``bits``
signature positions drawn at random (with replacement); vectors sharing a
table's key share a bucket there. Candidates for a query are the vectors
sharing any of its L buckets, ranked afterwards by exact cosine.

A near vector often misses a query's bucket by a plane that almost touches the
query. With ``probes`` above 1 each query also looks into the buckets across the
planes nearest to it (multi-probe search, Lv and others, 2007). Keys can then be
longer, so that far fewer vectors are candidates for the same recall.

The planes are one standard-normal draw of shape (D, dim) from NumPy's
``default_rng(seed)``; the positions are one integer draw of shape
(L, bits) from a second generator with the same seed. Both are kept on the
index object (``planes``, ``positions``), since NumPy does not promise the
same stream across versions.

Signatures and bucket keys are computed with Arrow UDFs (one matrix product
per batch); the index is a plain table ``(table_id, bucket, vec_id)``, and
probing is an equi-join on ``(table_id, bucket)`` with the small query side
broadcast, so a huge bucket is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.vectors import NearestSoFar, cosine, list_matrix, pair_cosine, row_norms
from strata.operators.common import ranked
from strata.session import ship_to_executors

# Query sides up to this many (query, table) rows are broadcast when probing.
BROADCAST_PROBE_ROWS = 2_000_000
# Query sides up to this many rows are scored in one pass over the vectors.
BROADCAST_QUERY_ROWS = 1 << 14
# Each step of that pass holds a (queries x vectors) boolean match matrix of about this many cells.
MATCH_CELLS = 1 << 21
# Neighbouring buckets lie across up to so many of the nearest planes.
NEAREST_PLANES = 10
MOST_CROSSED = 3


def _ship() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_to_executors(spark)


@dataclass
class HyperplaneIndex:
    """Parameters and random draws of a hyperplane LSH index."""

    dim: int
    n_planes: int = 64
    bits: int = 6
    tables: int = 16
    seed: int = 1234
    probes: int = 1
    planes: np.ndarray = field(init=False, repr=False)
    positions: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        if not 1 <= self.bits <= 62:
            raise ValueError("bits must be between 1 and 62 to pack a bucket key into a long")
        if not 1 <= self.probes <= len(self.crossings()):
            raise ValueError(f"probes must be between 1 and {len(self.crossings())} for {self.bits} bits")
        self.planes = np.random.default_rng(self.seed).standard_normal((self.n_planes, self.dim))
        self.positions = np.random.default_rng(self.seed).integers(
            0, self.n_planes, size=(self.tables, self.bits))

    def signature_bits(self, vectors: np.ndarray) -> np.ndarray:
        """(n, D) array of 0/1: the side of each plane."""
        return (vectors @ self.planes.T > 0).astype(np.int8)

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """(n, L) bucket keys: the sampled bits of each table packed into a long."""
        sig = self.signature_bits(vectors).astype(np.int64)
        weights = np.left_shift(np.int64(1), np.arange(self.bits, dtype=np.int64))
        return np.einsum("ntb,b->nt", sig[:, self.positions], weights)

    def crossings(self) -> np.ndarray:
        """(c, p) array of 0/1: the ways to cross up to three of a table's p nearest planes."""
        near = min(self.bits, NEAREST_PLANES)
        chosen = [c for n in range(min(near, MOST_CROSSED) + 1) for c in combinations(range(near), n)]
        ways = np.zeros((len(chosen), near), np.int64)
        for row, planes in enumerate(chosen):
            ways[row, list(planes)] = 1
        return ways

    def probe_keys(self, vectors: np.ndarray) -> np.ndarray:
        """(n, L, probes) keys of the buckets to search: each vector's own, then those across the nearest planes."""
        keys, ways = self.bucket_keys(vectors), self.crossings()
        distances = np.abs(vectors @ self.planes.T)
        found = np.empty((*keys.shape, self.probes), np.int64)
        for table, positions in enumerate(self.positions):
            here = distances[:, positions]
            nearest = np.argsort(here, axis=1, kind="stable")[:, :ways.shape[1]]
            cost = np.take_along_axis(here, nearest, axis=1) ** 2 @ ways.T
            cost[:, 0] = -1
            cheapest = np.argsort(cost, axis=1, kind="stable")[:, :self.probes]
            flips = np.left_shift(np.int64(1), nearest) @ ways.T
            found[:, table] = keys[:, table, None] ^ np.take_along_axis(flips, cheapest, axis=1)
        return found

    # ---------------------------------------------------------------- columns

    def signature(self, vector):
        """Column: ``array<tinyint>`` signature of a valid ``array<double>`` vector."""
        _ship()
        index = self

        @F.arrow_udf("array<tinyint>")
        def hyperplane_signature(v: pa.Array) -> pa.Array:
            bits = index.signature_bits(list_matrix(v, index.dim))
            offsets = np.arange(0, bits.size + 1, index.n_planes, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(bits.ravel(), pa.int8()))

        return hyperplane_signature(vector)

    def buckets(self, vector):
        """Column: ``array<long>`` of the L bucket keys of a valid vector."""
        _ship()
        index = self

        @F.arrow_udf("array<long>")
        def bucket_keys(v: pa.Array) -> pa.Array:
            keys = index.bucket_keys(list_matrix(v, index.dim))
            offsets = np.arange(0, keys.size + 1, index.tables, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel(), pa.int64()))

        return bucket_keys(vector)

    def probed(self, vector):
        """Column: ``array<long>`` of the keys to search for a valid vector, ``probes`` for each table in turn."""
        _ship()
        index = self

        @F.arrow_udf("array<long>")
        def probe_keys(v: pa.Array) -> pa.Array:
            keys = index.probe_keys(list_matrix(v, index.dim))
            offsets = np.arange(0, keys.size + 1, index.tables * index.probes, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel(), pa.int64()))

        return probe_keys(vector)


def hyperplane_signatures(vectors: DataFrame, index: HyperplaneIndex,
                          vector: str = "vector") -> DataFrame:
    """Add ``signature`` (``array<tinyint>``, one bit per plane); a map, no shuffle."""
    return vectors.withColumn("signature", index.signature(F.col(vector)))


def lsh_index(vectors: DataFrame, index: HyperplaneIndex, id_col: str = "vec_id",
              vector: str = "vector") -> DataFrame:
    """``(table_id, bucket, vec_id)``: every vector filed in each of the L tables."""
    return vectors.select(F.col(id_col).alias("vec_id"),
                          F.posexplode(index.buckets(F.col(vector))).alias("table_id", "bucket")
                          ).select(F.col("table_id").cast("int"), "bucket", "vec_id")


def lsh_candidates(queries: DataFrame, table: DataFrame, index: HyperplaneIndex,
                   query_id: str = "query_id", vector: str = "vector") -> DataFrame:
    """``(query_id, vec_id)``: distinct vectors in at least one bucket that each query searches."""
    probes = queries.select(F.col(query_id).alias("query_id"),
                            F.posexplode(index.probed(F.col(vector))).alias("at", "bucket")
                            ).select("query_id", F.floor(F.col("at") / index.probes).cast("int").alias("table_id"), "bucket")
    n_probes = probes.count()
    side = F.broadcast(probes) if n_probes <= BROADCAST_PROBE_ROWS else probes
    return table.join(side, ["table_id", "bucket"]).select("query_id", "vec_id").distinct()


def _fits(queries: DataFrame) -> bool:
    """Whether the query side is small enough to collect (a bounded count)."""
    return queries.limit(BROADCAST_QUERY_ROWS + 1).count() <= BROADCAST_QUERY_ROWS


def lsh_neighbors_streamed(queries: DataFrame, vectors: DataFrame, index: HyperplaneIndex,
                           k: int | None = 3, exclude_id: str | None = None) -> DataFrame:
    """``lsh_neighbors`` in one pass over the vectors, for a query side that fits in memory.

    The queries' vectors and the keys they search are broadcast; each Arrow
    batch of vectors computes its own keys, keeps the rows in a bucket that a
    query searches in any table, and scores those pairs by exact cosine. Only
    the best ``k`` of each query leave the task (all candidates without ``k``);
    one shuffle by query ranks them. No index table is built and no vector is
    shuffled.
    """
    spark = vectors.sparkSession
    if not _fits(queries):
        raise ValueError(f"more than {BROADCAST_QUERY_ROWS} queries; use lsh_neighbors with an index")
    _ship()
    cols = [F.col("query_id").alias("qid"), F.col("vector").alias("qvec")]
    cols.append((F.col(exclude_id) if exclude_id else F.lit(None).cast("long")).alias("qex"))
    tbl = queries.select(*cols).toArrow()
    marker = np.iinfo(np.int64).min
    q_ids = np.asarray(tbl.column("qid").to_numpy(zero_copy_only=False), np.int64)
    q_mat = list_matrix(tbl.column("qvec"), index.dim)
    q_ex = np.asarray(tbl.column("qex").fill_null(marker).to_numpy(zero_copy_only=False), np.int64)
    wanted = index.probe_keys(q_mat) if len(q_ids) else np.zeros((0, index.tables, index.probes), np.int64)
    by_table = [wanted[:, t].ravel() for t in range(index.tables)]
    orders = [np.argsort(keys, kind="stable") for keys in by_table]
    key_type = np.int32 if index.bits < 32 else np.int64
    q_keys = [(keys[order].astype(key_type), (order // index.probes).astype(np.int32)) for keys, order in zip(by_table, orders)]
    bc = spark.sparkContext.broadcast((q_ids, q_mat, q_ex, q_keys))

    def matches(batches):
        """Query row, id and vector of each candidate pair, for a few vectors at a time."""
        qi, _, qx, qk = bc.value
        step = max(1, MATCH_CELLS // max(len(qi), 1))
        for b in batches:
            ids, vectors_ = np.asarray(b.column(0).to_numpy(zero_copy_only=False), np.int64), list_matrix(b.column(1), index.dim)
            for lo in range(0, len(ids) if len(qi) else 0, step):
                d_ids, d_mat = ids[lo:lo + step], vectors_[lo:lo + step]
                d_keys = index.bucket_keys(d_mat)
                shared = np.zeros((len(qi), len(d_ids)), dtype=bool)
                for t, (keys, owner) in enumerate(qk):
                    wanted_keys = d_keys[:, t].astype(keys.dtype)
                    first = np.searchsorted(keys, wanted_keys, "left")
                    n = np.searchsorted(keys, wanted_keys, "right") - first
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    shared[owner[np.repeat(first, n) + within], np.repeat(np.arange(len(n)), n)] = True
                shared &= qx[:, None] != d_ids[None, :]
                rows, cols_ = np.nonzero(shared)
                for at in range(0, len(rows), MATCH_CELLS // 16):
                    part = cols_[at:at + MATCH_CELLS // 16]
                    yield rows[at:at + MATCH_CELLS // 16], d_ids[part], d_mat[part], row_norms(d_mat)[part]

    def score(batches):
        qi, qm, qx, _ = bc.value
        if k is not None:
            nearest = NearestSoFar(qi, qm, k, "cosine", qx)
            for pairs in matches(batches):
                nearest.add_pairs(*pairs)
            found = [nearest.result()[:3]]
        else:
            qn = row_norms(qm)
            found = ((qi[rows], d_ids, pair_cosine(qm[rows], d, qn[rows], dn)) for rows, d_ids, d, dn in matches(batches))
        for q_found, d_found, sims in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(q_found, pa.int64()), pa.array(d_found, pa.int64()), pa.array(sims, pa.float64())],
                schema=pa.schema([("query_id", pa.int64(), False), ("vec_id", pa.int64(), False),
                                  ("similarity", pa.float64(), False)]))

    schema = "query_id long, vec_id long, similarity double"
    scored = vectors.select("vec_id", "vector").mapInArrow(score, schema)
    order = [F.col("similarity").desc(), F.col("vec_id").asc()]
    out = ranked(scored, ["query_id"], order, k if k is not None else 1 << 62)
    return out.select("query_id", F.col("rank").cast("int"), "vec_id", "similarity")


def lsh_neighbors(queries: DataFrame, vectors: DataFrame, table: DataFrame | None,
                  index: HyperplaneIndex, k: int | None = 3,
                  exclude_id: str | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, similarity)``: candidates ranked by exact cosine.

    ``queries`` has ``(query_id, vector)`` and optionally ``exclude_id`` (a
    vec_id the query must not return, such as its own line). ``k=None``
    keeps every candidate. With no candidate a query has no row. A query
    side of at most ``BROADCAST_QUERY_ROWS`` rows is answered in one pass
    (``lsh_neighbors_streamed``); larger ones probe the index ``table`` (built
    here when None) with a join.
    """
    if _fits(queries):
        return lsh_neighbors_streamed(queries, vectors, index, k, exclude_id)
    if table is None:
        table = lsh_index(vectors, index)
    cand = lsh_candidates(queries, table, index)
    qcols = [F.col("query_id"), F.col("vector").alias("qvec")]
    if exclude_id:
        qcols.append(F.col(exclude_id).alias("_own"))
    q = queries.select(*qcols)
    # Candidates hold at most one row per (query, vector) pair that shares a
    # bucket; query vectors join by id.
    scored = (cand.join(vectors.select("vec_id", F.col("vector").alias("dvec")), "vec_id")
              .join(q, "query_id"))
    if exclude_id:
        scored = scored.where(F.col("_own").isNull() | (F.col("vec_id") != F.col("_own")))
    scored = scored.select("query_id", "vec_id", cosine("qvec", "dvec").alias("similarity"))
    order = [F.col("similarity").desc(), F.col("vec_id").asc()]
    if k is None:
        k = 1 << 62
    out = ranked(scored, ["query_id"], order, k)
    return out.select("query_id", F.col("rank").cast("int"), "vec_id", "similarity")
