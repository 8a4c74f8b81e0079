"""Vector column expressions and the NumPy kernel behind exact nearest-neighbour search.

Column expressions (built-in higher-order functions, evaluated in the JVM)
check and normalise ``array<double>`` columns. The kernel scores a block of
query vectors against a block of data vectors and keeps the top k per query.
It ranks with one matrix product and then recomputes the scores of the few
surviving candidates pair by pair, so the reported values and the tie order
(best score first, then the smaller id) do not depend on how BLAS blocked the
product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double_vector(c: Column | str) -> Column:
    """Widen an array of floats (or numbers) to ``array<double>``."""
    return _col(c).cast("array<double>")


def all_finite(c: Column | str) -> Column:
    """True when no element is null, NaN or infinite.

    Built-ins only, so the check stays in generated code: Spark orders NaN
    above every number, so ``array_max`` is NaN when any element is, and
    infinities show up as the maximum or minimum. An empty array passes.
    """
    v = _col(c)
    top, bottom = F.array_max(v), F.array_min(v)
    no_nulls = F.size(F.array_compact(v)) == F.size(v)
    finite = ~F.isnan(top) & (top < F.lit(float("inf"))) & (bottom > F.lit(float("-inf")))
    return no_nulls & F.coalesce(finite, F.lit(True))


def is_valid_vector(c: Column | str, dim: int) -> Column:
    """Exactly ``dim`` values, all finite."""
    v = _col(c)
    return (F.size(v) == dim) & all_finite(v)


def l2_norm(c: Column | str) -> Column:
    """Euclidean length, summed in double in element order."""
    v = as_double_vector(c)
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def normalize(c: Column | str) -> Column:
    """Scale to unit length; a zero vector stays all zeros, NaN propagates."""
    v = as_double_vector(c)
    n = l2_norm(v)
    return F.when(n == 0.0, F.transform(v, lambda x: x * F.lit(0.0))).otherwise(
        F.transform(v, lambda x: x / n))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(as_double_vector(a), as_double_vector(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column | str, b: Column | str) -> Column:
    """dot(a, b) / (|a| |b|), and 0 when either vector is zero."""
    na, nb = l2_norm(a), l2_norm(b)
    return F.when((na == 0.0) | (nb == 0.0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


# ---------------------------------------------------------------- kernels

def list_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """An Arrow list array of equal-length numeric lists as an (n, dim) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    flat = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(len(arr), dim)


def row_norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt(np.sum(m * m, axis=1))


def pair_cosine(q: np.ndarray, d: np.ndarray, qn: np.ndarray, dn: np.ndarray) -> np.ndarray:
    """Row-wise cosine of aligned rows: dot / (|q| |d|), 0 where a norm is 0."""
    dots = np.sum(q * d, axis=1)
    den = qn * dn
    out = np.zeros(len(dots), dtype=np.float64)
    nz = den != 0.0
    out[nz] = dots[nz] / den[nz]
    return out


def pair_distance(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Row-wise Euclidean distance of aligned rows, from the differences."""
    diff = q - d
    return np.sqrt(np.sum(diff * diff, axis=1))


def top_k_block(q_ids: np.ndarray, q: np.ndarray, d_ids: np.ndarray, d: np.ndarray,
                k: int, metric: str, q_exclude: np.ndarray | None = None,
                chunk_cells: int = 1 << 22):
    """Top k data rows per query row within one block.

    metric ``cosine`` ranks by similarity (largest first), ``euclidean`` by
    distance (smallest first); ties go to the smaller data id. A query never
    matches the data row whose id equals its ``q_exclude`` value. Returns
    arrays (query_id, data_id, score, rank) with rank counted from 1.
    """
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64),
             np.zeros(0, np.int32))
    nq, nd = len(q_ids), len(d_ids)
    if nq == 0 or nd == 0 or k <= 0:
        return empty
    cosine_metric = metric == "cosine"
    if not cosine_metric and metric != "euclidean":
        raise ValueError(f"unknown metric {metric!r}")
    dn = row_norms(d)
    if q_exclude is not None:
        # Column index of each query's excluded id (-1 when absent), by binary search.
        by_id = np.argsort(d_ids, kind="stable")
        at = np.searchsorted(d_ids[by_id], q_exclude)
        at_ok = at < nd
        excl_col = np.full(len(q_exclude), -1, dtype=np.int64)
        hit = at_ok.copy()
        hit[at_ok] = d_ids[by_id[at[at_ok]]] == q_exclude[at_ok]
        excl_col[hit] = by_id[at[hit]]
    if cosine_metric:
        d_unit = np.divide(d, dn[:, None], out=np.zeros_like(d), where=dn[:, None] != 0)
    else:
        d_sq = dn * dn
        d_sq_max = float(d_sq.max())
    low_dim = d.shape[1] <= 4
    step = max(1, chunk_cells // nd)
    outs = []
    for lo in range(0, nq, step):
        hi = min(nq, lo + step)
        qc = q[lo:hi]
        qn = row_norms(qc)
        # cost: smaller is better (negated cosine, or squared distance).
        if cosine_metric:
            q_unit = np.divide(qc, qn[:, None], out=np.zeros_like(qc), where=qn[:, None] != 0)
            cost = -(q_unit @ d_unit.T)
            tol = 1e-9
        elif low_dim:
            # Few dimensions: squared differences directly, exact and cheaper than a product.
            cost = np.square(qc[:, 0:1] - d[None, :, 0])
            for j in range(1, d.shape[1]):
                diff = qc[:, j:j + 1] - d[None, :, j]
                cost += diff * diff
            tol = 1e-12 * (float((qn * qn).max()) + d_sq_max) + 1e-12
        else:
            cost = (qn * qn)[:, None] + d_sq[None, :] - 2.0 * (qc @ d.T)
            tol = 1e-9 * (float((qn * qn).max()) + d_sq_max) + 1e-12
        if q_exclude is not None:
            rows_x = np.flatnonzero(excl_col[lo:hi] >= 0)
            cost[rows_x, excl_col[lo:hi][rows_x]] = np.inf
        kk = min(k, nd)
        if kk == 1:
            kth = cost.min(axis=1)
        else:
            kth = np.partition(cost, kk - 1, axis=1)[:, kk - 1]
        cand = (cost <= (kth + tol)[:, None]) & (cost < np.inf)
        rows, cols = np.nonzero(cand)
        if len(rows) == 0:
            continue
        qa, da = qc[rows], d[cols]
        if cosine_metric:
            exact = pair_cosine(qa, da, qn[rows], dn[cols])
            order = np.lexsort((d_ids[cols], -exact, rows))
        else:
            exact = pair_distance(qa, da)
            order = np.lexsort((d_ids[cols], exact, rows))
        rows_s, cols_s, exact_s = rows[order], cols[order], exact[order]
        starts = np.r_[0, np.flatnonzero(np.diff(rows_s)) + 1]
        run_start = np.repeat(starts, np.diff(np.r_[starts, len(rows_s)]))
        rank = np.arange(len(rows_s)) - run_start + 1
        keep = rank <= k
        outs.append((q_ids[lo:hi][rows_s[keep]], d_ids[cols_s[keep]], exact_s[keep],
                     rank[keep].astype(np.int32)))
    if not outs:
        return empty
    return tuple(np.concatenate([o[i] for o in outs]) for i in range(4))


class NearestSoFar:
    """The top k data rows of each query, over blocks of data that come one after the other.

    A matrix product in single precision gives an upper bound of every score. Only pairs whose bound reaches the
    query's k-th best score so far are scored in double, so most of the data costs the product and one comparison.
    Order, ties and ``q_exclude`` are those of ``top_k_block``.
    """

    def __init__(self, q_ids: np.ndarray, q: np.ndarray, k: int, metric: str, q_exclude: np.ndarray,
                 queries_at_once: int = 1024, rows_at_once: int = 1024, pairs_at_once: int = 1 << 17):
        if metric not in ("cosine", "euclidean"):
            raise ValueError(f"unknown metric {metric!r}")
        self.ids, self.q, self.k, self.exclude = q_ids, q, k, q_exclude
        self.cosine, self.norms = metric == "cosine", row_norms(q)
        self.steps = queries_at_once, rows_at_once, pairs_at_once
        self.cost = np.full((len(q), k), np.inf)
        self.found = np.full((len(q), k), np.iinfo(np.int64).max)
        self.least = np.full(len(q), -np.inf)

    def _sides(self, q: np.ndarray, qn: np.ndarray, d: np.ndarray, dn: np.ndarray):
        """Two matrices whose product bounds the scores from above, and by how much at most per query.

        Euclidean scores are q.d - |d|^2 / 2, which is largest for the nearest row.
        """
        if self.cosine:
            q, d = (np.divide(m, n[:, None], out=np.zeros_like(m), where=n[:, None] != 0) for m, n in ((q, qn), (d, dn)))
            qn, dn = np.ones(len(q)), np.ones(len(d))
        top = max(qn.max(), dn.max())
        kind = np.float32 if q.shape[1] > 4 and top < 1e15 else np.float64
        unit = 2 * (q.shape[1] + 8) * float(np.finfo(kind).eps)
        half = 0.0 if self.cosine else dn * dn / 2
        left = np.column_stack([q, qn, np.ones(len(q))])
        right = np.column_stack([d, unit * dn, unit * dn * dn - half + 1e-30])
        return left.astype(kind), right.astype(kind), 4 * unit * (qn + dn.max()) * dn.max() + 4e-30, unit * qn * qn + 1e-30

    def add(self, d_ids: np.ndarray, d: np.ndarray) -> None:
        """Take a block of data rows into account."""
        many_q, many_d, pairs = self.steps
        for at in range(0, len(d) if self.k > 0 else 0, many_d):
            ids, rows = d_ids[at:at + many_d], d[at:at + many_d]
            norms = row_norms(rows)
            for lo in range(0, len(self.q), many_q):
                part = slice(lo, lo + many_q)
                left, right, slack, rounding = self._sides(self.q[part], self.norms[part], rows, norms)
                bound = left @ right.T
                least = self.least[part] - rounding
                fresh, wanted = np.flatnonzero(np.isneginf(least)), self.k + 1
                if len(fresh) and wanted < len(rows):
                    # One more than k, as the row that a query leaves out may be among them.
                    kth = np.partition(bound[fresh], len(rows) - wanted, axis=1)[:, len(rows) - wanted]
                    least[fresh] = kth - slack[fresh]
                hit = np.flatnonzero(bound >= np.nextafter(least.astype(bound.dtype), bound.dtype.type(-np.inf))[:, None])
                for start in range(0, len(hit), pairs):
                    row, col = np.divmod(hit[start:start + pairs], len(rows))
                    self.add_pairs(row + lo, ids[col], rows[col], norms[col])

    def add_pairs(self, row: np.ndarray, ids: np.ndarray, d: np.ndarray, dn: np.ndarray) -> None:
        """Take single pairs into account: a query's row with a data row's id, vector and norm."""
        cost = -pair_cosine(self.q[row], d, self.norms[row], dn) if self.cosine else pair_distance(self.q[row], d)
        better = (cost <= self.cost[row, -1]) & (ids != self.exclude[row])
        row, ids, cost = row[better], ids[better], cost[better]
        if not len(row):
            return
        changed = np.unique(row)
        row = np.r_[row, np.repeat(changed, self.k)]
        ids, cost = np.r_[ids, self.found[changed].ravel()], np.r_[cost, self.cost[changed].ravel()]
        order = np.lexsort((ids, cost, row))
        first = np.searchsorted(row[order], changed)
        best = order[first[:, None] + np.arange(self.k)]
        self.found[changed], self.cost[changed] = ids[best], cost[best]
        last = self.cost[changed, -1]
        self.least[changed] = -last if self.cosine else (self.norms[changed] ** 2 - last ** 2) / 2

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Arrays (query_id, data_id, score, rank) with rank counted from 1."""
        row, place = np.nonzero(self.cost < np.inf)
        cost = self.cost[row, place]
        return self.ids[row], self.found[row, place], 0.0 - cost if self.cosine else cost, (place + 1).astype(np.int32)
