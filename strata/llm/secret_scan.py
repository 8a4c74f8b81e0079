"""Secret scans: find credentials and tell widely copied examples from live-looking ones.

Assignments, access keys and long hexadecimal runs are always reported. Other random-looking
tokens are reported only when few owners have them: a string that many repositories and
owners share is an example out of some manual, one that stays with its owner may work.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.frames import written_once

KINDS = ("assign", "access", "hex", "opaque")
ASSIGNMENT = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST_VALUE = 6
COPIED_BY = 3

FOUND_SCHEMA = "array<struct<start:int,kind:int,end:int,secret:long>>"


def looks_random(token: str) -> bool:
    """Upper case, lower case and at least three digits, with few characters repeated."""
    return (not token.isupper() and not token.islower() and sum(c.isdigit() for c in token) >= 3
            and any(c.isalpha() for c in token) and 2 * len(set(token)) >= min(len(token), 40))


def secrets_in(text: str | None) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of each candidate, by start and then kind; kinds index ``KINDS``."""
    text = text or ""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX_RUN.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = furthest = 0
    for m in OPAQUE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            furthest = max(furthest, taken[at][1])
            at += 1
        if furthest <= m.start() and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def candidates(text: str) -> Column:
    """The candidates of each text, with a hash in place of the value."""
    @F.arrow_udf(FOUND_SCHEMA)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"start": s, "kind": k, "end": e, "secret": xxh64_intdigest(value.encode()) - (1 << 63)}
                 for s, k, e, value in secrets_in(text.as_py())] for text in texts]
        kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return found(F.col(text))


def owned_secrets(docs: DataFrame, repository: str = "source", owner: str = "source",
                  copied_by: int = COPIED_BY) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs(doc_id, text, ...)``.

    Each secret has its span in characters, its ``kind``, and ``copied``: whether at least
    ``copied_by`` distinct repositories or owners hold the same value. Copied opaque tokens are
    left out. Null texts hold none; a null repository or owner counts as one of its own; repeated
    rows are reported each but count once as owners.
    """
    read = written_once(docs.select(
        "doc_id", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), candidates("text").alias("found"))
        .withColumn("row", F.monotonically_increasing_id()))
    each = read.select("row", "repository", "owner", F.explode("found").alias("at"))
    spread = (each.select("at.secret", "repository", "owner").distinct().groupBy("secret")
              .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    copied = written_once(spread.where(F.greatest("repositories", "owners") >= copied_by).select("secret"))
    judged = (each.select("row", "at", F.col("at.secret").alias("secret"))
              .join(copied.withColumn("copied", F.lit(True)), "secret", "left")
              .withColumn("copied", F.coalesce("copied", F.lit(False)))
              .where(~F.col("copied") | (F.col("at.kind") < KINDS.index("opaque"))))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("at.kind") + 1)
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "at.start", F.col("at.kind").alias("rank"), "at.end", kind.alias("kind"), "copied"))).alias("secrets"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,copied:boolean>>")
    return (read.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("secrets", none).alias("secrets")))
