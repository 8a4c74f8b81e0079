"""Repeated passages and byte strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import anchors, byte_repeats, passages, transforms
from strata.llm.transforms import merged_intervals, sorted_shard
from tests.llm.texts import DOCUMENTS, changed, odd_rows, prose


def plain_passages(texts: list[str], window: int) -> list[tuple[int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        found.append((len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("window", [35, 12])
def test_repeated_passages_go_everywhere(spark, window):
    content = odd_rows() + [(100 + i, changed(prose(50, 700), i * 5), None, None, None) for i in range(8)]
    docs = spark.createDataFrame(content, DOCUMENTS).repartition(3)
    results = passages.without_repeated_passages(anchors.distinct_texts(docs), window)
    found = anchors.for_each_document(docs, results).collect()
    got = sorted((r["doc_id"] is not None, r["doc_id"] or 0, sum(s["length"] for s in r["spans"]), r["kept"]) for r in found)
    plain = plain_passages([r[1] for r in content], window)
    assert got == sorted((r[0] is not None, r[0] or 0, *p) for r, p in zip(content, plain))
    assert passages.without_repeated_passages(anchors.distinct_texts(docs.limit(0)), window).count() == 0


def test_merged_transforms_find_equal_prefixes():
    draw = random.Random(8)
    strings = [bytes(draw.choice(b"ab\x00") for _ in range(draw.randint(0, 30))) for _ in range(40)]
    starts = [sum(len(s) + 1 for s in strings[:i]) for i in range(len(strings))]
    shards = [sorted_shard(strings[a:a + 10], starts[a]) for a in range(0, 40, 10)]
    place, interval = merged_intervals(shards, 5)
    groups: dict[int, set[bytes]] = {}
    whole = 0
    for at, group in zip(place, interval):
        string = max(i for i, s in enumerate(starts) if s <= at)
        prefix = strings[string][at - starts[string]:][:5]
        if len(prefix) == 5:
            groups.setdefault(group, set()).add(prefix)
            whole += 1
    assert all(len(prefixes) == 1 for prefixes in groups.values())
    assert len(groups) == len({p for prefixes in groups.values() for p in prefixes}) < whole


def test_settled_entries_leave_the_merge(monkeypatch):
    """Only what still repeats is put in order again, in few rounds, so that long common prefixes stay cheap."""
    sizes = []

    def counted(order, rank, open_at, rest, refine=transforms.refined):
        sizes.append(len(open_at))
        return refine(order, rank, open_at, rest)

    draw = random.Random(3)
    strings = [bytes(draw.randrange(200) for _ in range(300)) for _ in range(20)]
    strings.append(strings[0][50:200] + b"!")
    shards = [sorted_shard(strings[:10], 0), sorted_shard(strings[10:], 3010)]
    monkeypatch.setattr(transforms, "refined", counted)
    place, interval = merged_intervals(shards, 100)
    assert len(sizes) <= 7 and max(sizes) <= 2 * 150
    assert len(place) == len(set(place)) == sum(len(s) + 1 for s in strings)
    assert len(set(interval)) == len(place) - 51


def plain_bytes(rows: list[tuple[int, bytes]], length: int) -> dict[int, tuple[int, bytes]]:
    seen: dict[bytes, int] = {}
    found = {}
    for key, data in sorted(rows):
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.setdefault(data[i:i + length], key)
        found[key] = len(gone), bytes(b for i, b in enumerate(data) if i not in gone)
    return found


@pytest.mark.parametrize("length", [100, 40])
def test_only_first_byte_strings_stay(spark, length, monkeypatch):
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", 3000)
    monkeypatch.setattr(byte_repeats, "MERGED_BYTES", 20_000)
    texts = [r[1] for r in odd_rows()] + [changed(prose(60, 500), i * 4) for i in range(8)] + ["x" * 101, "ab" * 200]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    results = byte_repeats.without_repeated_bytes(anchors.distinct_texts(docs), length).withColumn(
        "n_removed", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]))
    whole = {"n_removed": F.col("n_bytes"), "kept": F.lit(b"")}
    found = byte_repeats.for_each_copy(docs, results, whole, length=length).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == plain_bytes(
        [(i, (t or "").encode()) for i, t in enumerate(texts)], length)


def test_odd_rows_keep_their_number(spark):
    docs = spark.createDataFrame(odd_rows(), DOCUMENTS)
    results = byte_repeats.without_repeated_bytes(anchors.distinct_texts(docs))
    assert byte_repeats.for_each_copy(docs, results, {"kept": F.lit(b"")}).count() == docs.count()
    assert byte_repeats.without_repeated_bytes(anchors.distinct_texts(docs.limit(0))).count() == 0


@pytest.fixture()
def common_parts(spark, monkeypatch):
    """Invented texts that share one line and, every third, a long passage; groups and batches are kept small."""
    monkeypatch.setattr(anchors, "MOST_REGIONS", 20)
    monkeypatch.setattr(anchors, "REGIONS_AT_ONCE", 30)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    line = "\nAll rights to the harbour lantern belong to the old bridge keepers.\n"
    yield [prose(200 + i, 45) + line + (prose(9, 70) if i % 3 == 0 else "") + prose(400 + i, 45) for i in range(90)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_windows_around_common_anchors_are_spread(spark, common_parts):
    texts = anchors.distinct_texts(spark.createDataFrame(list(enumerate(common_parts)), "doc_id long, text string"))
    for units, window, gram in ((byte_repeats.byte_units, 100, 16), (passages.word_units, 35, 8)):
        regions = anchors.shared_regions(texts, units, window, gram, lambda _, found: [b""] * len(found.start))
        held = regions.where("other IS NULL").groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        met = regions.where("other IS NOT NULL").groupBy("anchor").agg(F.count("*").alias("n"), F.countDistinct("key").alias("texts"))
        assert held <= 20 and met.count() > 100 and met.where("n > texts").count() == 0


def test_repeats_around_common_anchors(spark, common_parts):
    docs = spark.createDataFrame(list(enumerate(common_parts)), "doc_id long, text string").repartition(3)
    found = anchors.for_each_document(docs, passages.without_repeated_passages(anchors.distinct_texts(docs))).collect()
    assert [(sum(s["length"] for s in r["spans"]), r["kept"]) for r in sorted(found, key=lambda r: r["doc_id"])] == plain_passages(common_parts, 35)
    rows = byte_repeats.for_each_copy(docs, byte_repeats.without_repeated_bytes(anchors.distinct_texts(docs)), {"kept": F.lit(b"")}).collect()
    plain = plain_bytes([(i, t.encode()) for i, t in enumerate(common_parts)], 100)
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {i: kept for i, (_, kept) in plain.items()}
