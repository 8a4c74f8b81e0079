"""Line deduplication against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strata.llm import line_dedup
from strata.llm.frames import rows_filtered_before_joins, settings, text_key
from tests.llm.texts import DOCUMENTS, changed, odd_rows, prose

SPACE = r"[\x20\x09-\x0D]+"


def plain_kept(texts: list[tuple[int, str]], similarity: float) -> dict[int, str]:
    seen: list[set] = []
    kept = {}
    for key, text in sorted(texts):
        rest = []
        for line in text.split("\n"):
            words = {w for w in re.split(SPACE, line) if w}
            if not words or not any(len(words & s) >= similarity * len(words | s) - 1e-9 for s in seen):
                rest.append(line)
            if words:
                seen.append(words)
        kept[key] = "\n".join(rest)
    return kept


@pytest.mark.parametrize("similarity", [0.8, 0.5, 1.0])
def test_similar_lines_go(spark, similarity):
    base = prose(3, 400)
    texts = [base, changed(base, 12), prose(4, 200), base + "\n\n" + prose(5, 60), "the of and\nof and the\n \nthe of\nnew", ""]
    texts += ["\n".join(" ".join(line.split()[::-1]) for line in base.split("\n")), changed(base, 40)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, repeated_lines long").repartition(3)
    found = line_dedup.without_repeated_lines(docs, similarity=similarity)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == plain_kept(rows, similarity)


def test_odd_rows_stay_rows(spark):
    content = odd_rows()
    docs = spark.createDataFrame(content, DOCUMENTS)
    found = line_dedup.without_repeated_lines(docs)
    assert found.count() == len(content)
    assert found.where(F.col("text").isNull()).count() == sum(r[1] is None for r in content)
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_leaders_settle_most_of_a_large_group(spark):
    base = prose(7, 60).replace("\n", " ").split()
    lines = [" ".join(w for at, w in enumerate(base) if at not in (i % 60, i * 7 % 60)) + f" new{i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    firsts = line_dedup.distinct_lines(docs, "text", 0.8)
    smallest = firsts.select(F.size(F.array_distinct("smallest")).alias("n")).agg(F.avg("n")).first()[0]
    assert smallest > 2.5
    sets = firsts.withColumn("id", F.col("place.doc_id"))
    assert line_dedup.leader_candidates(sets, 0.8).select("later").distinct().count() > 280


def test_only_texts_asked_for_are_shuffled(spark, tmp_path, capsys):
    spark.range(50).selectExpr("id AS doc_id", "'line ' || id AS text").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    (docs.where("doc_id < 3").select(text_key("text", "doc_id").alias("doc"), F.array("doc_id").alias("asked"))
     .write.parquet(f"{tmp_path}/asked"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), rows_filtered_before_joins(spark):
        found = line_dedup.texts_asked(docs, spark.read.parquet(f"{tmp_path}/asked"), "text")
        assert found.count() == 3
        found.explain()
    assert "might_contain" in capsys.readouterr().out


def test_rows_of_prefix_words_are_narrow(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (2, "a b c d f"), (1, "g h i j k")], "doc_id long, text string")
    sets = line_dedup.numbered(line_dedup.distinct_lines(docs, "text", 0.6)).localCheckpoint()
    assert [r[0] for r in sets.orderBy("id").select("place.doc_id").collect()] == [1, 2, None]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = line_dedup.similar_candidates(sets, sets.select("id").limit(0), 0.6)
        assert found.count() == 1
    joined = found._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    assert "packed" in joined.split("\n")[1] and "open" not in joined.split("\n")[1].split(" AS packed")[-1]
