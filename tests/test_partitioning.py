"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from strata.operators import graph, hashing, search, trends, words
from strata.sources.follow import parse_follow_lines


@pytest.mark.parametrize("parts", [1, 7])
def test_results_ignore_partitioning(spark, sf001, parts):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet").repartition(parts)

    got = {
        "words": sorted(words.word_counts(words.counted_files(read("corpus_files"))).collect()),
        "degrees": sorted(graph.in_degrees(parse_follow_lines(read("follow_lines"))[0]).collect()),
        "registers": sorted(hashing.hll_registers(read("key_log"), "key").collect()),
        "slopes": sorted((r.station, r.n_obs, r.beta)
                         for r in trends.trend_slopes(read("station_readings")).collect()),
        "graph": sorted((r.vec_id, r["rank"], r.neighbor_id)
                        for r in search.word_neighbor_graph(read("word_vectors")).collect()),
    }
    base = {
        "words": sorted(words.word_counts(words.counted_files(
            spark.read.parquet(f"{sf001}/corpus_files.parquet"))).collect()),
        "degrees": sorted(graph.in_degrees(parse_follow_lines(
            spark.read.parquet(f"{sf001}/follow_lines.parquet"))[0]).collect()),
        "registers": sorted(hashing.hll_registers(
            spark.read.parquet(f"{sf001}/key_log.parquet"), "key").collect()),
        "slopes": sorted((r.station, r.n_obs, r.beta) for r in trends.trend_slopes(
            spark.read.parquet(f"{sf001}/station_readings.parquet")).collect()),
        "graph": sorted((r.vec_id, r["rank"], r.neighbor_id) for r in search.word_neighbor_graph(
            spark.read.parquet(f"{sf001}/word_vectors.parquet")).collect()),
    }
    # Slopes are sums of floating-point moments, so the order of partial sums
    # may move the last digits; everything else must match exactly.
    got_slopes, base_slopes = got.pop("slopes"), base.pop("slopes")
    assert [r[:2] for r in got_slopes] == [r[:2] for r in base_slopes]
    assert [r[2] for r in got_slopes] == pytest.approx([r[2] for r in base_slopes], rel=1e-9)
    assert got == base
