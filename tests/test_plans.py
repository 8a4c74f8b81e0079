"""Physical-plan guards: built-in expressions where promised, never a cross join."""

from __future__ import annotations

import pytest

from strata.plans import climate, corpus, follows, keys, rentals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JVM_ONLY = [
    rentals.rental_report, rentals.busiest_hours_by_system, rentals.daily_rental_totals,
    rentals.daily_means_by_month, rentals.hourly_profile_by_daytype,
    corpus.corpus_word_report, corpus.document_word_counts, corpus.word_counts,
    corpus.merge_word_counts, corpus.document_checksums, corpus.top_words_by_folder,
    follows.malformed_follow_lines, follows.out_degrees, follows.follow_edges, follows.in_degrees,
    follows.top_followed, follows.in_degree_distribution, follows.out_degree_distribution,
    follows.out_degree_report, follows.in_degree_report, follows.in_degree_report_listed,
    climate.julian_days, climate.trend_slopes, climate.decade_differences,
    climate.station_decade_means, climate.climate_slope_report, climate.climate_decade_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_table_jobs(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(climate.decade_differences(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters: [IsNotNull(tavg)" in plan
    assert "GreaterThanOrEqual(date,1910-01-01)" in plan and "LessThanOrEqual(date,2019-12-31)" in plan
    assert "ReadSchema: struct<station:string,date:date,tavg:double>" in plan
    words = _plan(corpus.word_counts(spark, sf001))
    assert "StringEndsWith(path,.txt)" in words


@pytest.mark.parametrize("query", [rentals.busiest_hours_by_system, corpus.top_words_by_folder],
                         ids=lambda f: f.__name__)
def test_group_top_k_limits_before_the_shuffle(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [keys.hash_histogram, keys.hll_registers, keys.hll_distinct,
                                   keys.bucket_quality_by_source, keys.daily_distinct_keys,
                                   corpus.vocabulary_bucket_quality],
                         ids=lambda f: f.__name__)
def test_keys_are_hashed_once(spark, sf001, query):
    df = query(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert _plan(df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [follows.in_degrees, follows.in_degree_report,
                                   follows.in_degree_report_listed, follows.in_degree_distribution,
                                   corpus.document_checksums],
                         ids=lambda f: f.__name__)
def test_single_scan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert plan.count("FileScan parquet") == 1, plan
