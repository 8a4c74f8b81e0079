"""What the reports set aside or count besides their result, read back from its folder."""

from __future__ import annotations

import pytest

from strata.plans import follows


@pytest.mark.parametrize("report", [follows.out_degree_report, follows.in_degree_report, follows.in_degree_report_listed])
def test_degree_reports_set_malformed_lines_aside(spark, sf001, tmp_folder, report):
    assert report(spark, sf001, f"{tmp_folder}/lines").count() == 1
    aside = {tuple(r) for r in spark.read.parquet(f"{tmp_folder}/lines").collect()}
    lines = spark.read.parquet(f"{sf001}/follow_lines.parquet").select("line_id", "line").collect()
    assert aside and aside == {tuple(r) for r in lines if ":" not in r["line"]}
