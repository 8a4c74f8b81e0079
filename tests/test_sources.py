"""Readers and writers of the text formats."""

from __future__ import annotations

import datetime as dt
import os

from strata.sources.corpus import list_files, list_files_distributed, read_text_tree
from strata.sources.csv import read_headed_csv, read_named_points
from strata.sources.lines import read_histogram_lines, read_key_lines, read_numbered_lines
from strata.sources.sinks import write_delimited, write_report
from strata.sources.vector_lines import parse_query_vector_lines, parse_vector_lines


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_text_tree_reads_every_txt_file_whole(spark, tmp_folder):
    files = {
        "a.txt": "top\r\nlevel".encode(),
        "n 1/\u00fc/deep.txt": "\ufeffbom kept".encode(),
        "n 1/_under.txt": b"under",
        ".dot/.hidden.txt": b"hidden",
        "empty.txt": b"",
        "skip.TXT": b"no",
        "skip.txt.bak": b"no",
        "other copy.txt": b"copy",
    }
    for rel, data in files.items():
        _write(os.path.join(tmp_folder, rel), data)
    got = {r.path: r.text for r in read_text_tree(spark, tmp_folder).collect()}
    expected = {k: v.decode("utf-8") for k, v in files.items() if k.endswith(".txt")}
    assert got == expected
    listed = sorted(tuple(r) for r in list_files_distributed(spark, tmp_folder).collect())
    assert listed == list_files(tmp_folder)


def test_numbered_lines_across_splits_and_files(spark, tmp_folder):
    lines = [f"line {i:06d}" for i in range(30000)]
    _write(os.path.join(tmp_folder, "part-00000.txt"), ("\n".join(lines[:20000]) + "\n").encode())
    _write(os.path.join(tmp_folder, "part-00001.txt"), "\n".join(lines[20000:]).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_numbered_lines(spark, tmp_folder)
        assert df.rdd.getNumPartitions() > 5
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == dict(enumerate(lines))


def test_vector_lines_keep_odd_words_and_reject_wrong_dimension(spark, tmp_folder):
    text = 'nan 1.0 2.5 -3\nnull nan 0.1 1e-05\n" 1 2 3\nNA 1 2\nw 0 0 0\n'
    _write(os.path.join(tmp_folder, "v.txt"), text.encode())
    vectors, rejected = parse_vector_lines(spark, tmp_folder, first_id=100)
    got = {r.id: (r.label, r.vector) for r in vectors.collect()}
    assert set(got) == {100, 101, 102, 104}
    assert got[100] == ("nan", [1.0, 2.5, -3.0])
    assert got[101][0] == "null" and str(got[101][1][0]) == "nan"
    assert got[101][1][1] == float(__import__("numpy").float32(0.1))
    assert got[102][0] == '"'
    assert [(r.id, r.label, r.n_values) for r in rejected.collect()] == [(103, "NA", 2)]


def test_vector_lines_end_at_newlines_and_hold_numbers(spark, tmp_folder):
    _write(os.path.join(tmp_folder, "v.txt"), b"a\rb 1 2\nc oops 2\nd 3 4\n")
    vectors, rejected = parse_vector_lines(spark, tmp_folder)
    assert sorted((r.id, r.label) for r in vectors.collect()) == [(0, "a\rb"), (2, "d")]
    assert [tuple(r) for r in rejected.collect()] == [(1, "c", 2)]


def test_query_vector_lines_check_dimension(spark, tmp_folder):
    _write(os.path.join(tmp_folder, "q.txt"), b"1 2 3\n4 5\n0.5 0.25 1e3\n")
    vectors, rejected = parse_query_vector_lines(spark, tmp_folder, dim=3, first_id=7)
    assert sorted((r.query_id, r.vector) for r in vectors.collect()) == [
        (7, [1.0, 2.0, 3.0]), (9, [0.5, 0.25, 1000.0])]
    assert [(r.query_id, r.n_values) for r in rejected.collect()] == [(8, 2)]


def test_csv_with_inferred_types_and_named_points(spark, tmp_folder):
    _write(os.path.join(tmp_folder, "h", "a.csv"),
           b"rec_id,dteday,cnt,temp\n3000000000,2012-01-03,5,0.25\n2,2012-01-04,,0.5\n")
    df = read_headed_csv(spark, os.path.join(tmp_folder, "h"), view="hour")
    types = dict(df.dtypes)
    assert types["rec_id"] == "bigint" and types["dteday"] == "date" and types["temp"] == "double"
    rows = spark.sql("SELECT rec_id, dteday, cnt FROM hour ORDER BY rec_id").collect()
    assert [(r.rec_id, r.dteday, r.cnt) for r in rows] == [
        (2, dt.date(2012, 1, 4), None), (3000000000, dt.date(2012, 1, 3), 5)]
    _write(os.path.join(tmp_folder, "p", "p.csv"),
           b'place_id,name,easting,northing,kind\n1,"The ""Anchor"", Inn ",531000,180500,pub\n2, Caf\xc3\xa9,,7,bar\n')
    pts = sorted(read_named_points(spark, os.path.join(tmp_folder, "p")).collect())
    assert [tuple(r) for r in pts] == [(1, 'The "Anchor", Inn ', 531000.0, 180500.0),
                                       (2, " Caf\u00e9", None, 7.0)]


def test_sinks_write_sorted_lines_and_reports(spark, tmp_folder):
    hist = spark.createDataFrame([(2, 5), (0, 1), (1, 0)], "bucket long, frequency long")
    write_delimited(hist, f"{tmp_folder}/hist", ["bucket", "frequency"], order_by=["bucket"],
                    single_file=True)
    part = [f for f in os.listdir(f"{tmp_folder}/hist") if f.startswith("part-")]
    with open(f"{tmp_folder}/hist/{part[0]}") as f:
        assert f.read().splitlines() == ["0 1", "1 0", "2 5"]
    stats = spark.createDataFrame([(3, 1.5, None)], "n_keys long, mean double, stddev double")
    write_report(stats, f"{tmp_folder}/report")
    part = [f for f in os.listdir(f"{tmp_folder}/report") if f.startswith("part-")]
    with open(f"{tmp_folder}/report/{part[0]}") as f:
        assert f.read().splitlines() == ["n_keys: 3", "mean: 1.5", "stddev: null"]


def test_key_lines_keep_carriage_returns_and_blank_keys(spark, tmp_folder):
    # Made-up keys with awkward whitespace for the test.
    _write(os.path.join(tmp_folder, "keys.txt"), b"guest\n a\rb \n\n\tpad\t\nlast")
    raw = sorted(tuple(r) for r in read_key_lines(spark, tmp_folder, first_pos=10).collect())
    assert raw == [(10, "guest"), (11, " a\rb "), (12, ""), (13, "\tpad\t"), (14, "last")]
    stripped = sorted(tuple(r) for r in read_key_lines(spark, tmp_folder, strip=True).collect())
    assert stripped == [(0, "guest"), (1, "a\rb"), (2, ""), (3, "pad"), (4, "last")]


def test_histogram_lines_give_recorded_statistics(spark, tmp_folder):
    from strata.operators.hashing import bucket_stats
    # A made-up 4-bucket histogram with a blank line at the end.
    _write(os.path.join(tmp_folder, "h.txt"), b"0 2\n1 0\n2 3\n3 1\n\n")
    got = bucket_stats(read_histogram_lines(spark, tmp_folder)).first()
    buckets = [0, 0, 2, 2, 2, 3]
    mean = sum(buckets) / 6
    assert (got.n_keys, got.collisions, got.key_pairs) == (6, 1 + 3, 15)
    assert got.mean == mean
    assert abs(got.stddev - (sum((b - mean) ** 2 for b in buckets) / 5) ** 0.5) < 1e-12
