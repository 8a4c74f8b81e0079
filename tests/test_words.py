"""Tokens, word counts, checksums and per-folder rankings."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE_CHARS, token_array
from strata.operators import words


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string")


def _python_tokens(text):
    return text.split()


def test_whitespace_set_is_python_split(spark):
    # Every code point Python treats as whitespace separates tokens; nothing else does.
    seps = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
    assert sorted(seps) == sorted(WHITESPACE_CHARS)
    text = "a" + "b".join(WHITESPACE_CHARS) + "c\u200bd\ufeffe"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(token_array("t")).first()[0] == _python_tokens(text)


@pytest.mark.parametrize("text", [
    "", "   ", "\t\r\n", "one", " lead", "trail ", "a\r\nb", "x\x1cy\x85z\xa0w\u3000v",
    "The the THE", "zero\u200bwidth", "\ufeffbom first", "emoji \U0001f600 here", "tab\tand\x0bvt\x0cff",
])
def test_tokens_match_python_split(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(token_array("t")).first()[0] == _python_tokens(text)


def test_counts_checksum_and_top_words(spark):
    files = _files(spark, [
        ("a/one.txt", "The the the cat\tsat"),
        ("a/b/two.txt", "the cat \U0001f600"),
        ("a/skip.TXT", "the the the the"),
        ("a/_hidden.txt", "cat"),
        ("a/empty.txt", ""),
        ("c/three.txt.bak", "ignored"),
    ])
    counted = words.counted_files(files)
    counts = {r.word: r["count"] for r in words.word_counts(counted).collect()}
    assert counts == {"The": 1, "the": 3, "cat": 3, "sat": 1, "\U0001f600": 1}
    check = words.word_checksum(words.word_counts(counted)).first().checksum
    assert check == sum(len(w) * c for w, c in counts.items())
    report = words.corpus_word_report(counted, k=3).orderBy("rank").collect()
    assert [(r["rank"], r.word, r["count"], r.checksum) for r in report] == [
        (1, "cat", 3, check), (2, "the", 3, check), (3, "The", 1, check)]


def test_empty_corpus_report_has_one_row(spark):
    files = _files(spark, [("x.txt", "  \n ")])
    rows = words.corpus_word_report(words.counted_files(files)).collect()
    assert [(r["rank"], r.word, r["count"], r.checksum) for r in rows] == [(None, None, None, 0)]


def test_document_checksums_include_empty_files(spark):
    files = _files(spark, [("p/a.txt", "x yy x"), ("p/e.txt", "")])
    got = {r.path: (r.tokens, r.words, r.checksum) for r in words.document_checksums(files).collect()}
    assert got == {"p/a.txt": (3, 2, 4), "p/e.txt": (0, 0, 0)}


def test_merge_of_any_split_equals_whole(spark, sf001):
    corpus = words.counted_files(spark.read.parquet(f"{sf001}/corpus_files.parquet"))
    whole = words.word_counts(corpus)
    halves = [corpus.where(F.hash("path") % 2 == i) for i in (0, 1, -1)]
    merged = words.merge_counts(*[words.word_counts(h) for h in halves])
    assert sorted(whole.collect()) == sorted(merged.collect())
    assert sorted(words.merged_folder_counts(corpus).collect()) == sorted(whole.collect())


def test_top_words_by_folder_counts_only_direct_files(spark):
    files = _files(spark, [("f/a.txt", "x x y"), ("f/g/b.txt", "y y y z"), ("f/c.txt", "b a")])
    got = sorted((r.folder, r["rank"], r.word, r["count"])
                 for r in words.top_words_by_folder(files, k=3).collect())
    assert got == [("f", 1, "x", 2), ("f", 2, "a", 1), ("f", 3, "b", 1),
                   ("f/g", 1, "y", 3), ("f/g", 2, "z", 1)]


def test_long_file_is_counted_whole(spark):
    text = "\n".join(f"w{i % 97} tail" for i in range(50000))
    got = {r.word: r["count"] for r in words.word_counts(_files(spark, [("big.txt", text)])).collect()}
    assert got["tail"] == 50000 and sum(got.values()) == 100000


def test_checksum_is_the_non_whitespace_length(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/corpus_files.parquet").select("path", "text").collect()
    expected = sum(sum(1 for ch in r.text if not ch.isspace()) for r in rows if r.path.endswith(".txt"))
    files = words.counted_files(spark.read.parquet(f"{sf001}/corpus_files.parquet"))
    assert words.word_checksum(words.word_counts(files)).first().checksum == expected


def _phrases(texts, k):
    pairs = Counter(p for t in texts if t for p in zip(_python_tokens(t), _python_tokens(t)[1:]))
    firsts, seconds = Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    total = sum(pairs.values())
    scored = [(-round(n * math.log(n * total / (firsts[a] * seconds[b])), 6), a, b, n) for (a, b), n in pairs.items()]
    return [(i + 1, a, b, n, pytest.approx(-score, abs=2e-6)) for i, (score, a, b, n) in enumerate(sorted(scored)[:k])]


def test_phrases_look_up_words_only_for_pairs_that_can_be_among_the_best(spark, monkeypatch):
    """Five fixed expressions among many pairs that stand side by side once; one text is empty, one missing, one twice."""
    rng = random.Random(3)
    often = [f"new{i} york{i} " * (20 + i) for i in range(5)]
    once = " ".join(f"w{rng.randrange(2000)}" for _ in range(6000))
    texts = [*often, once, "the end\nof the line", "the end\nof the line", "", None]
    ranked, top_k = [], words.top_k
    monkeypatch.setattr(words, "top_k", lambda df, *rest: ranked.append(df.count()) or top_k(df, *rest))
    got = words.phrases(_files(spark, [(f"{i}.txt", t) for i, t in enumerate(texts)]), k=5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == _phrases(texts, 5)
    assert ranked[-1] < 50


@pytest.mark.parametrize("texts", [["one"], ["a b a b", "b a", None], ["a b c d"]])
def test_phrases_of_fewer_pairs_than_asked_for(spark, texts):
    got = words.phrases(_files(spark, [(f"{i}.txt", t) for i, t in enumerate(texts)]), k=10).orderBy("rank").collect()
    assert [tuple(r) for r in got] == _phrases(texts, 10)
