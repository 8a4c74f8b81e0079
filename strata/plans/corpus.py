"""Queries over ``corpus_files``: text files held as ``(path, modified, text)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import hashing
from strata.operators import words as ops
from strata.functions.sketch import estimate_from_registers_agg
from strata.functions.text import WHITESPACE_RUN
from strata.plans.hash_sql import estimate_sql, murmur_sql, rank_sql
from strata.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.counted_files(read_table(spark, tables_dir, "corpus_files").select("path", "text"))


def corpus_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent words of the ``.txt`` files and the length-weighted checksum."""
    return ops.corpus_word_report(_files(spark, tables_dir), k=10)


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each counted file."""
    return ops.document_word_counts(_files(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the whole corpus."""
    return ops.word_counts(_files(spark, tables_dir))


def merge_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-folder partial counts merged into corpus totals (equal to ``word_counts``)."""
    return ops.merged_folder_counts(_files(spark, tables_dir))


def document_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted file: tokens, distinct words and checksum."""
    return ops.document_checksums(_files(spark, tables_dir))


def top_words_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most frequent words of each folder's own files."""
    return ops.top_words_by_folder(_files(spark, tables_dir), k=3)


def corpus_distinct_words(spark: SparkSession, tables_dir: str, m: int = 1024) -> DataFrame:
    """Exact distinct words and a 1024-register sketch estimate over the same tokens.

    Both come from the per-word counts: one shuffle by word, then each word
    contributes once to the exact count and once to its register.
    """
    counts = ops.word_counts(_files(spark, tables_dir))
    coords = hashing.sketch_coordinates(counts.select(F.col("word").alias("key")), "key", m, 0)
    regs = coords.groupBy("j").agg(F.max("r").alias("register"), F.count(F.lit(1)).alias("keys"))
    return regs.agg(F.coalesce(F.sum("keys"), F.lit(0)).cast("long").alias("distinct_words"),
                    estimate_from_registers_agg("register", m).alias("estimate"))


def vocabulary_bucket_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the distinct corpus words over 128 buckets of the seeded hash."""
    vocab = ops.word_counts(_files(spark, tables_dir)).select(F.col("word").alias("key"))
    stats = hashing.bucket_quality(vocab, "key", 128, hashing.QUALITY_SEED, strip=False)
    return stats.select("n_keys", "mean", "stddev", "collisions", "probability")


def corpus_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words that set each counted file apart from the rest of the corpus."""
    return ops.keywords(_files(spark, tables_dir), k=5)


def corpus_phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred word pairs that stand side by side far more often than chance."""
    return ops.phrases(_files(spark, tables_dir), k=100)


_TOKENS_SQL = f"""
tokens AS (
  SELECT path, CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END
         AS folder, t AS word
  FROM corpus_files, unnest(regexp_split_to_array(text, '{WHITESPACE_RUN}')) AS u(t)
  WHERE path LIKE '%.txt' AND t <> ''
)"""

WORD_COUNTS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

MERGE_WORD_COUNTS_SQL = WORD_COUNTS_SQL

DOCUMENT_WORD_COUNTS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT path, word, count(*) AS count FROM tokens GROUP BY path, word
"""

CORPUS_WORD_REPORT_SQL = f"""
WITH {_TOKENS_SQL},
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word),
total AS (SELECT CAST(coalesce(sum(length(word) * count), 0) AS BIGINT) AS checksum FROM counts),
top AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
        FROM counts ORDER BY count DESC, word LIMIT 10)
SELECT rank, word, count, checksum FROM top, total
UNION ALL
SELECT NULL, NULL, NULL, checksum FROM total WHERE NOT EXISTS (SELECT 1 FROM top)
"""

DOCUMENT_CHECKSUMS_SQL = f"""
WITH {_TOKENS_SQL},
per AS (SELECT path, count(*) AS tokens, count(DISTINCT word) AS words,
               CAST(sum(length(word)) AS BIGINT) AS checksum FROM tokens GROUP BY path)
SELECT f.path, coalesce(tokens, 0) AS tokens, coalesce(words, 0) AS words,
       coalesce(checksum, 0) AS checksum
FROM corpus_files f LEFT JOIN per USING (path) WHERE f.path LIKE '%.txt'
"""

TOP_WORDS_BY_FOLDER_SQL = f"""
WITH {_TOKENS_SQL},
counts AS (SELECT folder, word, count(*) AS count FROM tokens GROUP BY folder, word),
r AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY count DESC, word) AS rk FROM counts)
SELECT folder, CAST(rk AS INTEGER) AS rank, word, count FROM r WHERE rk <= 3
"""

_VOCAB_SQL = f"""
{_TOKENS_SQL},
vocab AS (SELECT DISTINCT word FROM tokens)"""

_WORD_HASH0 = murmur_sql("word", 0)

CORPUS_DISTINCT_WORDS_SQL = f"""
WITH {_VOCAB_SQL},
coords AS (SELECT h % 1024 AS j, {rank_sql("h")} AS r FROM (SELECT {_WORD_HASH0} AS h FROM vocab)),
regs AS (SELECT j, max(r) AS register FROM coords GROUP BY j)
SELECT (SELECT count(*) FROM vocab) AS distinct_words, {estimate_sql("register", 1024)} AS estimate
FROM regs
"""

VOCABULARY_BUCKET_QUALITY_SQL = f"""
WITH {_VOCAB_SQL},
buckets AS (SELECT {murmur_sql("word", hashing.QUALITY_SEED)} % 128 AS bucket FROM vocab),
per AS (SELECT bucket, count(*) AS c FROM buckets GROUP BY bucket),
stats AS (SELECT count(*) AS n, avg(bucket) AS mean, stddev_samp(bucket) AS stddev FROM buckets)
SELECT CAST(n AS BIGINT) AS n_keys, mean, stddev,
       (SELECT CAST(sum(c * (c - 1) / 2) AS BIGINT) FROM per) AS collisions,
       CASE WHEN n >= 2 THEN (SELECT sum(c * (c - 1) / 2) FROM per) / (n * (n - 1) / 2) END
         AS probability
FROM stats
"""

CORPUS_KEYWORD_REPORT_SQL = f"""
WITH {_TOKENS_SQL},
total AS (SELECT count(*) AS files FROM corpus_files WHERE path LIKE '%.txt'),
counts AS (SELECT path, word, count(*) AS count FROM tokens GROUP BY path, word),
holders AS (SELECT word, count(*) AS holders FROM counts GROUP BY word),
scored AS (SELECT path, word, count, round(count * ln(files / holders), 9) AS score
           FROM counts JOIN holders USING (word), total),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rk FROM scored)
SELECT path, CAST(rk AS INTEGER) AS rank, word, count, score FROM ranked WHERE rk <= 5
"""

CORPUS_PHRASE_REPORT_SQL = f"""
WITH files AS (SELECT list_filter(regexp_split_to_array(text, '{WHITESPACE_RUN}'), lambda t: t <> '') AS words
               FROM corpus_files WHERE path LIKE '%.txt'),
pairs AS (SELECT words[i] AS first_word, words[i + 1] AS second_word FROM files, range(1, len(words)) AS r(i)),
counts AS (SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL),
firsts AS (SELECT first_word, sum(n) AS a FROM counts GROUP BY ALL),
seconds AS (SELECT second_word, sum(n) AS b FROM counts GROUP BY ALL),
scored AS (SELECT first_word, second_word, n AS count, round(n * ln(n * (SELECT sum(n) FROM counts) / (a * b)), 6) AS score
           FROM counts JOIN firsts USING (first_word) JOIN seconds USING (second_word))
SELECT CAST(row_number() OVER best AS INTEGER) AS rank, first_word, second_word, count, score
FROM scored WINDOW best AS (ORDER BY score DESC, first_word, second_word) QUALIFY rank <= 100
"""
