"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, line_dedup, packing, quality, simhash
from strata.llm.jobs import tokenizer_file
from strata.session import scratch_dir, ship_to_executors
from strata.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    ship_to_executors(spark)
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    ship_to_executors(spark)
    return decontamination.without_benchmark(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    ship_to_executors(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written before the next one reads it."""
    docs, folder = read_table(spark, tables, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
