"""Reports over the tables ``documents``, ``benchmark`` and ``pages`` in a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (anchors, byte_repeats, decontamination, line_dedup, merge_pieces, packing, passages, quality, resampling,
                        secret_scan, simhash, token_files, vector_codes)
from strata.llm.frames import text_key, written_once
from strata.session import scratch_dir, ship_to_executors
from strata.sources.tables import read_table


def documents(spark: SparkSession, tables: str) -> DataFrame:
    ship_to_executors(spark)
    return read_table(spark, tables, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def total_length(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["length"])


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and list, from those files, where each one lies."""
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into unpadded sequences of up to 2048 tokens and list the pieces."""
    pieces = packing.pack_documents(documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "batch_id")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """List the secrets of every document; the source of a document is its repository and its owner."""
    found = secret_scan.owned_secrets(documents(spark, tables))

    def of_kind(name: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["copied"])).cast("long").alias("n_copied"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Show how much of every document repeats benchmark passages, and of which items."""
    found = decontamination.matches(documents(spark, tables).select("doc_id", "text"),
                                    read_table(spark, tables, "benchmark"), "found")
    longest = F.coalesce("found.longest.length", F.lit(0).cast("long"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), longest.alias("longest_stretch"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document, weigh the quality rules and say which documents to keep."""
    measured = written_once(read_table(spark, tables, "documents")
                                    .select("doc_id", quality.measures("text").alias("measured")))
    return quality.judged(measured, "measured", "verdict").select(
        "doc_id", *[f"measured.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "verdict.base_failed", "verdict.kept", "verdict.probability")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates that it belongs to."""
    return simhash.simhash_groups(documents(spark, tables)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Say for every document which of its lines nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    gone = written_once(line_dedup.repeated_lines(docs))
    return (docs.select("doc_id", text_key("text", "doc_id").alias("doc"),
                        F.size(line_dedup.lines_of(F.col("text"))).cast("long").alias("n_lines")).join(gone, "doc", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines")))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Take all passages of 35 words or more that occur twice out of the documents."""
    docs = documents(spark, tables).select("doc_id", "text")
    results = passages.without_repeated_passages(anchors.distinct_texts(docs)).select(
        "key", "n_words", total_length("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
    return anchors.for_each_document(docs, results)


def without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Keep only the first occurrence of every string of 100 bytes in the documents."""
    docs = documents(spark, tables).select("doc_id", "text")
    results = byte_repeats.without_repeated_bytes(anchors.distinct_texts(docs)).select(
        "key", "first", "n_bytes", total_length("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
    whole = {"n_removed": F.col("n_bytes"), "n_spans": F.lit(1).cast("long"), "kept_sha256": F.sha2(F.lit(""), 256)}
    return byte_repeats.for_each_copy(docs, results, whole)


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with a SentencePiece model, decode it again and give digests of both."""
    coded = merge_pieces.encode_and_decode(documents(spark, tables), tokenizer_file("piece_bpe_32k.model"), end_id=2)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those with the words of the benchmark, and rank them."""
    return resampling.resampled(documents(spark, tables), read_table(spark, tables, "benchmark"))


def vector_codes_with_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compress every embedding to four bytes and say how much is lost, also by label."""
    ship_to_executors(spark)
    coded, books = vector_codes.coded_vectors(read_table(spark, tables, "embeddings"))
    coded = written_once(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (coded.join(F.broadcast(by_label), coded["label"].eqNullSafe(by_label["label"]))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
