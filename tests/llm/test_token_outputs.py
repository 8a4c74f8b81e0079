"""Cached encoding, token files and packing: exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from strata.llm.encoding import CachedEncoder
from strata.llm.packing import pack_documents
from strata.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import DOCUMENTS, odd_rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(encoder: CachedEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_cached_encoding_equals_encoding_the_whole_text(name):
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r", "a", "B", "!", "'s", "'LL", "é", "é", "\xa0", "\x1c", "\x85", "　", "7",
             "日", "<|endoftext|>", "Σ", "\x01", "\x7f", "_", "½", "​"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(5000)]
    encoder = CachedEncoder(path_of(name))
    assert encoder.rule != "whole"
    for text in texts + [row[1] for row in odd_rows()]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(encoder, text)


def test_token_files_read_back_in_document_order(spark, tmp_folder):
    rows = odd_rows()
    write_token_files(spark.createDataFrame(rows, DOCUMENTS).repartition(3), tmp_folder, path_of(FILES[0]), end_id=2)
    found = read_token_files(spark, tmp_folder).orderBy("start").collect()
    encoder = CachedEncoder(path_of(FILES[0]))
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    place = 0
    for r in found:
        assert (r["start"], r["n_tokens"]) == (place, len(r["ids"]) // 4)
        place += r["n_tokens"]
    expected = sorted((r[0] is not None, r[0] or 0, plain_ids(encoder, r[1]) + [2]) for r in rows)
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist())
                  for r in found) == expected


def test_token_files_of_an_empty_table(spark, tmp_folder):
    write_token_files(spark.createDataFrame([], DOCUMENTS), tmp_folder, path_of(FILES[0]), end_id=2)
    assert read_token_files(spark, tmp_folder).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    rows = odd_rows()
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"offset long, {DOCUMENTS}")
    pieces = pack_documents(table.withColumn("doc_id", table["offset"]), path_of(FILES[1]), 1, longest=256).collect()
    encoder = CachedEncoder(path_of(FILES[1]))
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 256 and p["offset"] == 0 for p in pieces)
    batches: dict[int, set] = {}
    for p in pieces:
        batches.setdefault(p["batch_id"], set()).add(p["length"])
    assert all(len(lengths) == 1 for lengths in batches.values())
    for i, row in enumerate(rows):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = b"".join(p["ids"] for p in own)
        assert zlib.crc32(ids) == zlib.crc32(np.array(plain_ids(encoder, row[1]) + [1], "<u4").tobytes())
        assert {p["doc_tokens"] for p in own} == {len(ids) // 4}


def test_packing_refuses_other_lengths(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], DOCUMENTS), path_of(FILES[1]), 1, longest=1000)
