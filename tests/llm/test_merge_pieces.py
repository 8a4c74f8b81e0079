"""SentencePiece encoding by backtracking gives the library's ids, and decoding the library's text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm.merge_pieces import MergeEncoder, encode_and_decode

# Made up for the test: fragments that merge in many ways, or not at all.
FRAGMENTS = ["a", "b", "t", "th", "he", "in", "ing", "tion", " ", "  ", "\n", "\t", "é", "漢字", "🙂", "12", "▁", "==", "<s>", "\x00", "﻿"]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    encoder, library, draw = MergeEncoder(model), SentencePieceProcessor(model_file=model), random.Random(1)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 40))) for _ in range(3_000)]
    for text in [*texts, "ab" * 50_000, "=" * 100_001, " " * 999]:
        assert encoder.encode(text) == np.array(library.encode(text), "<i4").tobytes()


def test_round_trip_with_odd_rows(spark, model):
    rows = [(1, "two words", 7), (2, None, 7), (2, "", 7), (None, "no id", 7), (3, "twice", 7), (3, "twice", 7), (4, "x" * 100_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_file=model)
    got = encode_and_decode(docs, model, end_id=2).collect()
    want = [(doc_id, [*library.encode(text or ""), 2]) for doc_id, text, _ in rows]
    assert sorted((r.doc_id or 0, r.ids) for r in got) == sorted((i or 0, ids) for i, ids in want)
    assert all(r.decoded == library.decode(r.ids) for r in got)
    assert encode_and_decode(docs.limit(0), model, end_id=2).collect() == []


def test_merging_scores_only_new_neighbours(model):
    class Counted(dict):
        asked = 0

        def get(self, key, default=None):
            self.asked += 1
            return super().get(key, default)

    encoder = MergeEncoder(model)
    encoder.scores = Counted(encoder.scores)
    text = "▁international"
    assert encoder.merged(text) == SentencePieceProcessor(model_file=model).encode("international", out_type=str)
    assert encoder.scores.asked <= 3 * len(text)
