"""SentencePiece models of the merge type, encoded by backtracking instead of merging.

The encoding of a text is the one chain of pieces in which every two neighbours survive merging: if the text
of two neighbours is merged anew, the same two come out. A trie finds the longest piece that starts at a
place, and a table the next shorter one. The longest that goes with the piece before it is taken; where none
does, the place is marked as failed and the piece before it makes way for a shorter one. Every place fails once at most.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from strata.llm.encoding import REMEMBERED, Remembered

SPACE = "▁"
ROWS_AT_ONCE = 500
LONGEST_REMEMBERED = 64


class MergeEncoder:
    """Encodes texts as the model's own library does, without sampling and without control pieces."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        pieces = {self.model.id_to_piece(i): i for i in ids if not any(kind(i) for kind in special)}
        if any(self.model.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        self.scores = {piece: self.model.get_score(i) for piece, i in pieces.items()}
        self.ids = {piece: np.array([i], "<i4").tobytes() for piece, i in pieces.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.trie = ahocorasick.Automaton()
        self.longest: dict[str, str] = {}    # for each path in the trie
        self.shorter: dict[str, str] = {}
        for piece in pieces:
            self.trie.add_word(piece, len(piece))
            last = self.longest[piece[0]] = piece[0]   # a single character can always stand alone
            for end in range(2, len(piece) + 1):
                path = piece[:end]
                if path in pieces:
                    self.shorter[path], last = last, path
                self.longest[path] = last
        self.longest_piece = max(map(len, pieces))
        inside = re.compile(f"[^{SPACE}]{SPACE}")
        self.words = None if any(map(inside.search, pieces)) else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known = Remembered(REMEMBERED // 2)
        self.pairs = Remembered()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the neighbours with the best score, leftmost first."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores:
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def go_together(self, before: str, piece: str) -> bool:
        """Whether merging the text of two neighbours gives them back; ``before`` is empty at a text's start."""
        pair = (before, piece)
        answer = self.pairs.get(pair)
        if answer is None:
            answer = self.pairs.put(pair, self.merged(before + piece) == [p for p in pair if p])
        return answer

    def chain(self, text: str) -> list[str]:
        """The pieces of a text, by backtracking."""
        path, longest, shorter = self.trie.longest_prefix, self.longest, self.shorter.get
        recent, go_together = self.pairs.new.get, self.go_together
        failed: set[int] = set()
        taken: list[str] = []
        at, before = 0, ""
        while at < len(text):
            rest = text[at:at + self.longest_piece]
            known = path(rest)
            piece = longest[rest[:known]] if known else rest[0]
            while True:
                if piece is None:
                    failed.add(at)
                    piece = taken.pop()
                    at -= len(piece)
                    before = taken[-1] if taken else ""
                elif at + len(piece) not in failed:
                    together = recent((before, piece))
                    if go_together(before, piece) if together is None else together:
                        break
                piece = shorter(piece)
            taken.append(piece)
            at += len(piece)
            before = piece
        return taken

    def _word(self, word: str) -> bytes:
        known = self.ids.get
        ids = b"".join([known(p) or np.array([self.bytes[b] for b in p.encode("utf-8")], "<i4").tobytes() for p in self.chain(word)])
        return self.known.put(word, ids) if len(word) <= LONGEST_REMEMBERED else ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        spaced = self.model.normalize(text)
        recent, known, word = self.known.new.get, self.known.get, self._word
        return b"".join([recent(w) or known(w) or word(w) for w in (self.words.findall(spaced) if self.words else [spaced])])


@functools.lru_cache(maxsize=2)
def merge_encoder(path: str) -> MergeEncoder:
    """One encoder per worker process and model file."""
    return MergeEncoder(path)


def encode_and_decode(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """``(doc_id, ids array<int>, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are those of the model's own library, closed by ``end_id``; ``decoded`` is the text they stand
    for. Null and empty texts have the end id alone and decode to an empty text. Repeated rows and null ids
    stay as they are.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = merge_encoder(model), np.array([end_id], "<i4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [np.frombuffer(encoder.encode(text.as_py()) + end, "<i4") for text in part.column("text")]
                ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows))
                decoded = [encoder.model.decode(row.tolist()) for row in rows]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
