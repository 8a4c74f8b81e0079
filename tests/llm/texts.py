"""Small made-up tables for the tests: odd rows and a corpus with copies, repeats and shared passages."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = ["harbour", "lantern", "the", "of", "and", "über", "naïve", "日本", "ridge", "copper", "Wind,", "sleeps.",
         "under", "a", "quiet", "stone", "bridge", "when", "rain", "falls", "on", "every", "roof", "again"]


def prose(seed: int, words: int) -> str:
    """Invented sentences with line breaks."""
    draw = random.Random(seed)
    picked = [draw.choice(WORDS) + (str(draw.randint(0, 99)) if draw.random() < 0.4 else "") for _ in range(words)]
    return "".join(w + ("\n" if draw.random() < 0.05 else " ") for w in picked)


def changed(text: str, places: int) -> str:
    """The same text with some words replaced."""
    words = text.split(" ")
    for k in range(places):
        words[(k * 37 + 11) % len(words)] = f"other{k}"
    return " ".join(words)


def rows(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "en", f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]


def odd_rows() -> list[tuple]:
    """Nulls in every column, blank texts, repeated rows and ids, and texts that share passages."""
    passage = prose(1, 60)
    texts = [None, "", "  \n\t ", "one", "One", "two words", prose(2, 300), prose(2, 300), changed(prose(2, 300), 3),
             prose(3, 40) + passage + prose(4, 40), passage, prose(5, 80) + passage, passage + passage,
             "a\x0bb\x1cc\xa0d  é", "na " * 400, prose(6, 2500)]
    table = rows(texts)
    return table + [table[6], table[9], (None, passage, None, None, None), (None, None, None, None, None),
                    (3, prose(7, 50), "en", None, 1)]
