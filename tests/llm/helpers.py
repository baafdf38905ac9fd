"""Small corpora for tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ren", "tos", "du", "Pel", "ish", "on", "qua", "é"]


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(count))


def text(rng: random.Random, lines: int = 6, per_line: int = 12) -> str:
    return "\n".join(words(rng, per_line) for _ in range(lines))


def corpus(spark, texts, **columns):
    """Documents numbered from 0; `columns` may give lists for the other columns."""
    rows = [
        (i, t, (columns.get("lang") or ["en"] * len(texts))[i], (columns.get("source") or ["site"] * len(texts))[i], len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list:
    """Null, empty and blank texts, one word, white space of all kinds, a long line, ties and exact copies."""
    body = text(rng)
    return [
        None, "", " ", "\n\n", "one", "a\tb\x0bc\x0cd\r\ne", "   x", "word " * 3000, "z" * 5000,
        body, body, body.upper(), body + "\n" + words(rng, 3), text(rng, 40), "😀 mixed Ünïcode ▁ text\n" * 12,
    ]
