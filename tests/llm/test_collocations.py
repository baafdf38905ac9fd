"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np

from gazelens.llm import collocations
from tests.llm.helpers import corpus, odd_texts, text


def ranked(rows, support, best):
    """(lang, rank, phrase, a, l, r, n, score) from counters over all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, value in rows:
        value = (value or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", value):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = set()
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if len(p) > 1 and a >= support}
        inside = {p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * frequent[p[i : i + n]]}
        kept = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        kept.sort()
        out |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(kept[:best])}
    return out


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(12)
    texts = odd_texts(rng)
    for _ in range(120):
        body = re.sub(r" ", lambda m: rng.choice([" ", " ", " ", "  ", "\t", ", ", ". "]), text(rng, 5))
        texts.append(body + " New  york City\tHall, tos ka " + rng.choice(["lo mi", "é ön é", "lo mi\ndu"]))
    langs = [rng.choice(["en", "en", "de", None, "und"]) for _ in texts]
    docs = corpus(spark, texts, lang=langs).withColumnRenamed("source", "phrase")
    for support, shards, best in ((4, 2, 1000), (30, 6, 3), (7, 3, 20)):
        found = collocations.collocations(docs.repartition(5), best=best, support=support, shards=shards)
        rows = [tuple(row) for row in found.collect()]
        expected = ranked(zip(langs, texts), support, best)
        assert expected and len(rows) == len(expected) and set(rows) == expected


def test_a_full_filter_still_gives_exact_counts(spark, monkeypatch):
    rng = random.Random(3)
    texts = [text(rng, 20) for _ in range(40)]
    small = collocations.PhraseFilter
    monkeypatch.setattr(collocations, "PhraseFilter", lambda: small(bits=1))
    found = {tuple(row) for row in collocations.collocations(corpus(spark, texts), support=5).collect()}
    assert found == ranked([("en", t) for t in texts], 5, collocations.BEST)


def test_counts_over_many_batches_and_above_one_byte(spark):
    rng = random.Random(21)
    texts = odd_texts(rng) + [text(rng, 30) for _ in range(20)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        for support in (5, 700):
            found = collocations.collocations(corpus(spark, texts).repartition(4), support=support)
            assert {tuple(row) for row in found.collect()} == ranked([("en", t) for t in texts], support, collocations.BEST)
    finally:
        spark.conf.set(setting, before)


def test_packs_are_small_and_keep_every_count():
    rng = np.random.default_rng(5)
    different = rng.integers(0, 1 << 64, 200_000, np.uint64)
    times = np.where(np.arange(len(different)) % 1000, 1, rng.integers(1, 1200, len(different)))
    packs = collocations._packed(np.repeat(different, times), 1)
    assert packs.nbytes < 5 * len(different)
    found = Counter()
    for key, count in zip(*(column.tolist() for column in collocations._unpacked(packs))):
        found[key] += count
    expected = Counter()
    for key, count in zip((different >> np.uint64(collocations.KEPT_SHIFT)).tolist(), times.tolist()):
        expected[key + (1 << 36)] += count
    assert found == expected


def test_a_sparse_filter_travels_in_little_space():
    known = collocations.PhraseFilter()
    known.places[::5000] = 1 << 7
    sent = pickle.dumps(known)
    keys = np.random.default_rng(1).integers(0, 1 << 64, 100_000, np.uint64)
    assert len(sent) < known.places.nbytes / 50
    assert (pickle.loads(sent).places == known.places).all() and (pickle.loads(sent).holds(keys) == known.holds(keys)).all()


def test_collocations_of_nothing(spark):
    assert collocations.collocations(corpus(spark, ["ka lo"]).where("false")).count() == 0
    assert collocations.collocations(corpus(spark, [None, "", "ka"])).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    a = 9_000_000_000_000_000
    rows = [("en", "", 4 * a), ("en", "ka", a + 1), ("en", "lo", a + 2), ("en", "ka lo", a)]
    score = 2_000_000 * a // (2 * a + 3)
    counted = spark.createDataFrame(rows, "lang string, phrase string, a long")
    assert [tuple(r) for r in collocations.rank_phrases(counted).collect()] == [("en", 1, "ka lo", a, a + 1, a + 2, 4 * a, score)]
