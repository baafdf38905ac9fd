"""Ranked search against a plain loop over all documents and queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from gazelens.llm import lexical_search
from tests.llm.helpers import corpus, odd_texts, text, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(value):
    return TERM.findall((value or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(texts, queries, best):
    docs = [(i, Counter(terms(t))) for i, t in enumerate(texts)]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    rows = set()
    for item_id, found in queries.items():
        scores = []
        for doc_id, counts in docs:
            score = 0
            for term in found & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, c in docs if term in c) + 1)))
                length = 10 + 90 * counts.total() * n_docs // n_terms
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
            if score:
                scores.append((-score, doc_id))
        rows |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best])}
    return rows


def test_search_finds_the_best_documents_of_every_query(spark, monkeypatch):
    rng = random.Random(9)
    texts = odd_texts(rng) + [text(rng, rng.randrange(1, 9)) for _ in range(150)]
    texts += [texts[-1]] * 30
    asked = [(i, words(rng, rng.randrange(1, 12))) for i in range(40)] + [(7, "Tos, KA"), (None, "ka lo"), (50, None), (51, "?!"), (52, "unheard")]
    queries = {}
    for item_id, value in asked:
        queries.setdefault(item_id, set()).update(terms(value))
    items = spark.createDataFrame(asked, "item_id int, text string").withColumnRenamed("text", "question")
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 50)
    for query_bytes in (1 << 20, 200):
        found = lexical_search.best_documents(
            corpus(spark, texts).repartition(3), items, best=5, query_text_column="question", query_bytes=query_bytes
        )
        rows = [tuple(row) for row in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == ranked(texts, queries, 5)


def test_search_without_documents_or_queries(spark):
    docs, items = corpus(spark, ["ka lo"]), spark.createDataFrame([("q", "ka")], "item_id string, text string")
    assert lexical_search.best_documents(docs.where("false"), items).count() == 0
    nothing = lexical_search.best_documents(docs, items.where("false"))
    assert nothing.count() == 0 and nothing.dtypes == [("item_id", "string"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]


def test_terms_of_a_long_text_are_cut_between_terms():
    value = b"Abc-1 d\xc3\xa9f " * 300_000
    parts = list(lexical_search.terms(value))
    assert len(parts) > 1 and [w for p in parts for w in p] == [b"abc", b"1", b"d\xc3\xa9f"] * 300_000
