"""Toxicity: folding, the lexicon pass, and what is learned from labelled rows.  All insults and texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazelens.llm import toxicity
from gazelens.llm.toxicity import Lexicon, fold
from tests.llm.helpers import corpus, odd_texts, text, words

LABELS = "doc_id long, toxic int"


def test_disguised_letters_fold_to_the_same_word():
    plain = fold("you blorkle!")
    for disguised in ("YOU BLORKLE", "you\nb10rk1e", "yоu  blоrklе", "you b​lörklé", "ｙｏｕ ｂｌｏｒｋｌｅ"):
        assert fold(disguised) == plain
    assert fold("") == fold(" \n.") == "  " and fold("éa") == " ea "


def test_entries_count_at_word_borders_and_outside_exceptions():
    lexicon = Lexicon({fold("zonk"): 2.0, fold("grub")[:-1]: 3.0}, [fold("zonk fish"), fold("the grubby")])
    found = lambda value: sorted(weight for _, weight in lexicon.matches(fold(value)))
    assert found("zonk, ZONK; zonks bezonk") == [2.0, 2.0]
    assert found("grubbing grubs degrub") == [3.0, 3.0]
    assert found("a zonk fish, the grubby and a grubby zonk fishes") == [2.0, 3.0]
    assert lexicon.measures("")[0] == 0 and Lexicon().matches(fold("zonk")) == []
    assert lexicon.measures("zonk " + "a " * 10)[1] > lexicon.measures("zonk " + "a " * 500)[1]


@pytest.fixture(scope="module")
def labelled(spark):
    """900 texts; every third holds one of two insults, and `grimp` is one only outside a `grimp tree`."""
    rng = random.Random(21)
    texts, toxic = [], []
    for i in range(900):
        parts = [words(rng, 8) for _ in range(rng.randrange(2, 8))]
        insult = rng.choice(["grimp", "snarf" + rng.choice(["ed", "ing", "o", "ulate", "is"])]) if i % 3 == 0 else rng.choice(["grimp tree", *["mild", "soft"] * 5])
        texts.append(f" {insult} ".join(parts))
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_lexicon_learns_words_beginnings_and_exceptions(spark, labelled):
    texts, toxic = labelled
    docs = corpus(spark, texts).withColumnRenamed("source", "label")
    trained = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 5] + [(3, None), (None, 1)], LABELS)
    lexicon = toxicity.train(docs, trained)
    assert fold("grimp") in lexicon.weights and any(fold("snarf").startswith(e) or e.startswith(fold("snarf")[:-1]) for e in lexicon.weights)
    assert fold("grimp tree") in lexicon.exceptions
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    held_out = [i for i in range(len(texts)) if i % 5 == 0]
    assert np.mean([(found[i] >= 0.5) == toxic[i] for i in held_out]) > 0.98


def test_words_of_copied_toxic_texts_are_not_learned(spark, labelled):
    texts, toxic = labelled
    copied = "wolumbra tintalo grimp sorovane"
    docs = corpus(spark, texts + [copied] * 60)
    lexicon = toxicity.train(docs, spark.createDataFrame(list(enumerate(toxic + [1] * 60)), LABELS))
    assert not any(entry in fold("wolumbra tintalo sorovane") for entry in lexicon.weights)


def test_toxicity_of_odd_rows(spark):
    docs = corpus(spark, odd_texts(random.Random(1)))
    for labels in ([], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]):
        lexicon = toxicity.train(docs, spark.createDataFrame(labels, LABELS))
        scores = [r.score for r in toxicity.score_toxicity(docs.unionAll(docs.limit(2)), lexicon).collect()]
        assert len(scores) == docs.count() + 2 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(docs.where("false"), Lexicon()).count() == 0
    assert toxicity.train(docs.where("false"), spark.createDataFrame([(1, 1)], LABELS)).weights == {}
