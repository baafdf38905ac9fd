"""A toxicity score from a weighted lexicon.

Texts are folded first, so that look-alike letters, accents and digits in place of
letters make no difference.  The lexicon holds whole words and beginnings of words;
one Aho-Corasick pass finds them all.  An entry within one of the exception phrases
does not count.  The weights found are set against the length of the text, and a
logistic curve turns them into a probability.

Entries, weights, exceptions and curve are learned from labelled documents; a
lexicon made by hand can be used as well.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import text_blocks, texts_of
from gazelens.plans.materialize import materialized

#: Labelled documents that training takes on average, chosen by a hash of their id.
SAMPLE_DOCS = 10_000
#: Toxic documents of the sample that must hold an entry.
LEAST_DOCS = 5
#: Letters of the shortest and the longest beginnings of words.
SHORTEST, LONGEST = 4, 10
#: Candidates that are weighed up at the end of training, the most telling ones.
MOST_CANDIDATES = 20_000

#: Letters of other scripts that look like Latin ones, and those.
LOOKALIKES = str.maketrans("аеіјорсухѕԁһӏкмтвнαεικνορτυχ", "aeijopcyxsdhlkmtbhaeiknoptux")
#: Digits that stand for letters.
DIGITS = str.maketrans("01345789", "oieastbg")
#: A 1 may be an i or an l, so these two are one letter.
SAME = str.maketrans("l", "i")


class _Folding(dict):
    """Folded form of each character, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        sign = unicodedata.normalize("NFKD", chr(code).lower())[:1].translate(LOOKALIKES).translate(DIGITS).translate(SAME)
        self[code] = sign if sign.isalnum() else "" if unicodedata.combining(chr(code)) or unicodedata.category(chr(code)) == "Cf" else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Folded words with single spaces between them and around them all."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Entries with a space before them, and one behind whole words; weights; phrases in which they are harmless."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    #: Intercept, and factors of the weight found and of its share of the text.
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in [*self.weights.items(), *((phrase, None) for phrase in self.exceptions)]:
                self._automaton.add_word(entry, (len(entry), weight))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def matches(self, folded: str) -> list[tuple[int, float]]:
        """Start and weight of every entry outside the exception phrases."""
        if not len(self.automaton):
            return []
        found, harmless = [], []
        for last, (length, weight) in self.automaton.iter(folded):
            (harmless if weight is None else found).append((last + 1 - length, last + 1, weight))
        return [(start, w) for start, end, w in found if not any(a <= start and end <= b for a, b, _ in harmless)]

    def measures(self, text: str) -> tuple[float, float]:
        """Weight found in a text, and its share of the text's words, both on a logarithmic scale."""
        folded = fold(text)
        weight = sum(w for _, w in self.matches(folded))
        return math.log1p(weight), math.log1p(100 * weight / (folded.count(" ") + 10))

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + measures @ np.array(self.curve[1:]), -40, 40)))


def _entries(folded: str) -> set[str]:
    """Every word of a text, and its beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in range(SHORTEST, min(LONGEST, len(w) - 1) + 1)}


def _neighbours(lexicon: Lexicon, folded: str) -> set[str]:
    """The entries found in a text, each with the word before it and with the word behind it."""
    out = set()
    for start, _ in lexicon.matches(folded):
        end = folded.index(" ", start + 1)
        before, behind = folded.rfind(" ", 0, max(start, 0)), folded.find(" ", end + 1)
        if before >= 0:
            out.add(folded[before : end + 1])
        if behind >= 0:
            out.add(folded[start : behind + 1])
    return out


def _document_counts(sample: DataFrame, found_in, known=None) -> DataFrame:
    """(entry, toxic, clean): in how many toxic and clean texts `found_in` finds an entry, of the `known` ones if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for block in text_blocks(batches):
            for text, label in zip(texts_of(block), block.column("label").to_pylist()):
                found = found_in(fold(text))
                (toxic if label else clean).update(found if known is None else found & known)
        entries = list(toxic | clean)
        columns = [entries, [toxic[e] for e in entries], [clean[e] for e in entries]]
        types = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["entry", "toxic", "clean"])

    counts = sample.mapInArrow(run, "entry string, toxic long, clean long")
    return counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _surprise(held: int, of: int, other: int, of_other: int) -> float:
    """How unlikely it is that two groups hold an entry this unevenly by chance, as a natural logarithm."""
    share = (held + other) / (of + of_other)
    part = lambda seen, size: sum(n * math.log(n / (size * p)) for n, p in ((seen, share), (size - seen, 1 - share)) if n)
    return part(held, of) + part(other, of_other)


def _learned_weights(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    common = F.col("toxic") >= LEAST_DOCS
    often = _document_counts(sample.where("label"), _entries).where(common).orderBy(F.desc("toxic"), "entry").limit(MOST_CANDIDATES)
    known = {row.entry for row in often.collect()}
    counts = _document_counts(sample, _entries, known).collect()
    # Among many candidates some are uneven by chance.
    least = math.log(len(known) + 1) + 3
    telling = []
    for entry, toxic, clean in counts:
        odds = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        surprise = _surprise(toxic, n_toxic, clean, n_clean)
        if odds > 1 and surprise >= least:
            telling.append((-surprise, -len(entry), entry, odds))
    chosen: dict[str, float] = {}
    taken: set[str] = set()
    for _, _, entry, odds in sorted(telling):
        # Of a word and its beginnings the most telling one stays.
        beginnings = {entry[:k] for k in range(2, len(entry) + 1)}
        if entry not in taken and not beginnings & chosen.keys():
            chosen[entry] = odds
            taken |= beginnings
    return _needed(sample.where("label"), chosen)


def _needed(toxic: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """The entries that tell toxic texts which no better entry tells.

    Copies of a toxic text make all of its words look telling; its own entry explains them.
    """
    places = {entry: place for place, entry in enumerate(weights)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [sorted({places[e] for e in _entries(fold(text)) & places.keys()}) for text in texts_of(block)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["places"])

    held = [set(row.places) for row in toxic.mapInArrow(run, "places array<int>").collect()]
    holding: dict[int, list[int]] = {}
    for text, found in enumerate(held):
        for place in found:
            holding.setdefault(place, []).append(text)
    explained, kept = set(), {}
    for entry, place in places.items():
        if not explained.issuperset(holding.get(place, ())):
            kept[entry] = weights[entry]
            explained.update(holding[place])
    return kept


def _fit_curve(measures: np.ndarray, labels: np.ndarray, steps: int = 25) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, drawn slightly towards zero."""
    rows = np.column_stack([np.ones(len(labels)), measures])
    factors = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ factors, -30, 30)))
        slope = rows.T @ (p - labels) + 0.1 * factors
        factors -= np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.1 * np.eye(3), slope)
    return tuple(factors.tolist())


def _measured(docs: DataFrame, lexicon: Lexicon, column: str, measure) -> DataFrame:
    """`docs` with the double `column` or columns that `measure` gives for a block of measures, without the text."""
    kept = [c for c in docs.columns if c != "text"]
    names = column.split()
    schema = docs.selectExpr(*kept, *(f"0D as {name}" for name in names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = measure(np.array([lexicon.measures(text) for text in texts_of(block)]))
            columns = [pa.array(values) for values in np.atleast_2d(found.T)]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *columns], schema.names)

    return docs.mapInArrow(run, schema)


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    sample_docs: int = SAMPLE_DOCS,
) -> Lexicon:
    """Learn a lexicon from a bounded sample of the labelled documents; rows without a label are left out."""
    marked = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("doc_id"), (F.col(label_column) > 0).alias("label"))
    share = min(1.0, sample_docs / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    # The sample's size is bounded above, so it may be sent to every task.
    sample = materialized(texts.join(F.broadcast(chosen), "doc_id").select("label", "text"))
    n_toxic, n_all = sample.agg(F.count(F.when(F.col("label"), 1)), F.count("*")).first()
    if not n_toxic or n_toxic == n_all:
        return Lexicon(curve=(40.0 if n_toxic else -40.0, 0.0, 0.0))
    lexicon = Lexicon(_learned_weights(sample, n_toxic, n_all - n_toxic))
    around = _document_counts(sample, lambda folded: _neighbours(lexicon, folded))
    harmless = around.where((F.col("clean") >= LEAST_DOCS) & (F.col("toxic") * (n_all - n_toxic) < F.col("clean") * n_toxic))
    lexicon = Lexicon(lexicon.weights, sorted(row.entry for row in harmless.orderBy(F.desc("clean"), "entry").limit(MOST_CANDIDATES).collect()))
    rows = _measured(sample, lexicon, "weight share", lambda measures: measures).toArrow()
    # Tasks may return in any order; a fixed order of rows gives a fixed curve.
    rows = rows.sort_by([(name, "ascending") for name in ("weight", "share", "label")])
    lexicon.curve = _fit_curve(np.column_stack([rows["weight"].to_numpy(), rows["share"].to_numpy()]), rows["label"].to_numpy().astype(float))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every document, the score between 0 and 1.

    Null texts are scored as empty ones and repeated rows as often as they come.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return _measured(source, lexicon, "score", lexicon.probability)
