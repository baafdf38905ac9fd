"""Language identification from word frequencies, with character n-grams for unseen words.

A word of the training vocabulary scores by its log frequency in each language.
An unseen word is cut into character n-grams, and the longest length at which
any of them is known scores it.  The scores of a text's words are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import text_blocks, texts_of

#: Documents and text bytes that training takes on average, chosen by a hash of their text.
#: Languages get equal parts, and each has one document at least.
SAMPLE_DOCS = 12_000
SAMPLE_BYTES = 48 << 20
LONGEST_NGRAM = 4
UNDETERMINED = "und"
REMEMBERED_WORDS = 300_000
#: Letters and the marks on them stay; everything else parts words.
_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_PARTS = regex.compile(_NOT_LETTERS)


class FrequencyTable:
    """Scores words or n-grams by their log frequency in each language, 0 where a language lacks them.

    What a language lacks is equally unlikely in all of them, however little text
    each was learnt from.  Only the languages that have a key take up memory.
    """

    def __init__(self, entries: Iterable[tuple[str, int, int]], languages: int):
        self.places: dict[str, int] = {}
        places, self.languages = self.places, languages
        cells = np.fromiter(((places.setdefault(key, len(places)), lang, count) for key, lang, count in entries), np.dtype((np.int64, 3)))
        rows, langs, counts = cells.reshape(-1, 3).T
        cell, which = np.unique(rows * languages + langs, return_inverse=True)
        sums = np.bincount(which, counts, len(cell))
        self.starts = np.searchsorted(cell, np.arange(len(places) + 1) * languages)
        self.langs = (cell % max(languages, 1)).astype(np.int32)
        totals = np.bincount(self.langs, sums, languages)
        self.scores = np.log1p(sums / totals[self.langs] * 2 * totals.max(initial=0)).astype(np.float32)

    def means(self, groups: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Mean scores of the known keys of each group, and how many are known."""
        found = [[at for key in group if (at := self.places.get(key, -1)) >= 0] for group in groups]
        counts = np.array([len(group) for group in found], np.int64)
        flat = np.array([at for group in found for at in group], np.int64)
        sizes = self.starts[flat + 1] - self.starts[flat]
        cells = np.repeat(self.starts[flat] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sums = np.zeros((len(groups), self.languages))
        np.add.at(sums, (np.repeat(np.repeat(np.arange(len(groups)), counts), sizes), self.langs[cells]), self.scores[cells])
        return sums / np.maximum(counts, 1)[:, None], counts


class LanguageModel:
    """Scores words by their frequency in each language, and unseen words by their n-grams."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: k for k, lang in enumerate(self.languages)}
        self.words = FrequencyTable(((word, place[lang], n) for lang, word, n in counts), len(place))
        self.grams = {
            size: FrequencyTable(((gram, place[lang], n) for lang, word, n in counts for gram in self._cut(word, size)), len(place))
            for size in range(LONGEST_NGRAM, 0, -1)
        }

    @staticmethod
    def _cut(word: str, size: int) -> list[str]:
        marked = f" {word} "
        return [marked[i : i + size] for i in range(len(marked) - size + 1)]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One value per word and language, higher for likelier languages."""
        scores, known = self.words.means([[word] for word in words])
        unseen = np.flatnonzero(known == 0)
        for size, table in self.grams.items():
            scores[unseen], known = table.means([self._cut(words[k], size) for k in unseen])
            unseen = unseen[known == 0]
        return scores

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """For each stretch without white space, the sum over its words."""
        words = [_words(token) for token in tokens]
        sums = np.zeros((len(tokens), len(self.languages)), np.float32)
        flat = [word for token in words for word in token]
        np.add.at(sums, np.repeat(np.arange(len(tokens)), [len(token) for token in words]), self.word_scores(flat))
        return sums


def _words(token: str) -> list[str]:
    token = token.lower()
    return [token] if token.isalpha() else [word for word in _PARTS.split(token) if word]


def training_sample(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """(lang, text): a bounded sample of the documents with a text and a language, every language in it."""
    labelled = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text")
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sizes = labelled.groupBy("lang").agg(
        F.count("*").alias("docs"), F.sum(F.octet_length("text").cast("long")).alias("bytes"), F.min(draw).alias("first")
    )
    # One row per language.
    found = [(row.lang, row.docs, row.bytes, row.first) for row in sizes.toLocalIterator()]
    if not found:
        return labelled
    share = lambda n, size: min(1.0, sample_docs / len(found) / n, sample_bytes / len(found) / max(size, 1))
    up_to = F.create_map(*(F.lit(x) for lang, n, size, first in found for x in (lang, max(first, int(share(n, size) * 1_000_003)))))
    return labelled.where(draw <= up_to[F.col("lang")])


def train(docs: DataFrame, **sampling) -> LanguageModel:
    """Learn from the documents that `training_sample` takes; `sampling` goes there."""
    sample = training_sample(docs, **sampling)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), _NOT_LETTERS)).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count()
    return LanguageModel([tuple(row) for row in counts.toLocalIterator()])


def predict_language(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; the score is the language's share of the likelihood.

    Texts that are null or have no letter get `und` and score 0, and so does
    every text if nothing was learnt.  Repeated rows are judged as often as
    they come.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = source.selectExpr("doc_id", "'' as lang_pred", "0D as score").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        places: dict[str, int] = {}
        scores = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)
        for block in text_blocks(batches):
            texts = texts_of(block)
            tokens = [text.split() for text in texts]
            flat = [token for text in tokens for token in text]
            new = [token for token in dict.fromkeys(flat) if token not in places]
            if len(places) + len(new) > len(scores):
                places.clear()
                new = list(dict.fromkeys(flat))
                scores = np.zeros((max(len(scores), len(new)), len(model.languages)), np.float32)
            scores[len(places) : len(places) + len(new)] = model.token_scores(new)
            places.update(zip(new, range(len(places), len(places) + len(new))))
            rows = scores[np.fromiter(map(places.__getitem__, flat), np.int64, len(flat))]
            ends = np.cumsum([len(text) for text in tokens])
            totals = np.vstack([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0, dtype=np.float64)])
            sums = np.diff(totals[np.append(0, ends)], axis=0)
            yield _judged(block, texts, sums, names, schema.names)

    return source.mapInArrow(run, schema)


def _judged(block: pa.RecordBatch, texts: list[str], sums: np.ndarray, names: np.ndarray, columns: list[str]) -> pa.RecordBatch:
    if sums.shape[1]:
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        known = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        best, share = np.where(known, best, len(names) - 1), np.where(known, share, 0.0)
    else:
        best, share = np.zeros(len(texts), int), np.zeros(len(texts))
    return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share)], columns)
