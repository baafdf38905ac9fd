"""Ranked lexical search of many queries over all documents at once.

Queries and documents are vectors over the terms of the queries: a query holds
the weight of each of its terms, a document what the term's occurrences are worth
in a text of its length.  A score is the product of the two.

Tasks search by two trees.  A node of either tree holds, per term, the greatest
value below it, so the product of two nodes is at least the score of every query
and document below them.  A pair of nodes that cannot reach the weakest of the
best scores found so far is left out with everything below it.  The nodes of the
lowest level are single queries and documents, whose product is their score.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gazelens.llm.blocks import bytes_of, stretches, text_blocks
from gazelens.plans.materialize import materialized

#: Best documents returned for each query.
BEST = 10
#: Text of the queries that are searched together; the documents' terms are read once for each such block.
QUERY_BYTES = 16 << 20
#: Documents under one root.
TREE_DOCS = 1024
#: Children of a node.
FANOUT = 8

_TERM = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
#: Bytes of terms with A-Z in lower case; a space for every other byte.
_FOLD = bytes(range(256)).lower().translate(bytes(b if b in _TERM else 0x20 for b in range(256)))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    for part in stretches(text.translate(_FOLD), b" "):
        yield part.split()


class Vectors:
    """Sparse rows of whole numbers, one after the other."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, values: np.ndarray):
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.starts = self.ends - sizes
        self.places, self.values = places, values

    def __len__(self) -> int:
        return len(self.ends)

    def rows(self, chosen: np.ndarray) -> "Vectors":
        sizes = self.ends[chosen] - self.starts[chosen]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - np.cumsum(sizes) + sizes, sizes)
        return Vectors(sizes, self.places[at], self.values[at])

    def maxima(self) -> "Vectors":
        """Groups of FANOUT rows, each as the greatest value it has at every place."""
        group = np.repeat(np.arange(len(self)) // FANOUT, self.ends - self.starts)
        order = np.lexsort((self.places, group))
        group, places = group[order], self.places[order]
        first = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(places) != 0))[: len(group)])
        values = np.maximum.reduceat(self.values[order], first) if len(first) else self.values
        return Vectors(np.bincount(group[first], minlength=-(-len(self) // FANOUT)), places[first], values)

    def by_greatest(self) -> np.ndarray:
        """An order in which rows with the same greatest place stand together."""
        row = np.repeat(np.arange(len(self)), self.ends - self.starts)
        order = np.lexsort((self.values, row))
        last = np.flatnonzero(np.append(np.diff(row), 1)[: len(row)])
        greatest = np.full(len(self), -1, np.int64)
        greatest[row[last]] = self.places[order][last]
        return np.argsort(greatest, kind="stable")


def tree(rows: Vectors) -> list[Vectors]:
    """Levels of nodes from the single rows up to one root."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].maxima())
    return levels


class Search:
    """The best documents of a block of queries among those it is shown."""

    def __init__(self, queries: Vectors, width: int, best: int):
        self.order = queries.by_greatest()
        self.levels = tree(queries.rows(self.order))
        self.best = best
        self.found: list[list[tuple]] = [[] for _ in range(len(queries))]
        #: Per level, the score that some query below a node still needs.
        self.needed = [np.ones(len(level), np.int64) for level in self.levels]
        self.dense = np.zeros((width, FANOUT), np.int64)

    def add(self, docs: Vectors, ids: list) -> None:
        order = docs.by_greatest()
        self.doc_levels, self.ids = tree(docs.rows(order)), [ids[i] for i in order]
        for level in range(1, len(self.needed)):
            below = self.needed[level - 1]
            self.needed[level] = np.minimum.reduceat(below, np.arange(0, len(below), FANOUT))
        top = len(self.doc_levels) - 1
        start = min(top, len(self.levels) - 1)
        self._compare(top, np.arange(1), start, np.arange(len(self.levels[start])))

    def _compare(self, doc_level: int, docs: np.ndarray, level: int, nodes: np.ndarray) -> None:
        """Go on below those pairs of document and query nodes that can still give a result.

        `level` is never above `doc_level`, so both trees end together.
        """
        taken = self.doc_levels[doc_level].rows(docs)
        column = np.repeat(np.arange(len(docs)), taken.ends - taken.starts)
        self.dense[taken.places, column] = taken.values
        asked = self.levels[level] if len(nodes) == len(self.levels[level]) else self.levels[level].rows(nodes)
        bounds = np.add.reduceat(self.dense[asked.places] * asked.values[:, None], asked.starts, axis=0)
        self.dense[taken.places, column] = 0
        open_ = bounds[:, : len(docs)] >= self.needed[level][nodes][:, None]
        for k in np.flatnonzero(open_.any(axis=0)):
            left = nodes[open_[:, k]]
            if doc_level == 0:
                self._keep(left, bounds[open_[:, k], k], self.ids[docs[k]])
                continue
            below = doc_level - 1
            deeper = min(level, below)
            nodes_below = left if deeper == level else _children(left, self.levels[deeper])
            self._compare(below, _children(docs[k : k + 1], self.doc_levels[below]), deeper, nodes_below)

    def _keep(self, queries: np.ndarray, scores: np.ndarray, doc_id) -> None:
        for query, score in zip(queries.tolist(), scores.tolist()):
            found = self.found[query]
            insort(found, (-score, doc_id is None, doc_id))
            del found[self.best :]
            if len(found) == self.best:
                self.needed[0][query] = -found[-1][0]

    def results(self) -> Iterator[tuple]:
        """(query, document id, score)"""
        for query, found in zip(self.order.tolist(), self.found):
            for score, _, doc_id in found:
                yield query, doc_id, -score


def _children(nodes: np.ndarray, level: Vectors) -> np.ndarray:
    """Nodes of `level` right below `nodes`."""
    below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return below[below < len(level)]


def _query_blocks(queries: DataFrame, query_bytes: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and distinct terms of queries whose texts have about `query_bytes` together."""
    ids, words, size = [], [], 0
    for row in queries.toLocalIterator():
        text = row.text.encode()
        found = set().union(*terms(text))
        if found:
            ids.append(row.item_id)
            words.append(sorted(found))
            size += len(text)
        if size >= query_bytes:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _term_table(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, places, counts): a document's terms, and how often it holds those of `places`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, held = [], []
            for text in bytes_of(block):
                counts, size = Counter(), 0
                for words in terms(text):
                    size += len(words)
                    counts.update(map(places.get, words))
                counts.pop(None, None)
                sizes.append(size)
                held.append(counts)
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array([list(c) for c in held], pa.list_(pa.int32())),
                pa.array([list(c.values()) for c in held], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], schema.names)

    schema = docs.selectExpr("doc_id", "0L as n_terms", "array(0) as places", "array(0L) as counts").schema
    return docs.mapInArrow(run, schema)


def _search_block(table: DataFrame, ids: list, words: list[list[bytes]], places: dict[bytes, int], best: int, schema) -> DataFrame:
    n_docs, n_terms = table.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = table.select(F.explode("places").alias("place")).groupBy("place").count().collect()
    weights = np.zeros(len(places), np.int64)
    for place, docs in holding:
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    asked = [np.array([places[w] for w in found], np.int64) for found in words]
    flat = np.concatenate(asked)
    queries = Vectors(np.array([len(a) for a in asked]), flat, weights[flat])
    arrow_types = to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, len(places), best)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                length = [100 - 90 + 90 * n * n_docs // n_terms for n in part.column("n_terms").to_pylist()]
                held, counts = part.column("places"), part.column("counts").flatten().to_numpy()
                sizes = held.value_lengths().to_numpy()
                values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(np.array(length, np.int64), sizes))
                search.add(Vectors(sizes, held.flatten().to_numpy().astype(np.int64), values), part.column("doc_id").to_pylist())
        rows = list(search.results())
        columns = [[ids[q] for q, _, _ in rows], [d for _, d, _ in rows], [s for _, _, s in rows]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types)], schema.names)

    return table.where(F.size("places") > 0).mapInArrow(run, schema)


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` documents of every query with a score above 0.

    Equal scores go by document id, a missing id last.  Repeated documents are ranked
    each; query rows with one id are one query with the terms of all of them.  A null
    or empty text holds no term, and a query without a term or a match gives no row.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    asked = queries.groupBy(F.col(query_id_column).alias("item_id")).agg(F.concat_ws("\n", F.collect_list(query_text_column)).alias("text"))
    schema = asked.select("item_id").crossJoin(source.select("doc_id")).selectExpr("*", "0L as score").schema
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, words in _query_blocks(asked, query_bytes):
        places = {word: place for place, word in enumerate(sorted(set().union(*words)))}
        table = materialized(_term_table(source, places))
        # A block has few results; written down, they let go of the block's terms.
        found = found.unionAll(materialized(_search_block(table, ids, words, places, best, schema)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
