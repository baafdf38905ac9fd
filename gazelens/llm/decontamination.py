"""Find passages of benchmark items in documents, allowing a share of edits.

An item with at most `k` edits, cut into `k + 1` pieces, keeps at least one
piece untouched.  One pass over a document finds all exact piece hits with an
Aho-Corasick automaton; only the stretches around hits are then compared with
the item by Myers' bit-parallel edit distance.  Short items must stand in the
text without edits and as whole words.

Texts are compared in lower case with every run of white space as one space;
positions refer to that form.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gazelens.llm.blocks import text_blocks, texts_of

#: Edits allowed per character of an item.
EDIT_SHARE = 0.05
#: Items with fewer characters are common enough by chance to need an exact match of whole words.
SHORT_ITEM = 40
#: Characters of items searched for in one pass over the documents.
ITEM_BLOCK_CHARS = 4_000_000


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn some stretch of `text` into `item`, and where the first such stretch ends."""
    masks: dict[str, int] = defaultdict(int)
    for place, char in enumerate(item):
        masks[char] |= 1 << place
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls = full, 0  # vertical differences of the distance matrix's current column
    edits = best = len(item)
    end = 0
    for place, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        edits += bool(up & top) - bool(down & top)
        up = (up << 1) & full
        rises = ((down << 1) & full) | (full & ~(diagonal | up))
        falls = up & diagonal
        if edits < best:
            best, end = edits, place
    return best, end


class ItemSearch:
    """Searches texts for a block of items at once."""

    def __init__(self, items: list[tuple], edit_share: float = EDIT_SHARE, short_item: int = SHORT_ITEM):
        self.items = [(number, plain(text)) for number, text in items]
        self.edit_share, self.short_item = edit_share, short_item
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def budget(self, item: str) -> int:
        return int(len(item) * self.edit_share) if len(item) >= self.short_item else 0

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            pieces = defaultdict(list)
            for place, (_, item) in enumerate(self.items):
                count = self.budget(item) + 1
                cuts = [len(item) * k // count for k in range(count + 1)]
                for start, stop in zip(cuts, cuts[1:]):
                    pieces[item[start:stop]].append((place, stop))
            self._automaton = ahocorasick.Automaton()
            for piece, owners in pieces.items():
                self._automaton.add_word(piece, owners)
            self._automaton.make_automaton()
        return self._automaton

    def find(self, text: str) -> list[tuple]:
        """(item id, edits, start, end) of the best match of every item found, in the order of the items."""
        text = plain(text)
        starts = defaultdict(set)
        for last, owners in self.automaton.iter(text):
            for place, stop in owners:
                starts[place].add(last + 1 - stop)
        found = []
        for place in sorted(starts):
            number, item = self.items[place]
            if match := self._verify(item, text, sorted(starts[place])):
                found.append((number, *match))
        return found

    def _verify(self, item: str, text: str, starts: list[int]) -> tuple[int, int, int] | None:
        budget, size = self.budget(item), len(item)
        for start in starts:
            if start >= 0 and text.startswith(item, start) and (size >= self.short_item or _stands_alone(text, start, start + size)):
                return 0, start, start + size
        if size < self.short_item:
            return None
        best = None
        while starts:
            # Hits whose stretches overlap are compared in one go.
            first = last = starts.pop(0)
            while starts and starts[0] <= last + size:
                last = starts.pop(0)
            low = max(0, first - budget)
            edits, end = best_match(item, text[low : last + size + budget])
            if edits <= budget and (best is None or edits < best[0]):
                _, length = best_match(item[::-1], text[max(low, low + end - size - edits) : low + end][::-1])
                best = edits, low + end - length, low + end
        return best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit goes on beyond either end of a stretch."""
    joined = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not joined(start) and not joined(end)


def _searches(items: DataFrame, edit_share: float, short_item: int) -> Iterator[ItemSearch]:
    """The items in blocks of bounded size, each with its text; items without a letter or digit are left out."""
    block, chars = [], 0
    for row in items.where("text is not null").toLocalIterator():
        if not any(map(str.isalnum, row.text)):
            continue
        block.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= ITEM_BLOCK_CHARS:
            yield ItemSearch(block, edit_share, short_item)
            block, chars = [], 0
    if block:
        yield ItemSearch(block, edit_share, short_item)


def _item_table(items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    return items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_share: float = EDIT_SHARE,
    short_item: int = SHORT_ITEM,
) -> DataFrame:
    """(doc_id, item_id, edits, start, end): the best match of each item in each document that holds it.

    Null texts match nothing, rows that repeat are searched as often as they
    come, and a null id is returned as it is.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    table = _item_table(items, item_id, item_text)
    result = source.select("doc_id").crossJoin(table.select("item_id").limit(0)).selectExpr(
        "doc_id", "item_id", "0 as edits", "0 as start", "0 as end"
    )
    schema = result.schema
    found = [source.mapInArrow(_matcher(search, schema), schema) for search in _searches(table, edit_share, short_item)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionAll(more)
    return matches


def _matcher(search: ItemSearch, schema):
    names, types = schema.names, to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [(i, *hit) for i, text in enumerate(texts_of(block)) for hit in search.find(text)]
            if rows:
                at, items, edits, starts, ends = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(at)), *map(pa.array, (items, edits, starts, ends), types[1:])],
                    names,
                )

    return run


def without_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_share: float = EDIT_SHARE,
    short_item: int = SHORT_ITEM,
) -> DataFrame:
    """The documents in which no item is found, all columns kept; null texts stay."""
    for search in _searches(_item_table(items, item_id, item_text), edit_share, short_item):
        docs = docs.mapInArrow(_keeper(search, text_column), docs.schema)
    return docs


def _keeper(search: ItemSearch, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_column):
            clean = [not search.find(text) for text in texts_of(block, text_column)]
            yield block.filter(pa.array(clean, pa.bool_()))

    return run
