"""Remove byte strings that occur elsewhere in a corpus.

A byte goes when a string of `length` bytes that covers it also starts at
another place, in the same document or another.  Matches are found by sorting
suffixes.  Sorting one suffix per byte would multiply the corpus, so three
steps narrow them down without losing any match:

1. Among the contexts (short strings) inside a window of `length` bytes, the one
   with the smallest hash is the window's anchor.  Equal windows have equal
   anchors at equal distances.  Neighbouring windows mostly share one, and each
   such run of windows gives one suffix, led by its anchor's context.
2. The suffixes are range-partitioned at sampled splitters, sorted, and compared
   with their neighbours, also across partition boundaries.  A run whose whole
   text meets its equal is repeated; a run whose context is unique is not.
3. Runs that share their context with a different run are cut into groups of a
   few windows, and those into single windows, which are settled the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import bytes_of, text_blocks
from gazelens.plans.materialize import materialized

LENGTH = 400
CONTEXT = 144
#: Windows that are settled together: first a whole run, then groups of these sizes.
GROUP_SIZES = (16, 1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.ones(count, np.uint64)
    if count > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


def context_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` bytes that start at each place."""
    up, down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    mixed = (sums[size:] - sums[:-size]) * down[: len(data) - size + 1]
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` values from each place on."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def window_runs(data: np.ndarray, length: int = LENGTH, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor of every run of windows with one anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    order = context_hashes(data, context) >> np.uint64(32) << np.uint64(32) | np.arange(len(data) - context + 1, dtype=np.uint64)
    anchors = (sliding_minimum(order, length - context + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return first, np.append(first[1:], len(anchors)) - 1, anchors[first]


_digest = xxhash.xxh3_64_intdigest
_SUFFIX = "lead long, rest long, doc {0}, version long, anchor int, first int, last int"
_COLUMNS = ["lead", "rest", "doc", "version", "anchor", "first", "last"]


def _suffixes(
    docs: pa.Array, versions: pa.Array, leads: list[int], rests: list[int], places: tuple[np.ndarray, ...]
) -> pa.RecordBatch:
    signed = [pa.array(np.array(values, np.uint64).view(np.int64)) for values in (leads, rests)]
    return pa.RecordBatch.from_arrays([*signed, docs, versions, *(pa.array(p.astype(np.int32)) for p in places)], _COLUMNS)


def run_suffixes(docs: DataFrame, length: int, context: int) -> DataFrame:
    """One suffix per run of windows: hashes of its anchor's context and of all its text, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows, leads, rests, found = [], [], [], []
            for row, text in enumerate(bytes_of(block)):
                first, last, anchor = window_runs(np.frombuffer(text, np.uint8), length, context)
                leads += [_digest(text[a : a + context]) for a in anchor.tolist()]
                rests += [_digest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                rows.append(np.full(len(first), row))
                found.append((anchor, first, last))
            at = pa.array(np.concatenate(rows))
            places = tuple(np.concatenate(column) for column in zip(*found))
            yield _suffixes(block.column("doc").take(at), block.column("version").take(at), leads, rests, places)

    return docs.mapInArrow(run, _SUFFIX.format(docs.schema["doc"].dataType.simpleString()))


def compared(suffixes: DataFrame) -> DataFrame:
    """The suffixes that sort beside one with the same lead.

    Adds `repeated`, true if a neighbour has the same rest too, and `differs`,
    true if a neighbour has another rest.  The rows are range-partitioned by
    their whole order, so that a crowd of equal suffixes spreads over many
    partitions; the first and last rows of each partition are compared with
    those of the partitions beside it at the end.
    """
    order = ["lead", "rest", "doc", "version", "first"]
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    names = [*_COLUMNS, "repeated", "differs", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId(), None
        first = True
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
                rows = table.to_batches()[0]
                # The last two rows wait: one for its next neighbour, one as that neighbour's other side.
                yield mark(rows, number, first, last=False, skip=0 if held is None or first else 1)
                first = first and rows.num_rows < 2
                held = rows.slice(max(0, rows.num_rows - 2))
        if held is not None:
            yield mark(held, number, first, last=True, skip=0 if first or held.num_rows == 1 else 1)

    def mark(rows: pa.RecordBatch, number: int, first: bool, last: bool, skip: int) -> pa.RecordBatch:
        lead, rest = (rows.column(name).to_numpy() for name in ("lead", "rest"))
        same = lead[1:] == lead[:-1]
        equal = same & (rest[1:] == rest[:-1])
        beside = lambda pairs: np.append(False, pairs) | np.append(pairs, False)
        repeated, differs = beside(equal), beside(same & ~equal)
        edge = np.full(len(lead), -1, np.int64)
        if first:
            edge[0] = 2 * number
        if last:
            edge[-1] = max(edge[-1], 2 * number + 1) if len(lead) > 1 else 2 * number
        keep = repeated | differs | (edge >= 0)
        keep[:skip] = False
        if not last:
            keep[-1] = False
        marked = pa.RecordBatch.from_arrays([*rows.columns, pa.array(repeated), pa.array(differs), pa.array(edge)], names)
        return marked.filter(pa.array(keep))

    schema = suffixes.selectExpr("*", "true as repeated", "true as differs", "0L as edge").schema
    marks = materialized(ordered.mapInArrow(run, schema))
    edges = [row.asDict() for row in marks.where("edge >= 0").orderBy("edge").collect()]  # at most two per partition
    for one, two in zip(edges, edges[1:]):
        if one["edge"] // 2 != two["edge"] // 2 and one["lead"] == two["lead"]:
            flag = "repeated" if one["rest"] == two["rest"] else "differs"
            one[flag] = two[flag] = True
    settled = marks.sparkSession.createDataFrame([tuple(row[name] for name in names) for row in edges], schema)
    return marks.where("edge < 0").unionAll(settled).where("repeated or differs").drop("edge")


def _texts_of_runs(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """(doc, version, anchor, first, last, text) for every open run, the text reaching to the end of its last window."""
    wanted = open_runs.groupBy("doc", "version").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    schema = open_runs.select("doc", "version", "anchor", "first", "last", F.lit(b"").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows, cut = [], []
            for row, (text, runs) in enumerate(zip(bytes_of(block), block.column("runs").to_pylist())):
                rows += [row] * len(runs)
                cut += [(r["anchor"], r["first"], r["last"], text[r["first"] : r["last"] + length]) for r in runs]
            at = pa.array(rows, pa.int64())
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            places = [pa.array(column, kind) for column, kind in zip(zip(*cut), kinds)]
            yield pa.RecordBatch.from_arrays([block.column("doc").take(at), block.column("version").take(at), *places], schema.names)

    return docs.join(wanted, ["doc", "version"]).select("doc", "version", "text", "runs").mapInArrow(run, schema)


def group_suffixes(runs: DataFrame, size: int, length: int) -> DataFrame:
    """One suffix per group of up to `size` windows of each run, led by the text that all of them share.

    Groups are counted off from the anchor, so that equal windows fall into
    equal groups.  `runs` has the windows to settle in `low` .. `high`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=1 << 18):
            rows, leads, rests, found = [], [], [], []
            columns = [block.column(name).to_pylist() for name in ("text", "anchor", "first", "low", "high")]
            for row, (text, anchor, start, low, high) in enumerate(zip(*columns)):
                for group in range((anchor - high) // size, (anchor - low) // size + 1):
                    top = anchor - group * size
                    first, last = max(low, top - size + 1), min(high, top)
                    lead = top - start
                    rows.append(row)
                    leads.append(_digest(text[lead : lead + length - size + 1]))
                    rests.append(_digest(text[first - start : last - start + length]))
                    found.append((anchor, first, last))
            at = pa.array(rows, pa.int64())
            places = tuple(np.array(found, np.int64).reshape(-1, 3).T)
            yield _suffixes(block.column("doc").take(at), block.column("version").take(at), leads, rests, places)

    source = runs.select("doc", "version", "anchor", "first", "low", "high", "text")
    return source.mapInArrow(run, _SUFFIX.format(runs.schema["doc"].dataType.simpleString()))


def repeated_windows(docs: DataFrame, length: int = LENGTH, context: int = CONTEXT) -> DataFrame:
    """(doc, version, first, last): ranges of places at which a repeated string of `length` bytes starts."""
    marks = compared(run_suffixes(docs, length, context))
    found = [marks.where("repeated")]
    texts = materialized(_texts_of_runs(docs, marks.where("differs"), length))
    runs = texts.withColumns({"low": F.col("first"), "high": F.col("last")})
    for size in GROUP_SIZES:
        marks = compared(group_suffixes(runs, size, length))
        found.append(marks.where("repeated"))
        left = marks.where("differs").select("doc", "version", "anchor", F.col("first").alias("low"), F.col("last").alias("high"))
        runs = texts.join(left, ["doc", "version", "anchor"])
    return reduce(DataFrame.unionAll, found).select("doc", "version", "first", "last")


def remove_repeated_text(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, context: int = CONTEXT
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    `kept` holds the remaining bytes, which may begin or end inside a character.
    A null text is empty.  Rows that repeat an id are compared like other
    documents; rows without an id are returned whole and not compared.
    """
    if not 0 < context < length:
        raise ValueError("the context must be shorter than the repeated string")
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    windows = repeated_windows(source.where("doc is not null"), length, context)
    ranges = windows.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    joined = source.join(ranges, ["doc", "version"], "left").select(F.col("doc").alias("doc_id"), "text", "ranges")
    schema = joined.selectExpr("doc_id", "0L as n_bytes", "0L as n_removed", "0L as n_spans", "cast('' as binary) as kept").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [cut(text, ranges) for text, ranges in zip(bytes_of(block), block.column("ranges").to_pylist())]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], schema.names)

    def cut(text: bytes, ranges: list[dict] | None) -> tuple[int, int, int, bytes]:
        if not ranges:
            return len(text), 0, 0, text
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, [r["first"] for r in ranges], 1)
        np.add.at(depth, [r["last"] + length for r in ranges], -1)
        gone = np.cumsum(depth[:-1]) > 0
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    return joined.mapInArrow(run, schema)
