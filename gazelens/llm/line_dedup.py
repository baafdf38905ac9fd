"""Remove lines that an earlier document already holds.

Lines are compared by a 128-bit hash.  Documents are taken batch by batch in
the order of their ids, and the line hashes seen so far are kept in sorted runs:
a new batch is merge-anti-joined with the runs, and what is left becomes a run
of its own.  When a level has gathered enough runs they are merged into one run
of the next level, so that a batch meets few runs.  Each run entry names the
first document of its line, which is the one that keeps it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelens.llm.columns import bound, line_key
from gazelens.plans.materialize import materialized

#: Shorter lines are never removed.
SHORTEST_LINE = 10
#: Batches that a corpus is taken in, and runs that make a level full.
BATCHES = 4
RUNS_PER_LEVEL = 3
_HASH = ["high", "low"]


class LineRuns:
    """Sorted runs of (high, low, first_doc): every line hash seen so far and the first document that holds it."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the new hashes of a batch; its documents come after those of all earlier batches."""
        new = lines.groupBy(*_HASH).agg(F.min("doc").alias("first_doc"))
        for run in self.runs:
            new = new.join(run.select(*_HASH).hint("merge"), _HASH, "left_anti")
        self.levels[0].append(materialized(new.sortWithinPartitions(*_HASH)))
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.runs_per_level:
                merged = reduce(DataFrame.unionAll, runs).repartition(*_HASH).sortWithinPartitions(*_HASH)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(materialized(merged))
                self.levels[level] = []

    def repeats(self, lines: DataFrame) -> DataFrame:
        """The lines whose document is not the first to hold them."""
        firsts = reduce(DataFrame.unionAll, self.runs).withColumnRenamed("first_doc", "doc")
        # The document is part of the join key, so a line found everywhere spreads over all tasks.
        return lines.join(firsts.hint("merge"), [*_HASH, "doc"], "left_anti")


def place_in_order(ids: DataFrame) -> Column:
    """A number that never falls along the order of the column `doc`: text ids go by their first seven bytes."""
    if ids.schema["doc"].dataType.typeName() != "string":
        return F.col("doc")
    return F.conv(F.rpad(F.substring(F.hex("doc"), 1, 14), 14, "0"), 16, 10).cast("long")


def hashed_lines(docs: DataFrame, id_column: str, text_column: str, shortest: int) -> DataFrame:
    """(doc, version, place, high, low) for every line long enough; `version` tells apart texts under one id."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= shortest)
    )
    return lines.select("doc", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit("low"), "key").alias("low"))


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shortest: int = SHORTEST_LINE,
    batches: int = BATCHES,
    prefix: str = "dedup_",
) -> DataFrame:
    """`docs` with the columns `<prefix>text`, `<prefix>lines` and `<prefix>dropped` added, or replaced if they exist.

    A line of at least `shortest` characters that several documents hold stays
    only in the document with the smallest id, there as often as it comes.  The
    other columns are kept as they are.  A null text counts as one empty line.
    Rows without an id keep all their lines and do not count as holders; rows
    that repeat an id are one document.
    """
    lines = materialized(hashed_lines(docs, id_column, text_column, shortest))
    order = place_in_order(lines)
    shares = [k / batches for k in range(1, batches)]
    cuts = lines.agg(F.percentile_approx(order, F.array(*map(F.lit, shares)), 1000)).first()[0] if shares else []
    batch = sum((order > cut).cast("int") for cut in cuts or []) + F.lit(0)
    runs = LineRuns()
    for number in range(len(cuts or []) + 1):
        runs.add(lines.where(batch == number))
    gone = runs.repeats(lines).groupBy("doc", "version").agg(F.collect_list("place").alias("gone"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    here = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("doc"), F.xxhash64(text).alias("version"))
    joined = here.join(gone, ["doc", "version"], "left")
    text = F.coalesce(F.col("row")[text_column], F.lit(""))

    def remaining(parts):
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
        return F.array_join(F.transform(places, lambda place: F.get(parts, place)), "\n")

    measured = joined.select(
        "row",
        F.when(F.col("gone").isNull(), text).otherwise(bound(F.split(text, "\n"), remaining)).alias(f"{prefix}text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias(f"{prefix}lines"),
        F.coalesce(F.size(F.array_distinct("gone")), F.lit(0)).cast("long").alias(f"{prefix}dropped"),
    )
    added = measured.columns[1:]
    return measured.select(*(F.col("row")[name].alias(name) for name in docs.columns if name not in added), *added)
