"""Areas of interest: which screen area a gaze position falls in.

Two resolvers are offered:

* ``RegionIndex`` maps a position to the region that contains it under the
  screen layout in force at the event time.  The layout in force is the one
  with the latest ``valid_from`` not after the event; where regions of that
  layout overlap, higher ``priority`` wins, then the smaller ``region_id``.
  Points outside every region (or before every layout) get ``UNASSIGNED``.
* ``UniformAreas`` assigns one of the five areas with equal chance from a hash
  of the record, a repeatable stand-in for a random lookup.

Either can be given to ``translate`` and to the jobs that build on it.

Both are pure functions of the record, so every consumer of a fixation (the
routed topic and the statistics) sees the same area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelens.schemas import AOI_NAMES, DEFAULT_AOI_SEED, UNASSIGNED

# Side of a screen cell in pixels, and how many cells the grid has each way.
# Whatever lies beyond the grid belongs to its outermost cells.
CELL_PX = 128
GRID_CELLS = 32
# Lookup tables of up to this many rows are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 200_000
# Up to this many candidates are compared in generated code, more by a higher-order function.
MAX_UNROLLED = 32


def _first_match(candidates: str, matches, most: int) -> Column:
    """The first element of the array ``candidates`` (of up to ``most``) that ``matches``."""
    found = F.col(candidates)
    if most > MAX_UNROLLED:
        return F.get(F.filter(found, matches), 0)
    out = F.when(matches(F.get(found, 0)), F.get(found, 0))
    for i in range(1, most):
        out = out.when(matches(F.get(found, i)), F.get(found, i))
    return out


class RegionIndex:
    """Resolves (event time, x, y) to (layout, region_id, aoi) by two equi-joins.

    The time from the first layout to the last is cut into slots and the screen
    into cells.  A slot leads to the few layouts in force during it, and a cell of
    a layout to the few regions that touch it, in the order in which they apply.
    Neither table repeats a key, so the joins keep one row per record and work on
    streams too.
    """

    def __init__(self, regions: DataFrame, *, max_broadcast_rows: int = MAX_BROADCAST_ROWS, cell_px: int = CELL_PX):
        self.cell_px = cell_px
        regions = regions.withColumn("__from", F.unix_millis("valid_from"))
        # Of layouts that start at the same instant the last in name order is in force.
        starts = regions.groupBy("__from").agg(F.max("layout").alias("layout"))
        span = starts.agg(F.min("__from").alias("first"), F.max("__from").alias("last"), F.count("*").alias("n")).first()
        self.first, self.last = span["first"] or 0, span["last"] or 0
        self.slot_ms = (self.last - self.first) // max(span["n"], 1) + 1
        self.periods, self.cells = self._periods(starts), self._cells(regions)
        size = lambda table: table.agg(F.count("*").alias("rows"), F.max(F.size("__found")).alias("most"))
        sizes = size(self.periods).crossJoin(size(self.cells).toDF("cells", "most_in_cell")).first()
        periods, self.most_periods, cells, self.most_regions = sizes
        self.broadcast = max(periods, cells) <= max_broadcast_rows

    def _slot(self, ts: Column) -> Column:
        inside = F.least(F.greatest(ts, F.lit(self.first - 1)), F.lit(self.last))
        return F.floor((inside - self.first) / self.slot_ms)

    def _cell(self, position: Column) -> Column:
        return F.floor(F.least(F.greatest(position / self.cell_px, F.lit(-1.0)), F.lit(float(GRID_CELLS))))

    def _periods(self, starts: DataFrame) -> DataFrame:
        """Per time slot, the layouts in force during it with their times."""
        until = F.lead("__from").over(Window.orderBy("__from")).alias("until")
        periods = starts.select(F.col("__from").alias("start"), until, "layout")
        slots = F.sequence(self._slot(F.col("start")), self._slot(F.coalesce(F.col("until") - 1, F.lit(self.last))))
        found = F.sort_array(F.collect_list(F.struct("start", "until", "layout"))).alias("__found")
        return periods.withColumn("__slot", F.explode(slots)).groupBy("__slot").agg(found)

    def _cells(self, regions: DataFrame) -> DataFrame:
        """Per layout and screen cell, the regions that touch it, first choice first."""
        across = F.sequence(self._cell(F.col("x0")), self._cell(F.col("x1") - 1))
        down = F.sequence(self._cell(F.col("y0")), self._cell(F.col("y1") - 1))
        touching = regions.where("x0 < x1 and y0 < y1").withColumn("__cx", F.explode(across)).withColumn("__cy", F.explode(down))
        choice = F.struct((-F.col("priority")).alias("rank"), "region_id", "aoi", "x0", "x1", "y0", "y1")
        return touching.groupBy("__from", F.col("layout").alias("__layout"), "__cx", "__cy").agg(
            F.sort_array(F.collect_list(choice)).alias("__found")
        )

    def _look_up(self, df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
        return df.join(F.broadcast(table) if self.broadcast else table, keys, "left")

    def assign(self, df: DataFrame, ts: str = "ts_ms", x: str = "x", y: str = "y") -> DataFrame:
        """Append ``layout``, ``region_id`` and ``aoi`` to ``df``."""
        t, px, py = F.col(ts), F.col(x), F.col(y)
        in_force = lambda p: (p["start"] <= t) & (p["until"].isNull() | (t < p["until"]))
        contains = lambda r: (r["x0"] <= px) & (px < r["x1"]) & (r["y0"] <= py) & (py < r["y1"])
        timed = self._look_up(df.withColumn("__slot", self._slot(t)), self.periods, ["__slot"])
        period = timed.select(*df.columns, _first_match("__found", in_force, self.most_periods or 1).alias("__period"))
        placed = period.select(
            *df.columns,
            F.col("__period.start").alias("__from"),
            F.col("__period.layout").alias("__layout"),
            self._cell(px).alias("__cx"),
            self._cell(py).alias("__cy"),
        )
        found = self._look_up(placed, self.cells, ["__from", "__layout", "__cx", "__cy"])
        best = found.select(*df.columns, "__layout", _first_match("__found", contains, self.most_regions or 1).alias("__best"))
        return best.select(
            *df.columns,
            F.col("__layout").alias("layout"),
            F.col("__best.region_id").alias("region_id"),
            F.coalesce("__best.aoi", F.lit(UNASSIGNED)).alias("aoi"),
        )


def uniform_aoi(ts: str = "ts_ms", x: str = "x", y: str = "y", seed: int = DEFAULT_AOI_SEED) -> Column:
    """One of the five areas with equal chance, from an MD5 of ``seed|ts|x|y``.

    The first eight hex digits of the digest, read as an unsigned number,
    modulo five index the canonical area list.  Coordinates must be integers.
    """
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col(ts).cast("string"),
        F.col(x).cast("string"),
        F.col(y).cast("string"),
    )
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    names = F.array(*[F.lit(n) for n in AOI_NAMES])
    return F.element_at(names, (h % len(AOI_NAMES) + 1).cast("int"))


class UniformAreas:
    """A stand-in for ``RegionIndex`` where no layout is known: areas from ``uniform_aoi``, no layout and no region."""

    def __init__(self, seed: int = DEFAULT_AOI_SEED):
        self.seed = seed

    def assign(self, df: DataFrame, ts: str = "ts_ms", x: str = "x", y: str = "y") -> DataFrame:
        """Append ``layout``, ``region_id`` and ``aoi`` to ``df``."""
        return df.select(
            *df.columns,
            F.lit(None).cast("string").alias("layout"),
            F.lit(None).cast("bigint").alias("region_id"),
            uniform_aoi(ts, x, y, self.seed).alias("aoi"),
        )
