"""Groups of participants who divide their attention among the screen areas alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelens.plans.materialize import materialized

SEGMENTS = 4
#: The search ends when no centre moves further; nobody is then nearer to another centre by more than twice this.
SETTLED = 0.001


def attention_profiles(fixations: DataFrame) -> DataFrame:
    """Per participant: fixations, and the share of their total duration on each area, areas in name order."""
    looks = fixations.where("participant is not null").groupBy("participant", "aoi").agg(
        F.count("*").alias("fixation_count"), F.sum("duration_ms").alias("ms")
    )
    looks = materialized(looks)
    # The screen has few areas, however many people look at them.
    areas = sorted(row.aoi for row in looks.select("aoi").distinct().collect())
    shares = [F.round(F.coalesce(F.sum(F.when(F.col("aoi") == area, F.col("ms"))), F.lit(0.0)) / F.sum("ms"), 9) for area in areas]
    return looks.groupBy("participant").agg(F.sum("fixation_count").alias("fixation_count"), F.array(*shares).alias("profile"))


def _distance(centre: list[float]) -> Column:
    squares = F.zip_with("profile", F.lit(centre), lambda own, other: (own - other) * (own - other))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, one: total + one))


def _nearest(centres: list[list[float]]) -> Column:
    """The distance to the nearest centre and its number."""
    return F.array_min(F.array(*(F.struct(_distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres))))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> list[float]:
    return profiles.agg(F.max_by("profile", F.struct(_nearest(centres)["distance"], "profile"))).first()[0]


def gaze_segments(fixations: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Per participant: its segment, from 0 on, and its fixations.

    Segments are k-means clusters of the participants' profiles.  The first centres
    are profiles far from each other; a segment that loses everybody starts again at
    the profile farthest from all centres.  With no more different profiles than
    segments, each profile is a segment.
    """
    people = materialized(attention_profiles(fixations))
    profiles = materialized(people.groupBy("profile").agg(F.count("*").alias("people")))
    few = profiles.limit(segments + 1).collect()
    if len(few) <= segments:
        number = profiles.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("segment"))
        return people.join(number, "profile").select("participant", "segment", "fixation_count")

    centres = [min(row.profile for row in few)]
    while len(centres) < segments:
        centres.append(_farthest(profiles, centres))
    moved = SETTLED + 1
    while moved > SETTLED:
        mean = [F.sum(F.col("profile")[i] * F.col("people")) / F.sum("people") for i in range(len(centres[0]))]
        means = {row.segment: row.mean for row in profiles.groupBy(_nearest(centres)["segment"].alias("segment")).agg(F.array(*mean).alias("mean")).collect()}
        new = [means.get(i) or _farthest(profiles, centres) for i in range(segments)]
        moved = max(sum((a - b) ** 2 for a, b in zip(old, now)) ** 0.5 for old, now in zip(centres, new))
        if moved > SETTLED:
            centres = new
    return people.select("participant", _nearest(centres)["segment"].alias("segment"), "fixation_count")
