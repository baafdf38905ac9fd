"""Builders of small topic tables for tests."""

from __future__ import annotations

import datetime as dt

from gazelens.schemas import ENVELOPE_SCHEMA, SCREEN_REGIONS_SCHEMA

UTC = dt.timezone.utc
BASE_TIME = dt.datetime(2026, 4, 6, tzinfo=UTC)


def envelope_rows(payloads, partition=0, start_offset=0, times=None, keys=None):
    """Topic records holding the given payloads (str, bytes or None)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, str):
            p = p.encode("utf-8")
        t = times[i] if times else BASE_TIME + dt.timedelta(seconds=i)
        k = keys[i] if keys else None
        if isinstance(k, str):
            k = k.encode("utf-8")
        rows.append((start_offset + i, partition, t, k, p))
    return rows


def envelope_df(spark, payloads, **kw):
    return spark.createDataFrame(envelope_rows(payloads, **kw), ENVELOPE_SCHEMA)


def five_bands(spark, valid_from=dt.datetime(2020, 1, 1, tzinfo=UTC)):
    """One layout of five equal vertical bands on a 1920 x 1080 screen."""
    names = ["BEST_SELLERS", "NEW_ARRIVALS", "TRENDING_COLLECTIONS", "CUSTOMER_REVIEWS", "SPECIAL_OFFERS"]
    rows = [
        (i, "bands", n, 384 * i, 384 * (i + 1), 0, 1080, 1, valid_from)
        for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, SCREEN_REGIONS_SCHEMA)


def fixation_payload(ts, x, y, duration, pupil=3.0, participant="P1", task="T1"):
    dur = "NaN" if duration != duration else repr(float(duration))
    return (
        f'{{"Timestamp":{ts},"Xpos":{x},"Ypos":{y},"PupilSize":{pupil},"FixationDuration":{dur},'
        f'"FixationDispersion":0.5,"EventSource":1,"Participant":"{participant}","Task":"{task}"}}'
    )


def click_payload(ts, x, y, aoi):
    a = "null" if aoi is None else f'"{aoi}"'
    return f'{{"Timestamp":{ts},"X":{x},"Y":{y},"aoi":{a}}}'


def write_tables(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet`` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
