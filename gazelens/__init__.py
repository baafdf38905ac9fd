"""gazelens: gaze-fixation and click analytics on Spark.

The library turns raw eye-tracker fixations and mouse clicks, delivered as
records of a message log, into per-screen-area attention statistics, click
counts and their join, routes fixations by cognitive load into a framed-Avro
topic, and keeps all of it current as Structured Streaming jobs.

Every transformation is a ``DataFrame -> DataFrame`` function that works on
batch and streaming inputs alike; the ``plans`` package wires them into named
jobs that take ``(spark, tables_dir)``.
"""

__all__ = ["schemas"]
