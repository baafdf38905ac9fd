"""Reliable materialisation of intermediate results.

A result that feeds two branches of one plan would otherwise be computed
twice from the raw topic (scan and payload parse included).  Writing the
narrow intermediate rows once to the shared checkpoint folder cuts that
lineage, and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gazelens.streaming.workspace import work_root


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/gazelens/checkpoints")
    return df.checkpoint(eager=True)
