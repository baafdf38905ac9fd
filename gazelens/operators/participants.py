"""Which participant names mean the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Code points with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def person_name(name: str) -> str:
    """`name` without differences of case, character width and outer white space."""
    folded = unicodedata.normalize("NFKC", name).casefold()
    return unicodedata.normalize("NFKC", folded).strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def _person_names(names: pd.Series) -> pd.Series:
    return names.map(person_name)


def identities(fixations: DataFrame) -> DataFrame:
    """Per participant name: the person it means, the person's most frequent spelling, and its fixations.

    Names are normalised after counting, so once each.  Of equally frequent
    spellings the first by code points is taken.
    """
    names = fixations.where("participant is not null").groupBy("participant").agg(F.count("*").alias("fixation_count"))
    order = F.struct(-F.col("fixation_count"), F.col("participant"))
    main = F.min_by("participant", order).over(Window.partitionBy("person"))
    return names.withColumn("person", _person_names("participant")).select(
        "participant", "person", main.alias("main_spelling"), "fixation_count"
    )
