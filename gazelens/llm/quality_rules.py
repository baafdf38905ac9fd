"""Reject documents by rules on their words and lines, and by lines that a host repeats everywhere.

Besides rules on each document alone, normalised lines are hashed and the
documents of each host that hold them are counted.  A line above the limit is
taken for part of the host's page frame and does not count as content; a
document that is left with too little content is rejected.

Copies of one document share their lines without any of them being page frame.
A frame line also stands beside many different main texts.  These are counted
over the documents that consist for the most part of lines below the limit: a
large group of copies has no such lines and adds nothing to the count, and
neither do pages that are all frame, however many there are.  Copies edited in
one line stay: that line only speaks for the others if it is longer than all of
them together, and then it is content enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelens.llm.columns import ASCII_SPACE, bound, line_key
from gazelens.plans.materialize import materialized

FEWEST_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text is rejected.
MOST_REPEATED = 50
SYMBOLS = "[#*$%&|<>]"
#: Documents of a host that may hold a line, and main texts it may stand beside, before it counts as page frame.
LINE_LIMIT = 20
#: A document has a main text if more than this share of its characters is in lines below the limit.
MAIN_SHARE = 0.5
#: Share of a document's characters that must remain without frame lines.
LEAST_CONTENT = 0.3
_SPACES = r"[ \t\n\x0B\f\r]+"


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the list."""
    last = F.size(words) - 3
    hashes = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(ordered: Column) -> Column:
        # Equal windows stand side by side once sorted by hash and place.
        same = lambda a, b: F.coalesce(F.get(ordered, a)["hash"] == F.get(ordered, b)["hash"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        starts = F.transform(twice, lambda k: F.get(ordered, k)["place"])
        next_two = lambda s: [F.transform(s, lambda place: place + 1), F.transform(s, lambda place: place + 2)]
        return bound(starts, lambda s: F.size(F.array_distinct(F.concat(s, *next_two(s)))))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(bound(placed, covered))

    return bound(hashes, count).cast("long")


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    of_words = bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    repeated_lines = bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return F.struct(
        of_words.alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
    )


def depleted_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_limit: int = LINE_LIMIT,
    least_content: float = LEAST_CONTENT,
) -> DataFrame:
    """(doc_id): ids of the documents that consist mostly of their host's page frame.

    Null hosts are one host.  Documents without an id or a text are never named.
    A host whose pages are all frame, with no main text on more than
    `line_limit` of them, looks like a group of near copies and is left alone.
    """
    lines = F.transform(F.split(F.col(text_column), "\n"), lambda line: line_key(line))
    hashed = F.transform(F.filter(lines, lambda k: k != ""), lambda k: F.struct(F.xxhash64(k).alias("line"), F.length(k).alias("chars")))
    texts = (
        docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), hashed.alias("lines"))
        .where(F.size("lines") > 0)
    )
    common = (
        texts.select("host", F.explode(F.array_distinct("lines")["line"]).alias("line"))
        .groupBy("host", "line").count().where(F.col("count") > line_limit).select("host", "line")
    )
    all_lines = texts.select(
        "doc_id",
        "host",
        F.aggregate("lines", F.lit(0), lambda n, line: n + line["chars"]).alias("total"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda mark, line: mark.bitwiseXOR(line["line"])).alias("mark"),
        F.explode("lines").alias("one"),
    )
    # Taking the common lines' hashes out of the mark leaves one that names the document's other lines.
    holders = materialized(
        all_lines.select("doc_id", "host", "total", "mark", "one.*").join(common, ["host", "line"])
        .groupBy("doc_id", "host", "total", "mark")
        .agg(F.sum("chars").alias("common_chars"), F.bit_xor("line").alias("common_mark"), F.collect_list(F.struct("line", "chars")).alias("lines"))
    )
    frame = (
        holders.where(F.col("total") - F.col("common_chars") > F.col("total") * MAIN_SHARE)
        .select("host", F.col("mark").bitwiseXOR(F.col("common_mark")).alias("main_text"), F.explode("lines.line").alias("line"))
        .distinct()
        .groupBy("host", "line").count().where(F.col("count") > line_limit).select("host", "line")
    )
    in_frame = holders.select("doc_id", "host", "total", F.explode("lines").alias("one")).select("doc_id", "host", "total", "one.*").join(frame, ["host", "line"])
    left = 1 - F.sum("chars") / F.max("total")
    return in_frame.groupBy("doc_id").agg(left.alias("left")).where(F.col("left") < least_content).select("doc_id")


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < FEWEST_WORDS) | (n_repeat_words * 100 > n_words * MOST_REPEATED)


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", **limits
) -> DataFrame:
    """Measures and verdict of every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept).  Null texts are empty and fail; rows that repeat an id
    are measured each and share the verdict on page frames.
    """
    measured = docs.select(F.col(id_column).alias("doc_id"), text_measures(F.col(text_column)).alias("m")).select(
        "doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.n_dup_lines", "m.words.n_repeat_words"
    )
    depleted = depleted_documents(docs, id_column, text_column, host_column, **limits).withColumn("depleted", F.lit(True))
    judged = measured.join(depleted, "doc_id", "left").withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull()).drop("depleted")


def kept_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", **limits
) -> DataFrame:
    """The documents that pass all rules, all columns kept.

    If one of several rows under an id is rejected, all of them go; rows without an id stay.
    """
    judged = judge_documents(docs, id_column, text_column, host_column, **limits)
    rejected = judged.where(~F.col("kept") & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(rejected, id_column, "left_anti").select(docs.columns)
