"""Score texts by prediction by partial matching over bytes.

Training counts, over all documents, which byte follows each context of up to
`ORDER` bytes.  The model is the trie of all these sequences, held as a table that
grows with the corpus.  Tasks that read texts carry its most frequent sequences;
what they do not find there is summed up per document and joined with the table.
A context predicts the bytes seen in it by their counts and leaves an escape
probability for all others, estimated from the number of different bytes seen;
an escape goes to the next shorter context, where the bytes that the longer one
has already ruled out are excluded.

Texts are read as their words in lower case (A-Z) with one space between them,
and a line feed ends a text.  Word counts over the same documents give a
word-by-word baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelens.llm.blocks import bytes_of, text_blocks
from gazelens.llm.lookup import IntegerMap
from gazelens.plans.materialize import materialized

#: Bytes of context.
ORDER = 5
#: Sequences whose chances are sent to every task; the others are joined.
COMMON_SEQUENCES = 600_000
#: Words whose counts are sent to every task; the others are joined.
COMMON_WORDS = 100_000
END = b"\n"
_FLUSH_WORDS, _FLUSH_SEQUENCES = 200_000, 1_000_000


def byte_stream(texts: list[list[bytes]], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, the places to predict, and how many places each text has.

    Every text stands behind `order` end marks, which serve as its first contexts.
    """
    parts = [b" ".join(words) + END for words in texts]
    sizes = np.array([len(part) for part in parts], np.int64)
    data = np.frombuffer(b"".join(END * order + part for part in parts), np.uint8)
    starts = np.cumsum(sizes + order) - sizes
    places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return data, places, sizes


def sequences(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The `length` bytes that end at each place, as one number with a leading 1 that tells lengths apart."""
    out = np.ones(len(places), np.int64)
    for back in range(length - 1, -1, -1):
        out = out << 8 | data[places - back]
    return out


def training_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(word, sequence, count) summed within tasks: rows of words have no sequence, and the other way round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in text_blocks(batches):
            texts = [text.lower().split() for text in bytes_of(block)]
            for text in texts:
                words.update(text)
            words[END] += len(texts)
            data, places, _ = byte_stream(texts, order)
            new = np.unique(sequences(data, places, order + 1), return_counts=True)
            seen = _summed(*(np.concatenate(pair) for pair in zip(seen, new)))
            if len(words) > _FLUSH_WORDS:
                yield _word_rows(words)
                words.clear()
            if len(seen[0]) > _FLUSH_SEQUENCES:
                yield _sequence_rows(*seen)
                seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield _word_rows(words)
        yield _sequence_rows(*seen)

    return docs.select("text").mapInArrow(run, "word binary, sequence long, count long")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _word_rows(words: Counter) -> pa.RecordBatch:
    columns = [pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "sequence", "count"])


def _sequence_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.nulls(len(keys), pa.binary()), pa.array(keys), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["word", "sequence", "count"])


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows with the highest `count`, at most `most`; rows of one count stay or go together.

    Counts are told apart to about a tenth, so a few more rows may go than need to.
    """
    grade = F.floor(F.log2("count") * 8).alias("grade")
    sizes = counted.groupBy(grade).agg(F.count("*").alias("rows")).orderBy(F.desc("grade")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["rows"]
        if total > most:
            break
        least = row.grade
    return counted.where(F.lit(False) if least is None else F.floor(F.log2("count") * 8) >= least)


class ByteModel(NamedTuple):
    """The trie as tables, and the log10 probabilities of the 256 bytes without context."""

    #: (sequence, length, count, chance) of every sequence of up to `order + 1` bytes.
    chances: DataFrame
    #: (context, escape): log10 of what a context leaves to each byte's chance in the next shorter one.
    escapes: DataFrame
    single_bytes: list[float]
    order: int

    def log_chances(self, wanted: DataFrame) -> DataFrame:
        """(sequence, log) for different sequences of `order + 1` bytes, seen in training or not."""
        steps = (
            wanted.select("sequence", F.explode(F.sequence(F.lit(2), F.lit(self.order + 1))).alias("length"))
            .withColumn("part", _end(F.col("length")))
            .withColumn("context", F.shiftright("part", 8))
            .join(self.chances.select(F.col("sequence").alias("part"), F.log10("chance").alias("log")), "part", "left")
            .join(self.escapes, "context", "left")
            .groupBy("sequence")
            .agg(F.sort_array(F.collect_list(F.struct("length", "log", "escape")), asc=False).alias("steps"))
        )
        # From the longest context down: escapes add up until a context knows the byte.
        last_byte = F.get(F.array(*map(F.lit, self.single_bytes)), F.col("sequence").bitwiseAND(255).cast("int"))
        log = F.aggregate(
            "steps",
            F.struct(F.lit(0.0).alias("log"), F.lit(False).alias("known")),
            lambda sofar, step: F.when(sofar.known, sofar).otherwise(
                F.struct((sofar.log + F.coalesce(step.log, step.escape, F.lit(0.0))).alias("log"), step.log.isNotNull().alias("known"))
            ),
            lambda sofar: sofar.log + F.when(sofar.known, 0.0).otherwise(last_byte),
        )
        return steps.select("sequence", log.alias("log"))


def _end(length: Column) -> Column:
    """The last `length` bytes of the column `sequence`, as a sequence."""
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (length * 8).cast("int"))
    return F.col("sequence").bitwiseAND(mark - 1).bitwiseOR(mark)


def train_bytes(counted: DataFrame, order: int = ORDER) -> ByteModel:
    """The model of (sequence, count) rows, whose sequences have `order + 1` bytes."""
    lengths = F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("length")
    ends = counted.select("sequence", "count", lengths).withColumn("sequence", _end(F.col("length")))
    counts = ends.groupBy("length", "sequence").agg(F.sum("count").alias("count"))
    # A context is followed by 256 different bytes at most, so these windows are small.
    context = F.shiftright("sequence", 8)
    chance = (F.col("count") - 0.5) / F.sum("count").over(Window.partitionBy(context))
    chances = materialized(counts.withColumn("chance", chance))

    # What the next shorter context gives to the bytes seen in this one is excluded after an escape.
    longer = chances.where("length > 1").select(_end(F.col("length") - 1).alias("end"), context.alias("context"), "chance")
    shorter = chances.select(F.col("sequence").alias("end"), F.col("chance").alias("ruled_out"))
    left = F.greatest(1 - F.sum("ruled_out"), F.lit(1e-9))
    escapes = longer.join(shorter, "end").groupBy("context").agg(F.log10((1 - F.sum("chance")) / left).alias("escape"))

    single = np.zeros(256)
    for row in chances.where("length = 1").collect():
        single[row.sequence & 255] = row.chance
    unseen = single == 0
    single[unseen] = (1 - single.sum()) / max(unseen.sum(), 1)
    return ByteModel(chances, escapes, np.log10(single).tolist(), order)


def _counts_per_text(owners: np.ndarray, keys: np.ndarray, texts: int) -> pa.Array:
    """For each text its different keys and how often each comes."""
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    pairs = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(np.diff(first, append=len(keys)))], ["sequence", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners[first], np.arange(texts + 1)), pa.int32()), pairs)


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER
) -> DataFrame:
    """Score every document with models learnt from the documents of `training`.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).  Tokens
    are the words and one end mark; `n_known` of them occur in training.
    `base_score` is the log10 probability under add-one word counts, `score` that
    under the byte model.  A null text is empty and has the end mark alone.
    Repeated rows are scored, and learnt from, as often as they come.  Without
    training documents every byte is equally likely.
    """
    learnt = training.select(F.col(text_column).alias("text"))
    counted = materialized(training_counts(learnt, order).groupBy("word", "sequence").agg(F.sum("count").alias("count")))
    model = train_bytes(counted.where("sequence is not null").select("sequence", "count"), order)
    frequent = most_frequent(model.chances.where(F.col("length") == order + 1), COMMON_SEQUENCES).select("sequence", "chance").toArrow()
    common_places = IntegerMap(frequent["sequence"].to_numpy())
    # The place -1 of sequences that are not there leads to the zero at the end.
    common_logs = np.append(np.log10(frequent["chance"].to_numpy()), 0.0)
    words = counted.where("word is not null").select("word", "count")
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    common = {bytes(row.word): row["count"] for row in most_frequent(words, COMMON_WORDS).toLocalIterator()}

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = source.selectExpr(
        "doc_id", "0L as n_tokens", "0L as known", "0D as logs", "0D as score",
        "array(struct(cast('' as binary) as word, 0L as times)) as rare", "array(struct(0L as sequence, 0L as times)) as rare_sequences",
    ).schema
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [text.lower().split() for text in bytes_of(block)]
            data, places, sizes = byte_stream(texts, order)
            keys = sequences(data, places, order + 1)
            found_at = common_places.find(keys)
            scores = np.add.reduceat(common_logs[found_at], np.cumsum(sizes) - sizes)
            missing = found_at < 0
            rare_sequences = _counts_per_text(np.repeat(np.arange(len(texts)), sizes)[missing], keys[missing], len(texts))
            flat = [word for text in texts for word in (*text, END)]
            counts = np.fromiter((common.get(word, 0) for word in flat), np.int64, len(flat))
            tokens = np.array([len(text) + 1 for text in texts])
            starts = np.cumsum(tokens) - tokens
            rare = [[] for _ in texts]
            owners = np.repeat(np.arange(len(texts)), tokens)
            others = np.flatnonzero(counts == 0)
            for (row, word), times in Counter(zip(owners[others].tolist(), map(flat.__getitem__, others.tolist()))).items():
                rare[row].append({"word": word, "times": times})
            known, logs = np.add.reduceat(counts > 0, starts, dtype=np.int64), np.add.reduceat(np.log10(counts + 1), starts)
            columns = [pa.array(tokens), pa.array(known), pa.array(logs), pa.array(scores), pa.array(rare, rare_type), rare_sequences]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], schema.names)

    scored = materialized(source.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    found = (
        scored.select("row", F.explode("rare").alias("one")).select("row", "one.*").join(words, "word")
        .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs"))
    )
    others = scored.select("row", F.explode("rare_sequences").alias("one")).select("row", "one.*")
    rest = (
        others.join(model.log_chances(others.select("sequence").distinct()), "sequence")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rest"))
    )
    whole = np.log10(size.tokens + size.kinds + 1)
    return scored.join(found, "row", "left").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )
