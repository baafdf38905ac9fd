"""SimHash near-duplicate detection.

A document's fingerprint has one bit per position, set when more than half of
its word shingles' hashes have it set.  Documents whose fingerprints differ in
few bits are linked, and linked documents form one component.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their
8 bytes.  The index therefore files each distinct fingerprint under 14 keys of
four byte positions each, chosen so that any 3 positions are missed by one key:
a linked pair meets under at least one key.  Pairs that meet are filtered by
their number of shared bytes and then verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import bytes_of, text_blocks
from gazelens.llm.components import component_labels
from gazelens.plans.materialize import materialized

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)

#: The 14 sets of four byte positions whose numbers cancel under XOR: every
#: three positions lie wholly outside exactly one of them.
POSITION_SETS = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    # Eight bit counters share a 64-bit word, one per byte; 255 hashes fit without overflow.
    edges = np.arange(0, len(hashes), 255)
    value = 0
    for shift in range(8):
        bits = (hashes >> np.uint64(shift)) & _LOW_BITS
        counts = np.add.reduceat(bits, edges).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(counts * 2 > len(hashes)):
            value |= 1 << (8 * int(byte) + shift)
    return value


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(doc_id, fingerprint) for every document, the fingerprint as a signed long; a null text is empty."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values = np.array([fingerprint(t, shingle_words) for t in bytes_of(block)], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return source.mapInArrow(run, schema)


def links_within(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all of `values` (distinct uint64) reachable over links of at most `max_bits`.

    The edges form a forest, so a dense group of n values yields fewer than n edges.
    """
    octets = values.view(np.uint8).reshape(-1, 8)
    shared = sum((octets[:, k, None] == octets[None, :, k]).astype(np.int8) for k in range(8))
    linked = shared >= 8 - max_bits
    left, right = np.nonzero(linked)
    linked[left, right] = np.bitwise_count(values[left] ^ values[right]) <= max_bits
    labels = np.arange(len(values))
    while True:
        lower = np.where(linked, labels, len(values)).min(axis=1)
        if (lower == labels).all():
            break
        labels = lower
    # Each value keeps a link to a direct neighbour of a lower label, or to its first neighbour.
    inner = np.flatnonzero(labels != np.arange(len(values)))
    return values[inner], values[labels[inner]]


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, slice_size: int = 512) -> DataFrame:
    """Edges (a, b) that connect fingerprints linked at `max_bits` or fewer differing bits.

    `distinct` has one row per fingerprint.  Members of an index key are split
    into slices of about `slice_size`, and every pair of slices is compared in a
    task of its own, so a crowded key is neither cut nor gathered in one place.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    octet = lambda position: F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))
    keys = F.array(
        *(
            F.struct(
                F.lit(number).cast("byte").alias("set"),
                sum(octet(p) * (1 << 8 * place) for place, p in enumerate(positions)).alias("octets"),
            )
            for number, positions in enumerate(POSITION_SETS)
        )
    )
    index = distinct.select("fingerprint", F.explode(keys).alias("key")).select("key.*", "fingerprint")
    crowd = index.groupBy("set", "octets").count().where("count > 1")
    slices = F.ceil(F.col("count") / slice_size).cast("int")
    members = (
        index.join(crowd, ["set", "octets"])
        .withColumn("slices", slices)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy("set", "octets", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                links_within(np.array(group, np.int64).view(np.uint64), max_bits)
                for group in batch.column("members").to_pylist()
                if len(group) > 1
            ]
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return members.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    `component_id` is the smallest id among the documents that can be reached
    over links, the document itself included.  Equal fingerprints are always
    linked, those of empty texts too.  Rows that repeat an id are returned as
    often as they come; a null id is returned, and never names a component that
    has another id.
    """
    marked = materialized(fingerprints(docs, id_column, text_column, shingle_words))
    groups = materialized(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_labels(similar_fingerprints(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("fingerprint").alias("key"), "component_id")
    return marked.join(named, marked.fingerprint == named.key).select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents that carry the smallest id of their near-duplicate component, all columns kept.

    Documents without an id stay.
    """
    id_column = options.get("id_column", "doc_id")
    later = near_duplicates(docs, **options).where("doc_id > component_id").select(F.col("doc_id").alias(id_column))
    return docs.join(later.distinct(), id_column, "left_anti").select(docs.columns)
