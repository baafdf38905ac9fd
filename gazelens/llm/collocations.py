"""Phrases whose words belong together, mined from all documents.

Candidates come from shards of the corpus.  A phrase that the corpus holds
`support` times stands in at least one of S shards `support / S` times, so each
shard is mined completely at that lower support, from single words to phrases of
four, where a phrase is counted only if its beginning and its end are frequent.
What is frequent in some shard is then counted in all documents, by its text.
The input partitions make up the shards.

Shards are mined on hashes.  The frequent ones are kept as bits of a filter of
fixed size, which tasks carry.  A hash that meets a foreign bit adds a candidate
that the final count drops again.  Hashes are shuffled in packs: sorted, without
the leading bits that a pack has in common, and with counts of one byte.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelens.llm.blocks import bytes_of, stretches, text_blocks
from gazelens.plans.materialize import materialized

#: Occurrences from which a phrase counts.
SUPPORT = 30
#: Words of the longest phrases.
LONGEST = 4
#: The fewer shards, the fewer phrases are frequent in one of them only by chance.
SHARDS = 2
#: Phrases returned for each language.
BEST = 2000
#: A phrase is left out if a longer one holds it and has this part of its occurrences, in hundredths.
COVERED = 80
#: The filter has 64 bits for each of this many places (as a power of two).
FILTER_BITS = 21
#: Shards are counted by the upper 36 bits of the hashes: 12 bits number the pack, 3 bytes stand in it.
KEPT_SHIFT, PACK_BITS = 28, 12
BLOCK_BYTES = 4 << 20

#: A-Z in lower case, a line feed for every sign that ends a piece, a space for a tab.
_FOLD = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" "))
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return (keys ^ (keys >> np.uint64(29))) * _MIX


class PhraseFilter:
    """Bits for the hashes of frequent phrases."""

    def __init__(self, bits: int = FILTER_BITS):
        self.shift = 64 - bits
        self.places = np.zeros(1 << bits, np.int64)

    def __getstate__(self) -> tuple[int, bytes]:
        """Every executor stores the filter once for each pass, so it travels compressed."""
        return self.shift, zlib.compress(self.places.tobytes(), 1)

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self.shift, places = state
        self.places = np.frombuffer(bytearray(zlib.decompress(places)), np.int64)

    def add(self, keys: DataFrame) -> None:
        """Set the bits of all `key`s; however many there are, the driver gets no more than the filter's size."""
        place = F.shiftright("key", self.shift - KEPT_SHIFT).alias("place")
        bit = F.expr(f"shiftleft(1L, cast(shiftright(key, {self.shift - KEPT_SHIFT - 6}) & 63 as int))")
        found = keys.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.places[found["place"].to_numpy()] |= found["bits"].to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(self.shift - 6) & np.uint64(63)
        return (self.places[keys >> np.uint64(self.shift)] >> bit.astype(np.int64)) & 1 == 1


class Words:
    """The words of a text without upper case whose pieces end with line feeds."""

    def __init__(self, text: bytes, language: str):
        self.text = text
        signs = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], (signs != 32) & (signs != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        breaks = np.flatnonzero(signs == 10)
        self.piece = np.searchsorted(breaks, self.starts)
        self.seed = _mixed(np.array([zlib.crc32(language.encode()) + 1], np.uint64))

    def _hashes(self) -> np.ndarray:
        """A hash of every word: eight of its bytes at a time are taken as a number."""
        size = len(self.text)
        padded = np.frombuffer(self.text + bytes(8), np.uint8)
        numbers = np.lib.stride_tricks.as_strided(padded, (size + 1, 8), (1, 1))
        out = np.repeat(self.seed, len(self.starts))
        at, open_ = self.starts.copy(), np.arange(len(self.starts))
        while len(open_):
            left = np.minimum(self.ends[open_] - at, 8)
            eight = numbers[at].copy().view("<u8").ravel()
            eight &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64)
            out[open_] = _mixed(out[open_] * _BASE + eight)
            at = at + 8
            more = at < self.ends[open_]
            at, open_ = at[more], open_[more]
        return out

    def phrases(self, longest: int, known: PhraseFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, first word, hash) of the phrases of 1 to `longest` words whose beginning and end are `known`."""
        words = self._hashes()
        first, keys = np.arange(len(words)), words
        for length in range(1, longest + 1):
            yield length, first, keys
            frequent = np.zeros(len(words) + 1, bool)
            frequent[first] = known.holds(keys)
            on = frequent[first] & frequent[first + 1]
            first, keys = first[on], keys[on]
            within = first + length < len(words)
            first, keys = first[within], keys[within]
            within = self.piece[first] == self.piece[first + length]
            first, keys = first[within], keys[within]
            keys = _mixed(keys * _BASE + words[first + length])

    def phrase(self, first: int, length: int) -> bytes:
        return b" ".join(self.text[self.starts[first] : self.ends[first + length - 1]].split())


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Language and words of all texts, those of one language together."""
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(block.column("lang").to_pylist(), bytes_of(block)):
            texts.setdefault(language, []).append(text)
        for language, found in texts.items():
            for part in stretches(b"\n".join(found).translate(_FOLD), b"\n", BLOCK_BYTES):
                yield language, Words(part, language)


def _packed(keys: np.ndarray, shard: int) -> pa.RecordBatch:
    """(pack, keys, counts): the different keys in order, three bytes each, and one byte for the count of each."""
    keys, counts = np.unique(keys >> np.uint64(KEPT_SHIFT), return_counts=True)
    times = (counts + 254) // 255  # a key with a larger count comes several times
    ends = np.cumsum(times)
    small = np.full(times.sum(), 255, np.uint8)
    small[ends - 1] = counts - 255 * (times - 1)
    keys = np.repeat(keys, times)
    packs = (keys >> np.uint64(24)).astype(np.int64)
    first = np.flatnonzero(np.diff(packs, prepend=-1))
    edges = np.append(first, len(keys)).astype(np.int32)
    low = keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    binary = lambda data, width: pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges * np.int32(width)), pa.py_buffer(data.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(packs[first] + (shard << PACK_BITS)), binary(low, 3), binary(small, 1)], ["pack", "keys", "counts"])


def _unpacked(packs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys, led by the numbers of their packs, and counts."""
    low = np.frombuffer(b"".join(packs.column("keys").to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64)
    counts = np.frombuffer(b"".join(packs.column("counts").to_pylist()), np.uint8).astype(np.int64)
    numbers = np.repeat(packs.column("pack").to_numpy(), pc.binary_length(packs.column("counts")).to_numpy())
    return numbers << 24 | low[:, 2] << 16 | low[:, 1] << 8 | low[:, 0], counts


def _frequent_in_a_shard(docs: DataFrame, length: int, known: PhraseFilter, support: int, shards: int) -> DataFrame:
    """Hashes of the phrases of `length` words that one of the shards holds often enough."""
    least = -(-support // shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for _, words in _word_blocks(batches):
            *_, (_, _, keys) = words.phrases(length, known)
            yield _packed(keys, shard)

    def frequent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys[counts >= least] & ((1 << 24 + PACK_BITS) - 1))], ["key"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for packs in text_blocks(batches, "keys"):
            keys, counts = (np.concatenate(pair) for pair in zip(held, _unpacked(packs)))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, counts = keys[first], np.add.reduceat(counts[order], first)
            # The last pack may go on in the next rows.
            done = np.searchsorted(keys, keys[-1] >> 24 << 24)
            yield frequent(keys[:done], counts[:done])
            held = keys[done:], counts[done:]
        yield frequent(*held)

    packs = docs.mapInArrow(run, "pack long, keys binary, counts binary")
    return packs.repartition("pack").sortWithinPartitions("pack").mapInArrow(total, "key long")


def _counted(docs: DataFrame, known: PhraseFilter, longest: int) -> DataFrame:
    """(lang, phrase, a): occurrences of all candidates; the empty phrase has the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _word_blocks(batches):
            phrases, counts = [b""], [np.array([len(words.starts)])]
            for length, first, keys in words.phrases(longest, known):
                held = known.holds(keys)
                _, at, n = np.unique(keys[held], return_index=True, return_counts=True)
                phrases += [words.phrase(i, length) for i in first[held][at].tolist()]
                counts.append(n)
            columns = [pa.array([language] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def frequent_phrases(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """(lang, phrase, a): phrases of up to `longest` words with at least `support` occurrences, and the empty one.

    The empty phrase stands in a language as often as it has words.  A null text holds no
    words, and a null language counts as `und`.
    """
    source = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    known = PhraseFilter()
    for length in range(1, longest + 1):
        known.add(_frequent_in_a_shard(source, length, known, support, shards))
    return materialized(_counted(source, known, longest).where((F.col("a") >= support) | (F.col("phrase") == "")))


def _parts(length: Column) -> Column:
    """First word and length of every shorter phrase of two words or more within a phrase."""
    lengths = F.filter(F.sequence(F.lit(1), length - 1), lambda n: n > 1)
    at = lambda n: F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.struct(i.alias("first"), n.alias("length")))
    return F.flatten(F.transform(lengths, at))


def collocations(docs: DataFrame, best: int = BEST, covered: int = COVERED, **mining) -> DataFrame:
    """Each language's phrases that hold together best, as `rank_phrases` returns them; `mining` goes to `frequent_phrases`."""
    return rank_phrases(frequent_phrases(docs, **mining), best, covered)


def rank_phrases(found: DataFrame, best: int = BEST, covered: int = COVERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) for the `best` of each language's `found` phrases (lang, phrase, a).

    Cut in two, a phrase with `a` occurrences has a first part with `l` and a rest with `r`;
    its score is 2,000,000 * a / (l + r), rounded down, at its weakest cut, the first of equal
    ones.  `n` is the language's number of words.  Phrases that mostly stand within one longer
    phrase are left out.
    """
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    phrases = found.where("phrase like '% %'")
    words = F.split("phrase", " ")
    part = F.explode(_parts(F.size(words))).alias("part")
    inner = phrases.where(F.size(words) > 2).select("lang", words.alias("words"), F.col("a").alias("longer"), part)
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("part.first"), F.col("part.length")), " ").alias("phrase"), "longer")
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = F.col("longer").isNull() | (100 * exact("longer") < covered * exact("a"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(alone).drop("longer")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    head = F.expr("substring_index(phrase, ' ', k)")
    tail = F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))")
    # The parts are worked out where they are looked up, so that only the phrase itself is shuffled.
    for cut_part, count in ((head, "l"), (tail, "r")):
        known = found.select(F.col("lang").alias("known_lang"), F.col("phrase").alias("known"), F.col("a").alias(count))
        cuts = cuts.join(known, (cuts["lang"] == known["known_lang"]) & (cut_part == known["known"])).drop("known_lang", "known")
    doubled = (F.lit(2_000_000).cast("decimal(7,0)") * exact("a")).alias("doubled")
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", doubled, (exact("l") + exact("r")).alias("both"))
    weakest = F.min(F.struct(F.expr("doubled div both").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language's phrases are first ranked in parts, so that no task sorts all of them.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    top = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= best)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
