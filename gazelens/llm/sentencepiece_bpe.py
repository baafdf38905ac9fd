"""Encode and decode texts with a SentencePiece BPE vocabulary.

Texts are cut into words at the vocabulary's space mark, and the words of a
whole block of documents are merged together: each round looks up every
neighbouring pair of symbols, finds the best-ranked pair of each word, merges
its occurrences from the left, and drops words that have nothing left to merge.
A word is encoded once per task and remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import text_blocks, texts_of
from gazelens.llm.lookup import IntegerMap

SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
_NO_RANK = np.iinfo(np.int32).max
#: Words remembered by a task before its memory is emptied.
REMEMBERED_WORDS = 150_000


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("gazelens.replace_each_byte", _replace_each_byte)


class Vocabulary:
    """Lookup tables of one SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return _vocabulary, (self.model,)

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        """The library's reader of the model file; it also applies the model's text normalisation."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> list[str]:
        return [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]

    @cached_property
    def mergeable(self) -> dict[str, int]:
        """Pieces that text can be merged into: not control, unknown or byte pieces."""
        sp = self.library
        return {p: i for i, p in enumerate(self.pieces) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        ids = {self.pieces[i]: i for i in range(len(self.pieces)) if self.library.is_byte(i)}
        return np.array([ids.get(f"<0x{b:02X}>", -1) for b in range(256)], np.int32)

    @cached_property
    def char_symbols(self) -> np.ndarray:
        """Symbol of each code point: its piece's id, or the number of pieces plus the code point."""
        table = np.arange(0x110000, dtype=np.int32) + len(self.pieces)
        for piece, number in self.mergeable.items():
            if len(piece) == 1:
                table[ord(piece)] = number
        return table

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair keys, the piece each pair gives, and the rank of that piece (lower merges first)."""
        scores = {i: self.library.get_score(i) for i in self.mergeable.values()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        found = []
        for piece, number in self.mergeable.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, number, order[scores[number]]))
        keys, made, ranks = (np.array(c, np.int64) for c in zip(*sorted(found)))
        return keys, made.astype(np.int32), ranks.astype(np.int32)

    @cached_property
    def pairs(self) -> IntegerMap:
        return IntegerMap(self.merges[0])

    def _symbol(self, part: str) -> int | None:
        return int(self.char_symbols[ord(part)]) if len(part) == 1 else self.mergeable.get(part)

    @cached_property
    def one_at_a_time(self) -> np.ndarray:
        """Whether merging a piece can open a pair that ranks as high or higher; only one is merged per round then."""
        keys, made, ranks = self.merges
        own = np.full(len(self.pieces), _NO_RANK, np.int32)
        own[made] = ranks
        flags = np.zeros(len(self.pieces), bool)
        for side in (keys >> 32, keys & 0xFFFFFFFF):
            inner = side < len(self.pieces)
            part = side[inner]
            flags[part[(own[part] < _NO_RANK) & (ranks[inner] <= own[part])]] = True
        return flags

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Stretches that no piece reaches across."""
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.mergeable)
        return re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, flat, and the number of ids of each word."""
        _, made, ranks = self.merges
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, owner = self.char_symbols[points], np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # For every symbol, what it merges to with its right neighbour; looked up again only where a merge changed either.
        at, changed = np.full(len(symbols), -1, np.int32), np.ones(len(symbols), bool)
        while len(symbols) > 1:
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            pairs = symbols[stale].astype(np.int64) << 32 | symbols[stale + 1]
            at[stale] = np.where(owner[stale] == owner[stale + 1], self.pairs.find(pairs), -1)
            at[-1] = -1
            rank = np.where(at >= 0, ranks[at], _NO_RANK).astype(np.int32)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            best_here = np.repeat(best, sizes)
            active = best_here < _NO_RANK
            if not active.any():
                break
            hit = np.flatnonzero(active & (rank == best_here))
            # Of overlapping occurrences, the first, third, ... of each run are merged.
            fresh = np.append(True, np.diff(hit) != 1)
            run_start = hit[np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))]
            take = (hit - run_start) % 2 == 0
            merged = made[at[hit]]
            first = np.append(True, owner[hit[1:]] != owner[hit[:-1]])
            take &= first | ~self.one_at_a_time[merged]
            # A word that holds such a piece merges only its first occurrence, whatever follows.
            lead = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))
            take &= first | ~self.one_at_a_time[merged[lead]]
            hit, merged = hit[take], merged[take]
            symbols[hit] = merged
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            finished = keep & ~active
            done.append((symbols[finished], owner[finished]))
            keep &= active
            changed = np.zeros(len(symbols), bool)
            changed[hit] = True
            symbols, owner, at, changed = symbols[keep], owner[keep], at[keep], changed[keep]
        done.append((symbols, owner))
        symbols, owner = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(symbols[order], owner[order], len(words))

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes' pieces, or by the unknown id."""
        unknown = np.flatnonzero(symbols >= len(self.pieces))
        if len(unknown):
            points = symbols[unknown] - len(self.pieces)
            if (self.byte_ids >= 0).all():
                coded = [chr(p).encode("utf-8") for p in points.tolist()]
                sizes = np.ones(len(symbols), np.int64)
                sizes[unknown] = [len(c) for c in coded]
                where = np.repeat(symbols >= len(self.pieces), sizes)
                symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
                symbols[where] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
            else:
                symbols[unknown] = self.library.unk_id()
        return symbols.astype(np.int32), np.bincount(owner, minlength=words)

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id adds to a decoded text, as UTF-8."""
        sp = self.library
        out = []
        for i, piece in enumerate(self.pieces):
            if sp.is_byte(i):
                out.append(bytes([int(piece[3:5], 16)]))
            else:
                text = UNKNOWN_SURFACE if sp.is_unknown(i) else "" if sp.is_control(i) else piece.replace(SPACE, " ")
                out.append(text.encode("utf-8"))
        return out

    @cached_property
    def leading_space(self) -> bool:
        """Whether normalisation puts a space before a text, which decoding takes off again."""
        return self.library.normalize("a").startswith(SPACE)

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids; bytes that form no character give a replacement character each."""
        surfaces = self.surfaces
        parts = [surfaces[i] for i in ids]
        if self.leading_space:
            lead = next((k for k, part in enumerate(parts) if part), None)
            if lead is not None and self.pieces[ids[lead]].startswith(SPACE):
                parts[lead] = parts[lead][1:]
        return b"".join(parts).decode("utf-8", "gazelens.replace_each_byte")


_loaded: dict[bytes, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per model and process, so that a reused worker builds its tables once."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Vocabulary(model)
    return _loaded[model]


class _WordMemory:
    """Ids of the words a task has met, in flat arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each text."""
        split = self.vocabulary.word_pattern.findall
        words = [split(text) for text in texts]
        flat = [w for text in words for w in text]
        if len(self.places) > REMEMBERED_WORDS:
            self.clear()
        places = self.places
        new = [w for w in dict.fromkeys(flat) if w not in places]
        if new:
            ids, counts = self.vocabulary.encode_words(new)
            places.update(zip(new, range(len(places), len(places) + len(new))))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.starts = np.cumsum(self.counts) - self.counts
        at = np.fromiter(map(places.__getitem__, flat), np.int64, len(flat))
        counts = self.counts[at]
        ends = np.cumsum(counts)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + counts, counts)
        bounds = np.cumsum([0] + [len(text) for text in words])
        totals = np.append(0, ends)[bounds]
        return self.ids[source], np.diff(totals)


def read_model(path: str) -> bytes:
    """The bytes of a model file on the machine that starts the job; tasks get them with their code."""
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None
) -> DataFrame:
    """`docs` with the ids of every whole text, without begin or end marks; a null text is empty.

    With `decoded_column`, the ids are also decoded again, in the same pass.
    Columns of these names that `docs` already has are replaced.
    """
    added = [ids_column] + [decoded_column] * bool(decoded_column)
    source = docs.select([name for name in docs.columns if name not in added or name == text_column])
    vocabulary = _vocabulary(model)
    kinds = {ids_column: "array<int>", decoded_column: "string"}
    schema = source.select("*", *(F.lit(None).cast(kinds[name]).alias(name) for name in added)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _WordMemory(vocabulary)
        for block in text_blocks(batches, text_column):
            ids, counts = memory.encode([t and vocabulary.library.normalize(t) for t in texts_of(block, text_column)])
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            columns = [*block.columns, pa.ListArray.from_arrays(offsets, ids)]
            if decoded_column:
                texts = (vocabulary.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:]))
                columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)


def decode(rows: DataFrame, model: bytes, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """`rows` with the text that the ids stand for; null ids give an empty text."""
    kept = [name for name in rows.columns if name != text_column]
    source = rows.select(kept)
    vocabulary = _vocabulary(model)
    schema = source.withColumn(text_column, F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [vocabulary.decode(ids or []) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, text_column])

    return source.mapInArrow(run, schema)
