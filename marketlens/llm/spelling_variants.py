"""Groups of spelling variants: words of one edit's distance, each tied to its most frequent relative.

1. The vocabulary is counted, and its words are hashed into blocked Bloom filters, one for each word length.
2. The filters are broadcast.  Every word is edited in all ways that lead to a word of the same length or a shorter one
   (a longer one finds it by its own edits), and the edits are looked up.  Only those that may be words leave the task.
3. A join with the vocabulary drops the false ones among them.

Filters take up a bounded part of memory.  Where those of all lengths are larger, they are broadcast one after the other,
and those of a single length in parts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import Interim

#: Letters of words: basic Latin and its supplement, with the two signs that lie among them.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is a variant of a relative that occurs at least so many times as often.
MIN_RATIO = 10
#: Bits of a filter for each word, in blocks of 64, and bits that a word sets in its block.
FILTER_BITS = 16
WORD_BITS = 4
#: Most blocks that are broadcast at once, of eight bytes each.
MOST_BLOCKS = 1 << 22
#: Letters that are edited at once.
_CHUNK = 1 << 18


def letter_runs(text: Column, least: int = MIN_LETTERS) -> Column:
    """The longest runs of letters in a text that have at least ``least``, with A to Z in lower case; NULL has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)), F.array().cast("array<string>"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with all bits depending on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """An odd factor for each place in a word."""
    return _mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _by_length(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of equal length, a bounded chunk at a time, and their letters as one row each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, _CHUNK // max(1, lengths[same[0]])) if len(same) else 1
        for at in range(0, len(same), step):
            some = same[at:at + step]
            yield some, np.frombuffer("".join(words[some]).encode("utf-32-le"), np.uint32).reshape(len(some), -1)


class Shard:
    """Where the words of one length, or one part of them, lie in the filters that are broadcast together."""

    def __init__(self, part: int, parts: int, start: int, blocks: int):
        self.part, self.parts, self.start, self.blocks = part, parts, start, blocks

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the hashed words belong to this part, their blocks, and the bits that they have there."""
        mixed = _mixed(hashes)
        own = np.flatnonzero(_mixed(mixed) % np.uint64(self.parts) == self.part) if self.parts > 1 else np.arange(len(mixed))
        mixed = mixed[own]
        blocks = ((mixed >> np.uint64(32)) * np.uint64(self.blocks) >> np.uint64(32)).astype(np.int64) + self.start
        bits = np.zeros(len(mixed), np.uint64)
        for i in range(WORD_BITS):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return own, blocks, bits


def _passes(lengths: dict[int, int]) -> list[dict[int, list[Shard]]]:
    """The shards of each length, dealt into passes of at most ``MOST_BLOCKS`` blocks."""
    passes, used = [defaultdict(list)], 0
    for length, n in sorted(lengths.items()):
        blocks = math.ceil(n * FILTER_BITS / 64)
        parts = math.ceil(blocks / MOST_BLOCKS)
        for part in range(parts):
            size = math.ceil(blocks / parts)
            if used + size > MOST_BLOCKS:
                passes.append(defaultdict(list))
                used = 0
            passes[-1][length].append(Shard(part, parts, used, size))
            used += size
    return passes


def _filter(vocabulary: DataFrame, shards: dict[int, list[Shard]]) -> np.ndarray:
    """The blocks of one pass, put together from those that tasks have filled."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_numpy(zero_copy_only=False)):
                for shard in shards.get(letters.shape[1], []):
                    _, blocks, bits = shard.places((_mixed(letters.astype(np.uint64)) * _factors(letters.shape[1])).sum(axis=1, dtype=np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = vocabulary.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(sum(s.blocks for some in shards.values() for s in some), np.uint64)
    out[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return out


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For words of one length, their edits by kind: new length, new letter (0: none), places as ``word * length + letter``, and hashes.

    Of two words that differ in one letter, only the one with the smaller letter is edited.
    """
    n, length = letters.shape
    factors, values = _factors(length), _mixed(letters.astype(np.uint64))
    parts = values * factors
    whole = parts.sum(axis=1, dtype=np.uint64)[:, None]
    for letter in alphabet:
        at = np.flatnonzero(letters < letter)
        yield length, letter, at, (whole - parts + _mixed(np.uint64([letter])) * factors).ravel()[at]
    if length > 1:
        moved = values[:, 1:] * factors[:-1]
        before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
        after = np.zeros_like(parts)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        # Of equal neighbouring letters, one is taken out.
        at = np.flatnonzero(np.column_stack([np.ones(n, bool), letters[:, 1:] != letters[:, :-1]]))
        yield length - 1, 0, at, (before + after).ravel()[at]


def _near(vocabulary: DataFrame, shards: dict[int, list[Shard]], blocks: np.ndarray, alphabet: np.ndarray) -> DataFrame:
    """Words and those of their edits that a filter holds."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(blocks)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_numpy(zero_copy_only=False)
            for some, letters in _by_length(words):
                length = letters.shape[1]
                if length not in shards and length - 1 not in shards:
                    continue
                for new_length, letter, at, hashes in _edits(letters, alphabet):
                    for shard in shards.get(new_length, []):
                        own, places, bits = shard.places(hashes)
                        hits = at[own[filters.value[places] & bits == bits]]
                        if len(hits):
                            rows, new = some[hits // length], chr(letter) if letter else ""
                            edited = [w[:i] + new + w[i + 1:] for w, i in zip(words[rows], (hits % length).tolist())]
                            yield pa.RecordBatch.from_arrays([pa.array(words[rows], pa.string()), batch.column(1).take(pa.array(rows)), pa.array(edited)], ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence.  Words are those of at least ``MIN_LETTERS`` characters that occur at least
    ``MIN_COUNT`` times; ``n`` is their number.  Two are near if one inserted, deleted or replaced character turns one
    into the other, and ``n_near`` counts these.  ``form`` is the most frequent near word, the first in code-point order
    of several, if it occurs at least ``MIN_RATIO`` times as often; else it is NULL, like ``form_n``, its number.
    ``root`` is where the forms of forms end, or the word itself.

    Letter case matters.  NULL and empty words are left out; an empty table gives no rows.  The number of edits follows
    the number of different characters in the vocabulary, so this is for scripts with an alphabet.
    """
    tables = Interim(words.sparkSession, "variants")
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = tables.keep(counted.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)), "vocabulary")
    lengths = dict(vocabulary.groupBy(F.length("word")).count().collect())
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)

    links = None
    for number, shards in enumerate(_passes(lengths)):
        found = tables.keep(_near(vocabulary, shards, _filter(vocabulary, shards), alphabet), f"near{number}")
        links = found if links is None else links.unionByName(found)
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    side = lambda a, b, n: F.struct(F.col(a).alias("word"), F.struct((-F.col(n)).alias("n"), F.col(b).alias("word")).alias("near"))
    both = links.join(known, "near").select(F.explode(F.array(side("word", "near", "near_n"), side("near", "word", "n"))).alias("side"))
    nearest = both.groupBy("side.word").agg(F.count(F.lit(1)).alias("n_near"), F.min("side.near").alias("first"))
    form_n = -F.col("first.n")
    judged = vocabulary.join(nearest, "word", "left").withColumn("varies", form_n >= MIN_RATIO * F.col("n"))
    judged = tables.keep(judged.select("word", F.when(F.col("varies"), F.col("first.word")).alias("form"), "n",
                                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("varies"), form_n).alias("form_n")), "judged")
    roots = _roots(judged, tables)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame, tables: Interim) -> DataFrame:
    """``word`` and ``root`` for the words that have a form.

    Every step doubles the length of the way that is known.  Forms are ``MIN_RATIO`` times as frequent as their words,
    so there are few steps.
    """
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = math.log(max(judged.agg(F.max("n")).first()[0] or 1, MIN_RATIO), MIN_RATIO)
    for step in range(math.ceil(math.log2(longest + 1))):
        known = tables.keep(roots, f"roots{step}")
        roots = known.join(known.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots
