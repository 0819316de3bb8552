"""Benchmark decontamination: find and remove documents that repeat passages of evaluation items.

Questions and answers are normalised to lower-case words and cut into windows
of 13 words.  All windows form one Aho-Corasick automaton over word numbers,
so each document is scanned once, however many items share it, and a match
position is a word position.  Item sets too large for one automaton are taken
in blocks, with one pass over the documents for each.  Matched words are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import Interim, positional, with_fields
from marketlens.sources.tables import scan_table

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many lies inside a benchmark window.
ONE_WORD_IN = 20
#: Item words in one automaton (about 100 MB in each task); documents are scanned once for every so many.
BLOCK_WORDS = 200_000

#: Letters A-Z in lower case, digits and non-ASCII bytes as they are, every other byte a space.
_NORMAL = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

_REPORT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("contaminated", T.BooleanType()),
]


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_NORMAL).split()


def _blocks(items: Iterator[tuple[str | None, bytes]]) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The words of the items in blocks of at most ``BLOCK_WORDS``, at least one block.

    A long item continues in the next block, which repeats the words of its last windows.
    """
    block, room = [], BLOCK_WORDS
    for item_id, text in items:
        words = normal_words(text)
        while words:
            if room < min(len(words), WINDOW_WORDS):
                yield block
                block, room = [], BLOCK_WORDS
            part = words[:room]
            block.append((item_id, part))
            room -= len(part)
            words = words[len(part) - WINDOW_WORDS + 1:] if len(part) < len(words) else []
    yield block


def _automaton(items: list[tuple[str | None, list[bytes]]]) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Word numbers (from 1, frequent words first) and the automaton; a match yields the window's length and its items.

    The automaton looks through a state's next words one by one, in the order in which they were added, and its first
    state has thousands.  So the number of all unknown words, 0, is added first, and then windows by their first word.
    """
    counts = Counter(w for _, words in items for w in words)
    numbers = {w: n for n, (w, _) in enumerate(counts.most_common(), 1)}
    windows: dict[tuple[int, ...], set[str]] = {}
    for item_id, words in items:
        seq = [numbers[w] for w in words]
        for i in range(max(len(seq) - WINDOW_WORDS, 0) + 1):
            windows.setdefault(tuple(seq[i:i + WINDOW_WORDS]), set()).update([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    if windows:
        automaton.add_word((0, len(numbers) + 1), None)  # never matches, as no word has the second number
    for window in sorted(windows):
        automaton.add_word(window, (len(window), windows[window]))
    automaton.make_automaton()
    return numbers, automaton


def _mark(words: list[bytes], numbers: dict[bytes, int], automaton, hit: bytearray, found: set) -> None:
    """Set ``hit`` at each word inside a matching window and add the matching items to ``found``."""
    if not len(automaton) or not words:
        return
    for end, (length, ids) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
        hit[end + 1 - length:end + 1] = b"\1" * length
        found |= ids


def _spans(text: bytes, hit: bytearray) -> list[dict]:
    """Runs of hit words as character offsets of the original text, end exclusive."""
    at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    spans, byte, char = [], 0, 0
    for run in re.finditer(rb"\x01+", hit):
        edges = []
        for b in (at[run.start()][0], at[run.end() - 1][1]):
            char += len(text[byte:b].decode("utf-8", "replace"))
            byte = b
            edges.append(char)
        spans.append({"start": edges[0], "end": edges[1]})
    return spans


def _marked(batch: pa.RecordBatch, text: str, numbers: dict[bytes, int], automaton) -> tuple[list[bytes], list[bytearray], list[set]]:
    """Texts of a batch, their hit words and items found, those of earlier blocks included."""
    texts = batch.column(text).cast(pa.binary()).to_pylist()
    hits, found = [], []
    for t, hit, ids in zip(texts, batch.column("hit").to_pylist(), batch.column("found").to_pylist()):
        words = normal_words(t)
        hits.append(bytearray(hit or len(words)))
        found.append(set(ids or ()))
        _mark(words, numbers, automaton, hits[-1], found[-1])
    return texts, hits, found


def _scan(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str, clean_only: bool) -> DataFrame:
    """One pass over the documents for each block of items; all but the last write down what they have marked."""
    spark = docs.sparkSession
    rows, names = positional(docs)
    text = names[text_col]
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).toLocalIterator()
    blocks = _blocks((i, (t or "").encode("utf-8")) for i, t in items)
    marked = rows.select("*", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("found"))
    state = marked.schema
    tables, block = Interim(spark, "contamination"), next(blocks)

    def mark(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value)
            for batch in batches:
                _, hits, found = _marked(batch, text, *automaton)
                yield pa.RecordBatch.from_arrays(
                    batch.columns[:-2] + [pa.array(map(bytes, hits), pa.binary()), pa.array(map(list, found), pa.list_(pa.string()))], state.names)
        return run

    for number, following in enumerate(blocks):
        marked = tables.keep(marked.mapInArrow(mark(spark.sparkContext.broadcast(block)), state), f"block{number}")
        if number:
            tables.drop(f"block{number - 1}")
        block = following

    last = spark.sparkContext.broadcast(block)
    schema = docs.schema if clean_only else with_fields(
        T.StructType([f for f in docs.schema.fields if f.name != text_col]), _REPORT)
    report_type = [pa.int64(), pa.int64(), pa.list_(pa.string()),
                   pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.bool_()]
    kept = [names[f.name] for f in schema.fields if clean_only or f.name not in {r.name for r in _REPORT}]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(last.value)
        for batch in batches:
            texts, hits, found = _marked(batch, text, *automaton)
            n_hit = [sum(h) for h in hits]
            bad = [n > 0 and ONE_WORD_IN * n >= len(h) for n, h in zip(n_hit, hits)]
            own = [batch.column(n) for n in kept]
            if clean_only:
                yield pa.RecordBatch.from_arrays(own, schema.names).filter(pa.array([not b for b in bad], pa.bool_()))
                continue
            columns = [
                [len(h) for h in hits], n_hit, [sorted(f) for f in found],
                [_spans(t, h) if n else [] for t, h, n in zip(texts, hits, n_hit)], bad,
            ]
            yield pa.RecordBatch.from_arrays(own + [pa.array(c, t) for c, t in zip(columns, report_type)], schema.names)

    return marked.mapInArrow(report, schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """What each document repeats of the benchmark's items.

    Returns the columns of ``docs`` but the text, plus ``n_words``, ``n_hit``
    (words inside a window of some item), ``items`` (their ids as strings, in
    order), ``spans`` (character offsets of the hit passages) and
    ``contaminated`` (at least a twentieth of the words is hit).  These
    replace columns of the same name.

    A window is 13 words; a shorter item is one window.  A NULL or empty text
    has no words and is clean; so is every text if the benchmark is empty.
    Items without text are skipped; an item without an id marks words but is
    not listed.  Repeated rows are reported one by one.
    """
    return _scan(docs, benchmark, text_col, item_col, item_text_col, clean_only=False)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text") -> DataFrame:
    """The documents that ``contamination_report`` finds clean, unchanged and in one scan."""
    return _scan(docs, benchmark, text_col, item_col, item_text_col, clean_only=True)


def run_benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its words, the words shared with benchmark items, and the verdict."""
    found = contamination_report(scan_table(spark, root, "documents").select("doc_id", "text"),
                                 scan_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
