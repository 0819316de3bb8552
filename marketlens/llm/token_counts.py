"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  Dynamic programming carries two numbers from character to
character: the best total score and the number of pieces that reach it.  Of
equal scores the one found first wins, which is the one with the longest last
piece; that is the rule of the common unigram tokenizers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.llm.common import with_fields
from marketlens.sources.tables import scan_table

SPACE = "▁"
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words remembered by a task; the memory starts over when it is full.
REMEMBERED_WORDS = 500_000


def load_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without its control, byte and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]


class TokenCounter:
    """Counts the pieces of the best split of a text.

    Spaces are written as U+2581, and one is put before the text.  A character
    without a piece of its own counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {p for p, _ in pieces if len(p) == 1}
        self._unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY
        # No piece has a space mark after another character: then the best split never crosses the start of a word.
        words = not any(SPACE in p.lstrip(SPACE) for p, _ in pieces)
        newline = not any("\n" in p for p, _ in pieces)
        self._parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if words and newline else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if words else r"(?s:.+)")
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for part in self._parts.findall(SPACE + text.replace(" ", SPACE)):
            n = self._known.get(part)
            if n is None:
                if len(self._known) >= REMEMBERED_WORDS:
                    self._known.clear()
                n = self._known[part] = self._best(part)
            total += n
        return total

    def _best(self, part: str) -> int:
        size = len(part)
        score: list[float | None] = [0.0] + [None] * size
        count = [0] * (size + 1)
        done = 0

        def unknown(end: int) -> None:
            """Let the characters up to ``end`` stand alone where no piece does."""
            nonlocal done
            while done < end:
                char = part[done]
                done += 1
                if char not in self._single:
                    alone = score[done - 1] + self._unknown
                    if score[done] is None or alone > score[done]:
                        score[done], count[done] = alone, count[done - 1] + len(char.encode("utf-8", "replace"))

        for last, (length, piece_score) in self._automaton.iter(part):
            unknown(last)
            end = last + 1
            total = score[end - length] + piece_score
            if score[end] is None or total > score[end]:
                score[end], count[end] = total, count[end - length] + 1
        unknown(size)
        return count[size]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus ``n_tokens`` (long), which replaces a column of that name.

    A NULL or empty text has no tokens.  Whole texts are counted; rows are
    independent, so that repeated rows and empty tables need no rule.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = with_fields(T.StructType([f for f in docs.schema.fields if f.name != text_col]), [T.StructField("n_tokens", T.LongType())])
    kept = schema.names[:-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(t) for t in batch.column(text_col).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), counts], schema.names)

    return docs.mapInArrow(count, schema)


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(scan_table(spark, root, "documents").select("doc_id", "text"), pieces)
