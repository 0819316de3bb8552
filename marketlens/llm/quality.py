"""Quality rules that clean line by line before they judge a document.

Every line is tested for punctuation, navigation, symbols, capitals and
boilerplate phrases.  Lines that fail are removed, and a document that loses
too many of its words this way is rejected.  Very short and very repetitive
documents are rejected whatever their lines look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, positional, restored, word_count, words_of
from marketlens.sources.tables import scan_table

MIN_WORDS = 20
#: Words of a repeated passage, and the percentage of words in such passages from which a text fails.
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
#: Share of words that may go with removed lines.
MAX_LOST = 0.5

#: Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"
#: Symbols per word from which a line is no prose.
MAX_SYMBOLS = 0.2
#: A line of at least so many words needs no closing punctuation.
LONG_LINE_WORDS = 12
#: Closing punctuation, possibly inside quotes or brackets.
LINE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
#: Phrases of menus and notices; they fail a line of fewer than LONG_LINE_WORDS words.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content",
    "subscribe to", "terms of service", "terms of use",
]


def line_is_good(line: Column) -> Column:
    """Whether a line passes every line rule; lines without words pass.

    The tests stop at the first character that decides them where they can,
    and the costly ones run only on lines that the cheap ones leave open.
    """
    long_line = line.rlike(rf"^[\x20\x09-\x0D]*+(?:{WORD}+[\x20\x09-\x0D]++){{{LONG_LINE_WORDS - 1}}}[^\x20\x09-\x0D]")
    many_symbols = line.rlike(SYMBOLS) & (F.regexp_count(line, F.lit(SYMBOLS)) > MAX_SYMBOLS * F.regexp_count(line, F.lit(WORD)))
    shouting = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}.*[\x20\x09-\x0D].*\p{Lu}")
    notice = F.lower(line).rlike("|".join(BOILERPLATE))
    bad = many_symbols | shouting | (~long_line & (~line.rlike(LINE_END) | notice))
    return ~line.rlike(r"[^\x20\x09-\x0D]") | ~bad


def _repeated_words(keys: Column) -> Column:
    """Words covered by windows that occur more than once; ``keys`` has a hash per window in order."""
    ordered = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(pairs, i)["k"] == x["k"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    # transform over a one-element array binds the sorted pairs to a name, so that they are computed once.
    at = F.get(F.transform(F.array(ordered), starts), F.lit(0))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    cover = lambda acc, i: F.struct(
        (acc["words"] + i + REPEAT_WORDS - F.greatest(i, acc["end"])).alias("words"), (i + REPEAT_WORDS).alias("end"))
    return F.aggregate(at, zero, cover, lambda acc: acc["words"])


def judge_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its quality figures, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in passages of eight
    words that occur twice or more), ``base_failed`` (too short or too
    repetitive), ``clean_text`` (without failed lines), ``lost_words`` and
    ``kept``; these replace columns of the same name.

    A NULL text counts as one without words: it fails, and its clean text is
    NULL.  All figures cover the whole text.  Rows are judged one by one, so
    that ties, repeated rows and empty tables need no rule.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost_words", "kept")
    rows, names = positional(docs)
    own, text = list(names.values()), F.col(names[text_col])
    split = rows.select(
        *own, words_of(text).alias("words"), F.coalesce(F.split(text, "\n"), F.array().cast("array<string>")).alias("lines"))
    hashed = split.select(
        *own, "lines", F.size("words").alias("n"),
        F.length(F.array_join("words", "")).alias("word_chars"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.col("n") < REPEAT_WORDS, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("n") - REPEAT_WORDS + 1, F.lit(1))),
                    lambda i: F.xxhash64(F.slice("hashes", i, REPEAT_WORDS))))
    keyed = hashed.select(*own, "lines", "n", "word_chars", windows.alias("keys"))
    filled = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = keyed.select(
        *own, "n", "word_chars",
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).alias("n_symbols"),
        F.when(F.size("lines") > 1, F.size(filled) - F.size(F.array_distinct(filled))).otherwise(0).alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("keys")) < F.size("keys"), _repeated_words(F.col("keys"))).otherwise(0).alias("n_repeat_words"),
        F.filter("lines", line_is_good).alias("good"), F.size("lines").alias("n_lines"),
        # A random value, used below in a condition that always holds.  The optimizer cannot move a filter on the
        # verdict past it, and so does not repeat all the work above inside that filter.
        F.rand().alias("once"))
    all_good = F.size("good") == F.col("n_lines")
    cleaned = measured.select("*", F.when(all_good, text).otherwise(F.array_join("good", "\n")).alias("clean_text"))
    judged = cleaned.select(
        "*", F.when(all_good, F.lit(0).cast("long")).otherwise(F.col("n") - word_count(F.col("clean_text"))).alias("lost_words"),
        ((F.col("n") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n"))).alias("base_failed"))
    return judged.select(
        *restored(names, new), F.col("n").cast("long").alias("n_words"),
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", F.when(text.isNotNull(), F.col("clean_text")).alias("clean_text"), "lost_words",
        (~F.col("base_failed") & (F.col("once") >= 0) & (F.col("lost_words") <= MAX_LOST * F.col("n"))).alias("kept"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: figures on words, symbols and repetition, and whether the document is kept."""
    return judge_documents(scan_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")
