"""Exact duplicates, conversation repair and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import conversation_repair, spelling_variants as variants
from marketlens.llm.conversation_repair import cheapest_repair, faults, repair_conversations
from marketlens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from marketlens.llm.spelling_variants import letter_runs, spelling_variants


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", " a b", "long " * 30_000, "long " * 30_000 + "end", "same opening of more than thirty-two characters, then one",
             "same opening of more than thirty-two characters, then two"]
    # A third of the rows hold one text, which is more than a task should.
    rows = [(i, rng.choice(texts[:-4] if i % 50 else texts) if i % 3 else "the  very\tsame") for i in range(3000)] + [(7, "a b"), (7, "a b"), (None, "a b"), (None, "nobody's"), (None, "nobody's")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    expected = Counter()
    for i, text in rows:
        group = groups[normal(text)]
        keep = min((x for x in group if x is not None), default=None)
        expected[i, keep, len(group), i == keep, hashlib.sha256(normal(text).encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_duplicates(docs).collect()) == expected
    kept = [(r.doc_id, normal(r.text)) for r in drop_exact_duplicates(docs).collect()]
    assert sorted(t for _, t in kept) == sorted(groups)
    assert dict((t, i) for i, t in kept) == {t: min((x for x in ids if x is not None), default=None) for t, ids in groups.items()}


def test_exact_duplicates_sort_without_a_second_shuffle_of_texts(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "repeat(id, 50) AS text")
    plans = []
    keep = exact_duplicates.__globals__["Interim"].keep
    try:
        exact_duplicates.__globals__["Interim"].keep = lambda self, df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(self, df, name)
        exact_duplicates(docs).collect()
    finally:
        exact_duplicates.__globals__["Interim"].keep = keep
    exchanges = re.findall(r"Exchange (\w+)", plans[0])
    assert exchanges.count("rangepartitioning") == 1 and exchanges.count("hashpartitioning") == 1  # the latter counts copies by hash


def test_exact_duplicates_of_an_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(empty).isEmpty() and drop_exact_duplicates(empty).isEmpty()
    odd = spark.createDataFrame([(2, "a", 1, "x"), (1, "a", 2, None)], "doc_id long, text string, id int, text_sha256 string")
    assert [tuple(r) for r in drop_exact_duplicates(odd).collect()] == [(1, "a", 2, None)]


def all_repairs(turns, found, inserts=2):
    """Cost, audit and turns of every repair with up to so many insertions."""
    def go(i, left):
        if i == len(turns):
            yield 0, "", []
        else:
            role, text = turns[i]
            for cost, audit, rest in go(i + 1, left):
                yield cost + 2, "D" + audit, rest
                if found[i] not in ("blank", "duplicate"):
                    extra = 5 * (found[i] == "truncated")
                    yield cost + extra, "K" + audit, [(role, text), *rest]
                    for new in {"user", "assistant"} - {role}:
                        yield cost + extra + 1, "R" + audit, [(new, text), *rest]
        if left:
            for new in ("user", "assistant"):
                for cost, audit, rest in go(i, left - 1):
                    yield cost + 5, "I" + audit, [(new, ""), *rest]
    return [r for r in go(0, inserts) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in r[2]))]


def test_cheapest_repair_matches_all_repairs():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool", "umpire"]), rng.choice(["Yes.", "No.", "And then", "", " \n", "Why?"])) for _ in range(rng.randint(0, 4))]
        found = faults(turns)
        assert cheapest_repair(turns, found) == min(all_repairs(turns, found), key=lambda r: r[:2]), turns


def test_insertions_are_found_where_they_pay(monkeypatch):
    monkeypatch.setitem(conversation_repair.COSTS, "D", 20)
    turns = [("user", "One."), ("user", "Two."), ("assistant", "Three."), ("assistant", "Four.")]
    monkeypatch.setitem(conversation_repair.COSTS, "R", 30)
    assert cheapest_repair(turns, faults(turns))[:2] == (10, "KIKKIK")


def test_repair_conversations_handles_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 4, "assistant", "Hi."), (1, None, "system", "Be brief."),
        (2, None, None, None), (3, 0, "user", "Cut off"), (None, 0, "user", "Whose?"), (None, 1, "assistant", "Nobody's."),
    ] + [(4, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(600)]
    out = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert tuple(out[1])[1:8] == (2, 0, 1, 0, 1, 2, "KKKD") and [tuple(t) for t in out[1].turns] == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi.")]
    assert tuple(out[2])[1:] == (0, 1, 0, 0, 0, 2, "D", []) and tuple(out[3])[1:] == (0, 0, 0, 1, 0, 2, "D", [])
    assert out[None].audit == "KK" and out[4].audit == "K" * 600 and len(out[4].turns) == 600
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("most_blocks", [variants.MOST_BLOCKS, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(variants, "MOST_BLOCKS", most_blocks)  # of three blocks, a length takes several passes
    rng = random.Random(4)
    base = ["".join(rng.choice("abéß") for _ in range(rng.randint(7, 9))) for _ in range(30)]
    words = Counter()
    for word in base:
        words[word] += rng.choice([2, 30, 300])
        for _ in range(4):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "b", "xÀ"]) + word[at + rng.randint(0, 1):]] += rng.choice([1, 2, 3, 30])
    words |= Counter({"aaaaaaa": 400, "aaaaaaaa": 40, "aaaaaaaaa": 4, "z" * 300_000: 2, "z" * 299_999: 20, "short": 90, "": 5})
    vocabulary = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {w: [v for v in vocabulary if one_edit(w, v)] for w in vocabulary if len(w) < 1000}
    near |= {"z" * 300_000: ["z" * 299_999], "z" * 299_999: ["z" * 300_000]}
    for word, n in vocabulary.items():
        first = min(near[word], key=lambda v: (-vocabulary[v], v), default=None)
        forms[word] = first if first and vocabulary[first] >= 10 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    rows = spark.createDataFrame([(w, n) for w, n in words.items()] + [(None, 5)], "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS i").select("word")
    out = {tuple(r) for r in spelling_variants(rows).collect()}
    assert out == {(w, forms[w], root(w), n, len(near[w]), vocabulary.get(forms[w])) for w, n in vocabulary.items()}


def test_spelling_variants_of_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
    texts = spark.createDataFrame([(None,), ("",), ("ÀPFELTORTE, apfel-Kuchenform's 12 StraßenbahnenĀ",)], "text string")
    assert [list(r[0]) for r in texts.select(letter_runs(texts.text)).collect()] == [[], [], ["Àpfeltorte", "kuchenform", "straßenbahnen"]]
