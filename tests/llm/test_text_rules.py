"""Quality rules, line frequency, mixing and personal data on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm.line_frequency import drop_boilerplate_lines
from marketlens.llm.mixing import mix_plan, mix_sources
from marketlens.llm.personal_data import LOOSE, STRICT, estimate_reliability, find_personal_data
from marketlens.llm.quality import judge_documents

PROSE = "The river runs past the old mill and turns east below the bridge. Nobody knows who built the first weir there."


def judged(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in judge_documents(rows).orderBy("doc_id").collect()]


def test_quality_figures_match_brute_force(spark):
    texts = [None, "", " \n\t ", PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 4, "x " * 40, "one two\n\none two\n \n", "#a $b\nüber 😀 " * 9]
    for text, row in zip(texts, judged(spark, texts)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_bad_lines_go_and_poor_documents_fail(spark):
    menu, shout = "Home | News | About | Sign in", "BUY NOW!! CHEAP STUFF!!"
    good, bad = judged(spark, [f"{menu}\n{PROSE}\n{shout}", f"{PROSE[:66]}\n" + f"{menu}\n" * 1 + " ".join(f"{w}$$" for w in "abcdefghijklmnopqrstuvwxyz")])
    assert good.clean_text == PROSE and good.kept
    assert not bad.kept and not bad.base_failed


def test_verdict_can_be_filtered_and_names_may_clash(spark):
    rows = spark.createDataFrame([(1, PROSE, "mine", 5), (1, PROSE, "mine", 5), (None, None, None, None)], "n_words long, text string, kept string, words int")
    kept = judge_documents(rows).where("kept")
    assert [r.words for r in kept.collect()] == [5, 5] and kept.columns.count("kept") == 1
    assert judge_documents(rows.limit(0)).count() == 0


def test_frequent_lines_go_from_their_site_only(spark):
    rows = [(i, "a", f"Follow us\nStory number {i} is long enough to stay") for i in range(10)]
    rows += [(20, "b", "Follow us\nAnother site"), (21, None, None), (22, "a", "Follow us"), (23, "b", "")]
    docs = spark.createDataFrame(rows, "dropped_lines long, site string, text string")
    out = drop_boilerplate_lines(docs, site_col="site", max_ratio=0.3, min_pages=3)
    assert out.columns == ["site", "text", "dropped_lines"]
    texts = Counter(r.text for r in out.collect())
    assert all(texts[f"Story number {i} is long enough to stay"] == 1 for i in range(10))
    assert texts["Follow us\nAnother site"] == texts[None] == 1 and not texts["Follow us"]
    # With a bound on the loss, a text made of boilerplate alone stays whole.
    bounded = Counter(r.text for r in drop_boilerplate_lines(docs, site_col="site", max_ratio=0.3, min_pages=3, max_loss=0.5).collect())
    assert bounded["Follow us"] == 1
    assert drop_boilerplate_lines(docs.limit(0), site_col="site").count() == 0


def test_no_page_keeps_a_line_above_the_ratio(spark):
    r = random.Random(8)
    lines = [f"Made-up line {i}" for i in range(12)] + ["", "  ", " Made-up line 0 "]
    pages = [(i, r.choice([None, "a", "b"]), "\n".join(r.choices(lines, [12, 6] + [1] * 13, k=r.randint(0, 5)))) for i in range(300)]
    pages += pages[:20] + [(999, "a", None)]  # repeated rows

    def keys(text):
        return {x.strip(" ") for x in (text or "").split("\n") if x.strip()}

    distinct = {(site, text) for _, site, text in pages}
    total, having = Counter(site for site, _ in distinct), Counter((site, k) for site, text in distinct for k in keys(text))
    frequent = {k for k, n in having.items() if n >= 5 and n > 0.2 * total[k[0]]}
    expected = Counter((i, site, text and "\n".join(x for x in text.split("\n") if not x.strip() or (site, x.strip(" ")) not in frequent)) for i, site, text in pages)
    docs = spark.createDataFrame(pages, "doc_id long, source string, text string")
    assert frequent and Counter(tuple(r)[:3] for r in drop_boilerplate_lines(docs, max_ratio=0.2).collect()) == expected


def test_exact_copies_do_not_make_boilerplate(spark):
    docs = spark.createDataFrame([(i, "a", "One text\nwith copies") for i in range(50)] + [(99, "a", "Other")], "id long, source string, text string")
    assert drop_boilerplate_lines(docs).agg({"dropped_lines": "sum"}).first()[0] == 0


def highest_quotients(targets: dict, seats: int) -> Counter:
    won = Counter()
    for _ in range(seats):
        won[max(targets, key=lambda s: (targets[s] / (2 * won[s] + 1), s))] += 1
    return won


@pytest.fixture(scope="module")
def mixture(spark):
    rows = [(i, s, "w " * (n + i % 7)) for s, count, n in (("a", 60, 50), ("b", 20, 90), ("c", 9, 30), (None, 5, 11)) for i in range(count)]
    rows += [(1000, "a", None), (1001, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs, spark.createDataFrame([("a", 1), ("b", 3), ("c", 2), (None, 1)], "source string, weight int")


def test_mix_meets_targets_by_highest_quotients(spark, mixture):
    docs, weights = mixture
    plan = mix_plan(docs, weights, block_words=10).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in plan:
        size[r.source] += r.size
        target[str(r.source)] = r.target
        taken[str(r.source)] += r.taken
        assert r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    seats = {s: round(t / 10) for s, t in target.items()}
    assert highest_quotients(target, sum(seats.values())) == seats
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_mix_is_the_same_at_any_partitioning_and_keeps_proportions_in_shards(spark, mixture):
    docs, weights = mixture
    first = Counter((r.doc_id, r.source, r.taken) for r in mix_plan(docs, weights).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert Counter((r.doc_id, r.source, r.taken) for r in mix_plan(docs.repartition(5), weights).collect()) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = mix_sources(docs, weights, shards=2).collect()
    words = Counter()
    for r in rows:
        words[r.source, r.mix_shard] += len(r.text.split())
    assert sum(words.values()) == sum(t * n for (_, _, t), n in first.items())
    assert all(abs(words[s, 0] - words[s, 1]) <= 2 * 97 + 32 for s in ("a", "b", "c"))
    assert mix_plan(docs.limit(0), weights).count() == 0


def test_personal_data_strict_spans(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c@d.ef_x@y.zz", "1.2.3.4.5.6.7.8 300.1.2.3 000255.1.1.1", "4111 1111-1111 1111 and 4111 1111 1111 1112",
             "+1 (017) 555-7713. +1 2 3", None, "", "ü😀 x@y.de", "9" * 5000 + "." + "a" * 5000]
    expected = [["email:0:5", "email:6:17"], ["ip:0:7", "ip:8:15", "ip:26:38"], ["card:0:19"], ["phone:0:17"], [], [], ["email:3:9"], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.strict] for r in find_personal_data(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert find_personal_data(docs.limit(0)).count() == 0


def test_secrets_of_every_form_are_found(spark):
    """Recall by form of a secret; all of them are random strings made up for the test."""
    r = random.Random(3)
    code = lambda n, of="abcdefghijkmnpqrstuvwyzABCDEFGHJKLMNPQRSTUVWYZ23456789": "".join(r.choices(of, k=n - 2)) + "a7"
    forms = {
        "assigned": lambda: f'{r.choice(["api_key", "password", "client-secret", "AUTH_TOKEN"])} = "{code(24)}"',
        "cloud": lambda: "AKIA" + code(18, "ABCDEFGHJKLMNPQRSTUVW234567")[:16],
        "host": lambda: "ghp_" + code(36),
        "chat": lambda: "xoxb-" + code(24),
        "signed": lambda: f"eyJ{code(20)}.eyJ{code(40)}.{code(43)}",
        "key": lambda: f"-----BEGIN {r.choice(['RSA ', 'OPENSSH ', ''])}PRIVATE KEY-----",
        "login": lambda: f"postgres://admin:{code(12)}@localhost/shop",  # with a dotted host, the password is part of a strict email span
    }
    texts = [(form, f"{PROSE} {make()} {PROSE}") for form, make in forms.items() for _ in range(20)]
    texts += [("none", f"{PROSE} {t}") for t in ["password: xxxxxxxxxxxxxx", "token = your_token_here", "the secret: nobody knows", "see https://a.example:80/x"] * 5]
    found = Counter(x.form for x in find_personal_data(spark.createDataFrame(texts, "form string, text string")).collect()
                    if any(s.kind == "secret" for s in x.spans))
    assert {form: found[form] >= 18 for form in forms} == dict.fromkeys(forms, True), found
    assert found["none"] == 0


def test_quick_tests_pass_every_match_and_rule_out_plain_text(spark):
    """Random mixtures of made-up pieces of addresses, numbers and secrets."""
    r = random.Random(5)
    pieces = [
        "a", "x1", " ", "-", ".", ":", "=", "'", "/", "(", ")", "+", "@", "0", "12", "030", "(0301) ", "0301-", "555 ", "1234-", "5678", "4111 ", "1.2.3.4", " [At] ", "(at)", "(DOT)", ".de", "+49 ", "é",
        "Api_Key", "PASSWORD", "pwd", "client-secret", "token", '" : "', "abcdEFGH", "AKIA", "ABCDEFGH12345678", "ghp_", "github_pat_", "glpat-", "xoxb-", "sk_live_", "AIza", "eyJ", ".eyJ",
        "abcdefghijklmnopqrstuvwxyz0123456789", "abcdefghijklmnopqrstuvwxyzabcdefghi", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "https://", "redis://", "user:", "pass@",
    ]
    texts = spark.createDataFrame([("".join(r.choices(pieces, k=r.randint(2, 7))),) for _ in range(60_000)], "text string")
    plain = spark.createDataFrame([(f"{PROSE} It is 10:30 on 2024-05-01 (at noon): see https://a.example/x-y_z, pages 100-200.",)], "text string")
    for kind, may_match, pattern, _ in STRICT + LOOSE:
        text = F.col("text")
        found, missed = texts.agg(F.count_if(text.rlike(pattern)), F.count_if(text.rlike(pattern) & ~may_match(text))).first()
        assert found >= 10 and missed == 0, (kind, pattern, found, missed)
        assert plain.where(may_match(text)).isEmpty(), (kind, pattern)


def test_reliability_follows_the_agreeing_labelers():
    good, bad = estimate_reliability([(0, "++000", 80), (0, "--000", 80), (0, "+-000", 3)])[:2]
    assert good > 0.9 and bad < 0.1
