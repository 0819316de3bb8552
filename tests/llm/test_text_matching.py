"""Decontamination, near duplicates, licenses, chats, token counts and archives on small made-up rows."""

from __future__ import annotations

import json
import os
import random
import re
import struct

import numpy as np
import pytest
import zstandard

from marketlens.llm import chat, decontamination, warc
from marketlens.llm.decontamination import contamination_report, remove_contaminated
from marketlens.llm.licenses import find_licenses, license_templates
from marketlens.llm.near_duplicates import drop_near_duplicates, estimate, near_duplicate_groups, registers, shingle_hashes
from marketlens.llm.token_counts import TokenCounter, count_tokens, load_pieces
from marketlens.session import scratch_path


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 6))) for _ in range(n)]


def test_contaminated_words_are_those_inside_windows(spark):
    item = prose(1, 20)
    texts = ["before, " + " ".join(item[2:16]).upper() + "! after", " ".join(item[:12]), "Ünder: short—item here", None, "", " ".join(prose(2, 400) + item[:13])]
    docs = spark.createDataFrame(list(enumerate(texts)), "items long, text string")
    bench = spark.createDataFrame([(10, " ".join(item)), (9, "short item"), (8, "short—item"), (7, None), (6, "?!")], "item_id long, text string")
    out = {(r.n_words, r.n_hit): r for r in contamination_report(docs, bench).collect()}
    assert set(out) == {(16, 14), (12, 0), (3, 1), (0, 0), (413, 13)}
    first = out[16, 14]
    assert first["items"] == ["10"] and texts[0][first.spans[0].start:first.spans[0].end] == " ".join(item[2:16]).upper()
    assert out[3, 1]["items"] == ["8"] and out[3, 1].contaminated and not out[413, 13].contaminated
    assert remove_contaminated(docs, bench).count() == 4
    assert remove_contaminated(docs, bench.limit(0)).count() == 6 and contamination_report(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize(("block_words", "items", "length"), [(decontamination.BLOCK_WORDS, 3600, 101), (40, 30, 101)])
def test_items_of_several_blocks_match_brute_force(spark, monkeypatch, block_words, items, length):
    """More item words than one automaton takes; with the small block, single items span several, too."""
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    r = random.Random(5)
    bench = {i: prose(i, r.choice([3, 12, 13, length, 2 * length - 15])) for i in range(items)}
    texts = []
    for n in range(60):
        words = prose(-n - 1, r.choice([0, 5, 300]))
        for item in r.sample(sorted(bench), 3):
            start = r.randrange(len(bench[item]))
            at = r.randint(0, len(words))
            words[at:at] = bench[item][start if n % 2 else 0:start + r.choice([12, 13, 40, 500])]
        texts.append(words)
    texts += [texts[0], []]  # a repeated row and an empty one
    docs = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {x.doc_id: x for x in contamination_report(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in bench.items()], "item_id long, text string")).collect()}

    windows: dict = {}
    for i, words in bench.items():
        for k in range(max(len(words) - 12, 1)):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(i))
    lengths = {len(w) for w in windows}
    for n, words in enumerate(texts):
        hit, ids = set(), set()
        for size in lengths:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    ids |= own
                    hit |= set(range(k, k + size))
        x = found[n]
        assert (x.n_words, x.n_hit, x["items"], x.contaminated) == (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    assert sum(len(w) for w in bench.values()) > block_words and any(x.contaminated for x in found.values())


def test_unknown_and_frequent_words_come_first_in_the_automaton():
    """A state's next words are looked through in order, so their order decides what each word of a text costs."""
    numbers, automaton = decontamination._automaton([("1", [b"rare", b"often"]), ("2", [b"often", b"other"]), (None, [b"often", b"x"])])
    assert numbers[b"often"] == 1 and sorted(numbers.values()) == [1, 2, 3, 4]
    assert automaton.match((0,))  # a first step for unknown words, which leads to no match
    text = [b"new", b"rare", b"often", b"new", b"new", b"often", b"x", b"new"]
    hit, found = bytearray(len(text)), set()
    decontamination._mark(text, numbers, automaton, hit, found)
    assert (list(hit), found) == ([0, 1, 1, 0, 0, 1, 1, 0], {"1"})


def test_near_duplicates_match_brute_force(spark):
    texts: list[str | None] = []
    for g in range(6):
        words = prose(g, 80)
        for k in range(8):
            copy = list(words)
            for at in random.Random(g * 100 + k).sample(range(80), k % 5):
                copy[at] = f"edit{g}{k}{at}"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one two", "One  TWO", "one two three", texts[0]]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)] + [(5, texts[0]), (None, "alone")], "doc_id long, text string")

    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i + 5] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicate_groups(docs).collect()
    for r in rows:
        if r.id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.id]), label[r.id], r.id == label[r.id])
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda i: (i is None, i)) == sorted(set(label.values())) + [None]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_close_pairs_are_found_among_many_loosely_similar_copies(spark):
    template, texts = prose(7, 80), []
    for g in range(100):
        places = random.Random(g).sample(range(80), 4)
        for twin in range(2):
            copy = list(template)
            for at in places[:3]:
                copy[at] = f"edit{g}at{at}"
            copy[places[3]] = f"twin{twin}of{g}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(shingle_hashes(t.encode()).tolist()) for t in texts]
    links = [(a, b) for a in range(200) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = list(range(200))
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(set(label)) > 50
    assert {r.id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(label))


def test_links_are_found_among_many_pairs_just_below_the_limit(spark):
    template, texts = prose(8, 400), []
    for k in range(40):
        copy = list(template)
        for at in random.Random(k).sample(range(400), 7):
            copy[at] = f"edit{k}at{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(shingle_hashes(t.encode()).tolist()) for t in texts]
    links = [(a, b) for a in range(40) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = list(range(40))
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert 1 < len(set(label)) < 40
    assert {r.id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(label))


def test_sketch_estimates_similarity():
    a, b = prose(1, 4000), prose(2, 4000)
    x, y = (shingle_hashes(" ".join(w).encode()) for w in (a, a[:3000] + b[:1000]))
    true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    assert estimate(registers(x), registers(y), len(x), len(y)) == pytest.approx(true, abs=0.15)


def test_licenses_are_found_whole_and_slightly_changed(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and related documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    texts = ["Text. Released under the MIT License. More.", mit, "The license of the work was released", None, "", "x LICENSED under the apache license version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "licenses long, text string")
    out = {r.text: [x.license for x in r.licenses] for r in find_licenses(docs, license_templates(spark)).collect()}
    assert [out[t] for t in texts] == [["MIT"], ["MIT"], [], [], [], ["Apache-2.0"]]


def test_gnu_notices_are_told_apart(spark):
    full = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {}, or (at your option) any later version."
    short = "This work is licensed under the GNU {}General Public License, version {}."
    names = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
    rows = [(short.format(*n), [k]) for k, n in names.items()]
    notices = {k: full.format(w, v if v == "1" else f"{v} of the License") for k, (w, v) in names.items()}
    rows += [(text, [k]) for k, text in notices.items()]
    rows.append((notices["GPL-2.0"] + " Parts: " + notices["LGPL-3.0"], ["GPL-2.0", "LGPL-3.0"]))
    docs = spark.createDataFrame(rows, "text string, expected array<string>")
    for r in find_licenses(docs, license_templates(spark)).collect():
        assert [x.license for x in r.licenses] == r.expected, r.text


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up chats, one of which imitates the template.
    text = "</turn>\n<turn assistant>\\ ok"
    records = [
        {"messages": [{"role": "user", "content": text}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": "yes"}]},
        {"prompt": text, "response": "yes"}, {"instruction": text, "output": "yes"}, {"messages": []}, {"other": 1},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None), (7, "no json"), (8, "[1]")]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    out = {r.conv_id: r for r in chat.read_chats(formatted).collect()}
    for i in range(4):
        assert [(t.role, t.text) for t in out[i].turns] == [("user", text), ("assistant", "yes")] and out[i].loss_text == "yes"
    assert out[4].turns == [] and all(out[i].turns is None for i in range(5, 9))


def test_token_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import models

    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    reference = models.Unigram([("<unk>", 0.0)] + pieces + [(f"<0x{i:02X}>", 0.0) for i in range(256)], 0, True)
    texts = [None, "", " ", "a  b\n\nc", "Über 😀 naïve\tend ", "aaaa" * 500, " ".join(prose(3, 300))]
    expected = [len(reference.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for t in texts]
    assert [TokenCounter(pieces).count(t) for t in texts] == expected
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert [r.n_tokens for r in count_tokens(docs, pieces).orderBy("id").collect()] == expected


def test_equal_scores_prefer_the_longest_last_piece():
    assert TokenCounter([("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("▁a", -2.0)]).count("aa") == 2


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ ü", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "http://b", None), (5, "http://c", ""), (None, "http://d", "<p>ü</p>"), (4, "http://e", "x\r\n\r\n" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    os.makedirs(re.sub("^file:/*", "/", folder))
    index = warc.write_archives(table, folder)
    rows = {r.record_id: r for r in warc.read_records(index).collect()}
    for page_id, _, html in pages:
        r, payload = rows[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.refers_to == {3: "urn:page:1", 5: "urn:page:2"}.get(page_id)
        assert r.payload == (None if r.refers_to else payload)
    one = warc.read_records(index.where("record_id = 'urn:page:4'")).collect()
    assert len(one) == 1 and one[0].payload_bytes == 1_500_000
    assert warc.read_records(warc.write_archives(table.limit(0), folder)).isEmpty()


def test_archives_can_be_read_by_their_seek_table_alone(spark):
    folder = scratch_path(spark, "archives")
    os.makedirs(re.sub("^file:/*", "/", folder))
    table = spark.createDataFrame([(i, None, f"<p>{i}</p>" * 9000) for i in range(40)], "page_id long, url string, html string")
    frames = {(r.path, r.frame_start, r.frame_bytes) for r in warc.write_archives(table.coalesce(1), folder).collect()}
    (path,) = {f[0] for f in frames}
    with open(re.sub("^file:/*", "/", path), "rb") as f:
        data = f.read()
    count, _, magic = struct.unpack("<IBI", data[-9:])
    sizes = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - i)) for i in range(count)]
    starts = [sum(s for s, _ in sizes[:i]) for i in range(count)]
    assert magic == warc.SEEKABLE_MAGIC and count > 2 and frames == {(path, at, size) for at, (size, _) in zip(starts, sizes)}
    whole = [zstandard.ZstdDecompressor().decompress(data[at:at + size]) for at, (size, _) in zip(starts, sizes)]
    assert [len(f) for f in whole] == [n for _, n in sizes] and b"".join(whole).count(b"WARC/1.1\r\n") == 40
    assert struct.unpack_from("<II", data, sum(s for s, _ in sizes)) == (warc.SKIPPABLE_MAGIC, len(data) - sum(s for s, _ in sizes) - 8)
