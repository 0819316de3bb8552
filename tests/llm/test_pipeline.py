"""The corpus pipeline on made-up documents: what has to go goes, and the rest is mixed."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from marketlens.session import scratch_path


def prose(seed: int, sentences: int = 12) -> str:
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(2, 9)))
    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(sentences))


def test_pipeline_keeps_clean_documents_once_and_drops_the_rest(spark):
    clean = {i: prose(i) for i in range(60)}
    item = prose(1000, 2).replace("\n", " ")
    near = {100 + i: clean[7].replace("a", "a", 1) + f"\nOne more sentence {i} that the first copy does not have." for i in range(5)}
    bad = {200: "too short", 201: "spam spam spam " * 40, 202: item + "\n" + prose(1001, 4), 203: None, 204: ""}
    menu = "Read more about this and other stories on our front page."
    rows = [(i, text if i % 2 or text is None else f"{text}\n{menu}", "en", "ab"[i % 2], len(text or "")) for i, text in (clean | near | bad).items()]
    folder = scratch_path(spark, "pipeline-input")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(clean) | {202} <= set(seen["quality rules"]) and not {200, 201, 203, 204} & set(seen["quality rules"])
    assert not any(menu in text for text in seen["line dedup"].values())
    assert set(seen["near-duplicate removal"]) == set(clean) | {202}
    assert seen["benchmark decontamination"] == clean
    mixed = Counter(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
    assert set(mixed) <= set(clean) and max(mixed.values()) <= 2
