"""Empty tables, repeated rows and columns that bear the names of results."""

from __future__ import annotations

import pytest

from marketlens.llm.chat import format_chats
from marketlens.llm.decontamination import contamination_report
from marketlens.llm.licenses import find_licenses, license_templates
from marketlens.llm.line_frequency import drop_boilerplate_lines
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.personal_data import find_personal_data
from marketlens.llm.token_counts import count_tokens

#: A made-up notice with a made-up address.
TEXT = "Write to ann@mail.example today. Released under the MIT License. " + "plain words follow here " * 5
PIECES = [("▁", -3.0), ("▁plain", -1.0), ("e", -2.0)]

OPERATORS = {
    "items": lambda d: contamination_report(d, d.sparkSession.createDataFrame([(1, "released under the mit license")], "item_id long, text string")),
    "licenses": lambda d: find_licenses(d, license_templates(d.sparkSession)),
    "spans": find_personal_data,
    "n_tokens": lambda d: count_tokens(d, PIECES),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_results_replace_columns_of_their_name_and_repeat_with_rows(spark, result):
    docs = spark.createDataFrame([(1, TEXT, "old"), (1, TEXT, "old"), (2, None, "old"), (3, "", None)], f"doc_id long, text string, {result} string")
    out = OPERATORS[result](docs)
    assert [c.lower() for c in out.columns].count(result) == 1
    rows = [(r.doc_id, r[result]) for r in out.collect()]
    assert sorted(i for i, _ in rows) == [1, 1, 2, 3]
    first, second = (value for i, value in rows if i == 1)
    assert first == second and first
    assert all(not value for i, value in rows if i > 1)
    assert OPERATORS[result](docs.limit(0)).isEmpty()


def test_near_duplicates_and_site_lines_accept_clashing_names(spark):
    docs = spark.createDataFrame([(i, TEXT, "a", "x", True) for i in (4, 2)], "doc_id long, text string, source string, component_id string, kept boolean")
    assert {(r.id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()} == {(2, 2, True), (4, 2, False)}
    assert near_duplicate_groups(docs.limit(0)).isEmpty()
    assert drop_boilerplate_lines(docs).count() == 2 and drop_boilerplate_lines(docs.limit(0)).isEmpty()


def test_chats_of_no_and_of_repeated_records(spark):
    # A made-up chat.
    record = '{"messages": [{"role": "user", "content": "Hi?"}, {"role": "assistant", "content": "Hello."}]}'
    records = spark.createDataFrame([(1, record), (1, record)], "conv_id long, record string")
    rows = format_chats(records).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert format_chats(records.limit(0)).isEmpty()
