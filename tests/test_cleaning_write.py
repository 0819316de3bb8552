"""The cleaning job that writes its stages gives the same table and stage counts as the lazy plan."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import rows_of
from marketlens.plans import tickets
from marketlens.sources.tables import scan_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_cleaning_matches_the_lazy_plan(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    tables = [scan_table(spark, root, t) for t in ("ticket_orders", "ticket_events", "exchange_rates")]
    out = tempfile.mkdtemp(prefix="marketlens-clean-")
    written = tickets.write_clean_ticket_orders(*tables, out)
    assert rows_of(written) == rows_of(tickets.clean_ticket_orders(*tables))
    attrition = spark.read.parquet(f"{out}/attrition")
    assert rows_of(attrition) == rows_of(tickets.ticket_cleaning_attrition(*tables))
    stages = {r["stage"]: r["rows"] for r in attrition.collect()}
    assert stages["raw"] >= stages["complete"] >= stages["trimmed"] >= stages["deduplicated"] == written.count()
