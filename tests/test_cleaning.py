"""Cleaning moves only lines that share their invoice id (rows are made up)."""

from __future__ import annotations

import pytest

from decanter.operators import cleaning
from decanter.sources.tables import PUBLISHED_TITLES
from tests.builders import raw_lines

ROWS = [{"invoice_id": f"A{i}"} for i in range(50)] + [
    {"invoice_id": "A1", "pack": 6}, {"invoice_id": "A2", "pack": 24}, {"invoice_id": "A3", "sale_dollars": 0.0},
    {"invoice_id": None}, {"invoice_id": None}]


@pytest.mark.parametrize("most", [0, cleaning.MAX_REPEATED_IDS])
def test_only_lines_with_repeated_ids_are_ranked(spark, monkeypatch, most):
    ranked, dedupe = [], cleaning.dedupe_by_key

    def watched(lines, *args):
        ranked.extend(row[0] for row in lines.select("invoice_id").collect())
        return dedupe(lines, *args)

    monkeypatch.setattr(cleaning, "dedupe_by_key", watched)
    monkeypatch.setattr(cleaning, "MAX_REPEATED_IDS", most)
    kept = {row["invoice_id"]: row["pack"] for row in cleaning.clean_lines(raw_lines(spark, ROWS)).collect()}
    assert kept == {f"A{i}": 6 if i == 1 else 12 for i in range(50)}
    assert len(ranked) == 52 if not most else sorted(ranked) == ["A1", "A1", "A2", "A2", "A3"]
