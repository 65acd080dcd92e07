"""Search and forecasts against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter

import pytest
import regex
from bazaar.plans.forecast import category_sales_forecast
from bazaar.sources.tables import read_table
from tests.test_made_rows import write


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", text or "").casefold())


def by_scoring_all(events, reviews):
    """The ten best reviews of every query, each review scored."""
    queries = set()
    for kind, props in events:
        try:
            found = json.loads(props or "")
        except ValueError:
            continue
        if kind.strip().lower() == "search" and isinstance(found, dict) and isinstance(found.get("q"), str):
            queries.add(" ".join(words(found["q"])))
    index = {i: Counter(w) for i, body in reviews if (w := words(body))}
    mean = sum(c.total() for c in index.values()) / max(1, len(index))
    holding = Counter(w for c in index.values() for w in c)
    best = set()
    for query in queries - {""}:
        scores = []
        for i, counts in index.items():
            parts = [math.log(1 + (len(index) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * counts[w]
                     / (counts[w] + 0.3 + 0.9 * counts.total() / mean) for w in set(query.split()) if w in counts]
            if parts:
                scores.append((-round(sum(parts), 6), i))
        best |= {(query, k, i, round(-s, 5)) for k, (s, i) in enumerate(sorted(scores)[:10], 1)}
    return best


def test_forecast_beats_last_week_and_learns_from_the_past_only(spark, sf001, tmp_path):
    rows = category_sales_forecast(spark, sf001).collect()
    assert len(rows) == 14 * len({r.category for r in rows})
    assert sum(abs(r.units_forecast - r.units_actual) for r in rows) <= sum(abs(r.units_last_week - r.units_actual) for r in rows)
    for name in ("products", "purchase_lines", "purchases"):
        table = read_table(spark, sf001, name)
        if name == "purchases":
            table = table.where(table.placed_ts < dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before = category_sales_forecast(spark, str(tmp_path)).collect()
    assert {r[:3] for r in before} == {r[:3] for r in rows} and not any(r.units_actual for r in before)
