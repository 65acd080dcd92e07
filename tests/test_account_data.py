"""The export of all data about accounts, and the forecast of who buys again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.plans.forecast import repeat_purchase_forecast
from bazaar.plans.privacy import EXPORTED, account_data_export, read_account_data
from bazaar.sources.tables import read_table


def test_one_account_is_read_by_itself(spark, odd, tmp_path):
    """After a rerun, too, an export holds each of the account's rows once and no others."""
    for _ in range(2):
        counts = account_data_export(spark, odd, str(tmp_path))
    account = counts.groupBy("account_id").count().orderBy(F.desc("count"), "account_id").first()[0]
    assert counts.where("table_name = 'accounts' AND n_rows <> 1").isEmpty()
    expected = {r.table_name: r.n_rows for r in counts.where(F.col("account_id") == account).collect()}
    assert len(expected) >= 5
    for name in EXPORTED:
        rows = read_account_data(spark, str(tmp_path), name, account)
        assert rows.count() == expected.get(name, 0)
        assert rows.exceptAll(read_table(spark, odd, name).distinct()).isEmpty()
        if "account_id" in rows.columns:
            assert rows.where(F.col("account_id") != account).isEmpty()


def test_chances_beat_the_same_chance_for_all(spark, sf001):
    rows = repeat_purchase_forecast(spark, sf001).collect()
    share = sum(r.bought for r in rows) / len(rows)
    assert len(rows) >= 400 and all(0 <= r.chance <= 1 for r in rows)
    assert sum((r.chance - r.bought) ** 2 for r in rows) / len(rows) < share * (1 - share)


def test_later_purchases_change_no_chance(spark, sf001, tmp_path):
    purchases = read_table(spark, sf001, "purchases")
    purchases.where(F.col("placed_ts") < dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)).write.parquet(f"{tmp_path}/purchases.parquet")
    before = {r.account_id: r.chance for r in repeat_purchase_forecast(spark, str(tmp_path)).collect()}
    assert before == {r.account_id: r.chance for r in repeat_purchase_forecast(spark, sf001).collect()}


def test_no_purchases_no_forecast(spark, sf001, tmp_path):
    read_table(spark, sf001, "purchases").limit(0).write.parquet(f"{tmp_path}/purchases.parquet")
    assert repeat_purchase_forecast(spark, str(tmp_path)).collect() == []
