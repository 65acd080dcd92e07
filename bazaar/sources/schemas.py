"""Declared schemas of every table the jobs read.

Files are always read with these schemas, never with inference: a delivery
whose columns changed type fails loudly at the scan instead of silently
changing results downstream.  Marketplace timestamps are UTC instants
(``timestamp``); the order/line star schema stores zoneless local times
(``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    # marketplace
    "markets": "market_id int, market_code string, market_name string, region_name string, "
               "currency string, utc_offset_min int, vat_rate double, launched_on date",
    "accounts": "account_id bigint, email string, display_name string, market_id int, "
                "signup_ts timestamp, segment string, balance decimal(12,2), marketing_opt_in boolean",
    "products": "product_id bigint, sku string, title string, category string, brand string, "
                "list_price decimal(10,2), created_ts timestamp, is_active boolean",
    "price_changes": "change_id bigint, product_id bigint, effective_ts timestamp, "
                     "price decimal(10,2), reason string",
    "purchases": "purchase_id bigint, account_id bigint, market_id int, placed_ts timestamp, "
                 "status string, channel string, currency string, total_amount decimal(12,2), "
                 "coupon_code string",
    "purchase_lines": "purchase_id bigint, line_no int, product_id bigint, quantity int, "
                      "unit_price decimal(10,2), discount decimal(4,3), tax decimal(10,2), "
                      "ship_ts timestamp",
    "activity": "event_id bigint, event_ts timestamp, received_ts timestamp, account_id bigint, "
                "event_type string, product_id bigint, value double, props string, "
                "platform string, app_version string",
    "reviews": "review_id bigint, product_id bigint, account_id bigint, rating int, lang string, "
               "title string, body string, created_ts timestamp",
    "product_vectors": "product_id bigint, model string, embedding array<float>, updated_ts timestamp",
    "status_changes": "status_change_id bigint, purchase_id bigint, status string, changed_ts timestamp",
    "activity_devices": "event_id bigint, device_id bigint",
    # order/line star schema
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                "c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
            "p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}

TABLE_NAMES = tuple(_DDL)


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name`` (needs an active session to parse)."""
    return T.StructType.fromDDL(_DDL[name])


def ddl_of(name: str) -> str:
    """The declared schema of table ``name`` as a DDL string."""
    return _DDL[name]
