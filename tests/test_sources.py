"""Tables are read with their declared schemas; mismatching deliveries fail
loudly, and text imports reject malformed rows instead of nulling them.

The files here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from bazaar.sources.files import read_csv, write_csv
from bazaar.sources.schemas import TABLE_NAMES, ddl_of
from bazaar.sources.tables import read_table


def test_every_table_has_a_declared_schema(spark, tiny):
    for name in TABLE_NAMES:
        df = read_table(spark, tiny, name)
        assert df.schema.simpleString().replace("struct<", "").rstrip(">").replace(":", " ") \
            == ddl_of(name).replace(", ", ",")


def test_changed_column_type_fails_at_the_scan(spark):
    base = tempfile.mkdtemp(prefix="bad-delivery-")
    # purchase lines whose quantity arrives as text
    spark.createDataFrame([(1, 1, 5, "three", "1.00", None, "0.10", None)],
                          "purchase_id long, line_no int, product_id long, quantity string, "
                          "unit_price string, discount string, tax string, ship_ts timestamp") \
        .write.parquet(os.path.join(base, "purchase_lines.parquet"))
    with pytest.raises(Exception):
        read_table(spark, base, "purchase_lines").collect()


def test_csv_import_rejects_malformed_rows(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "lines")
    write_csv(read_table(spark, tiny, "purchase_lines"), out)
    assert read_csv(spark, out, ddl_of("purchase_lines")).count() == \
        read_table(spark, tiny, "purchase_lines").count()
    bad = os.path.join(tempfile.mkdtemp(prefix="csv-bad-"), "lines.csv")
    with open(bad, "w") as fh:
        fh.write("purchase_id,line_no,product_id,quantity,unit_price,discount,tax,ship_ts\n")
        fh.write("1,1,5,not-a-number,1.00,,0.10,\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, ddl_of("purchase_lines")).collect()
