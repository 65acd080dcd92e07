"""What the shop holds about accounts: handing it out, and removing the identity of deleted ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.common import tables
from bazaar.session import work_dir
from bazaar.sources.schemas import ddl_of
from bazaar.sources.tables import Tables

TABLES = ["purchases", "activity", "reviews"]
#: Tables with rows about an account, and the table that says whose they are where they do not.
EXPORTED = {"accounts": None, "purchases": None, "activity": None, "reviews": None,
            "purchase_lines": ("purchases", "purchase_id"), "status_changes": ("purchases", "purchase_id"),
            "activity_devices": ("activity", "event_id")}
#: Folders that the accounts of an export are spread over.
EXPORT_FOLDERS = 16


def erase_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with account_id null wherever ``accounts`` has no such account.
    Every row stays, repeated ones too."""
    known = accounts.select(F.col("account_id").alias("_known")).distinct()
    joined = rows.join(known, F.col("account_id") == F.col("_known"), "left")
    return joined.withColumn("account_id", F.col("_known")).select(rows.columns)


def erase_deleted_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases, activity and reviews anew without the ids of deleted accounts,
    and report per table its rows, the rows erased and the accounts concerned.

    The copies go to ``out_dir``, by default a new folder below the shared one; the
    input stays as it is.  A copy that still names a deleted account is an error.
    """
    t = tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "erased")
    reports = []
    for name in TABLES:
        rows, path = getattr(t, name), f"{out_dir}/{name}.parquet"
        erase_accounts(rows, t.accounts).write.parquet(path)
        written = spark.read.schema(ddl_of(name)).parquet(path)
        left = written.where(F.col("account_id").isNotNull()).select("account_id").distinct().join(
            t.accounts, "account_id", "left_anti")
        if not left.isEmpty():
            raise RuntimeError(f"{path} still names deleted accounts")
        gone = (rows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
                .join(t.accounts, "account_id", "left_anti"))
        reports.append(gone.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_erased"), F.count(F.lit(1)).alias("n_accounts"))
                       .select(F.lit(name).alias("table_name"),
                               written.select(F.count(F.lit(1))).scalar().alias("n_rows"), "n_erased", "n_accounts"))
    return reduce(DataFrame.unionByName, reports)


ERASE_DELETED_ACCOUNTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS n_rows, COUNT(*) FILTER (WHERE gone)::BIGINT AS n_erased,
       COUNT(DISTINCT account_id) FILTER (WHERE gone)::BIGINT AS n_accounts
FROM (SELECT account_id, account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) AS gone FROM {name})
""" for name in TABLES)


def export_folder(account: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(folders)).cast("int")


def rows_held(t: Tables, name: str) -> DataFrame:
    """The distinct rows of a table about each account in ``accounts``, which ``holder`` names."""
    rows, via = getattr(t, name).distinct(), EXPORTED[name]
    if via:
        owner, key = via
        owners = getattr(t, owner).where("account_id IS NOT NULL").select(key, F.col("account_id").alias("holder")).distinct()
        rows = rows.join(owners, key).select(*rows.columns, "holder")
    else:
        rows = rows.withColumn("holder", F.col("account_id"))
    return rows.join(t.accounts.select(F.col("account_id").alias("holder")), "holder", "left_semi")


def read_account_data(spark: SparkSession, out_dir: str, name: str, account_id: int, folders: int = EXPORT_FOLDERS) -> DataFrame:
    """One account's rows of one table from an export.  Reads a single folder, and in
    it only the parts of files that can hold the account."""
    folder = spark.range(1).select(export_folder(F.lit(account_id).cast("bigint"), folders)).first()[0]
    rows = spark.read.schema(f"{ddl_of(name)}, holder bigint, folder int").parquet(f"{out_dir}/{name}")
    return rows.where((F.col("folder") == folder) & (F.col("holder") == account_id)).drop("holder", "folder")


def account_data_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        folders: int = EXPORT_FOLDERS) -> DataFrame:
    """Write all that the shop holds about each account, ready to be handed out one
    account at a time, and report the rows per account and table as written.

    Each table is spread over ``folders`` folders by account, and sorted by account in
    its files; ``read_account_data`` reads one account.  A rerun into the same
    ``out_dir`` replaces the export.  Rows lost on the way are an error.
    """
    t = tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "account-data")
    reports = []
    for name in EXPORTED:
        found, path = Observation(), f"{out_dir}/{name}"
        (rows_held(t, name).observe(found, F.count(F.lit(1)).alias("n"))
         .withColumn("folder", export_folder(F.col("holder"), folders)).hint("rebalance", "folder")
         .sortWithinPartitions("folder", "holder").write.mode("overwrite").partitionBy("folder").parquet(path))
        written = spark.read.schema("holder bigint, folder int").parquet(path)
        if written.count() != found.get["n"]:
            raise RuntimeError(f"{path} does not hold all {found.get['n']} rows")
        reports.append(written.groupBy(F.col("holder").alias("account_id"), F.lit(name).alias("table_name"))
                       .agg(F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, reports)


ACCOUNT_DATA_EXPORT_SQL = "SELECT account_id, table_name, COUNT(*)::BIGINT AS n_rows FROM (" + " UNION ALL ".join(
    f"SELECT account_id, '{name}' AS table_name FROM (SELECT DISTINCT * FROM {name})" if via is None else
    f"SELECT o.account_id, '{name}' AS table_name FROM (SELECT DISTINCT * FROM {name}) "
    f"JOIN (SELECT DISTINCT {via[1]}, account_id FROM {via[0]}) o USING ({via[1]})"
    for name, via in EXPORTED.items()) + ") WHERE account_id IN (SELECT account_id FROM accounts) GROUP BY ALL"
