"""Declared schemas, table loading and file export/import."""

from bazaar.sources.schemas import TABLE_NAMES, ddl_of, schema_of
from bazaar.sources.tables import Tables, read_table

__all__ = ["TABLE_NAMES", "ddl_of", "schema_of", "Tables", "read_table"]
