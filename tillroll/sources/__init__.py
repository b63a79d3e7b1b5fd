"""Reading typed tables and writing results: Parquet, CSV and path-based tables."""

from tillroll.sources.tables import SCHEMAS, TABLE_NAMES, read_table, schema_of
from tillroll.sources.storage import new_run_dir, work_area

__all__ = ["SCHEMAS", "TABLE_NAMES", "new_run_dir", "read_table", "schema_of", "work_area"]
