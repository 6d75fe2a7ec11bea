"""Table schemas, readers and writers."""

from quarry.sources.tables import SCHEMAS, read_table, table_path
from quarry.sources.storage import is_table_name, output_dir, write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "is_table_name", "output_dir", "write_table"]
