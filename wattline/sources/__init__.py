"""Reading and writing the metering tables."""

from wattline.sources.tables import (
    append_rows,
    load_rows,
    load_tables,
    read_table,
    write_clustered,
    write_table,
)

__all__ = ["append_rows", "load_rows", "load_tables", "read_table", "write_clustered",
           "write_table"]
