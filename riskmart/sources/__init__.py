"""Raw-table schemas, readers and mart writers."""

from riskmart.sources.schemas import RAW_SCHEMAS
from riskmart.sources.tables import (
    publish_view,
    read_source,
    read_table,
    warehouse_location,
    write_clustered,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "publish_view",
    "read_source",
    "read_table",
    "warehouse_location",
    "write_clustered",
    "write_table",
]
