"""Table schemas, readers and writers."""

from eventide.sources.tables import (
    SCHEMAS,
    read_table,
    stream_table,
)
from eventide.sources.sinks import (
    append_text_lines,
    read_latest,
    write_next_version,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "append_text_lines",
    "read_latest",
    "write_next_version",
]
