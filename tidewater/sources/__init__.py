"""Sources: tables, text files, literals, topic records, sockets and plug-in producers."""

from tidewater.sources.tables import (
    LINES_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    SCHEMAS,
    STEP_SCHEMA,
    read_table,
    sensor_lines,
    sensor_messages,
    sensor_readings,
    sensor_steps,
    table_path,
    text_lines,
)
from tidewater.sources.text import (
    number_lines,
    read_numbered_lines,
    read_text_lines,
    read_text_split_lines,
    read_text_split_stream,
)

__all__ = [
    "LINES_SCHEMA",
    "MESSAGE_SCHEMA",
    "READING_SCHEMA",
    "SCHEMAS",
    "STEP_SCHEMA",
    "read_table",
    "sensor_lines",
    "sensor_messages",
    "sensor_readings",
    "sensor_steps",
    "table_path",
    "text_lines",
    "number_lines",
    "read_numbered_lines",
    "read_text_lines",
    "read_text_split_lines",
    "read_text_split_stream",
]
