"""Column expressions shared by the operators."""

from tidewater.functions.decode import utf8_text
from tidewater.functions.order import is_high, java_double_key, not_negative_zero
from tidewater.functions.render import (
    java_double_text,
    java_double_text_of,
    labelled_line,
    sensor_reading_line,
    tuple_line,
)
from tidewater.functions.text import (
    JAVA_WHITESPACE,
    full_upper,
    java_split,
    java_trim,
    utf16_length,
)

__all__ = [
    "JAVA_WHITESPACE",
    "full_upper",
    "is_high",
    "java_double_key",
    "java_double_text",
    "java_double_text_of",
    "java_split",
    "java_trim",
    "labelled_line",
    "not_negative_zero",
    "sensor_reading_line",
    "tuple_line",
    "utf16_length",
    "utf8_text",
]
