"""Column expressions shared by the operators: time buckets and number text."""

from signalframe.functions.numbers import (
    is_java_number,
    java_double_text,
    parse_java_double,
    parse_java_long,
    plain_decimal_text,
    trim_control,
    with_java_double_text,
    with_plain_decimal_text,
)
from signalframe.functions.timecols import (
    date_of_ms,
    epoch_ms,
    floor_to,
    timestamp_of_ms,
)

__all__ = [
    "date_of_ms",
    "epoch_ms",
    "floor_to",
    "is_java_number",
    "java_double_text",
    "parse_java_double",
    "parse_java_long",
    "plain_decimal_text",
    "timestamp_of_ms",
    "trim_control",
    "with_java_double_text",
    "with_plain_decimal_text",
]
