"""Column expressions used across the library (all native, code-generated Spark expressions)."""

from cadence.functions.text import (blank_to_null, clean_on_load, flag, full_name, normalize_title,
                                    text_number_via_double, to_number, tokenize, truncate_utf8)
from cadence.functions.time import date_key, date_parts, epoch_to_timestamp, hash_key, is_weekend, weekday
from cadence.functions.weblog import (ACCESS_LOG_PATTERN, content_size, map_to_columns, parse_access_log,
                                      parse_log_time, valid_requests)

__all__ = [
    "ACCESS_LOG_PATTERN", "blank_to_null", "clean_on_load", "content_size", "date_key",
    "date_parts", "epoch_to_timestamp", "flag", "full_name", "hash_key", "is_weekend", "map_to_columns",
    "normalize_title", "parse_access_log", "parse_log_time", "text_number_via_double", "to_number", "tokenize",
    "truncate_utf8", "valid_requests", "weekday",
]
