"""Column functions: JVM-side expressions that stay inside whole-stage codegen."""

from quarry.functions.arrays import cells_to_record, join_list
from quarry.functions.conditional import case_when, fill_null, flag_to_int
from quarry.functions.dates import date_parts, hour_start, in_month, month_bounds, normalize_timestamp, post_date, wall_clock
from quarry.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    clean_number,
    concat_text,
    format_amount,
    like_ascii_ci,
    scale_round,
    split_ascii_ws,
    tokenize,
    trim_ws,
)

__all__ = [
    "TOKEN_PATTERN",
    "WHITESPACE_CLASS",
    "case_when",
    "cells_to_record",
    "clean_number",
    "concat_text",
    "date_parts",
    "fill_null",
    "flag_to_int",
    "format_amount",
    "hour_start",
    "in_month",
    "join_list",
    "like_ascii_ci",
    "month_bounds",
    "normalize_timestamp",
    "post_date",
    "scale_round",
    "split_ascii_ws",
    "tokenize",
    "trim_ws",
    "wall_clock",
]
