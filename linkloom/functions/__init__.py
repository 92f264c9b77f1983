"""Scalar column expressions shared by every operator."""

from linkloom.functions.hashing import hash32
from linkloom.functions.text import (
    TRIMMED_CHARS,
    UNKNOWN_ID,
    clean_id,
    clean_name,
    is_blank,
    is_digit_id,
    is_int64_text,
    is_known_id,
    name_key,
    parse_int64,
    trim_field,
)

__all__ = [
    "TRIMMED_CHARS",
    "UNKNOWN_ID",
    "clean_id",
    "clean_name",
    "hash32",
    "is_blank",
    "is_digit_id",
    "is_int64_text",
    "is_known_id",
    "name_key",
    "parse_int64",
    "trim_field",
]
