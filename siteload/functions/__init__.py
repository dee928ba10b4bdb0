"""Column expressions shared by the operators (all JVM-side built-ins)."""

from siteload.functions.text import (
    canonical_text,
    computed_once,
    integer_check,
    positional_fields,
    split_fields,
    split_fields_trailing_trimmed,
    strip_one_cr,
)

__all__ = [
    "canonical_text",
    "computed_once",
    "integer_check",
    "positional_fields",
    "split_fields",
    "split_fields_trailing_trimmed",
    "strip_one_cr",
]
