"""Text expressions for parsing comma-separated lines.

All functions return ``Column`` expressions made of Spark built-ins, so they
stay inside whole-stage code generation; none of them runs Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+007F, which Spark's cast trims like a control character but the integer rule does not.
_DELETE = "\x7f"


def strip_one_cr(c: Column) -> Column:
    """Remove exactly one trailing carriage return (a Windows line end)."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(c: Column) -> Column:
    """Split at every comma, keeping empty fields, also trailing ones.

    No quoting, escaping or trimming: ``'1,"a,b",x'`` gives four fields.
    """
    return F.split(c, ",", -1)


def split_fields_trailing_trimmed(c: Column) -> Column:
    """Split as the second loader does: trailing empty fields are absent.

    Trailing commas are removed first; a non-empty line of only commas gives
    an empty array, a blank line gives one empty field.
    """
    trimmed = F.rtrim(c, F.lit(","))
    return F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1)
    )


def positional_fields(arr: Column, names) -> list:
    """Bind array elements to names by position; a missing element is NULL."""
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def integer_check(c: Column):
    """Check one text field against the 64-bit integer rule.

    Returns ``(value, valid)``: ``value`` is the bigint of the field trimmed of
    characters up to U+0020, NULL when the field is NULL, empty or invalid;
    ``valid`` is false exactly when the field is non-empty and is not an
    optional sign and ASCII digits within signed 64 bits once trimmed.

    Spark's own cast implements this rule (it trims characters up to U+0020,
    takes an optional sign and ASCII digits, and rejects decimals, exponents
    and overflow) except that it also trims U+007F, so a field holding U+007F
    is refused explicitly. No regular expression runs per field.
    """
    cast = c.try_cast("bigint")
    parsed = F.when(~c.contains(_DELETE), cast)
    empty = c.isNull() | (c == F.lit(""))
    valid = empty | parsed.isNotNull()
    return parsed, valid


def computed_once(c: Column) -> Column:
    """``c`` as the output of a one-row generator, for use in ``select``.

    Catalyst copies a projected expression into every expression that uses
    it, for example into a filter pushed below the projection, and a filter
    shares no common subexpressions, so a split line checked field by field
    would be split once per field. A generator's output is a plain column: a
    filter on it stays above the generator and reads the value computed once.
    ``explode`` of a one-element array keeps every row, a NULL one included,
    and stays inside whole-stage code generation.
    """
    return F.explode(F.array(c))


def canonical_text(columns) -> Column:
    """Render ``name:value`` for each non-NULL column, sorted as whole strings, joined by commas.

    ``sort_array`` orders strings by their UTF-8 bytes, which is code point
    order, and ``array_join`` skips the NULL entries of NULL columns. No
    lambda is involved, so the columns stay shared subexpressions.
    """
    entries = F.array(*[F.concat(F.lit(n + ":"), F.col(n)) for n in columns])
    return F.array_join(F.sort_array(entries), ",")
