"""Column expressions that cleanse text.

Two trimming rules coexist on purpose: the SQL loaders strip the space character
only, while the message feed strips every control character up to U+0020 and
treats Unicode white space as blank. All helpers are built-in expressions, so
they stay inside whole-stage code generation.

Each rule is written once as Spark SQL text (``*_sql`` functions, taking a SQL
expression) and exposed as a Column for a column name. Building wide
projections from SQL text costs one call into the JVM per column instead of
dozens, which keeps planning of 50-column cleansing steps fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token that marks a blank attribute in the per-row warehouse.
UNKNOWN_TOKEN = "__UNKNOWN__"

# Every code point from U+0000 to U+0020 as SQL escapes: the edge characters the feed strips.
_CONTROL_AND_SPACE = "".join("\\u%04x" % i for i in range(0x21))

# Java's notion of white space: Unicode space separators except the no-break
# ones, line and paragraph separators, and the ASCII controls tab to U+001F.
_BLANK_PATTERN = "^\\\\p{javaWhitespace}*$"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_spaces_sql(x: str) -> str:
    """Remove leading and trailing U+0020 only."""
    return f"trim({x})"


def strip_control_edges_sql(x: str) -> str:
    """Remove leading and trailing characters with code point up to U+0020."""
    return f"btrim({x}, '{_CONTROL_AND_SPACE}')"


def blank_to_null_sql(x: str) -> str:
    """Strip control and space edges; NULL when nothing but Unicode white space is left.

    After stripping, a text starting with an ASCII character cannot be blank, so
    the white-space pattern only runs on texts that start with a non-ASCII one.
    """
    return blank_stripped_sql(strip_control_edges_sql(x))


def blank_stripped_sql(s: str) -> str:
    """NULL when already-stripped text ``s`` is empty or only Unicode white space."""
    return (
        f"(CASE WHEN {s} = '' THEN NULL WHEN ascii({s}) < 128 THEN {s} "
        f"WHEN {s} RLIKE '{_BLANK_PATTERN}' THEN NULL ELSE {s} END)"
    )


def fill_unknown_sql(x: str) -> str:
    """Trim spaces; NULL or empty after trimming becomes the unknown token."""
    return f"coalesce(nullif(trim({x}), ''), '{UNKNOWN_TOKEN}')"


def _name(c: str) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return quote(c)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay, NULL stays NULL."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def strip_control_edges(c: str) -> Column:
    """Remove leading and trailing characters with code point up to U+0020."""
    return F.expr(strip_control_edges_sql(_name(c)))


def blank_to_null(c: str) -> Column:
    """Strip control and space edges; NULL when nothing but Unicode white space is left."""
    return F.expr(blank_to_null_sql(_name(c)))


def fill_unknown(c: str) -> Column:
    """Trim spaces; NULL or empty after trimming becomes the unknown token."""
    return F.expr(fill_unknown_sql(_name(c)))


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string (no trimming)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))
