"""Keyed JSON sale messages: encoding staged rows and decoding the feed.

Fields are taken by name, so unknown fields are ignored, missing ones are NULL
and a non-string value (for example a nested object) is NULL. Malformed JSON
raises and stops the job. The same expressions serve batch and streaming reads.

Decoding has two paths, unioned. A message that is one flat object of string
values goes through the streaming JSON parser with an all-string schema. Any
other message (a nested or numeric value, or no object at all) is parsed into a
VARIANT, whose value types are exact. The second path is several times slower,
so it only runs for those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions import lenient_number_sql, quote
from dimforge.functions.text import blank_stripped_sql, blank_to_null_sql, strip_control_edges_sql
from dimforge.schema import EXPORT_COLUMNS, EXPORT_NAMES, EXPORT_TYPES, NUMERIC_COLUMNS

FILE_FIELD = "_file"
FIELDS = EXPORT_NAMES + [FILE_FIELD]
_ALL_STRINGS_DDL = ", ".join(f"`{n}` STRING" for n in EXPORT_NAMES + [FILE_FIELD])
# One flat object of strings and nothing else. No part of the pattern gives back what it
# has matched, so long texts need neither time nor stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLAT_OBJECT = rf'(?s)^\s*+\{{\s*+(?:{_STRING}\s*+:\s*+{_STRING}\s*+(?:,\s*+(?=")|(?=\}})))*+\}}\s*+$'


def _variant_string_sql(name: str) -> str:
    value = f"try_variant_get(_m, '$[0].{name}', 'variant')"
    return f"(CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END)"


def _typed_sql(text: str, dtype: T.DataType) -> str:
    return text if isinstance(dtype, T.StringType) else lenient_number_sql(text, dtype)


def _parsed(messages: DataFrame, value_col: str, carried: list[str]) -> tuple[DataFrame, DataFrame]:
    """Messages with their JSON as ``_m``: a struct of strings for flat ones, a VARIANT in an array for all others."""
    value = quote(value_col)
    is_flat = F.coalesce(F.rlike(value_col, F.lit(_FLAT_OBJECT)), F.lit(False))
    flat = messages.where(is_flat).selectExpr(
        *carried, f"from_json({value}, '{_ALL_STRINGS_DDL}', map('mode', 'FAILFAST')) AS _m"
    )
    # In an array, text behind the first value is an error or a second element.
    other = messages.where(~is_flat).selectExpr(*carried, f"parse_json(concat('[', {value}, ']')) AS _m")
    single = "try_variant_get(_m, '$[0]', 'variant') IS NOT NULL AND try_variant_get(_m, '$[1]', 'variant') IS NULL"
    return flat, other.selectExpr(*carried, f"CASE WHEN _m IS NULL OR {single} THEN _m ELSE raise_error('not one JSON value') END AS _m")


def decode_messages(messages: DataFrame, value_col: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Decode JSON values into the 50 typed export columns plus ``source_file``.

    Text is stripped of edge characters up to U+0020 and blank text is NULL;
    numbers are converted leniently. Columns in ``keep`` are carried in front.
    """
    carried = [quote(c) for c in (keep or [])]
    flat, other = _parsed(messages, value_col, carried)
    flat = flat.selectExpr(*carried, *[f"_m.{quote(n)} AS {quote(n)}" for n in FIELDS])
    other = other.selectExpr(*carried, *[f"{_variant_string_sql(n)} AS {quote(n)}" for n in FIELDS])
    texts = flat.unionByName(other)
    # Strip first, in a projection of its own, so each stripped value is computed once.
    stripped = texts.selectExpr(*carried, *[f"{strip_control_edges_sql(quote(n))} AS {quote(n)}" for n in FIELDS])
    cleaned = stripped.selectExpr(*carried, *[f"{blank_stripped_sql(quote(n))} AS {quote(n)}" for n in FIELDS])
    return cleaned.selectExpr(
        *carried,
        *[f"{_typed_sql(quote(n), t)} AS {quote(n)}" for n, t in EXPORT_COLUMNS],
        f"{quote(FILE_FIELD)} AS source_file",
    )


def lost_values(messages: DataFrame, value_col: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Values that are in a message but NULL once decoded: source_file, column_name and raw_value, after the columns in ``keep``.

    A number column loses text that isn't a readable number or doesn't fit its type; every column
    loses values that aren't strings, whose raw_value is NULL. Missing fields, JSON null and blank
    text lose nothing.
    """
    carried = [quote(c) for c in (keep or [])]
    flat, other = _parsed(messages, value_col, carried)
    # Text columns take any string, so of these only the number columns are looked at.
    read = [*NUMERIC_COLUMNS, FILE_FIELD]
    flat = flat.selectExpr(*carried, *[f"_m.{quote(n)} AS {quote(n)}" for n in read], "CAST(array() AS ARRAY<STRING>) AS _unread")
    kinds = {n: f"schema_of_variant(try_variant_get(_m, '$[0].{n}', 'variant'))" for n in EXPORT_NAMES}
    unread = ", ".join(f"CASE WHEN {kind} NOT IN ('STRING', 'VOID') THEN '{n}' END" for n, kind in kinds.items())
    other = other.selectExpr(*carried, *[f"{_variant_string_sql(n)} AS {quote(n)}" for n in read], f"array_compact(array({unread})) AS _unread")
    cleaned = flat.unionByName(other).selectExpr(
        *carried, "_unread", *[quote(n) for n in NUMERIC_COLUMNS],
        *[f"{blank_to_null_sql(quote(n))} AS {quote('_clean_' + n)}" for n in read],
    )
    lost = ", ".join(
        f"CASE WHEN {text} IS NOT NULL AND {_typed_sql(text, EXPORT_TYPES[n])} IS NULL THEN struct('{n}' AS column_name, {quote(n)} AS raw_value) END"
        for n, text in ((n, quote("_clean_" + n)) for n in NUMERIC_COLUMNS)
    )
    others = "transform(_unread, n -> struct(n AS column_name, CAST(NULL AS STRING) AS raw_value))"
    return cleaned.selectExpr(
        *carried, f"{quote('_clean_' + FILE_FIELD)} AS source_file", f"inline(concat(array_compact(array({lost})), {others}))"
    )


def message_key(file_col: str = "source_file", row_col: str = "id") -> Column:
    """``<file>-<row number>``; a NULL row number leaves the part after the dash empty."""
    return F.concat(F.col(file_col), F.lit("-"), F.coalesce(F.col(row_col).cast("string"), F.lit("")))


def encode_messages(staged: DataFrame, file_col: str = "source_file", row_col: str = "id") -> DataFrame:
    """One (msg_key, msg_value) per row: every export column as a JSON string, NULL as "", plus the file."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in EXPORT_NAMES]
    fields.append(F.coalesce(F.col(file_col), F.lit("")).alias(FILE_FIELD))
    return staged.select(message_key(file_col, row_col).alias("msg_key"), F.to_json(F.struct(*fields)).alias("msg_value"))
