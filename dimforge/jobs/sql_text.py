"""DuckDB SQL snippets for the reference queries that test the jobs.

Each reference query is written directly in SQL over the input tables, without
the job's DataFrame code, so it checks the job's meaning rather than its plan.
These helpers keep the repeated cleansing rules identical across queries.
"""

from __future__ import annotations

from dimforge.schema import EXPORT_COLUMNS, EXPORT_NAMES, TEXT_COLUMNS

# Java's white space outside the ASCII controls: space separators except the
# no-break ones, line and paragraph separators.
JAVA_WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def trim(col: str) -> str:
    """Remove leading and trailing U+0020 only."""
    return f"trim({col}, ' ')"


def strip(col: str) -> str:
    """Remove leading and trailing characters up to U+0020."""
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def clean(col: str) -> str:
    """Strip control and space edges; blank text is NULL."""
    s = strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '{JAVA_WHITESPACE}*') THEN NULL ELSE {s} END)"


def guarded_date(col: str) -> str:
    """A DATE only when the text is exactly M/d/yyyy and a real day."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"
    )


def leading_date(col: str) -> str:
    """The M/d/yyyy date at the start of the text after leading spaces, trailing text ignored."""
    head = f"regexp_extract({col}, '^ *([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([^0-9]|$)', 1)"
    return f"CAST(try_strptime(NULLIF({head}, ''), '%m/%d/%Y') AS DATE)"


def first_row(key: str, columns: str, table: str = "sale_records", where: str | None = None) -> str:
    """The first row per non-null key in (loaded_at, source_file, id) order, as a sub-query."""
    cond = f"({key}) IS NOT NULL" + (f" AND {where}" if where else "")
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT {key} AS _key, {columns}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY loaded_at, source_file, id NULLS FIRST) AS _rn FROM {table} WHERE {cond}) "
        f"WHERE _rn = 1)"
    )


_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR"}


def duck_type(spark_type) -> str:
    name = spark_type.simpleString()
    return _DUCK_TYPES.get(name, name.upper())


def decoded_messages(table: str = "sale_messages", carried: str = "topic_partition, msg_offset") -> str:
    """The feed decoded like the job: fields by name, strings only, cleansed, numbers lenient."""
    fields = []
    for name, dtype in EXPORT_COLUMNS:
        raw = (
            f"(CASE WHEN json_type(msg_value, '$.\"{name}\"') = 'VARCHAR' "
            f"THEN json_extract_string(msg_value, '$.\"{name}\"') END)"
        )
        text = clean(raw)
        if name in TEXT_COLUMNS:
            fields.append(f"{text} AS {name}")
        elif duck_type(dtype) in ("BIGINT", "INTEGER"):
            fields.append(f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {duck_type(dtype)}) END) AS {name}")
        else:
            pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
            fields.append(f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {duck_type(dtype)}) END) AS {name}")
    file_raw = "(CASE WHEN json_type(msg_value, '$._file') = 'VARCHAR' THEN json_extract_string(msg_value, '$._file') END)"
    fields.append(f"{clean(file_raw)} AS source_file")
    return f"(SELECT {carried}, {', '.join(fields)} FROM {table})"


STAGED_COLUMNS = ", ".join(EXPORT_NAMES + ["source_file", "loaded_at"])
