"""SQL expressions that type one line of delimited text.

Every helper takes the SQL text of a string expression and returns the SQL text
of a new expression. The same text serves two callers: DataFrame code through
``selectExpr`` / ``F.expr`` and the typed catalog views created over raw text
tables, so a value is typed identically whichever way a table is read. All of
them are built-in Spark expressions that run inside whole-stage codegen.

Two dialects are supported:

``hive``
    The text-table reading of the original jobs: the line is cut at every
    separator with quotes treated as ordinary characters, ``\\N`` means NULL,
    a missing field is NULL, and an integer column keeps the part of a decimal
    number before its dot (``3.5`` reads as 3).
``rfc4180``
    Standard quoted CSV: a quoted field may hold separators and doubled quotes,
    an empty unquoted field is NULL, and ``\\N`` is ordinary text.
"""

from __future__ import annotations

HIVE = "hive"
RFC4180 = "rfc4180"
DIALECTS = (HIVE, RFC4180)

# Text marker the text table reads as NULL.
NULL_MARKER = "\\N"

# Characters stripped as whitespace at both ends of a title before its year is taken.
WHITESPACE = " \t\n\x0b\x0c\r"

# Names a database or table may have: ASCII letters, digits and underscores, not starting with a digit.
IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"

# Regular expressions (Java syntax) for the accepted spellings of numbers and times.
# They end in \z: a $ would also match before a line terminator.
WHOLE_OR_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
FLOATING = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
TEXT_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\\z"

SQL_TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "STRING",
    "timestamp": "TIMESTAMP_NTZ",
}


def literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal; control characters become ``\\uXXXX``."""
    body = value.replace("\\", "\\\\").replace("'", "\\'")
    body = "".join(f"\\u{ord(c):04x}" if ord(c) < 0x20 else c for c in body)
    return "'" + body + "'"


def ident(name: str) -> str:
    """Quote a column or table name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def drop_trailing_cr(text: str) -> str:
    """Remove one carriage return at the end of a line (CRLF files)."""
    return f"IF(right({text}, 1) = chr(13), substr({text}, 1, length({text}) - 1), {text})"


def split_fields(text: str, sep: str = ",") -> str:
    """Array of the fields of a line cut at every ``sep``; quotes are ordinary characters."""
    return f"split({text}, {literal(_regex_quote(sep))}, -1)"


def hive_field(fields: str, index: int) -> str:
    """Field ``index`` (0-based) of a split line; missing or ``\\N`` gives NULL."""
    return f"nullif(get({fields}, {index}), {literal(NULL_MARKER)})"


def whole_number(text: str, sql_type: str = "INT") -> str:
    """The text table's integer rule.

    Accepts an optional sign followed by digits with an optional dot and more
    digits, or by a dot and digits. The value is the part before the dot (an
    empty part means 0); NULL when it does not fit ``sql_type``. Anything else
    (spaces, exponents, letters, empty text) is NULL.
    """
    # Once the text is known to be well formed, the part before the dot is a
    # signed whole number, or just a sign or nothing (``.5``, ``-.5``), which is 0.
    head = f"substring_index({text}, '.', 1)"
    value = (
        f"coalesce(try_cast({head} AS {sql_type}), "
        f"CASE WHEN length({head}) <= 1 THEN CAST(0 AS {sql_type}) END)"
    )
    return f"CASE WHEN {text} RLIKE {literal(WHOLE_OR_DECIMAL)} THEN {value} END"


def text_timestamp(text: str) -> str:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` naming a real date and time, else NULL."""
    return f"CASE WHEN {text} RLIKE {literal(TEXT_TIMESTAMP)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def signed_integer(text: str, sql_type: str = "INT") -> str:
    """Optional sign and digits that fit ``sql_type``, else NULL (quoted CSV dialect)."""
    return f"CASE WHEN {text} RLIKE {literal(SIGNED_DIGITS)} THEN try_cast({text} AS {sql_type}) END"


def decimal_number(text: str) -> str:
    """Plain decimal text as a double (``4.`` is 4.0, ``.5`` is 0.5), else NULL."""
    return f"CASE WHEN {text} RLIKE {literal(WHOLE_OR_DECIMAL)} THEN try_cast({text} AS DOUBLE) END"


def floating_number(text: str) -> str:
    """Decimal or exponent text as a double (``2.5``, ``1.0E-4``), else NULL."""
    return f"CASE WHEN {text} RLIKE {literal(FLOATING)} THEN try_cast({text} AS DOUBLE) END"


def truncate_chars(text: str, length: int) -> str:
    """First ``length`` characters (code points), as a ``VARCHAR(length)`` column stores them."""
    return f"substr({text}, 1, {int(length)})"


def csv_record(text: str, width: int, sep: str = ",") -> str:
    """Struct ``_c0 .. _c{width-1}`` of string fields parsed as standard quoted CSV.

    An empty unquoted field and a missing field are NULL; a quoted empty field
    (``""``) is the empty string. (The NULL marker is set to a NUL character,
    which text never holds, so only truly empty fields read as NULL.)
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    options = (
        f"map('sep', {literal(sep)}, 'quote', '\"', 'escape', '\"', 'nullValue', {literal(chr(0))})"
    )
    return f"from_csv({text}, {literal(schema)}, {options})"


def _regex_quote(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    return "\\" + sep if not sep.isalnum() else sep
