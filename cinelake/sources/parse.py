"""Type raw text lines by a :class:`Layout` in either dialect.

Parsing is a projection that cuts the line into fields once, then a one-row
generator that types each field. Both are plain Spark SQL expressions, so the
whole parse stays inside one whole-stage-codegen span next to the scan, needs
no shuffle and scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from cinelake.functions import text as T
from cinelake.sources.layouts import Layout

FIELDS = "_fields"


def fields_sql(layout: Layout, dialect: str = T.HIVE, line: str = "line") -> str:
    """SQL for the ``_fields`` column: an array (hive) or struct (rfc4180) of raw fields."""
    text = T.drop_trailing_cr(T.ident(line))
    if dialect == T.HIVE:
        return T.split_fields(text, layout.sep)
    if dialect == T.RFC4180:
        return T.csv_record(text, len(layout.columns), layout.sep)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {T.DIALECTS}")


def typed_values_sql(
    layout: Layout,
    dialect: str = T.HIVE,
    varchar: Mapping[str, int] | None = None,
) -> list[tuple[str, str]]:
    """``(name, SQL)`` of each typed column, reading from the ``_fields`` column."""
    varchar = dict(varchar or {})
    out = []
    for i, (name, kind) in enumerate(layout.columns):
        if dialect == T.HIVE:
            expr = _hive_value(T.hive_field(FIELDS, i), kind)
        else:
            expr = _csv_value(f"{FIELDS}._c{i}", kind)
        if name in varchar:
            expr = T.truncate_chars(expr, varchar[name])
        out.append((name, expr))
    return out


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    dialect: str = T.HIVE,
    keep: Sequence[str] = ("file_name", "line_no"),
    varchar: Mapping[str, int] | None = None,
) -> DataFrame:
    """Type every row of ``lines`` (a ``line`` column plus ``keep``) by ``layout``.

    In the ``hive`` dialect every line gives a row, blank ones included. In the
    ``rfc4180`` dialect blank lines give no row, as a CSV reader skips them.
    """
    keep = list(keep)
    if dialect == T.RFC4180:
        lines = lines.where(F.expr(T.drop_trailing_cr("line")) != "")
    cut = lines.selectExpr(*[T.ident(c) for c in keep], f"{fields_sql(layout, dialect)} AS {FIELDS}")
    # The typed values come out of a one-row generator. Catalyst pushes a filter
    # through a projection by inlining the projected expression into it, so a
    # filter on several typed columns would re-run the split once per
    # predicate; it never pushes a filter on generated columns below the
    # generator. Filters on the kept columns still reach the scan.
    values = ", ".join(f"{T.literal(name)}, {expr}" for name, expr in typed_values_sql(layout, dialect, varchar))
    return cut.selectExpr(*[T.ident(c) for c in keep], f"inline(array(named_struct({values})))")


def _hive_value(raw: str, kind: str) -> str:
    if kind == "string":
        return raw
    if kind in ("int", "bigint"):
        return T.whole_number(raw, T.SQL_TYPES[kind])
    if kind == "timestamp":
        return T.text_timestamp(raw)
    if kind == "double":
        return T.floating_number(raw)
    raise ValueError(f"unsupported column type {kind!r}")


def _csv_value(raw: str, kind: str) -> str:
    if kind == "string":
        return raw
    if kind in ("int", "bigint"):
        return T.signed_integer(raw, T.SQL_TYPES[kind])
    if kind == "double":
        return T.decimal_number(raw)
    if kind == "timestamp":
        return T.text_timestamp(raw)
    raise ValueError(f"unsupported column type {kind!r}")
