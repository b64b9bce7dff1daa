"""Catalog steps: databases, text tables over lake folders, and atomic table swaps.

A text folder is registered as two catalog objects: ``{name}_lines``, a raw
table with one ``line`` column read by Spark's file sources (so it scans in
parallel and skips each file's header when asked), and ``{name}``, a view that
types those lines by a layout with the same expressions the DataFrame readers
use. Any SQL user of the catalog then reads exactly what the jobs read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.functions.text import HIVE, IDENTIFIER, ident, literal
from cinelake.sources.layouts import Layout
from cinelake.sources.parse import FIELDS, fields_sql, typed_values_sql
from cinelake.sources.text_files import BLANK, TEXT_OPTIONS, WHOLE_LINE_OPTIONS

# Table property that says how an object was made, so that another job never takes it for its own.
DEFINITION = "cinelake.definition"

# Names of source tables, which no report may take; nor may one end like the tables beside a report.
SOURCE_TABLES = ("movies", "ratings", "movies_with_header", "ratings_alt")
HELPER_ENDINGS = ("_lines", "_export")


def require_identifier(name: str | None, what: str) -> str:
    """Return ``name`` in lower case, or raise ``ValueError`` if it is not an identifier."""
    if name is None or not re.fullmatch(IDENTIFIER, name):
        raise ValueError(f"{what} {name!r} is not an identifier (letters, digits, underscore)")
    return name.lower()


def require_report_name(name: str | None) -> str:
    """:func:`require_identifier` for a report table, refusing names the jobs use for other tables."""
    name = require_identifier(name, "table")
    if name in SOURCE_TABLES or name.endswith(HELPER_ENDINGS):
        raise ValueError(f"table name {name!r} is kept for source and helper tables")
    return name


def require_definition(spark: SparkSession, database: str, table: str, definition: str) -> None:
    """Raise ``ValueError`` if ``database.table`` exists but was not made by ``definition``."""
    if table_exists(spark, database, table):
        rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
        found = {r["key"]: r["value"] for r in rows}.get(DEFINITION)
        if found != definition:
            raise ValueError(f"{database}.{table} exists with another definition: {found}, not {definition}")


def text_definition(
    folder: str, layout: Layout, skip_header: bool, dialect: str = HIVE, varchar: Mapping[str, int] | None = None
) -> str:
    """What :func:`register_text_table` records of a table: how which folder is read."""
    columns = " ".join(f"{name}:{kind}" for name, kind in layout.columns)
    return f"{dialect} text in {folder}, header {skip_header}, separator {ord(layout.sep)}, {columns}, cut {dict(varchar or {})}"


def qualified(database: str, table: str) -> str:
    return f"{ident(database)}.{ident(table)}"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists; an existing one is left alone."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(database)} LOCATION {literal(location)}")


def register_text_table(
    spark: SparkSession,
    database: str,
    name: str,
    folder: str,
    layout: Layout,
    skip_header: bool,
    dialect: str = HIVE,
    varchar: Mapping[str, int] | None = None,
) -> bool:
    """Register ``{name}_lines`` over ``folder`` and the typed view ``{name}`` if missing.

    Each object is checked on its own, so a half-finished earlier run is
    completed and existing definitions are reused, never redefined; an object
    with another definition raises ``ValueError`` before anything is created. The raw
    table's file listing is refreshed, so files landed since the last run are
    read. Returns True when anything was created.
    """
    created = False
    # Blank lines come from a table of their own where the reader that skips headers drops them.
    raw = {f"{name}_lines": ("csv", WHOLE_LINE_OPTIONS), f"{name}_blank_lines": ("text", TEXT_OPTIONS)}
    if not skip_header:
        raw = {f"{name}_lines": ("text", TEXT_OPTIONS)}
    definition = text_definition(folder, layout, skip_header, dialect, varchar)
    for existing in (*raw, name):
        require_definition(spark, database, existing, definition)
    properties = f"TBLPROPERTIES ({literal(DEFINITION)} = {literal(definition)})"
    for table, (fmt, options) in raw.items():
        if not table_exists(spark, database, table):
            opts = ", ".join(f"{ident(k)} {literal(v)}" for k, v in {**options, "path": folder}.items())
            schema = "(line STRING)" if fmt == "csv" else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} {schema} USING {fmt} OPTIONS ({opts}) {properties}"
            )
            created = True
    if not table_exists(spark, database, name):
        parts = [
            f"SELECT {'line' if fmt == 'csv' else 'value AS line'}, _metadata.file_path AS source_file FROM {qualified(database, table)}"
            + (f" WHERE {BLANK}" if skip_header and fmt == "text" else "")
            for table, (fmt, _) in raw.items()
        ]
        values = ", ".join(
            f"{literal(column)}, {expr}" for column, expr in typed_values_sql(layout, dialect, varchar)
        )
        # The typed values come out of a one-row generator, as in the DataFrame
        # readers, so filters on them never repeat the split of the line.
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified(database, name)} {properties} AS "
            f"SELECT inline(array(named_struct({values}))), source_file FROM "
            f"(SELECT {fields_sql(layout, dialect)} AS {FIELDS}, source_file FROM ({' UNION ALL '.join(parts)}))"
        )
        created = True
    for table in raw:
        refresh(spark, database, table)
    return created


def refresh(spark: SparkSession, database: str, table: str) -> None:
    """Forget cached file listings of a table whose folder changed."""
    spark.catalog.refreshTable(f"{database}.{table}")


def create_table_at(
    spark: SparkSession, database: str, table: str, location: str, fmt: str = "parquet", definition: str = ""
) -> bool:
    """Create a table over files already written at ``location``.

    The catalog entry appears in one step, so readers see either no table or a
    complete one. Returns False when another run created the table first.
    """
    try:
        properties = f"TBLPROPERTIES ({literal(DEFINITION)} = {literal(definition)})"
        spark.sql(f"CREATE TABLE {qualified(database, table)} USING {fmt} LOCATION {literal(location)} {properties}")
        return True
    except Exception as err:
        if "TABLE_OR_VIEW_ALREADY_EXISTS" in str(err) or table_exists(spark, database, table):
            return False
        raise


def store_once(
    spark: SparkSession, df: DataFrame, database: str, table: str, folder: str, definition: str = ""
) -> bool:
    """Store ``df`` as ``database.table`` unless the table exists; True when this call stored it.

    The rows go to a folder of this run under ``folder``; the table appears in
    the catalog only after every file is written, so a stopped run leaves no
    table, only an unreferenced folder, and the next run stores it in full.
    """
    if table_exists(spark, database, table):
        return False
    location = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return create_table_at(spark, database, table, location, definition=definition)


def switch_location(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Point ``table`` at a newly written folder; readers move over in one catalog update."""
    spark.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION {literal(location)}")
    refresh(spark, database, table)


def replace_table(
    spark: SparkSession, rows: DataFrame, database: str, table: str, folder: str, definition: str = ""
) -> None:
    """Write ``rows`` to a new folder under ``folder``, then let ``database.table`` stand for it.

    ``rows`` may be read from the table itself. A run that stops leaves the old version in force.
    """
    location = f"{folder.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(location)
    if not create_table_at(spark, database, table, location, definition=definition):
        switch_location(spark, database, table, location)


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop a table or view if present; files of external tables are kept."""
    if not table_exists(spark, database, table):
        return
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {qualified(database, table)}")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"{database}.{table}")


def films_in_genre_sql(spark: SparkSession, database: str, genre: str, table: str = "movies") -> DataFrame:
    """Film rows of a registered film table matching ``genre``, through parameterised SQL.

    The table name and the pattern are bound as parameters, never pasted into
    the statement, so any genre text is safe.
    """
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE genres RLIKE :genre",
        args={"table": f"{database}.{table}", "genre": genre},
    )


def any_source_file(spark: SparkSession, database: str, table: str) -> str | None:
    """Path of the file holding one arbitrary row of a file-backed table, or None when empty."""
    row = read_table(spark, database, table).select(
        F.col("_metadata.file_path").alias("path")
    ).limit(1).first()
    return row["path"] if row else None
