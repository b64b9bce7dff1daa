"""History job: apply film deliveries and corrections to a stored table of film versions.

Files are applied once: their names and landing times are kept in
``{table}_files``. A new history is written to a fresh folder and the table is
then pointed at it. The file list follows last, so a run that stops in between
is made up for by the next one, which applies the same files to the same effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.text import RFC4180
from cinelake.operators.film_versions import VERSION, film_versions
from cinelake.session import materialize
from cinelake.sinks import catalog
from cinelake.sources import layouts as L
from cinelake.sources.landing import data_lines
from cinelake.sources.parse import parse_lines

FILE = ["file_name", "file_modified"]


def apply_film_lines(spark: SparkSession, store_root: str, database: str, table: str, lines: DataFrame) -> DataFrame:
    """Apply the files of ``lines`` (a landing log) that are new to ``database.table``; return the table.

    Apply files in landing order, those that landed at the same moment in one call. Without
    new files nothing is written.
    """
    database = catalog.require_identifier(database, "database")
    table = catalog.require_report_name(table)
    folder = f"{store_root.rstrip('/')}/{database}.db"
    files = f"{table}_files"
    for name in (table, files):
        catalog.require_definition(spark, database, name, f"film history: {name}")
    catalog.ensure_database(spark, database, folder)
    applied = catalog.read_table(spark, database, files) if catalog.table_exists(spark, database, files) else None
    if applied is not None:
        lines = lines.join(applied, FILE, "left_anti")
    delivered = materialize(spark, lines.select(*FILE).distinct(), "delivered-files")
    if applied is not None and delivered.isEmpty():
        return catalog.read_table(spark, database, table)

    rows = parse_lines(data_lines(lines), L.MOVIES, RFC4180, keep=("file_name", "line_no", "file_modified"))
    rows = rows.withColumnRenamed("file_modified", "valid_from").select(*VERSION)
    if catalog.table_exists(spark, database, table):
        rows = rows.unionByName(catalog.read_table(spark, database, table).select(*VERSION))
    catalog.replace_table(spark, film_versions(rows), database, table, folder, f"film history: {table}")
    every = delivered if applied is None else delivered.unionByName(applied)
    catalog.replace_table(spark, every, database, files, folder, f"film history: {files}")
    return catalog.read_table(spark, database, table)
