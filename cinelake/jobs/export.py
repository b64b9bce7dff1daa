"""Export job: replace the export of a stored report and publish it as one file.

Steps, each safe to repeat: drop the export table, rewrite the export folder
(Spark's overwrite empties it first, so no stale file survives), register a
table over the new files, then publish every row, in report order, as one
file with a fixed name that replaces the previous one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from cinelake.functions.text import literal
from cinelake.jobs import lake
from cinelake.operators.genre import report_order
from cinelake.sinks import catalog, files
from cinelake.sources import layouts as L

FORMATS = {"csv": "movies.csv.gz", "tsv": "films.tsv", "json": "movies.json.gz"}
REPORT_COLUMNS = ["title", "year", "avrating"]


def export_folder(lake_root: str, table: str) -> str:
    return lake.folder(lake_root, "export", table)


def published_file(lake_root: str, table: str, fmt: str = "csv") -> str:
    return lake.folder(lake_root, table, f"{table}-{FORMATS[fmt]}")


def export_genre_table(
    spark: SparkSession,
    lake_root: str,
    database: str = "films",
    table: str = "scifi",
    fmt: str = "csv",
) -> str:
    """Export ``database.table`` as gzip comma text, plain tab-separated text or gzip JSON lines; return the published path."""
    database = catalog.require_identifier(database, "database")
    table = catalog.require_identifier(table, "table")
    if fmt not in FORMATS:
        raise ValueError(f"export format {fmt!r} is not one of {sorted(FORMATS)}")
    if not catalog.table_exists(spark, database, table):
        raise LookupError(f"table {database}.{table} does not exist; build it first")

    out = export_folder(lake_root, table)
    stored = spark.catalog.getTable(f"{database}.{table}")
    inputs = [lake.folder(lake_root, d) for d in (lake.MOVIES, lake.RATINGS, lake.RATINGS_ALT)]
    location = _location(spark, database, table) if stored.tableType != "VIEW" else None
    files.refuse_overlap(spark, out, inputs + ([location] if location else []))

    export_table = f"{table}_export"
    catalog.drop_table(spark, database, export_table)
    catalog.drop_table(spark, database, f"{export_table}_lines")

    report = catalog.read_table(spark, database, table).select(*REPORT_COLUMNS)
    compression = None if fmt == "tsv" else "gzip"
    if fmt in ("csv", "tsv"):
        style = {"sep": "\t", "null_text": ""} if fmt == "tsv" else {}
        files.write_text(files.delimited_lines(report, **style), out, compression)
        layout = replace(L.REPORT_TEXT, sep=style.get("sep", ","))
        catalog.register_text_table(spark, database, export_table, out, layout, skip_header=False)
        ordered = files.delimited_lines(report_order(report), **style)
        writer_format = "text"
    else:
        files.write_json_lines(report, out)
        spark.sql(
            f"CREATE TABLE {catalog.qualified(database, export_table)} "
            f"(title STRING, year STRING, avrating DOUBLE) USING json "
            f"OPTIONS (path {literal(out)})"
        )
        ordered = report_order(report)
        writer_format = "json"
    target = published_file(lake_root, table, fmt)
    return files.publish_single_file(spark, ordered, target, lake.staging(lake_root), writer_format, compression)


def _location(spark: SparkSession, database: str, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.qualified(database, table)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None
