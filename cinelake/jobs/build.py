"""Build job: register the film and rating folders and store one genre report, once.

The stored table is written by a run into a folder of its own and appears in
the catalog in one step afterwards, so a run that stops midway leaves no
table (only an unreferenced folder) and the next run builds it in full. Once
the table exists, later runs compute nothing and leave it as it is, even when
new rating files have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.text import HIVE
from cinelake.jobs import lake
from cinelake.operators.genre import average_by_title, films_matching, rating_totals
from cinelake.sinks import catalog
from cinelake.sources import layouts as L


def register_sources(spark: SparkSession, lake_root: str, database: str, dialect: str = HIVE) -> None:
    """Create ``database`` and the ``movies`` / ``ratings`` tables over their folders if missing."""
    movies_dir, ratings_dir = lake.folder(lake_root, lake.MOVIES), lake.folder(lake_root, lake.RATINGS)
    lake.require_folders(spark, movies_dir, ratings_dir)
    ratings_layout = L.RATINGS if dialect == HIVE else L.RATINGS_DECIMAL
    for name, folder, layout in (("movies", movies_dir, L.MOVIES), ("ratings", ratings_dir, ratings_layout)):
        catalog.require_definition(spark, database, name, catalog.text_definition(folder, layout, True, dialect))
    catalog.ensure_database(spark, database, lake.warehouse(lake_root, database))
    catalog.register_text_table(spark, database, "movies", movies_dir, L.MOVIES, True, dialect)
    catalog.register_text_table(spark, database, "ratings", ratings_dir, ratings_layout, True, dialect)


def build_genre_table(
    spark: SparkSession,
    lake_root: str,
    database: str = "films",
    genre: str = "Sci-Fi",
    table: str = "scifi",
    dialect: str = HIVE,
) -> DataFrame:
    """Store the genre report of ``genre`` as ``database.table`` unless it exists; return the table.

    ``dialect`` is how the source tables read the text (see
    :mod:`cinelake.functions.text`); ``rfc4180`` keeps titles holding commas
    and averages decimal stars. Invalid names, an invalid pattern, a missing
    source folder, or an existing table that holds something else fail the job
    before anything is written.
    """
    database = catalog.require_identifier(database, "database")
    table = catalog.require_report_name(table)
    definition = f"{dialect} report of {genre}"
    catalog.require_definition(spark, database, table, definition)
    lake.require_pattern(spark, genre)
    lake.require_folders(
        spark, lake.folder(lake_root, lake.MOVIES), lake.folder(lake_root, lake.RATINGS)
    )
    register_sources(spark, lake_root, database, dialect)
    if not catalog.table_exists(spark, database, table):
        films = catalog.read_table(spark, database, "movies")
        ratings = catalog.read_table(spark, database, "ratings")
        report = average_by_title(films_matching(films, genre), rating_totals(ratings))
        folder = lake.folder(lake.warehouse(lake_root, database), table)
        catalog.store_once(spark, report, database, table, folder, definition)
    return catalog.read_table(spark, database, table)
