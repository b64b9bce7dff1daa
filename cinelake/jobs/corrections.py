"""Keep requested reports right when film corrections land, without reading the ratings again.

The films that the stored reports rest on are kept beside them. A correction is a
difference between those and the films now in force: only titles that such a film has or had
can change, so only they are averaged again, for all requested genres at once. Reports without
a changed line are left as they are. The kept films are replaced last, so a run that stops
is made up for by the next one, which finds the same differences.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from cinelake.functions.titles import clean_title, title_year
from cinelake.jobs.film_history import apply_film_lines
from cinelake.jobs.requests import at_once, valid_targets
from cinelake.operators.genre import average_by_title, rating_totals
from cinelake.session import materialize
from cinelake.sinks import catalog

FILMS, TOTALS, HISTORY = "reported_films", "film_totals", "film_history"
CHANGES = "target int, title string, change string, avrating_before double, avrating_after double"


def report_lines(films: DataFrame, totals: DataFrame, targets: Sequence[Row]) -> DataFrame:
    """``target, title, year, avrating``: the reports of all targets, titles with their year."""
    wanted = [F.when(F.col("genres").rlike(t["genre"]), F.lit(i)) for i, t in enumerate(targets)]
    rows = films.withColumn("target", F.explode(F.array_compact(F.array(*wanted))))
    return average_by_title(rows, totals, keep_year=True, by=("target",))


def store_requested_reports(
    spark: SparkSession, store_root: str, database: str, requests: DataFrame, film_lines: DataFrame, ratings: DataFrame,
    database_prefix: str = "",
) -> None:
    """Store the report of every valid request as a table, with what later corrections need.

    ``film_lines`` is a landing log of film files, ``ratings`` are typed rating rows. Each target's last valid
    request counts. ``database`` keeps the film history, the films and the rating totals behind
    the reports; ``database_prefix`` is put in front of the targets' databases.
    """
    targets = valid_targets(spark, store_root, requests)
    films = current_films(apply_film_lines(spark, store_root, database, HISTORY, film_lines))
    keep = partial(_keep, spark, store_root, database)
    keep(rating_totals(ratings), TOTALS)
    if targets:
        lines = report_lines(films, catalog.read_table(spark, database, TOTALS), targets)
        lines = materialize(spark, lines, "requested-reports")
        at_once([
            partial(_store_report, spark, store_root, database_prefix, t, lines.where(F.col("target") == i).drop("target"))
            for i, t in enumerate(targets)
        ])
    keep(films, FILMS)


def refresh_after_corrections(
    spark: SparkSession, store_root: str, database: str, requests: DataFrame, film_lines: DataFrame, database_prefix: str = ""
) -> DataFrame:
    """Apply new film files to the stored history and mend the stored reports that they change.

    Returns a row per changed report line: ``database_name, table_name, title, change`` (``added``,
    ``removed`` or ``changed``) and ``avrating_before, avrating_after``. Without differences nothing is written.
    """
    targets = valid_targets(spark, store_root, requests)
    after = current_films(apply_film_lines(spark, store_root, database, HISTORY, film_lines))
    before, totals = (catalog.read_table(spark, database, name) for name in (FILMS, TOTALS))
    corrected = materialize(spark, corrected_titles(before, after), "corrected-titles")
    changes = spark.createDataFrame([], CHANGES)
    if targets and not corrected.isEmpty():
        sides = [report_lines(_among(films, clean_title("title"), corrected), totals, targets) for films in (before, after)]
        changes = materialize(spark, changed_lines(*sides), "changed-lines")
        touched = [r["target"] for r in changes.select("target").distinct().collect()]
        at_once([partial(_mend_report, spark, store_root, database_prefix, targets[i], changes.where(F.col("target") == i)) for i in touched])
    if not corrected.isEmpty():
        _keep(spark, store_root, database, after, FILMS)

    def name(field: str) -> Column:
        return F.get(F.array(*[F.lit(t[field]) for t in targets]).cast("array<string>"), F.col("target"))

    names = name("target_database").alias("database_name"), name("target_table").alias("table_name")
    return changes.select(*names, "title", "change", "avrating_before", "avrating_after")


def current_films(history: DataFrame) -> DataFrame:
    return history.where("valid_to IS NULL").select("movie_id", "title", "genres")


def corrected_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """``title``: the report titles that films with another text now have or had; NULL may be one."""
    old, new = (films.select("movie_id", F.struct("title", "genres").alias(side)) for films, side in ((before, "old"), (after, "new")))
    differ = old.join(new, "movie_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.filter(F.array("old", "new"), lambda side: side.isNotNull())
    return differ.select(F.explode(sides).alias("film")).select(clean_title("film.title").alias("title")).distinct()


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """The lines of two sets of reports that stand in one only or have another average: the columns of :data:`CHANGES`."""
    b, a = before.alias("b"), after.alias("a")
    same = (F.col("b.target") == F.col("a.target")) & F.col("b.title").eqNullSafe(F.col("a.title"))
    change = (
        F.when(F.col("b.target").isNull(), "added").when(F.col("a.target").isNull(), "removed")
        .when(~F.col("b.avrating").eqNullSafe(F.col("a.avrating")), "changed")
    )
    return b.join(a, same, "full_outer").select(
        F.coalesce("b.target", "a.target").alias("target"), F.coalesce("b.title", "a.title").alias("title"),
        change.alias("change"), F.col("b.avrating").alias("avrating_before"), F.col("a.avrating").alias("avrating_after"),
    ).where("change IS NOT NULL")


def _among(rows: DataFrame, title: Column, titles: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``title`` is, or with ``left_anti`` isn't, one of ``titles``; NULL equals NULL."""
    known = titles.select(F.col("title").alias("_title"))
    return rows.join(known, title.eqNullSafe(F.col("_title")), how)


def _keep(spark: SparkSession, store_root: str, database: str, rows: DataFrame, table: str) -> None:
    catalog.require_definition(spark, database, table, f"reports: {table}")
    catalog.replace_table(spark, rows, database, table, f"{store_root.rstrip('/')}/{database}.db", f"reports: {table}")


def _store_report(spark: SparkSession, store_root: str, prefix: str, target: Row, report: DataFrame) -> None:
    database, table = prefix + target["target_database"], target["target_table"]
    folder = f"{store_root.rstrip('/')}/{database}.db"
    catalog.ensure_database(spark, database, folder)
    catalog.require_definition(spark, database, table, "requested report")
    catalog.replace_table(spark, report, database, table, folder, "requested report")


def _mend_report(spark: SparkSession, store_root: str, prefix: str, target: Row, changes: DataFrame) -> None:
    """Replace the changed lines of a stored report; doing it twice gives the same report."""
    stored = catalog.read_table(spark, prefix + target["target_database"], target["target_table"])
    new = changes.where("change != 'removed'").select("title", title_year("title").alias("year"), F.col("avrating_after").alias("avrating"))
    report = _among(stored, F.col("title"), changes, "left_anti").unionByName(new)
    _store_report(spark, store_root, prefix, target, report)
