"""Jobs that meet in one database: right rows, or an error before anything is written."""

from __future__ import annotations

import os
import uuid

import pytest

from cinelake.functions.text import RFC4180
from cinelake.jobs import build, export
from tests.small_lake import small_lake


@pytest.fixture()
def lake(scratch_dir) -> str:
    return small_lake(scratch_dir)


@pytest.fixture()
def db() -> str:
    return f"shared_{uuid.uuid4().hex[:10]}"


def test_dialects_do_not_mix(spark, lake, db):
    build.build_genre_table(spark, lake, db)
    for table in ("scifi", "other"):
        with pytest.raises(ValueError, match="another definition"):
            build.build_genre_table(spark, lake, db, "Sci-Fi", table, RFC4180)


def test_tab_separated_export(spark, lake, db):
    stored = build.build_genre_table(spark, lake, db)
    published = export.export_genre_table(spark, lake, db, "scifi", "tsv")
    assert published.endswith("scifi-films.tsv")
    with open(published, encoding="utf-8") as file:
        assert sorted(line.split("\t")[0] for line in file.read().splitlines()) == sorted(r.title for r in stored.collect())
    assert spark.table(f"{db}.scifi_export").count() == stored.count()
