"""The physical plans keep the work in the JVM and prune the scan."""

from __future__ import annotations

from cinelake.plans import catalogue, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_prunes_and_pushes_down(spark, data_root):
    plan = _plan(reports.genre_report(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    assert "ReadSchema: struct<line_no:int,line:string>" in plan
    # Ratings are reduced per film before the join: an aggregation below it.
    join_at = plan.find("Join")
    assert plan.find("HashAggregate", join_at) > join_at


def test_typed_filters_do_not_repeat_the_parse(spark, data_root):
    df = catalogue.parse_rating_lines(spark, f"{data_root}/sf0.001").where(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 2 AND rated_at > 0"
    )
    plan = _plan(df)
    assert plan.count("split(") == 1


def test_merge_never_shuffles_the_stored_table(spark, scratch_dir):
    import datetime
    import uuid

    from cinelake.jobs.merge import merge_rating_rows, upsert
    from cinelake.operators.merge import latest_per_key

    schema = ("user_id INT, movie_id INT, rating INT, rated_at BIGINT, file_modified TIMESTAMP, "
              "file_name STRING, line_no INT")
    day = datetime.datetime(2020, 1, 1)
    rows = spark.createDataFrame([(u, m, 3, 10, day, "a", u * 100 + m) for u in range(20) for m in range(5)], schema)
    db = f"ratings_{uuid.uuid4().hex[:8]}"
    stored = merge_rating_rows(spark, scratch_dir, db, "current", rows)
    plan = _plan(upsert(stored, latest_per_key(rows)))
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    # Exactly one exchange, on the batch side: the aggregation that reduces it.
    assert plan.count("Exchange hashpartitioning") == 1
