"""Physical plans: top-k without a full sort, no Python in query plans, pushed filters."""

from __future__ import annotations

import pytest

from cinelake.plans import over_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_titles_is_a_top_k(spark, data_dir):
    plan = _plan(over_raw.top_titles(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        over_raw.movie_engagement,
        over_raw.daily_active_users,
        over_raw.validate_suite,
        over_raw.approx_movie_engagement,
        over_raw.sample_fraction_kpis,
        over_raw.check_relationships,
        over_raw.genre_engagement,
        over_raw.viewer_funnel,
        over_raw.user_retention,
    ],
)
def test_no_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(over_raw.fact_rating(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    dau = _plan(over_raw.daily_active_users(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<event_id:string,user_id:bigint,event_ts:timestamp_ntz>" in dau


def test_distinct_viewers_shuffle_on_title_and_user(spark, data_dir):
    plan = _plan(over_raw.movie_engagement(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("movie_id" in e and "user_id" in e for e in exchanges)


def test_genre_viewers_pair_up_before_meeting_genres(spark, data_dir):
    plan = _plan(over_raw.genre_engagement(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("movie_id" in e and "user_id" in e for e in exchanges)
    assert any("genre" in e and "user_id" in e for e in exchanges)


def test_funnel_and_retention_reduce_to_pairs_first(spark, data_dir):
    funnel = _plan(over_raw.viewer_funnel(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in funnel.splitlines() if "Exchange hashpartitioning" in line]
    assert any("movie_id" in e and "user_id" in e for e in exchanges)
    retention = _plan(over_raw.user_retention(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in retention.splitlines() if "Exchange hashpartitioning" in line]
    assert any("user_id" in e and "day" in e for e in exchanges)


def test_range_read_prunes_to_one_day(spark, tmp_path, data_dir):
    import datetime as dt

    from cinelake.plans import layout

    root = str(tmp_path / "events")
    layout.write_partitioned(spark.read.parquet(f"{data_dir}/sf0.001/playback_events.parquet"), root)
    df = layout.read_time_range(spark, root, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_ts__day" in plan
    assert "event_ts__day <= 2024-01-03" in plan or "(event_ts__day#" in plan
    files = {r[0] for r in df.selectExpr("input_file_name()").distinct().collect()}
    assert all("event_ts__day=2024-01-03" in f for f in files)
