"""Sketch estimates checked against the exact marts on the given tables."""

from __future__ import annotations

from collections import Counter

import pytest

from cinelake.plans import over_raw


def _within(est: int, true: int) -> bool:
    if true == 0:
        return est == 0
    return abs(est - true) <= (2 if true < 40 else 0.05 * true)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_estimated_engagement_within_stated_error(spark, data_dir, sample):
    raw = f"{data_dir}/{sample}"
    exact = over_raw.movie_engagement(spark, raw).collect()
    approx = over_raw.approx_movie_engagement(spark, raw).collect()
    viewers = {r.movie_id: r.unique_viewers for r in exact}

    def without_viewers(rows):
        return Counter(tuple(v for k, v in r.asDict().items() if k != "unique_viewers") for r in rows)

    assert without_viewers(approx) == without_viewers(exact)
    assert all(_within(r.unique_viewers, viewers[r.movie_id]) for r in approx)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_estimated_daily_users_within_stated_error(spark, data_dir, sample):
    raw = f"{data_dir}/{sample}"
    exact = {r.activity_date: r for r in over_raw.daily_active_users(spark, raw).collect()}
    approx = {r.activity_date: r for r in over_raw.approx_daily_active_users(spark, raw).collect()}
    assert approx.keys() == exact.keys()
    for day, r in approx.items():
        assert _within(r.active_users, exact[day].active_users)
        assert r.total_events == exact[day].total_events


def test_estimated_top_titles_bracket_the_exact_cut(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    exact = over_raw.movie_engagement(spark, raw).where("play_events > 0").collect()
    viewers = {r.movie_id: r.unique_viewers for r in exact}
    ranked = sorted((r.unique_viewers for r in exact), reverse=True)
    cut = ranked[min(100, len(ranked)) - 1]
    top = over_raw.approx_top_titles(spark, raw).collect()
    assert 0 < len(top) <= 100
    chosen = {r.movie_id for r in top}
    assert all(m in chosen for m, v in viewers.items() if v > 1.1 * cut)
    assert all(viewers[r.movie_id] >= 0.9 * cut for r in top)
    assert all(abs(r.est_viewers - viewers[r.movie_id]) <= 0.05 * viewers[r.movie_id] for r in top)
    order = [(-r.est_viewers, r.movie_id) for r in top]
    assert order == sorted(order)
