"""Silver and gold models on the hand-built edge tables, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import rows

from cinelake.operators import reports, silver
from cinelake.plans import over_raw


def test_dim_movie_year_and_genres(spark, edge_tables):
    got = rows(silver.dim_movie(edge_tables["movies"]))
    assert got == [
        (1, "Alpha (1995)", 1995, ["Comedy", "Drama"]),
        (2, "Beta (1984) (2001)", 1984, ["Action"]),
        (3, "Gamma", None, ["(none)"]),
        (4, '"Delta, The (2006-2007)"', None, None),
    ]


def test_dim_user_keeps_null_once(spark, edge_tables):
    got = rows(silver.dim_user(edge_tables["ratings"], edge_tables["playback_events"]))
    assert got == [(None,), (10,), (11,), (12,), (13,), (20,), (21,), (22,)]


def test_fact_rating_and_events(spark, edge_tables):
    ratings = silver.fact_rating(edge_tables["ratings"])
    assert ratings.count() == 4
    first = ratings.where("user_id = 10 AND movie_id = 1").first()
    assert first.rated_at == dt.datetime(1970, 1, 1, 0, 0)
    facts = silver.fact_playback_event(edge_tables["playback_events"])
    assert facts.count() == 6
    assert "date" not in facts.columns
    assert dict(facts.dtypes)["position_seconds"] == "int"


def test_label_strips_quotes_and_cuts_code_points(spark):
    df = spark.createDataFrame([('""Ünïcödé 東京 title that runs well past thirty"',)], "title string")
    from cinelake.functions.columns import strip_quotes_prefix

    label = df.select(strip_quotes_prefix("title", 30)).first()[0]
    assert label == "Ünïcödé 東京 title that runs wel"
    assert len(label) == 30


def test_round_half_even(spark):
    from cinelake.functions.columns import round_half_even

    df = spark.createDataFrame([(0.125,), (0.375,), (2.0 / 3.0,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.38, 0.67]


def test_dashboard_kpis(spark, raw_dir):
    got = over_raw.dashboard_kpis(spark, raw_dir).first()
    assert tuple(got) == (5, 5, 7, 3)


def test_rating_drift_by_month(spark):
    import datetime as dt

    from cinelake.sources.raw import RATING_SCHEMA

    jan_2024 = 1704067200
    ratings = spark.createDataFrame(
        [
            (1, 7, 4.0, -1),
            (2, 7, 2.0, 0),
            (3, 7, 3.0, 86400 * 31 - 1),
            (1, 7, 5.0, jan_2024),
            (2, 7, 1.0, jan_2024 + 86400 * 31),
            (1, 8, None, jan_2024),
            (1, 9, 3.5, jan_2024),
        ],
        RATING_SCHEMA,
    )
    got = rows(reports.rating_drift(silver.fact_rating(ratings)))
    assert got == [
        (7, None, 3.0, 2, None, None),
        (7, dt.date(1970, 1, 1), 3.0, 1, None, None),
        (7, dt.date(2024, 1, 1), 5.0, 1, 3.0, 2.0),
        (7, dt.date(2024, 2, 1), 1.0, 1, 5.0, -4.0),
        (9, dt.date(2024, 1, 1), 3.5, 1, None, None),
    ]


def test_genre_engagement_by_hand(spark):
    from cinelake.sources.raw import EVENT_SCHEMA, RATING_SCHEMA

    movies = spark.createDataFrame(
        [
            (1, "A", "Drama|Comedy"),
            (1, "A again", "Drama"),
            (2, "B", "Comedy||"),
            (3, "C", None),
            (4, "D", "Horror"),
            (None, "E", "Drama"),
        ],
        "movieId bigint, title string, genres string",
    )
    ts = dt.datetime(2024, 1, 1, 12, 0)
    day = dt.date(2024, 1, 1)
    events = spark.createDataFrame(
        [
            ("e1", 10, 1, "play", ts, "tv", 0, day),
            ("e2", 10, 1, "complete", ts, "tv", 0, day),
            ("e3", 11, 2, "complete", ts, "tv", 0, day),
            ("e4", None, 1, "play", ts, "tv", 0, day),
            ("e5", 10, 2, "pause", ts, "tv", 0, day),
            ("e6", 12, 9, "complete", ts, "tv", 0, day),
            (None, 13, 1, "play", ts, "tv", 0, day),
            ("e8", 12, 3, "play", ts, "tv", 0, day),
        ],
        EVENT_SCHEMA,
    )
    ratings = spark.createDataFrame(
        [(10, 1, 4.0, 0), (11, 2, 2.0, 0), (12, 2, None, 0), (13, 9, 5.0, 0), (14, 3, 1.0, 0)],
        RATING_SCHEMA,
    )
    got = rows(
        reports.genre_engagement(
            silver.dim_movie(movies), silver.fact_playback_event(events), silver.fact_rating(ratings)
        )
    )
    assert got == [
        ("Comedy", 2, 5, 2, 0.4, 3.0, 2),
        ("Drama", 1, 3, 1, 1 / 3, 4.0, 1),
        ("Horror", 1, 0, 0, 0.0, None, 0),
    ]


def test_user_retention_by_hand(spark):
    from cinelake.sources.raw import EVENT_SCHEMA

    d1, d2, d4 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)

    def at(day, h, m=0, s=0):
        return dt.datetime(day.year, day.month, day.day, h, m, s)

    events = spark.createDataFrame(
        [
            ("a", 1, 7, "play", at(d1, 23, 59, 59), "tv", 0, d1),
            ("b", 1, 7, "play", at(d2, 0), "tv", 0, d2),
            ("c", 1, 8, "complete", at(d4, 12), "tv", 0, d4),
            ("d", 2, 7, "play", at(d2, 9), "tv", 0, d2),
            ("e", 2, 8, "pause", at(d2, 10), "tv", 0, d2),
            ("f", 3, 7, "play", at(dt.date(1970, 1, 1), 0), "tv", 0, d1),  # clock off: counts for its batch day
            ("h", 2, 7, "play", at(dt.date(2031, 5, 1), 8), "tv", 0, d2),
            ("g", None, 7, "play", at(d1, 8), "tv", 0, d1),
            (None, 4, 7, "play", at(d1, 8), "tv", 0, d1),
        ],
        EVENT_SCHEMA,
    )
    got = rows(reports.user_retention(events))
    assert got == [
        (d1, 0, 2, 2, 1.0),
        (d1, 1, 2, 1, 0.5),
        (d1, 3, 2, 1, 0.5),
        (d2, 0, 1, 1, 1.0),
    ]


def test_viewer_funnel_counts_people(spark):
    from cinelake.sources.raw import EVENT_SCHEMA

    movies = spark.createDataFrame(
        [(1, "A", "Drama"), (1, "A again", "Drama"), (2, "B", "Comedy"), (None, "C", "Drama")],
        "movieId bigint, title string, genres string",
    )
    ts, day = dt.datetime(2024, 1, 1, 12, 0), dt.date(2024, 1, 1)
    events = spark.createDataFrame(
        [
            ("e1", 10, 1, "play", ts, "tv", 0, day),
            ("e2", 10, 1, "complete", ts, "tv", 0, day),
            ("e3", 10, 1, "complete", ts, "tv", 0, day),
            ("e4", 11, 1, "pause", ts, "tv", 0, day),
            ("e5", 12, 1, "PLAY", ts, "tv", 0, day),
            ("e6", None, 1, "complete", ts, "tv", 0, day),
            ("e7", 10, 9, "play", ts, "tv", 0, day),
            (None, 13, 1, "play", ts, "tv", 0, day),
        ],
        EVENT_SCHEMA,
    )
    got = rows(reports.viewer_funnel(silver.dim_movie(movies), silver.fact_playback_event(events)))
    assert got == [(1, 3, 1, 1, 1 / 3), (2, 0, 0, 0, 0.0)]
