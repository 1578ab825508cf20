"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from compare import assert_same, duck
from sparkfold.plans import digits, ratings, reports, timelines, trending
from sparkfold.streaming import ratings as stream_ratings
from sparkfold.streaming import trending as stream_trending

CASES = [
    ("trending_parse", trending.trending_parse, trending.TRENDING_PARSE_SQL),
    ("trending_quarantine", trending.trending_quarantine, trending.TRENDING_QUARANTINE_SQL),
    ("growth_ranking", trending.growth_ranking, trending.GROWTH_RANKING_SQL),
    ("growth_over_threshold", trending.growth_over_threshold, trending.GROWTH_OVER_THRESHOLD_SQL),
    ("viral_by_country", trending.viral_by_country, trending.VIRAL_BY_COUNTRY_SQL),
    ("category_overlap", trending.category_overlap, trending.CATEGORY_OVERLAP_SQL),
    ("trending_span", trending.trending_span, trending.TRENDING_SPAN_SQL),
    ("daily_top_views", trending.daily_top_views, trending.DAILY_TOP_VIEWS_SQL),
    ("channel_top_trending", trending.channel_top_trending, trending.CHANNEL_TOP_TRENDING_SQL),
    ("trending_quality_report", trending.trending_quality_report,
     trending.TRENDING_QUALITY_REPORT_SQL),
    ("category_dictionary", trending.category_dictionary, trending.CATEGORY_DICTIONARY_SQL),
    ("viral_share_by_category", trending.viral_share_by_category,
     trending.VIRAL_SHARE_BY_CATEGORY_SQL),
    ("consecutive_view_gains", trending.consecutive_view_gains,
     trending.CONSECUTIVE_VIEW_GAINS_SQL),
    ("video_history", trending.video_history, trending.VIDEO_HISTORY_SQL),
    ("cross_country_videos", trending.cross_country_videos, trending.CROSS_COUNTRY_VIDEOS_SQL),
    ("country_trend_lead", trending.country_trend_lead, trending.COUNTRY_TREND_LEAD_SQL),
    ("trending_table_build", reports.trending_table_build, trending.TRENDING_TABLE_BUILD_SQL),
    ("category_engagement", trending.category_engagement, trending.CATEGORY_ENGAGEMENT_SQL),
    ("tag_frequency", trending.tag_frequency, trending.TAG_FREQUENCY_SQL),
    ("publish_to_trend_lag", trending.publish_to_trend_lag, trending.PUBLISH_TO_TREND_LAG_SQL),
    ("category_overlap_all_pairs", trending.category_overlap_all_pairs,
     trending.CATEGORY_OVERLAP_ALL_PAIRS_SQL),
    ("category_weekly_trend", trending.category_weekly_trend, trending.CATEGORY_WEEKLY_TREND_SQL),
    ("movie_rating_by_year", ratings.movie_rating_by_year, ratings.MOVIE_RATING_BY_YEAR_SQL),
    ("approx_genre_rating_quantiles", ratings.approx_genre_rating_quantiles,
     ratings.APPROX_GENRE_RATING_QUANTILES_SQL),
    ("movies_parse", ratings.movies_parse, ratings.MOVIES_PARSE_SQL),
    ("ratings_validate", ratings.ratings_validate, ratings.RATINGS_VALIDATE_SQL),
    ("ratings_latest_upsert", ratings.ratings_latest_upsert, ratings.RATINGS_LATEST_SQL),
    ("genre_average_rating", ratings.genre_average_rating, ratings.GENRE_AVERAGE_RATING_SQL),
    ("genre_average_latest", ratings.genre_average_latest, ratings.GENRE_AVERAGE_LATEST_SQL),
    ("genre_rating_histogram", ratings.genre_rating_histogram,
     ratings.GENRE_RATING_HISTOGRAM_SQL),
    ("movie_rating_summary", ratings.movie_rating_summary, ratings.MOVIE_RATING_SUMMARY_SQL),
    ("user_rating_activity", ratings.user_rating_activity, ratings.USER_RATING_ACTIVITY_SQL),
    ("orphan_ratings_by_movie", ratings.orphan_ratings_by_movie, ratings.ORPHAN_RATINGS_SQL),
    ("top_movies_per_genre", ratings.top_movies_per_genre, ratings.TOP_MOVIES_PER_GENRE_SQL),
    ("user_top_genre", ratings.user_top_genre, ratings.USER_TOP_GENRE_SQL),
    ("genre_average_by_year", ratings.genre_average_by_year, ratings.GENRE_AVERAGE_BY_YEAR_SQL),
    ("genre_average_by_release_decade", ratings.genre_average_by_release_decade,
     ratings.GENRE_AVERAGE_BY_RELEASE_DECADE_SQL),
    ("genre_cooccurrence", ratings.genre_cooccurrence, ratings.GENRE_COOCCURRENCE_SQL),
    ("heavy_hitter_movies", ratings.heavy_hitter_movies, ratings.HEAVY_HITTER_MOVIES_SQL),
    ("trending_daily_merge", reports.trending_daily_merge, reports.TRENDING_DAILY_MERGE_SQL),
    ("stream_trending_ingest", stream_trending.stream_trending_ingest,
     stream_trending.STREAM_TRENDING_INGEST_SQL),
    ("stream_daily_country_counts", stream_trending.stream_daily_country_counts,
     stream_trending.STREAM_DAILY_COUNTS_SQL),
    ("stream_viral_alerts", stream_trending.stream_viral_alerts,
     stream_trending.STREAM_VIRAL_ALERTS_SQL),
    ("stream_ratings_latest", stream_ratings.stream_ratings_latest,
     stream_ratings.STREAM_RATINGS_LATEST_SQL),
    ("stream_genre_average", stream_ratings.stream_genre_average,
     stream_ratings.STREAM_GENRE_AVERAGE_SQL),
    ("rating_vs_earlier_mean", timelines.rating_vs_earlier_mean, timelines.RATING_VS_EARLIER_MEAN_SQL),
    ("rating_sessions", timelines.rating_sessions, timelines.RATING_SESSIONS_SQL),
    ("trending_run_overlap", timelines.trending_run_overlap, timelines.TRENDING_RUN_OVERLAP_SQL),
    ("stream_rating_sessions", stream_ratings.stream_rating_sessions, stream_ratings.STREAM_RATING_SESSIONS_SQL),
    ("stream_country_spread", stream_trending.stream_country_spread, stream_trending.STREAM_COUNTRY_SPREAD_SQL),
    ("trending_growth_curve", timelines.trending_growth_curve, timelines.TRENDING_GROWTH_CURVE_SQL),
    ("digits_validate", digits.digits_validate, digits.DIGITS_VALIDATE_SQL),
    ("pixel_categorical_map", digits.pixel_categorical_map, digits.PIXEL_CATEGORICAL_MAP_SQL),
    ("digit_label_frequency", digits.digit_label_frequency, digits.DIGIT_LABEL_FREQUENCY_SQL),
    ("knn_neighbors_pixels", digits.knn_neighbors_pixels, digits.KNN_NEIGHBORS_PIXELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_scale_tables(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
