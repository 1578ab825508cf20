"""The viral forecast learns from earlier videos and never sees a second record."""

import datetime

import pytest

from builders import new_folder, trending_line, write_lines
from sparkfold.plans.forecast import viral_forecast
from sparkfold.plans.trending import growth_ranking, viral_by_country

CUTOFF = datetime.date(2018, 5, 1)


def made_up_lines(second_views):
    """Small channels' videos go viral, large ones' do not; from May on, ``second_views`` decides."""
    lines = []
    for i in range(60):
        first = 100 + i if i % 2 else 50_000 + i
        lines.append(trending_line(f"old{i}", f"18.{1 + i % 20:02}.03", str(first), "DE"))
        lines.append(trending_line(f"old{i}", f"18.{3 + i % 20:02}.03", str(first * (20 if i % 2 else 2)), "DE"))
        lines.append(trending_line(f"new{i}", "18.02.05", str(first), "DE"))
        lines.append(trending_line(f"new{i}", "18.03.05", str(second_views(i)), "DE"))
    # Spans the cutoff, so it is neither learned from nor forecast.
    return [*lines, trending_line("mid", "18.30.04", "5", "DE"), trending_line("mid", "18.01.05", "900", "DE")]


def forecast_of(spark, lines):
    return {r.video_id: r for r in viral_forecast(spark, write_lines(new_folder(), lines)).collect()}


def test_second_views_change_no_probability(spark):
    one = forecast_of(spark, made_up_lines(lambda i: 10))
    other = forecast_of(spark, made_up_lines(lambda i: 10_000_000))
    assert one.keys() == other.keys() == {f"new{i}" for i in range(60)}
    assert not any(r.viral for r in one.values()) and all(r.viral for r in other.values())
    assert {k: r.probability for k, r in one.items()} == pytest.approx({k: r.probability for k, r in other.items()})
    assert all(r.probability > 0.7 if int(k[3:]) % 2 else r.probability < 0.3 for k, r in one.items())


def test_without_two_outcomes_to_learn_from(spark):
    lines = [trending_line("a", "18.02.05", "10", "DE"), trending_line("a", "18.03.05", "0", "DE")]
    assert [(r.viral, r.probability) for r in forecast_of(spark, lines).values()] == [(False, 0.5)]
    early = [trending_line("b", "18.02.01", "0", "DE"), trending_line("b", "18.03.01", "9", "DE")]
    assert forecast_of(spark, lines + early)["a"].probability == pytest.approx(1 / 3)


def test_forecast_rows_are_those_of_the_ranking(spark, odd_dir):
    got = {(r.country, r.video_id): r for r in viral_forecast(spark, odd_dir).collect()}
    viral = {(r.country, r.video_id) for r in viral_by_country(spark, odd_dir).collect()}
    ranked = {(r.country, r.video_id) for r in growth_ranking(spark, odd_dir).collect()}
    assert got and got.keys() <= ranked
    assert {k for k, r in got.items() if r.viral} == viral & got.keys()
    assert all(0 <= r.probability <= 1 and r.first_date >= CUTOFF for r in got.values())
