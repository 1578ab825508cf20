"""Recommendations and similar movies, by their rules and against plain versions."""

import numpy as np
import pandas as pd
import pytest
from sparkfold.operators import effects
from sparkfold.plans.ratings import ratings_latest_upsert


def made_up_ratings(n_users=120, n_items=40, share=0.5, seed=3):
    """Two groups of users with opposite taste in two groups of items."""
    rng = np.random.default_rng(seed)
    rows = []
    for user in range(n_users):
        for item in np.flatnonzero(rng.random(n_items) < share):
            liked = (user % 2) == (item % 2)
            rows.append((user, int(item), float(np.clip(round(2 * (4.2 if liked else 1.8) + rng.normal()) / 2, 0.5, 5))))
    return rows


def test_rounds_of_fair_ratings_send_no_ratings(spark, monkeypatch):
    plans, keep = [], effects.cut_lineage

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(effects, "cut_lineage", kept)
    table = spark.createDataFrame(made_up_ratings(20, 8), "user long, item long, rating double")
    tables = spark.catalog.listTables()
    assert effects.item_effects(table, 5.0).count() == 8
    assert len(plans) > 1 and not any("hashpartitioning(user" in plan for plan in plans)
    assert spark.catalog.listTables() == tables


def plain_correlations(rows, min_common):
    table = pd.DataFrame(rows, columns=["user", "item", "rating"]).pivot(index="user", columns="item", values="rating")
    out = {}
    for a in table:
        for b in table:
            both = table[[a, b]].dropna() if a < b else []
            if len(both) >= min_common and both[a].nunique() > 1 and both[b].nunique() > 1:
                out[a, b] = (len(both), np.corrcoef(both[a], both[b])[0, 1])
    return out
