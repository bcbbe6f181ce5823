"""Approximate queries stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import catalogue
from reelhouse.plans import gold
from reelhouse.sources.tables import read_silver_model, read_table

SCALES = ["sf0.01", "odd"]


def rank_ok(values_weights, v, n, eps):
    below = sum(w for x, w in values_weights if x < v)
    above = sum(w for x, w in values_weights if x > v)
    return below <= (0.5 + eps) * n and above <= (0.5 + eps) * n and any(x == v for x, _ in values_weights)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_mart_median_rank_error(spark, data_root, scale):
    m = read_silver_model(spark, os.path.join(data_root, scale))
    out = catalogue.approx_mart_median_gross(spark, os.path.join(data_root, scale)).first()
    fan = gold.mart_fanout(m["title_facts"], m["title_genres"], m["title_stars"])
    vw = [(r[0], r[1]) for r in fan.join(m["title_facts"].select("id", "gross_revenue_usd"), "id").where("gross_revenue_usd is not null").select("gross_revenue_usd", "mart_rows").collect()]
    n = sum(w for _, w in vw)
    assert out["counted_rows"] == n
    assert rank_ok(vw, out["approx_median_gross_revenue_usd"], n, 0.01)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_genre_medians_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    m = read_silver_model(spark, folder)
    rows = m["title_genres"].join(m["title_facts"], m["title_genres"]["media_id"] == m["title_facts"]["id"]).select("genre_id", "viewer_rating", "meta_score").collect()
    for r in catalogue.approx_genre_medians(spark, folder).collect():
        ratings = [(x["viewer_rating"], 1) for x in rows if x["genre_id"] == r["genre_id"] and x["viewer_rating"] is not None]
        scores = [(x["meta_score"], 1) for x in rows if x["genre_id"] == r["genre_id"] and x["meta_score"] is not None]
        assert r["n_ratings"] == len(ratings) and r["n_scores"] == len(scores)
        if ratings:
            assert rank_ok(ratings, r["approx_median_viewer_rating"], len(ratings), 0.01)
        if scores:
            assert rank_ok(scores, r["approx_median_meta_score"], len(scores), 0.01)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_names_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    flat = catalogue._flat(spark, folder)
    stars = flat.select("load_id", F.explode(F.array("Star1", "Star2", "Star3", "Star4")).alias("s"))
    exact_stars = {r[0]: r[1] for r in stars.groupBy("load_id").agg(F.countDistinct("s")).collect()}
    exact = {r[0]: r for r in flat.groupBy("load_id").agg(F.count(F.lit(1)), F.countDistinct("Series_Title"), F.countDistinct("Director")).collect()}
    for r in catalogue.approx_distinct_names(spark, folder).collect():
        e = exact[r["load_id"]]
        assert r["record_rows"] == e[1]
        for got, want in ((r["approx_titles"], e[2]), (r["approx_directors"], e[3]), (r["approx_stars"], exact_stars[r["load_id"]])):
            assert abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_directors_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    flat = catalogue._flat(spark, folder)
    n = flat.count()
    counts = {r[0]: r[1] for r in flat.where("Director is not null").groupBy("Director").count().collect()}
    kth = sorted(counts.values(), reverse=True)[9]
    out = {r["director"]: r["approx_records"] for r in catalogue.approx_top_directors(spark, folder).collect()}
    assert len(out) <= 10
    for d, c in out.items():
        assert abs(c - counts[d]) <= 0.001 * n
        assert counts[d] >= kth - 0.002 * n
    for d, c in counts.items():
        if c > kth + 0.002 * n:
            assert d in out


def test_hot_director_is_first(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    top = catalogue.approx_top_directors(spark, folder).orderBy(F.desc("approx_records")).first()
    flat = read_table(spark, folder, "media_records")
    assert top["approx_records"] == flat.where(F.col("result.Director") == top["director"]).count()
