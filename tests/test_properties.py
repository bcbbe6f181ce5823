"""Generated catalogues (made up for the test) against brute-force Python versions of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.plans import gold, silver
from reelhouse.plans.bronze import flatten_records, number_records
from tests.fixtures import records_from

NAMES = st.sampled_from(["Ann", "Ann ", "ann", "Bo", "Émile", "星川光", "", "Cy"])
GENRES = st.sampled_from(["Drama", "Crime, Drama", "Drama,Crime", "Action, Action", "A, B,C, ", "", "Horror, "])
MAYBE_NAME = st.one_of(st.none(), NAMES)


@st.composite
def catalogues(draw):
    loads = draw(st.lists(st.integers(1, 6), min_size=1, max_size=3, unique=True))
    recs = []
    for load in loads:
        n = draw(st.integers(0, 6))
        order = draw(st.permutations(list(range(n))))
        for pos in order:
            fields = {
                "rank": str(draw(st.integers(1, 50))),
                "Series_Title": draw(MAYBE_NAME),
                "Director": draw(MAYBE_NAME),
                "Certificate": draw(st.one_of(st.none(), st.sampled_from(["A", "U", "UA", "pg"]))),
                "Genre": draw(st.one_of(st.none(), GENRES)),
                "Star1": draw(MAYBE_NAME),
                "Star2": draw(MAYBE_NAME),
                "Star3": draw(MAYBE_NAME),
                "Star4": draw(MAYBE_NAME),
                "Runtime": draw(st.one_of(st.none(), st.sampled_from(["90 min", "142 min"]))),
                "Gross": draw(st.one_of(st.none(), st.sampled_from(["1,000", "28,341,469"]))),
                "Viewer_Rating": draw(st.one_of(st.none(), st.sampled_from(["8.1", "N/A", " 7.5 "]))),
            }
            recs.append((load, pos, fields))
            if draw(st.integers(0, 9)) == 0:
                recs.append((load, pos, fields))
    return recs


def first_seen_ids(keys_and_values):
    """Brute force: ids in order of each value's smallest key."""
    first = {}
    for key, value in keys_and_values:
        if value is not None and (value not in first or key < first[value]):
            first[value] = key
    return {v: i + 1 for i, v in enumerate(sorted(first, key=lambda v: first[v]))}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(recs=catalogues())
def test_silver_rules_match_brute_force(spark, recs):
    flat = flatten_records(records_from(spark, recs))
    ordered = sorted(recs, key=lambda r: (r[0], r[1]))

    numbered = number_records(flat).select("load_id", "pos", "id").collect()
    assert sorted(r["id"] for r in numbered) == list(range(1, len(recs) + 1))
    for r in numbered:
        place = [i for i, (l, p, _) in enumerate(ordered) if (l, p) == (r["load_id"], r["pos"])]
        assert r["id"] - 1 in place

    def dim(df, col):
        return {r[col]: r["id"] for r in df.collect()}

    assert dim(silver.directors_dimension(flat), "director") == first_seen_ids(((l, p), f.get("Director")) for l, p, f in recs)
    assert dim(silver.certificates_dimension(flat), "certificate") == first_seen_ids(((l, p), f.get("Certificate")) for l, p, f in recs)
    star_keys = [((s, l, p), f.get(f"Star{s}")) for l, p, f in recs for s in range(1, 5)]
    assert dim(silver.stars_dimension(flat), "star") == first_seen_ids(star_keys)
    genre_keys = [((l, p, i), g) for l, p, f in recs if f.get("Genre") is not None for i, g in enumerate(f["Genre"].split(", "))]
    genres = dim(silver.genres_dimension(flat), "genre")
    assert genres == first_seen_ids(genre_keys)

    items = sorted(tuple(r) for r in silver.genre_items(flat).collect())
    assert items == sorted((l, p, i, g) for (l, p, i), g in genre_keys)

    # Bridges: distinct pairs per numbered record.
    num = number_records(flat)
    gb = sorted(tuple(r) for r in silver.genre_bridge(num, silver.genres_dimension(flat)).collect())
    # Each numbered record (copies included) carries the genre ids of its own list.
    position_of = {r["id"]: (r["load_id"], r["pos"]) for r in numbered}
    fields_at = {(l, p): f for l, p, f in recs}
    got_sets = {}
    for m, g in gb:
        got_sets.setdefault(m, set()).add(g)
    for media_id, (l, p) in position_of.items():
        text = fields_at[(l, p)].get("Genre")
        want = {genres[g] for g in text.split(", ")} if text is not None else set()
        assert got_sets.get(media_id, set()) == want
    assert len(gb) == len(set(gb))
    distinct_per_record = sum(len(set(f["Genre"].split(", "))) for _, _, f in recs if f.get("Genre") is not None)
    assert len(gb) == distinct_per_record


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(recs=catalogues())
def test_mart_rows_equal_fanout_and_genre_counts_equal_bridge(spark, recs):
    flat = flatten_records(records_from(spark, recs))
    num = number_records(flat)
    dirs, certs = silver.directors_dimension(flat), silver.certificates_dimension(flat)
    genres, stars = silver.genres_dimension(flat), silver.stars_dimension(flat)
    fact = silver.fact_table(num, certs, dirs)
    gb, sb = silver.genre_bridge(num, genres), silver.star_bridge(num, stars)
    fan = gold.mart_fanout(fact, gb, sb)
    mart = gold.flat_mart(fact, gb, sb, genres, stars, dirs, certs)
    assert mart.count() == (fan.agg({"mart_rows": "sum"}).first()[0] or 0)
    gm = gold.genre_metrics(fact, gb, genres)
    assert (gm.agg({"genre_count_in_dataset": "sum"}).first()[0] or 0) == gb.count()
