"""Small made-up catalogues built inside the tests (all titles and names are invented)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.schemas import RECORD_FIELDS, RECORD_SCHEMA

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("result", RECORD_SCHEMA),
    ]
)

# Six invented records: title, year, certificate, runtime, genre, rating,
# score, director, four stars, votes, revenue.
GOLDEN = [
    ("Harbor", "1994", "A", "142 min", "Drama", "9.3", "80", "Dir X", "Ann", "Bo", "Cy", "Di", "1000", "1,000"),
    ("Echo", "2013", "U", "161 min", "Crime, Drama", "8.2", "85", "Dir X", "Bo", "Eve", "Eve", None, "2000", "2,003"),
    ("Echo", "2015", None, "163 min", "Crime, Drama, Thriller", "8.1", None, "Dir Y", "Fay", "Ann", "Gus", "Hal", "300", None),
    ("Orbit", "PG", "U", None, "Action, Action", "7.6", "77", "Dir Y", "Ann", None, None, None, "400", "900,000,000"),
    ("Tide", "2001", "A", "90 min", "Action", "7.7", "78", "Dir Z", None, None, None, None, "50", "2,000,000,000"),
    ("Quiet", "1960", "Passed", "68 min", "Drama, Thriller", "8.0", None, "Dir W", "Di", "Cy", "Bo", "Ivy", None, None),
]


def record(pos: int, **fields) -> dict:
    r = {f: None for f in RECORD_FIELDS}
    r["rank"] = str(pos + 1)
    r.update(fields)
    return r


def golden_records(spark: SparkSession, load_id: int = 1) -> DataFrame:
    rows = []
    for pos, (title, year, cert, runtime, genre, rating, score, director, s1, s2, s3, s4, votes, gross) in enumerate(GOLDEN):
        r = record(
            pos,
            Series_Title=title,
            Released_Year=year,
            Poster_Link=f"poster/{pos}.jpg",
            Certificate=cert,
            Runtime=runtime,
            Genre=genre,
            Viewer_Rating=rating,
            Overview=f"overview {pos}",
            Meta_score=score,
            Director=director,
            Star1=s1,
            Star2=s2,
            Star3=s3,
            Star4=s4,
            No_of_Votes=votes,
            Gross=gross,
        )
        rows.append((load_id, pos, tuple(r[f] for f in RECORD_FIELDS)))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def records_from(spark: SparkSession, recs: list[tuple[int, int, dict]]) -> DataFrame:
    """Bronze rows from ``(load_id, pos, fields)`` triples."""
    rows = [(l, p, tuple(r.get(f) for f in RECORD_FIELDS)) for l, p, r in recs]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
