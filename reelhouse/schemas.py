"""Field lists and table schemas of the catalogue model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of one raw feed record, in the feed's order.
RECORD_FIELDS: tuple[str, ...] = (
    "rank",
    "Series_Title",
    "Released_Year",
    "Poster_Link",
    "Certificate",
    "Runtime",
    "Genre",
    "Viewer_Rating",
    "Overview",
    "Meta_score",
    "Director",
    "Star1",
    "Star2",
    "Star3",
    "Star4",
    "No_of_Votes",
    "Gross",
)

STAR_FIELDS: tuple[str, ...] = ("Star1", "Star2", "Star3", "Star4")

# Every record field is read as nullable text so that one odd value cannot
# change a column's type.
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), True),
        T.StructField("pos", T.LongType(), True),
        T.StructField("result", RECORD_SCHEMA, True),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("row_count", T.IntegerType(), True),
    ]
)

# Silver fact columns and their stored types.
FACT_TYPES: tuple[tuple[str, str], ...] = (
    ("id", "int"),
    ("rank", "int"),
    ("title", "string"),
    ("released_year", "int"),
    ("poster_link", "string"),
    ("certificate_id", "int"),
    ("runtime_minutes", "int"),
    ("viewer_rating", "decimal(2,1)"),
    ("overview", "string"),
    ("meta_score", "int"),
    ("director_id", "int"),
    ("no_of_votes", "int"),
    ("gross_revenue_usd", "int"),
)

# The same fact with revenue of any size.
WIDE_FACT_TYPES: tuple[tuple[str, str], ...] = tuple(
    (c, "bigint" if c == "gross_revenue_usd" else t) for c, t in FACT_TYPES
)

# Gold flat mart columns, in published order (ids keep the fact's id type).
MART_COLUMNS: tuple[str, ...] = (
    "id",
    "rank",
    "title",
    "released_year",
    "poster_link",
    "certificate",
    "runtime_minutes",
    "genre",
    "viewer_rating",
    "overview",
    "meta_score",
    "director",
    "star",
    "no_of_votes",
    "gross_revenue_usd",
    "median_gross_revenue_usd",
    "gross_given",
)


# Declared types of the stored tables, by layer. Keys and references are
# checked by ``reelhouse.plans.checks`` and the stage checks of each job.
TABLE_SPECS: dict[str, dict[str, str]] = {
    "bronze": {
        "ingestion_metadata": "load_id bigint, source string, loaded_at timestamp, row_count int",
    },
    "silver": {
        "directors": "id int, director string",
        "certificates": "id int, certificate string",
        "stars": "id int, star string",
        "genres": "id int, genre string",
        "ranked_media": ", ".join(f"{c} {t}" for c, t in FACT_TYPES),
        "media_stars": "media_id int, star_id int",
        "media_genres": "media_id int, genre_id int",
    },
    "gold": {
        "media_flat_mart": (
            "id int, rank int, title string, released_year int, poster_link string, certificate string, "
            "runtime_minutes int, genre string, viewer_rating decimal(2,1), overview string, meta_score int, "
            "director string, star string, no_of_votes int, gross_revenue_usd int, "
            "median_gross_revenue_usd double, gross_given boolean"
        ),
        "directors": "id int, director string",
        "director_metrics": "director_id int, mean_gross_revenue_usd int, mean_viewer_rating decimal(2,1), mean_meta_score int",
        "genre_metrics": (
            "genre_id int, genre string, mean_runtime_minutes int, total_gross_revenue_usd bigint, "
            "median_viewer_rating decimal(2,1), median_meta_score int, total_votes bigint, genre_count_in_dataset int"
        ),
    },
}


def table_schema(layer: str, table: str) -> T.StructType:
    """The declared schema of a stored table (needs an active session to parse)."""
    return T.StructType.fromDDL(TABLE_SPECS[layer][table])
