"""Fixed label tables used by the normalization jobs, and a map-lookup helper."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audience rating code -> label, as the catalog's rating dimension describes them.
RATING_LABELS = {
    "G": "General Audiences",
    "PG": "Parental Guidance",
    "PG-13": "Parents Cautioned",
    "R": "Restricted",
    "NC-17": "Adults Only",
    "TV-Y": "All Children",
    "TV-Y7": "Older Children",
    "TV-G": "General Audience",
    "TV-PG": "Parental Guidance",
    "TV-14": "Parents Strongly Cautioned",
    "TV-MA": "Mature Audience",
    "NR": "Not Rated",
    "UR": "Unrated",
}
RATING_FALLBACK = "Sin descripción"

# Content type labels: 'Movie' is a film, every other type a TV series.
MOVIE_TYPE = "Movie"
MOVIE_LABEL = "Película"
SERIES_LABEL = "Serie de TV"


def label_lookup(c: Column | str, labels: dict[str, str], default: str) -> Column:
    """Label a code from a fixed map, falling back to a default for unknown codes."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))


def type_label(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == MOVIE_TYPE, F.lit(MOVIE_LABEL)).otherwise(F.lit(SERIES_LABEL))
