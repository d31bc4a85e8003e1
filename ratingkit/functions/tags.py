"""Parsing of tag sets such as ``Comedy|Drama`` into arrays of tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's marker for a movie without tags, and the tag separator.
NO_TAGS_MARKER = "(no genres listed)"
TAG_SEPARATOR = r"\|"


def tag_array(genres: Column | str) -> Column:
    """The distinct tags of a tag set, in first-seen order.

    Pieces are split on ``|`` and trimmed of white space; empty pieces and
    the no-tags marker are dropped. Case is kept, so ``drama`` and ``Drama``
    are different tags. A null tag set gives an empty array.
    """
    col = F.col(genres) if isinstance(genres, str) else genres
    pieces = F.transform(F.split(col, TAG_SEPARATOR),
                         lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    kept = F.filter(pieces, lambda p: (p != F.lit("")) & (p != F.lit(NO_TAGS_MARKER)))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))
