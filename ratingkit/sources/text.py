"""Parsing of raw ``::``-separated rating and catalogue lines.

Each raw line is a row of ``(file_name, line_no, line)``; parsing happens in
column expressions, so it runs distributed inside whole-stage code
generation. Lines that do not parse are kept, with the reason, in a
quarantine frame instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.validation import as_long, as_star_rating, strip_one_cr, trimmed

FIELD_SEPARATOR = "::"
# Epoch seconds must give a timestamp between years 1 and 9999.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

RATING_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


# A star rating written as a decimal whose value is a multiple of 0.5 from
# 0.5 to 5: "4", "4.0", "4.50", "0.5" and ".5" qualify; "0", "5.5", "7",
# "-1" and "4,5" do not.
STAR_RATING_PATTERN = r"\+?(?:0*[1-4](?:\.(?:0*|50*))?|0*5(?:\.0*)?|0*\.50*)"
# A valid rating line: four '::'-separated fields, each trimmed of white
# space: integer user id, integer movie id, star rating, integer epoch seconds.
RATING_LINE_PATTERN = (r"^\s*([+-]?[0-9]+)\s*::\s*([+-]?[0-9]+)\s*::"
                       r"\s*(" + STAR_RATING_PATTERN + r")\s*::\s*([+-]?[0-9]+)\s*$")


def _rating_line_fields(lines: DataFrame) -> DataFrame:
    """Lines with the four captured fields typed (null where a field does not parse)."""
    text = lines.select("file_name", "line_no", "line", strip_one_cr(F.col("line")).alias("_s"))
    group = lambda i: F.regexp_extract(F.col("_s"), RATING_LINE_PATTERN, i)
    return text.select(
        "file_name", "line_no", "line", "_s",
        F.col("_s").rlike(RATING_LINE_PATTERN).alias("_shape"),
        group(1).try_cast("bigint").alias("user_id"),
        group(2).try_cast("bigint").alias("movie_id"),
        group(3).try_cast("double").alias("rating"),
        group(4).try_cast("bigint").alias("_epoch"))


def _is_valid_rating_line() -> Column:
    epoch = F.col("_epoch")
    return (F.col("_shape") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
            & (epoch >= EPOCH_MIN) & (epoch <= EPOCH_MAX))


def _rating_line_reason(parsed: DataFrame) -> Column:
    """Why a line is bad; computed only for the few lines that are."""
    parts = F.split(F.col("_s"), FIELD_SEPARATOR, -1)
    fields = [trimmed(_field(parts, i)) for i in range(1, 5)]
    return (F.when(trimmed(F.col("_s")) == "", "blank")
            .when(F.size(parts) != 4, "field count")
            .when(as_long(fields[0], trim=False).isNull(), "user_id")
            .when(as_long(fields[1], trim=False).isNull(), "movie_id")
            .when(as_star_rating(fields[2], trim=False).isNull(), "rating")
            .otherwise("rated_at"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame with fewer partitions than the cluster has cores.

    Parsing text costs far more per row than reading it, so a small input
    stored as one file is split before parsing; inputs that already have
    enough partitions are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, ``valid`` and, for bad lines, ``reason``."""
    parsed = _rating_line_fields(spread(lines))
    ok = F.coalesce(_is_valid_rating_line(), F.lit(False))
    return parsed.select(
        "file_name", "line_no", "line", "user_id", "movie_id", "rating",
        F.when(ok, F.timestamp_seconds("_epoch")).alias("rated_at"),
        ok.alias("valid"),
        F.when(~ok, _rating_line_reason(parsed)).alias("reason"))


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and quarantined lines from ``user::movie::rating::epoch`` text.

    A line, less one trailing carriage return, must have exactly four
    fields which, trimmed, are an integer user id, an integer movie id, a
    star rating (a multiple of 0.5 from 0.5 to 5) and integer epoch seconds.
    Repeated lines are kept as separate rows.

    One anchored pattern both checks the shape and captures the fields, so
    a line is matched a handful of times however Spark places the filter;
    the reason for rejecting a line is worked out only on rejected lines.
    """
    parsed = _rating_line_fields(spread(lines))
    ok = _is_valid_rating_line()
    valid = parsed.filter(ok).select(
        "file_name", "line_no", "user_id", "movie_id", "rating",
        F.timestamp_seconds("_epoch").alias("rated_at"))
    rejected = parsed.filter(~F.coalesce(ok, F.lit(False)))
    bad = rejected.select("file_name", "line_no", "line", _rating_line_reason(rejected).alias("reason"))
    return valid, bad


def parse_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalogue rows, quarantined lines and ids given on several lines.

    A line, less one trailing carriage return, splits at its first two
    ``::`` only: id, title and genres (later ``::`` stay in genres; missing
    pieces are empty). Title and genres are kept as written. Blank lines
    and lines whose trimmed id is not an integer are quarantined. For an id
    on several valid lines, the first by ``(file_name, line_no)`` wins; the
    minimum of a struct is a map-side combinable aggregate, so even an id
    repeated on many lines never gathers its lines in one task.
    """
    split = lines.select("file_name", "line_no", "line",
                         F.split(strip_one_cr(F.col("line")), FIELD_SEPARATOR, 3).alias("_p"))
    parsed = split.select(
        "file_name", "line_no", "line",
        as_long(_field(F.col("_p"), 1)).alias("movie_id"),
        F.coalesce(_field(F.col("_p"), 2), F.lit("")).alias("title"),
        F.coalesce(_field(F.col("_p"), 3), F.lit("")).alias("genres"),
        ((F.size("_p") == 1) & (trimmed(_field(F.col("_p"), 1)) == "")).alias("_blank"))
    reason = F.when(F.col("_blank"), "blank").when(F.col("movie_id").isNull(), "movie_id")
    marked = parsed.withColumn("reason", reason)
    good = marked.filter(F.col("reason").isNull())
    first = F.min(F.struct("file_name", "line_no", "title", "genres"))
    per_id = good.groupBy("movie_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("n_lines"))
    catalogue = per_id.select("movie_id", F.col("_f.title").alias("title"), F.col("_f.genres").alias("genres"))
    repeated = per_id.filter(F.col("n_lines") > 1).select(
        "movie_id", "n_lines", F.col("_f.file_name").alias("file_name"), F.col("_f.line_no").alias("line_no"))
    bad = marked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return catalogue, bad, repeated
