"""CSV rating lines, ``user,item,rating``, as typed ratings.

A valid line has at least three comma-separated fields: two decimal integer ids of at least 1 and
a decimal rating with optional sign and fraction. Whitespace around a field is allowed and fields
after the third are ignored. Headers, blank lines, empty fields, id 0 and other separators are
quarantined. Repeated lines and repeated (user, item) pairs stay separate observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Java regex of a valid line; (?s) lets the ignored trailing fields hold any character.
_WS = "[ \\t\\n\\x0B\\f\\r]*"
RATING_LINE = f"(?s)^{_WS}([0-9]+){_WS},{_WS}([0-9]+){_WS},{_WS}([+-]?[0-9]+(?:\\.[0-9]+)?){_WS}(?:,.*)?$"
# Characters trimmed around a field: the six ASCII whitespace characters.
_TRIM = " \t\n\x0B\f\r"


def parse_rating_lines(lines: DataFrame, line_col: str = "line", fail: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(ratings, quarantine)``.

    ``ratings`` keeps the input columns except the line and adds ``user_id, item_id`` (bigint) and
    ``rating`` (double). ``quarantine`` holds the other lines unchanged. One regex match checks
    the layout; the fields are then cut with a plain split and trimmed, so the parse stays cheap
    even where Catalyst repeats it in a pushed-down filter. With ``fail`` the first bad line raises.
    """
    line = F.col(line_col)
    shaped = line.rlike(RATING_LINE)
    fields = F.split(line, ",", 4)

    def field(i: int) -> F.Column:
        return F.btrim(F.get(fields, i), F.lit(_TRIM))

    user = F.when(shaped, field(0).try_cast("long"))
    item = F.when(shaped, field(1).try_cast("long"))
    rating = F.when(shaped, field(2).try_cast("double"))
    tagged = (
        lines.withColumn("user_id", user)
        .withColumn("item_id", item)
        .withColumn("rating", rating)
        .withColumn(
            "_ok",
            F.coalesce((F.col("user_id") >= 1) & (F.col("item_id") >= 1) & F.col("rating").isNotNull(), F.lit(False)),
        )
    )
    if fail:
        # A filter stays in the plan whatever columns are read, so even a count meets the bad line.
        error = F.raise_error(F.concat(F.lit("malformed rating line: "), line)).cast("boolean")
        tagged = tagged.where(F.when(F.col("_ok"), True).otherwise(error))
        return tagged.drop("_ok", line_col), lines.where("false")
    ratings = tagged.where(F.col("_ok")).drop("_ok", line_col)
    quarantine = tagged.where(~F.col("_ok")).drop("_ok", "user_id", "item_id", "rating")
    return ratings, quarantine


def read_ratings(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Read headerless CSV rating files into ``user_id, item_id, rating``.

    ``on_malformed='fail'`` raises on the first line that is not a rating.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    ratings, _ = parse_rating_lines(lines, fail=on_malformed == "fail")
    return ratings.select("user_id", "item_id", "rating")
