"""Parse and validate raw lines of landed CSV drop files.

Landed files arrive as rows of ``landing_lines`` (file_name, line_no, line),
one per text line, named ``<feed>_<batch>.csv``. Parsing is expression-only
(split, regex, try-casts), so lines are processed where they are read, with
no shuffle and no Python in the task.

Rules shared by every feed:
  * skipped: blank lines (empty or only spaces), line 1 of each file, and
    lines equal to the feed's declared header;
  * fields split at commas outside double quotes; a quoted field loses its
    quotes and a doubled quote inside stands for one;
  * fields bind by position; missing fields are null, extra fields ignored,
    an empty field is null;
  * dates are ``yyyy-MM-dd`` and real; timestamps are ``yyyy-MM-dd HH:mm:ss``
    with an optional fraction of seconds, read as UTC; numbers are an
    optional sign, digits and an optional decimal fraction. Anything else is
    null and the row is kept; strings keep their blanks and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.sources.schemas import FEED_SCHEMAS

# One field after its comma: any run of quoted chunks ("..."; an unclosed
# quote runs to the end of the line) and characters other than quotes and
# commas. The line gets a leading comma so that every field, the first
# included, is matched together with its delimiter: fields come out left to
# right in one linear pass (possessive quantifiers never backtrack).
_FIELD = r',((?:"[^"]*+"|"[^"]*+$|[^",]++)*+)'
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]+)?)$"
_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]+)?$"


def declared_header(feed: str) -> str:
    """The header line a feed's files are written with."""
    return ",".join(f.name for f in FEED_SCHEMAS[feed].fields)


def feed_of(file_name: Column) -> Column:
    """Feed name: the file name up to, not including, its last underscore."""
    return F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)


def raw_fields(line: Column) -> Column:
    """Fields of a line as stored (quotes still on), split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble inner quotes; empty becomes null."""
    quoted = F.regexp_like(field, F.lit(r'^"(?s:.*)"$'))
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_date(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(_DATE)), F.try_to_date(text, "yyyy-MM-dd"))


def parse_timestamp(text: Column) -> Column:
    """A UTC timestamp from ``yyyy-MM-dd HH:mm:ss[.fraction]``, independent of the session zone."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP, i)

    secs = part(6).try_cast("decimal(16,6)")
    made = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                part(4).cast("int"), part(5).cast("int"), secs, F.lit("UTC"))
    return F.when(F.regexp_like(text, F.lit(_TIMESTAMP)), made)


def parse_number(text: Column, dtype: T.DataType) -> Column:
    return F.when(F.regexp_like(text, F.lit(_NUMBER)), text.try_cast(dtype))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_number(text, dtype)
    return text


def _well_formed(text: Column, dtype: T.DataType) -> Column:
    """Empty, or a value that parses under the feed's rules."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return text.isNull() | _typed(text, dtype).isNotNull()


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not blank, not line 1, not equal to the feed's header."""
    feed = feed_of(F.col("file_name"))
    header = F.lit(None).cast("string")
    for name in FEED_SCHEMAS:
        header = F.when(feed == name, F.lit(declared_header(name))).otherwise(header)
    return (lines.withColumn("feed", feed)
            .where(~F.regexp_like(F.col("line"), F.lit(r"^ *$")) & (F.col("line_no") != 1)
                   & ~F.coalesce(F.col("line") == header, F.lit(False))))


def _with_values(d: DataFrame) -> DataFrame:
    """Add ``_fields`` (raw split) and ``_vals`` (unquoted, empty as null), computed once per line."""
    d = d.withColumn("_fields", raw_fields(F.col("line")))
    return d.withColumn("_vals", F.transform("_fields", unquote))


def _failure(feed: str) -> Column:
    """First failing check of a data line of ``feed`` (null when the line is valid)."""
    schema = FEED_SCHEMAS[feed]
    values_ok = F.lit(True)
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, T.StringType):
            values_ok = values_ok & _well_formed(F.get(F.col("_vals"), i), f.dataType)
    return (F.when(F.size("_fields") != len(schema.fields), F.lit("field_count"))
            .when(F.get(F.col("_vals"), 0).isNull(), F.lit("missing_key"))
            .when(~values_ok, F.lit("bad_value")))


def parse_feed(lines: DataFrame, feed: str, valid_only: bool = False) -> DataFrame:
    """Typed rows of one feed: file_name, line_no and the feed's declared columns.

    With ``valid_only`` the lines that fail validation are left out; the check
    runs on the same parsed fields, so no join is needed.
    """
    schema = FEED_SCHEMAS[feed]
    mine = _with_values(data_lines(lines.where(feed_of(F.col("file_name")) == feed)))
    if valid_only:
        mine = mine.where(_failure(feed).isNull())
    cols = [_typed(F.get(F.col("_vals"), i), f.dataType).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return mine.select("file_name", "line_no", *cols)


def validate(lines: DataFrame) -> DataFrame:
    """One row per data line of every feed: feed, field_count, valid and the first failing check.

    Checks, in order: 'field_count' (the feed's declared width), 'missing_key'
    (an empty first field), 'bad_value' (a malformed date, timestamp or
    number). Lines of unknown feeds fail the width check.
    """
    d = _with_values(data_lines(lines))
    reason = F.lit("field_count")
    for name in FEED_SCHEMAS:
        reason = F.when(F.col("feed") == name, _failure(name)).otherwise(reason)
    return d.select("file_name", "line_no", "feed", F.size("_fields").cast("int").alias("field_count"),
                    reason.isNull().alias("valid"), reason.alias("reason"), "line")


def route(lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Split landed lines into (validation rows, typed valid rows per feed, quarantine rows).

    Every output is a projection of the same lines: nothing is shuffled.
    """
    checked = validate(lines)
    typed = {feed: parse_feed(lines, feed, valid_only=True) for feed in FEED_SCHEMAS}
    quarantine = checked.where(~F.col("valid")).select("file_name", "line_no", "feed", "line", "reason")
    return checked.drop("line"), typed, quarantine


def line_counts(checked: DataFrame) -> DataFrame:
    """Per file: valid and quarantined line counts."""
    return checked.groupBy("file_name").agg(
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("quarantined_lines"))
