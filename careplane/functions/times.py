"""ISO-8601 time texts as UTC instants, and zone-independent calendar parts.

FHIR times carry their own offset (``Z``, ``-05:00``, ...). Texts without one
(date-only, partial ``YYYY`` / ``YYYY-MM``, or a time without offset) are read
as UTC, never in the session zone. A leap second (``23:59:60``) rolls into the
next minute. A present text that is not a valid time fails the job, so bad
data is never silently turned into NULL.

Calendar parts (day, month, year) are computed from epoch microseconds, so the
same data gives the same days whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DATE_PATTERN = "^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"
TIME_PATTERN = ("^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
                "(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$")


def _normalised(text: Column) -> Column:
    """The text in a form Spark casts with an explicit zone, a leap second folded to :59.

    Pass a column reference, not a large expression: the text is used several times.
    """
    size = F.length(text)
    tail = F.substr(text, size - 5, F.lit(6))
    has_offset = text.endswith("Z") | tail.rlike(r"^[+-]\d{2}:\d{2}$")
    leap_folded = F.when(is_leap_second(text), F.concat(
        F.substr(text, F.lit(1), F.lit(17)), F.lit("59"), F.substr(text, F.lit(20))
    )).otherwise(text)
    return (
        F.when(size == 4, F.concat(text, F.lit("-01-01T00:00:00Z")))
        .when(size == 7, F.concat(text, F.lit("-01T00:00:00Z")))
        .when(size == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_offset, leap_folded)
        .otherwise(F.concat(leap_folded, F.lit("Z")))
    )


def is_leap_second(text: Column) -> Column:
    """True for a time text whose seconds field is 60."""
    return (F.substr(text, F.lit(11), F.lit(1)) == "T") & (F.substr(text, F.lit(17), F.lit(3)) == ":60")


def _fail_unless_null(text: Column, what: str, kind: str) -> Column:
    failure = F.raise_error(F.concat(F.lit(f"not a valid ISO-8601 {what}: "), text))
    return F.when(text.isNotNull(), failure).cast(kind)


def _iso_instant_sql(name: str, what: str) -> str:
    t = f"`{name}`"
    leap = f"(substr({t}, 11, 1) = 'T' AND substr({t}, 17, 3) = ':60')"
    folded = f"CASE WHEN {leap} THEN concat(substr({t}, 1, 17), '59', substr({t}, 20)) ELSE {t} END"
    offset = f"(endswith({t}, 'Z') OR substr({t}, length({t}) - 5, 6) RLIKE '^[+-][0-9]{{2}}:[0-9]{{2}}$')"
    normalised = (f"CASE WHEN length({t}) = 4 THEN concat({t}, '-01-01T00:00:00Z') "
                  f"WHEN length({t}) = 7 THEN concat({t}, '-01T00:00:00Z') "
                  f"WHEN length({t}) = 10 THEN concat({t}, 'T00:00:00Z') "
                  f"WHEN {offset} THEN {folded} ELSE concat({folded}, 'Z') END")
    extra = f"CASE WHEN {leap} THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END"
    message = f"concat('not a valid ISO-8601 {what}: ', {t})"
    failure = f"CAST(CASE WHEN {t} IS NOT NULL THEN raise_error({message}) END AS TIMESTAMP)"
    return f"coalesce(CASE WHEN {t} RLIKE '{TIME_PATTERN}' THEN try_to_timestamp({normalised}) + {extra} END, {failure})"


def iso_instant(text: Column | str, what: str = "time") -> Column:
    """ISO-8601 text to a TIMESTAMP instant; NULL for NULL; error for any other bad text.

    Give ``text`` as a column name (one SQL expression, built in one JVM call)
    or as a column reference; it is used several times, so not a large expression.
    """
    if isinstance(text, str):
        return F.expr(_iso_instant_sql(text, what))
    extra = F.when(is_leap_second(text), F.expr("INTERVAL 1 SECOND")).otherwise(F.expr("INTERVAL 0 SECOND"))
    parsed = F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(_normalised(text)) + extra)
    return F.coalesce(parsed, _fail_unless_null(text, what, "timestamp"))


def iso_date(text: Column | str, what: str = "date") -> Column:
    """ISO-8601 date text (possibly partial, padded to the first month/day) to DATE."""
    if isinstance(text, str):
        t = f"`{text}`"
        return F.expr(f"coalesce(try_to_date(CASE WHEN NOT {t} RLIKE '{DATE_PATTERN}' THEN NULL WHEN length({t}) = 4 THEN concat({t}, '-01-01') "
                      f"WHEN length({t}) = 7 THEN concat({t}, '-01') ELSE {t} END), "
                      f"CAST(CASE WHEN {t} IS NOT NULL THEN raise_error(concat('not a valid ISO-8601 {what}: ', {t})) "
                      f"END AS DATE))")
    size = F.length(text)
    padded = (F.when(size == 4, F.concat(text, F.lit("-01-01")))
              .when(size == 7, F.concat(text, F.lit("-01")))
              .otherwise(text))
    return F.coalesce(F.when(text.rlike(DATE_PATTERN), F.try_to_date(padded)), _fail_unless_null(text, what, "date"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant as seen in ``zone`` (an IANA name), whatever the session zone.

    ``from_utc_timestamp`` shifts the instant's epoch value by the zone's offset
    at that instant; the date of the shifted value is the local date.
    """
    if zone == "UTC":
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(ts, zone))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def source_local_day(text: Column) -> Column:
    """The day as written in the source: the text before the first 'T' (all of it if none)."""
    return F.substring_index(text, "T", 1)
