"""Local date-time text in ISO form, as the ingest service writes and reads it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then 'T' or one space, then HH:mm with optional :ss and a fraction of up to 9 digits.
ISO_LOCAL_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?\z"



def parse_iso_local(text: Column) -> Column:
    """timestamp_ntz of an ISO local date-time text, fraction truncated to microseconds;
    null when the text is not one (wrong shape or an impossible date or time).

    Every part of a text of that shape has its place, so one match of the pattern is enough."""
    norm = F.concat(
        F.substring(text, 1, 10),
        F.lit(" "),
        F.substring(text, 12, 5),
        F.when(F.length(text) > 16, F.substring(text, 17, 10)).otherwise(F.lit(":00")),
    )
    return F.when(text.rlike(ISO_LOCAL_PATTERN), norm.try_cast("timestamp_ntz"))


def iso_local_text(ts: Column) -> Column:
    """Java LocalDateTime text: yyyy-MM-ddTHH:mm, then :ss unless seconds and fraction are
    zero, then the fraction when non-zero, in 3 digits for whole milliseconds, else 6."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    ss = F.date_format(ts, "ss")
    frac = F.date_format(ts, "SSSSSS")
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when((ss == "00") & (frac == "000000"), base)
        .when(frac == "000000", F.concat(base, F.lit(":"), ss))
        .when(F.substring(frac, 4, 3) == "000", F.concat(base, F.lit(":"), ss, F.lit("."), F.substring(frac, 1, 3)))
        .otherwise(F.concat(base, F.lit(":"), ss, F.lit("."), frac))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp_ntz read as UTC, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp_ntz read as UTC, microseconds dropped."""
    return F.floor(epoch_micros(ts) / F.lit(1000)).cast("bigint")
