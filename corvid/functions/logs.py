"""Common log format parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host - - [time zone] "METHOD path HTTP/d.d" status bytes, matched as a whole line.
# Groups: 1 host, 2 time, 3 path, 4 bytes.
ACCESS_LINE = r'^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)\z'

# dd/Mon/yyyy:HH:mm:ss with one- or two-digit day and clock fields.
# Groups: 1 day, 2 month name, 3 year, 4 hour, 5 minute, 6 second.
LOG_TIME = r"^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# English month abbreviations in calendar order (matched without regard to case).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def log_time(text: Column) -> Column:
    """Wall-clock timestamp (no zone) of a ``dd/Mon/yyyy:HH:mm:ss`` string.

    Built from its fields, so the result never depends on the session time zone;
    impossible dates such as 31/Feb give null instead of failing the job.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, LOG_TIME, i)

    month = F.try_element_at(
        F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))]),
        F.lower(part(2)),
    )
    second = part(6).try_cast("int")
    ok = text.rlike(LOG_TIME) & (second < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part(3).try_cast("int"), month, part(1).try_cast("int"),
            part(4).try_cast("int"), part(5).try_cast("int"), second,
        ),
    )
