"""Event-time text to instants, with an explicit shape check.

Accepted text is ``YYYY-MM-DDTHH:MM:SS``, optionally with a fraction of 1 to 6
digits and optionally ending in ``Z`` or a ``+HH:MM``/``-HH:MM`` offset. No
offset means UTC. The offset is always made explicit before parsing, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """TIMESTAMP for well-formed ISO-8601 text, else null."""
    explicit = (
        F.when(text.endswith("Z"), F.regexp_replace(text, r"Z$", "+00:00"))
        .when(text.rlike(r"[+-]\d{2}:\d{2}$"), text)
        .otherwise(F.concat(text, F.lit("+00:00")))
    )
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(explicit, F.lit(_ISO_FORMAT)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds and an explicit +00:00 offset."""
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1_000_000))
    seconds = ((micros - fraction) / F.lit(1_000_000)).cast("decimal(18,6)")
    # Timestamps without a zone have no daylight-saving gaps, whatever the session's zone.
    wall_clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    text = F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(text, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"), F.lit("+00:00"))
