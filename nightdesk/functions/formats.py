"""Print formats: shares, counts, electoral votes, times, stamps and colours.

All are ``Column -> Column`` expressions that run inside generated code.
Values stay numeric until these last projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pct_whole(fraction) -> Column:
    """A 0-1 share as a whole percent, ties to even: 0.125 -> ``12%``, 0.375 -> ``38%``."""
    f = _c(fraction)
    return F.when(f.isNotNull(), F.concat(F.rint(f * 100).cast("long").cast("string"), F.lit("%")))


def pct_topline(fraction) -> Column:
    """A 0-1 share with one decimal, ties to even; below 1 prints ``0%`` and 100 prints ``100%``."""
    r = F.bround(_c(fraction) * 100, 1)
    return (
        F.when(r.isNull(), F.lit(None))
        .when(r < 1, F.lit("0%"))
        .when(r == 100, F.lit("100%"))
        .otherwise(F.concat(F.format_string("%.1f", r), F.lit("%")))
    )


def count_text(n) -> Column:
    """A count with thousands separators: 1234567 -> ``1,234,567``."""
    return F.format_number(_c(n), 0)


def electoral_text(n) -> Column:
    """Electoral votes won; 0 (or nothing) prints ``-``."""
    e = _c(n)
    return F.when(e.isNull() | (e == 0), F.lit("-")).otherwise(e.cast("string"))


def reporting_fraction(reporting, total) -> Column:
    """Precincts reporting over total, rounded half-up to two decimals; null when total is 0 or null.

    The division is done in decimals so that 3/40 gives 0.08, as it would on
    paper, instead of inheriting the binary error of 0.075.
    """
    r, t = _c(reporting), _c(total)
    exact = F.try_divide(r.cast("decimal(20,0)"), F.when(t != 0, t).cast("decimal(20,0)"))
    return F.round(exact, 2).cast("double")


def precinct_line(reporting, total) -> Column:
    """``1,234 of 4,110 precincts (30%)``; null when the total is 0 or a count is missing.

    The share is ``100 * r / t`` evaluated left to right and rounded half to
    even, so 3 of 40 prints 8%.
    """
    r, t = _c(reporting), _c(total)
    share = F.rint(F.try_divide(F.lit(100.0) * r.cast("double"), t.cast("double"))).cast("long")
    return F.when(
        r.isNotNull() & t.isNotNull() & (t != 0),
        F.format_string("%s of %s precincts (%d%%)", count_text(r), count_text(t), share),
    )


def wall_clock(ts, zone: str) -> Column:
    """A timestamp whose rendering in the session zone shows ``ts``'s wall clock in ``zone``.

    This keeps labels correct whatever the session time zone is.
    """
    return F.to_utc_timestamp(F.from_utc_timestamp(_c(ts), zone), F.current_timezone())


def local_time_label(ts, zone: str = "America/Chicago") -> Column:
    """``Nov  3, 09:05 PM``: month, space-padded day, 12-hour clock; seconds dropped."""
    w = wall_clock(ts, zone)
    return F.concat(
        F.date_format(w, "MMM"),
        F.lit(" "),
        F.lpad(F.dayofmonth(w).cast("string"), 2, " "),
        F.lit(", "),
        F.date_format(w, "hh:mm a"),
    )


# Stamp styles used to name published versions, bundles and listings.
STAMP_FORMATS = {
    "compact": "yyyyMMddHHmmss",
    "iso": "yyyy-MM-dd'T'HH:mm:ss",
    "bundle": "yyyyMMdd-HH-mm",
    "listing": "MMddyy_HHmm",
}


def version_stamp(ts, style: str = "compact", zone: str = "UTC") -> Column:
    """A text stamp of a time in ``zone`` (seconds truncated) in one of ``STAMP_FORMATS``."""
    return F.date_format(wall_clock(ts, zone), STAMP_FORMATS[style])


def fill_color(category, palette: dict[str, str], default: str) -> Column:
    """Map a category to a hex colour, with a default for anything not listed."""
    cat = _c(category)
    expr = None
    for key, colour in palette.items():
        expr = (F.when(cat == key, F.lit(colour)) if expr is None else expr.when(cat == key, F.lit(colour)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
