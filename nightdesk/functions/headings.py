"""Classifiers and heading parsers for seat names, candidates and questions.

State-feed seat names carry the office, the place and the number of open
seats, e.g. ``Council Member At-Large (Lakeview) (Elect 2)``.  These
expressions turn them into the headings and labels printed in listings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Office groups for state-feed seat names: (test, pattern, group), first match wins.
OFFICE_RULES = [
    ("equals", "U.S. Senator", "U.S. Senate"),
    ("contains", "U.S. Representative", "U.S. House"),
    ("contains", "State Representative", "State House"),
    ("contains", "State Senator", "State Senate"),
    ("contains", "QUESTION", "Question"),
]
OFFICE_DEFAULT = "Local"


def office_class(seat, rules=None, default: str = OFFICE_DEFAULT) -> Column:
    """Office group of a seat name by the first matching rule (case-sensitive)."""
    s = _c(seat)
    expr = None
    for test, pattern, group in rules or OFFICE_RULES:
        cond = (s == pattern) if test == "equals" else s.contains(pattern)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(default))


def party_suffix(party) -> Column:
    """Party suffix of the general listings: `` - D``, `` - R``, `` - <party>``, or nothing."""
    p = _c(party)
    return (
        F.when(p.isNull() | p.isin("WI", "NP"), F.lit(""))
        .when(p.isin("DFL", "Dem"), F.lit(" - D"))
        .when(p.isin("R", "GOP"), F.lit(" - R"))
        .otherwise(F.concat(F.lit(" - "), p))
    )


def party_letter(party) -> Column:
    """Party letter of the primary listings: D for DFL or Dem, R for R or GOP, else unchanged."""
    p = _c(party)
    return F.when(p.isin("DFL", "Dem"), F.lit("D")).when(p.isin("R", "GOP"), F.lit("R")).otherwise(p)


def display_name(full_name) -> Column:
    """Ballot answers print as ``Yes`` / ``No``; names are kept as written."""
    n = _c(full_name)
    return F.when(n == "YES", F.lit("Yes")).when(n == "NO", F.lit("No")).otherwise(n)


def candidate_label(full_name, incumbent, party) -> Column:
    """Name, `` (i)`` for a sitting incumbent (the feed's text ``True``), then the party suffix."""
    inc = F.when(_c(incumbent) == "True", F.lit(" (i)")).otherwise(F.lit(""))
    return F.concat(display_name(full_name), inc, party_suffix(party))


DISTRICT_PATTERN = r"(District) (\d+)([A-z]*)"


def district_parts(seat) -> Column:
    """Struct ``(label, num, suffix)`` from the first ``District <digits><letters>`` in a seat name.

    Without a match the label is the seat name and the other two are null.
    """
    s = _c(seat)
    hit = s.rlike(DISTRICT_PATTERN)
    return F.struct(
        F.when(hit, F.regexp_extract(s, DISTRICT_PATTERN, 0)).otherwise(s).alias("label"),
        F.when(hit, F.regexp_extract(s, DISTRICT_PATTERN, 2).try_cast("int")).alias("num"),
        F.when(hit, F.regexp_extract(s, DISTRICT_PATTERN, 3)).alias("suffix"),
    )


def legislative_heading(seat, statewide) -> Column:
    """The seat name for statewide races, else ``District <x>`` after the last `` District ``."""
    s = _c(seat)
    return (
        F.when(_c(statewide), s)
        .when(s.contains(" District "), F.concat(F.lit("District "), F.substring_index(s, " District ", -1)))
        .otherwise(s)
    )


def county_subhead(seat) -> Column:
    """Upper-cased county seat without ``COUNTY `` and with the soil district shortened."""
    up = F.replace(F.upper(_c(seat)), F.lit("COUNTY "), F.lit(""))
    return F.replace(up, F.lit("SOIL AND WATER SUPERVISOR DISTRICT"), F.lit("SOIL AND WATER SUPERVISOR"))


def county_heading(county_name) -> Column:
    return F.concat(F.upper(_c(county_name)), F.lit(" COUNTY"))


def seat_part(seat) -> Column:
    """The office part of a local seat name: text before the first `` (``."""
    s = _c(seat)
    return F.when(s.contains(" ("), F.substring_index(s, " (", 1)).otherwise(s)


def open_seats(seat) -> Column:
    """``Open seats: n`` when the seat name ends in ``(Elect n)``, else empty."""
    n = F.regexp_extract(_c(seat), r"\(Elect (\d+)\)$", 1)
    return F.when(n != "", F.concat(F.lit("Open seats: "), n)).otherwise(F.lit(""))


def _squeeze(x: Column) -> Column:
    return F.trim(F.regexp_replace(x, " +", " "))


def city_subhead(seat) -> Column:
    """``COUNCIL MEMBER`` reads ``CITY COUNCIL``, ``SPECIAL ELECTION FOR`` reads ``SPECIAL: ``."""
    up = F.upper(seat_part(seat))
    up = F.replace(up, F.lit("COUNCIL MEMBER"), F.lit("CITY COUNCIL"))
    up = F.replace(up, F.lit("SPECIAL ELECTION FOR"), F.lit("SPECIAL: "))
    return _squeeze(up)


def school_subhead(seat) -> Column:
    """Board seat subhead: empty, ``AT LARGE``, ``SPECIAL`` or the remaining words upper-cased."""
    part = seat_part(seat)
    rest = F.replace(part, F.lit("School Board Member"), F.lit(""))
    rest = F.replace(rest, F.lit("Special Election for "), F.lit("SPECIAL:"))
    return (
        F.when(part == "School Board Member", F.lit(""))
        .when(part == "School Board Member at Large", F.lit("AT LARGE"))
        .when(part == "Special Election for School Board Member", F.lit("SPECIAL"))
        .otherwise(_squeeze(F.upper(rest)))
    )


def place_name(location_name) -> Column:
    """A city lookup name without its leading ``City of ``."""
    return F.regexp_replace(_c(location_name), r"^City of ", "")


COURT_PATTERN = r"^([A-Za-z ]+) - ([A-Za-z0-9 ]+) ([0-9]+)$"


def court_parts(seat) -> Column:
    """Struct ``(heading, subhead, seat_num)`` from ``<title> - <court> <n>``.

    Other names give the upper-cased name as heading and nulls.
    """
    s = _c(seat)
    hit = s.rlike(COURT_PATTERN)
    num = F.regexp_extract(s, COURT_PATTERN, 3).try_cast("int")
    return F.struct(
        F.when(hit, F.upper(F.regexp_extract(s, COURT_PATTERN, 2))).otherwise(F.upper(s)).alias("heading"),
        F.when(hit, F.concat(F.upper(F.regexp_extract(s, COURT_PATTERN, 1)), F.lit(" - SEAT "), num.cast("string"))).alias("subhead"),
        F.when(hit, num).alias("seat_num"),
    )


def question_text(question_num, body) -> Column:
    """``Question n: <body>`` with ``^`` restored to ``;`` and then ``&bull;`` to a bullet."""
    n = F.regexp_extract(_c(question_num), r"QUESTION (\d+)", 1)
    text = F.replace(F.replace(_c(body), F.lit("^"), F.lit(";")), F.lit("&bull;"), F.lit("•"))
    return F.when(n != "", F.concat(F.lit("Question "), n, F.lit(": "), text))


def composite_key(*cols, sep: str = "") -> Column:
    """Output key text: the parts joined, blanks as ``''`` (for display, never for joining)."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])
