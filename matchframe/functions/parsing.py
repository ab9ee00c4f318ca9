"""Column parsers for landed text: scores, attendance, kickoff times, xG."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score separators in the order they are tried: en dash, hyphen, em dash.
SCORE_SEPARATORS = ("–", "-", "—")
_INTEGER = r"(?U)^\s*([+-]?\d+)\s*$"


def score_goals(score: Column) -> tuple[Column, Column]:
    """(home, away) goals from score text, both null unless both parse.

    The first separator that splits the text into exactly two parts is
    used; both parts must be integers once outer white space is removed.
    """
    parts = None
    for sep in SCORE_SEPARATORS:
        split = F.split(score, re.escape(sep))
        chosen = F.when(F.size(split) == 2, split)
        parts = chosen if parts is None else F.coalesce(parts, chosen)
    left, right = parts[0], parts[1]
    ok = left.rlike(_INTEGER) & right.rlike(_INTEGER)

    def goals(part: Column) -> Column:
        return F.when(ok, F.regexp_extract(part, _INTEGER, 1).try_cast("int"))

    return goals(left), goals(right)


def attendance(text: Column) -> Column:
    """Crowd count: commas and outer white space removed, then all digits."""
    cleaned = F.regexp_replace(F.regexp_replace(text, ",", ""), r"(?U)^\s+|\s+$", "")
    return F.when(cleaned.rlike(r"(?U)^\d+$"), cleaned.try_cast("int"))


def kickoff_utc(text: Column) -> Column:
    """ISO 8601 date-time with offset, or a bare date (midnight), as a UTC
    instant; anything without a full date, or otherwise unparsable, gives null."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def page_date(text: Column) -> Column:
    """A results-page date ``YYYY-MM-DD`` at midnight UTC, else null."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))


def side_xg(stats: Column, team_id: Column, stat_type: str = "expected_goals") -> Column:
    """xG of one side from a fixture's statistics array.

    Among entries of that team's elements whose lower-cased type is
    ``stat_type``, the last (element order, then entry order) wins, even
    when its value is null; non-numeric text gives null.
    """
    mine = F.filter(stats, lambda s: s["team_id"] == team_id)
    entries = F.flatten(F.transform(
        mine, lambda s: F.filter(s["statistics"], lambda e: F.lower(e["type"]) == stat_type)))
    last = F.try_element_at(entries, F.lit(-1))
    return last["value"].try_cast("double")
