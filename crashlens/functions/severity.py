"""Casualty totals and severity rules.

Two families of rules exist and both are kept on purpose:

* the curated *category* (``Minor`` / ``Moderate`` / ``Severe``) on totals that
  add the persons count to the three category counts, so a person is counted
  twice when the categories are filled in;
* the analysis *labels* (``Fatality`` / ``Serious Injury`` / ``Minor Damage``)
  under three successively broader rules.

NULL counts are never replaced by 0: a comparison with NULL is not true, so a
NULL falls through to the ``otherwise`` branch of each rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.common import ColumnOrName, all_of, any_of, as_column, plus
from crashlens.schema import (
    FACTOR_COLUMNS,
    FATALITY,
    INJURED_COLUMNS,
    KILLED_COLUMNS,
    MINOR_DAMAGE,
    SERIOUS_INJURY,
    SEVERE_LABELS,
    UNSAFE_SPEED,
    VULNERABLE_COLUMNS,
)

PERSONS_INJURED = "number_of_persons_injured"
PERSONS_KILLED = "number_of_persons_killed"

# The three label rules, from narrowest to broadest; the last is the default.
RULES = ("persons", "any_injury", "any_casualty")


def total_injuries(mode: str = "all_columns") -> Column:
    """Injured people of a crash.

    ``all_columns`` (the curated definition) adds persons, pedestrians, cyclists
    and motorists, NULL if any is NULL. ``persons`` is the head count alone.
    """
    return plus(INJURED_COLUMNS) if mode == "all_columns" else F.col(PERSONS_INJURED)


def total_fatalities(mode: str = "all_columns") -> Column:
    """Killed people of a crash, by the same two definitions."""
    return plus(KILLED_COLUMNS) if mode == "all_columns" else F.col(PERSONS_KILLED)


def severity_category(injuries: ColumnOrName, fatalities: ColumnOrName) -> Column:
    """On injuries + fatalities: 0 Minor, at most 2 Moderate, else Severe.

    A NULL total is Severe, as the curated table has always stored it; so is one
    too large for an integer.
    """
    total = plus([injuries, fatalities])
    return (
        F.when(total == 0, "Minor").when(total <= 2, "Moderate").otherwise("Severe")
    )


def severity(rule: str = "any_casualty") -> Column:
    """Analysis label of a crash over the typed counts.

    * ``persons``: persons killed > 0 is a Fatality; persons injured > 0 with
      persons killed = 0 is a Serious Injury.
    * ``any_injury``: as above, but any of the four injured counts qualifies.
    * ``any_casualty``: any killed count > 0 is a Fatality; any injured count
      > 0 with all four killed counts = 0 is a Serious Injury.

    Everything else, NULL comparisons included, is Minor Damage.
    """
    killed = F.col(PERSONS_KILLED)
    if rule == "persons":
        fatal = killed > 0
        hurt = (F.col(PERSONS_INJURED) > 0) & (killed == 0)
    elif rule == "any_injury":
        fatal = killed > 0
        hurt = any_of([F.col(c) > 0 for c in INJURED_COLUMNS]) & (killed == 0)
    elif rule == "any_casualty":
        fatal = any_of([F.col(c) > 0 for c in KILLED_COLUMNS])
        hurt = any_of([F.col(c) > 0 for c in INJURED_COLUMNS]) & all_of(
            [F.col(c) == 0 for c in KILLED_COLUMNS]
        )
    else:
        raise ValueError(f"unknown severity rule {rule!r}; expected one of {RULES}")
    return F.when(fatal, FATALITY).when(hurt, SERIOUS_INJURY).otherwise(MINOR_DAMAGE)


def is_severe(label: ColumnOrName) -> Column:
    """True for the Fatality and Serious Injury labels."""
    return as_column(label).isin(*SEVERE_LABELS)


def involves_vulnerable() -> Column:
    """A pedestrian or cyclist was hurt: any of their four counts is > 0."""
    return F.coalesce(any_of([F.col(c) > 0 for c in VULNERABLE_COLUMNS]), F.lit(False))


def vehicle_only() -> Column:
    """No pedestrian or cyclist was hurt: all four counts are exactly 0.

    Not the negation of :func:`involves_vulnerable`: a NULL count with no
    positive one is in neither group.
    """
    return F.coalesce(all_of([F.col(c) == 0 for c in VULNERABLE_COLUMNS]), F.lit(False))


def has_factor(value: str, slots: list[str] = FACTOR_COLUMNS) -> Column:
    """1 if any slot equals ``value`` exactly, else 0 (all-NULL slots too)."""
    hit = F.coalesce(any_of([F.col(c) == value for c in slots]), F.lit(False))
    return F.when(hit, 1).otherwise(0)


def speeding_flag() -> Column:
    """1 if any contributing factor is exactly 'Unsafe Speed', else 0."""
    return has_factor(UNSAFE_SPEED)
