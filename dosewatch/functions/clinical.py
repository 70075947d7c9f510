"""Clinical definitions and default thresholds shared across analyses."""

from __future__ import annotations

from datetime import date

from dosewatch.functions.sql import literals

# Encounter classes used as a proxy for an adverse event.
ACUTE_CLASSES = ("inpatient", "emergency")
# Minimum concurrent medications at a visit for polypharmacy and excessive polypharmacy.
POLYPHARMACY_TIERS = (5, 10)
# Maximum gap between two fills, in days, that still counts as adherent.
ALLOWED_GAP_DAYS = 30
# Last day on record; coverage of open-ended fills is capped at this date.
STUDY_END = date(2024, 12, 31)
DAYS_PER_YEAR = 365.25


def is_acute(classes: tuple[str, ...] = ACUTE_CLASSES) -> str:
    """Return a predicate for acute visits in `encounters`. Classes are matched exactly."""
    return f"encounterclass IN ({literals(classes)})"


def polypharmacy_tier(count: str, tiers: tuple[int, int] = POLYPHARMACY_TIERS) -> str:
    """Map a concurrent medication count to its severity label."""
    polypharmacy_threshold, excessive_threshold = tiers
    return (
        f"IF({count} < {polypharmacy_threshold}, 'low',"
        f" IF({count} < {excessive_threshold}, 'polypharmacy', 'excessive polypharmacy'))"
    )


def gap_days(stop: str, next_start: str) -> str:
    """Count calendar days from a fill's stop to the next start; null after an open-ended fill."""
    return f"datediff(date({next_start}), date({stop}))"


def adherence_status(max_gap: str, allowed_gap: int | str = ALLOWED_GAP_DAYS) -> str:
    """Classify adherence by comparing the longest gap with the allowed gap."""
    return f"IF({max_gap} > {allowed_gap}, 'non-adherent', 'adherent')"


def years_between(start_date: str, end_date: str) -> str:
    """Compute the years between two dates as an exact decimal."""
    return f"(datediff({end_date}, {start_date}) / {DAYS_PER_YEAR})"
