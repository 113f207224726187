"""Rule-based segmentation, risk flag, additive priority score and bands.

Rules are ordered lists: the first matching branch wins. Thresholds are data, so a
team can tune the scorecard without touching the code that applies it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Sequence[tuple[Column, object]], default: object) -> Column:
    """CASE WHEN over ``branches`` in order; a NULL condition does not match."""
    out: Column | None = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def ladder(value: Column, steps: Sequence[tuple[float, int]]) -> Column:
    """Points of the first ``(minimum, points)`` step reached, else 0."""
    return first_match([(value >= F.lit(m), p) for m, p in steps], 0)


@dataclass(frozen=True)
class Scorecard:
    """Thresholds of the Gold rules."""

    # engagement segment: (name, min events in 7d, min events in 30d), in order;
    # then "low" when the 30-day count is positive, else "inactive".
    segments: tuple[tuple[str, int, int], ...] = (("high", 5, 12), ("medium", 2, 5))
    # risk: (segment, minimum lead age in days)
    risk_rules: tuple[tuple[str, int], ...] = (("inactive", 30), ("low", 60))
    segment_points: dict = field(
        default_factory=lambda: {"high": 30, "medium": 20, "low": 10, "inactive": 0}
    )
    recent_steps: tuple[tuple[float, int], ...] = ((3, 10), (1, 5))
    minutes_steps: tuple[tuple[float, int], ...] = ((180, 10), (60, 5))
    quiz_steps: tuple[tuple[float, int], ...] = ((3, 10), (1, 5))
    risk_points: int = 20
    not_paying_points: int = 10
    revenue_steps: tuple[tuple[float, int], ...] = ((3000, 10), (1000, 5))
    new_lead_max_age: int = 30
    new_lead_points: int = 5
    # band: (name, minimum score), in order; else the last name.
    bands: tuple[tuple[str, int], ...] = (
        ("immediate_action", 70),
        ("follow_up", 45),
        ("monitor", 20),
    )
    default_band: str = "low_priority"


DEFAULT_SCORECARD = Scorecard()


def engagement_segment(last_7d: Column, last_30d: Column, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    branches = [((last_7d >= m7) & (last_30d >= m30), name) for name, m7, m30 in card.segments]
    branches.append((last_30d > 0, "low"))
    return first_match(branches, "inactive")


def lead_age_days(anchor: Column, created_at: Column) -> Column:
    """UTC calendar days from the lead's creation date to the anchor's date."""
    return F.datediff(F.to_date(anchor), F.to_date(created_at))


def risk_flag(segment: Column, age_days: Column, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    cond = F.lit(False)
    for name, min_age in card.risk_rules:
        cond = cond | ((segment == name) & (age_days >= min_age))
    return F.coalesce(cond, F.lit(False))


def score_terms(cols: dict[str, Column], card: Scorecard = DEFAULT_SCORECARD) -> dict[str, Column]:
    """The eight additive terms of the priority score, as int columns."""
    seg_points = first_match([(cols["segment"] == k, v) for k, v in card.segment_points.items()], 0)
    terms = {
        "segment_points": seg_points,
        "recent_points": ladder(cols["events_last_7d"], card.recent_steps),
        "minutes_points": ladder(cols["total_learning_minutes"], card.minutes_steps),
        "quiz_points": ladder(cols["quiz_submit_events"], card.quiz_steps),
        "risk_points": F.when(cols["risk_flag"], F.lit(card.risk_points)).otherwise(F.lit(0)),
        "not_paying_points": F.when(~cols["is_paying_student"], F.lit(card.not_paying_points)).otherwise(
            F.lit(0)
        ),
        "revenue_points": ladder(cols["total_revenue"], card.revenue_steps),
        "new_lead_points": F.when(
            cols["lead_age_days"] <= card.new_lead_max_age, F.lit(card.new_lead_points)
        ).otherwise(F.lit(0)),
    }
    return {k: v.cast("int") for k, v in terms.items()}


def priority_band(score: Column, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    return first_match([(score >= m, name) for name, m in card.bands], card.default_band)
