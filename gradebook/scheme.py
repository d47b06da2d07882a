"""The assessment scheme: maxima, thresholds and report bands.

These are the constants the marks portal hard-codes. They live in one frozen
object so a college with a different scheme can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Band:
    order: int
    label: str
    low: float  # inclusive lower bound, in percent
    high: float  # exclusive upper bound, in percent


@dataclass(frozen=True)
class Scheme:
    # Maximum of each component mark, in entry-form order.
    maxima: tuple[tuple[str, float], ...] = (
        ("assignment_marks", 15.0),
        ("attendance_marks", 5.0),
        ("series_one", 10.0),
        ("series_two", 10.0),
    )
    out_of: float = 40.0  # the total is out of 40
    pass_mark: float = 16.0  # pass is total >= 16; weak students are below it
    low_total: float = 10.0  # the mark sheet flags totals below 10 as low
    perfect_total: float = 40.0  # ... and exactly 40 as perfect
    mark_step: float = 0.5  # marks are entered in halves
    top_k: int = 5  # size of the top-performers list
    # Grade bands by percentage; the last one ends at 101 so 100% is Excellent.
    bands: tuple[Band, ...] = field(
        default_factory=lambda: (
            Band(1, "Weak (<50%)", 0.0, 50.0),
            Band(2, "Average (50-74%)", 50.0, 75.0),
            Band(3, "Good (75-89%)", 75.0, 90.0),
            Band(4, "Excellent (90-100%)", 90.0, 101.0),
        )
    )
    histogram_bins: int = 10  # ten bins of ten percentage points

    def maximum(self, column: str) -> float:
        return dict(self.maxima)[column]

    @property
    def mark_columns(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.maxima)


DEFAULT = Scheme()
