"""Regimes: labelled time ranges between structural breaks."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Regimes:
    """An initial regime label and the structural breaks that follow it, as ``(start period, label)`` pairs."""

    first: str
    breaks: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        if self.starts != sorted(set(self.starts)):
            raise ValueError(
                f"breaks must be listed in rising order of period, got {self.starts}"
            )

    @property
    def starts(self) -> list[str]:
        """The periods in which a new regime begins."""
        return [start for start, _ in self.breaks]

    @property
    def labels(self) -> list[str]:
        """All regime labels in chronological order."""
        return [self.first, *[label for _, label in self.breaks]]

    def label(self, period: Column) -> Column:
        """Return a period's regime label, using string comparison. A null period falls through to the last label."""
        cases = [
            F.when(period < end, label) for end, label in zip(self.starts, self.labels)
        ]
        return F.coalesce(*cases, F.lit(self.labels[-1]))

    def is_break(self, period: Column) -> Column:
        """Check whether a new regime begins in the period; null for a null period."""
        return period.isin(self.starts)
