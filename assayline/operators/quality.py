"""Quality gates: named checks computed in a single aggregation and reported as rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]


class GateError(ValueError):
    """Raised when an enforced quality gate fails. ``failed`` lists the names of the failed checks."""

    def __init__(
        self, subject: str, failed: Sequence[str], details: Sequence[str] = ()
    ) -> None:
        super().__init__(
            "; ".join([f"{subject} failed: {', '.join(failed)}", *details])
        )
        self.failed = list(failed)


def is_zero(observed: Column) -> Column:
    """Check that a metric, typically a count of invalid rows, is zero."""
    return observed == 0


def at_least(threshold: float) -> Rule:
    """Return a rule that passes when the metric is greater than or equal to ``threshold``."""
    return lambda observed: observed >= threshold


def at_most(threshold: float) -> Rule:
    """Return a rule that passes when the metric is less than or equal to ``threshold``."""
    return lambda observed: observed <= threshold


def below(threshold: float) -> Rule:
    """Return a rule that passes when the metric is strictly less than ``threshold``."""
    return lambda observed: observed < threshold


@dataclass(frozen=True)
class QualityCheck:
    """A numeric aggregate and the rule it must satisfy."""

    name: str
    observed: Column
    rule: Rule = is_zero

    def passes(self, observed: Column) -> Column:
        """Return whether a metric satisfies the rule. The result is never null: null and NaN metrics fail."""
        return F.coalesce(self.rule(F.nanvl(observed, F.lit(None))), F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, [F.isnull(name) for name in columns], F.lit(False))


def count_null_rows(*columns: str) -> Column:
    """Count rows with a null in any of the columns."""
    return F.count_if(any_null(columns))


def count_null_cells(*columns: str) -> Column:
    """Count null values across all the columns."""
    return reduce(add, [count_null_rows(name) for name in columns], F.lit(0))


def distinct_keys(*keys: str) -> Column:
    """Count distinct keys, treating null as a value."""
    return F.count_distinct(F.struct(*keys))


def count_duplicate_rows(*keys: str) -> Column:
    """Count duplicate rows, excluding the first occurrence of each key."""
    return F.count("*") - distinct_keys(*keys)


def non_null_ratio(column: str) -> Column:
    """Return the fraction of rows where the column is not null, or null for empty input."""
    return F.try_divide(F.count(column), F.count("*"))


def all_pass(checks: Sequence[QualityCheck]) -> Column:
    """Return an aggregate expression that is true when the group passes every check."""
    return reduce(and_, [check.passes(check.observed) for check in checks])


def compute_check_metrics(
    df: DataFrame, checks: Sequence[QualityCheck], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each check's metric as a double column, with one row per group or a single row if ungrouped."""
    return df.groupBy(*group_by).agg(
        *[check.observed.cast("double").alias(check.name) for check in checks]
    )


def build_check_results(
    metrics_df: DataFrame, checks: Sequence[QualityCheck], group_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``compute_check_metrics`` output into ``check_name``, ``observed``, ``passed`` and ``gate_passed``."""
    pass_conditions = {check.name: check.passes(F.col(check.name)) for check in checks}
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).alias("observed"),
            passed.alias("passed"),
        )
        for name, passed in pass_conditions.items()
    ]
    return metrics_df.select(
        *group_by,
        F.inline(F.array(*results)),
        reduce(and_, pass_conditions.values()).alias("gate_passed"),
    )


def evaluate_checks(
    df: DataFrame, checks: Sequence[QualityCheck], group_by: Sequence[str] = ()
) -> DataFrame:
    """Run every check on the whole DataFrame or per group. Failures are reported without raising."""
    return build_check_results(
        compute_check_metrics(df, checks, group_by), checks, group_by
    )


@dataclass(frozen=True)
class Tally:
    """Summary of a quality gate: the total number of results and the failure count per check."""

    checks: int
    failures: dict[str, int]

    @classmethod
    def of(cls, results_df: DataFrame) -> "Tally":
        """Summarize ``evaluate_checks`` output, collecting one row per check name regardless of the group count."""
        counts = (
            results_df.groupBy("check_name")
            .agg(F.count("*"), F.count_if(~F.col("passed")))
            .collect()
        )
        return cls(
            sum(total for _, total, _ in counts),
            {name: failed for name, _, failed in sorted(counts) if failed},
        )

    @property
    def failed(self) -> int:
        """The total number of failed results."""
        return sum(self.failures.values())

    def enforce(self, subject: str) -> None:
        """Raise a ``GateError`` listing the failed checks, if there are any."""
        if self.failures:
            raise GateError(subject, list(self.failures))
