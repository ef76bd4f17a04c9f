"""Data quality validation: named rules, defined in SQL and evaluated in one aggregation per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised when validation fails. The message lists every failed rule; ``broken`` holds their violation counts."""

    def __init__(self, failed_rules: Mapping[str, int]):
        self.broken = dict(sorted(failed_rules.items()))
        details = "; ".join(f"{rule} ({count})" for rule, count in self.broken.items())
        super().__init__(f"validation failed: {details}")


@dataclass(frozen=True)
class ValidationRule:
    """A data quality check, with SQL aggregates that count its ``violations`` and the rows ``checked``."""

    name: str
    violations: str
    checked: str = "count(*)"
    tolerated_pct: int = 0
    violations_when_empty: int = 0


def build_row_rules(conditions: Mapping[str, str]) -> list[ValidationRule]:
    """Build rules that count a violation for each row where the condition is true. A null condition passes."""
    return [
        ValidationRule(name, f"count_if({condition})")
        for name, condition in conditions.items()
    ]


def build_uniqueness_rule(name: str, column: str) -> ValidationRule:
    """Build a rule that counts each duplicate of a non-null value as a violation."""
    return ValidationRule(name, f"count({column}) - count(DISTINCT {column})")


@dataclass(frozen=True)
class DatasetValidator:
    """Validates one dataset against a set of rules."""

    dataset: str
    rows: DataFrame
    rules: Sequence[ValidationRule]

    def report(
        self, group_by: Sequence[str] = (), expected: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per group and rule: ``dataset, rule, rows_checked, violations, passed``.

        ``expected`` lists the groups that should have rows, for rules that fail on an empty group.
        """
        count_exprs = ", ".join(
            f"array({rule.checked}, bigint({rule.violations}))" for rule in self.rules
        )
        totals = self.rows.groupBy(*group_by).agg(
            F.expr(f"array({count_exprs}) AS counts")
        )
        if expected is not None and any(
            rule.violations_when_empty for rule in self.rules
        ):
            totals = expected.join(totals, list(group_by), "left")
        result_exprs = ", ".join(
            f"""('{rule.name}' AS rule, {rule.tolerated_pct} AS tolerated_pct,
                coalesce(counts[{index}][0], 0) AS rows_checked,
                coalesce(counts[{index}][1], {rule.violations_when_empty}) AS violations)"""
            for index, rule in enumerate(self.rules)
        )
        return totals.selectExpr(
            *group_by, f"inline(array({result_exprs}))"
        ).selectExpr(
            *group_by,
            f"'{self.dataset}' AS dataset",
            "rule",
            "rows_checked",
            "violations",
            "violations * 100 <= rows_checked * tolerated_pct AS passed",
        )


def build_validation_report(
    validators: Sequence[DatasetValidator],
    group_by: Sequence[str] = (),
    expected: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Union the reports of several validators. ``expected`` is keyed by dataset name."""
    return reduce(
        DataFrame.union,
        [v.report(group_by, (expected or {}).get(v.dataset)) for v in validators],
    )


def validate_datasets(*validators: DatasetValidator) -> None:
    """Run the validators together and raise a single ``ValidationError`` if any rule fails."""
    results = build_validation_report(validators).collect()
    failed_rules = {
        f"{row.dataset}.{row.rule}": row.violations for row in results if not row.passed
    }
    if failed_rules:
        raise ValidationError(failed_rules)
