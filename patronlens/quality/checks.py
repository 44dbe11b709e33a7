"""Column checks and a runner that evaluates any number of them in one pass per table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from patronlens.functions.expressions import Value, is_in
from patronlens.operators.frames import (
    create_literal_df,
    explode_rows,
    project,
    aggregate_by,
    union_all,
)
from patronlens.operators.repeats import (
    MAYBE_DUPLICATE_COLUMN,
    flag_duplicate_candidates,
)

ERROR, WARN, PASS = "error", "warn", "pass"
ROW_COUNT = "row_count"


class DataQualityError(ValueError):
    """Raised when data fails an error-severity check."""


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. Nulls fail ``not_null`` and pass every other check.

    ``unique`` counts distinct duplicated values as failures, and ``accepted_values`` counts
    distinct values not in ``values``. The other checks count rows whose value is null
    (``not_null``), outside [0, 1] (``in_range``) or missing from the same column of ``parent``
    (``relationships``).

    ``row_count`` validates nothing. It counts all rows in the same pass to avoid a separate scan.
    """

    relation: str
    column: str
    test: Literal[
        "not_null",
        "unique",
        "accepted_values",
        "in_range",
        "relationships",
        "row_count",
    ]
    severity: str = ERROR
    values: tuple[Value, ...] = ()
    parent: str | None = None

    @property
    def row_fails(self) -> str | None:
        """SQL predicate matching the failing rows of a row-level check; None for other checks."""
        return {
            "not_null": f"{self.column} IS NULL",
            "in_range": f"{self.column} < 0 OR {self.column} > 1",
            ROW_COUNT: "true",
        }.get(self.test)

    @property
    def evidence(self) -> str:
        """SQL for the string that a value-level check groups by; null means the row passes."""
        value_expr = f"string({self.column})"
        is_accepted = is_in(self.column, self.values)
        return (
            f"IF({is_accepted}, NULL, {value_expr})"
            if self.test == "accepted_values"
            else value_expr
        )


def validate_scaled_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise if any feature is null or outside [0, 1], since that would distort any model."""
    invalid_counts = aggregate_by(
        df,
        [],
        **{
            name: f"count_if(({name} BETWEEN 0 AND 1) IS NOT TRUE)" for name in features
        },
    ).first()
    if any(invalid_counts):
        invalid_names = ", ".join(name for name in features if invalid_counts[name])
        raise DataQualityError(f"Features are null or outside 0 to 1: {invalid_names}")


def get_required_columns(checks: Sequence[Check]) -> dict[str, list[str]]:
    """Return the columns that the checks read, keyed by table name."""
    columns_by_table: dict[str, set[str]] = defaultdict(set)
    for check in checks:
        for table in filter(None, (check.relation, check.parent)):
            columns_by_table[table].add(check.column)
    return {table: sorted(names) for table, names in columns_by_table.items()}


def run_checks(
    checks: Sequence[Check], get_table: Callable[[str], DataFrame], stored: bool = False
) -> DataFrame:
    """Run the checks and return one row per check with its ``failures`` and ``status``.

    ``get_table`` looks up a table by name. Each table is scanned once, and the results feed a
    single aggregation by check and value. Parent keys are unioned into it, so referential
    integrity checks need no join, and skewed values are partially aggregated before the shuffle.
    Row-level checks share one record per row, which lists the checks that the row fails.

    Set ``stored`` for persisted tables, which are cheap to reread. Columns with a ``unique`` check
    are then scanned separately first, so that only duplicate candidates are shuffled.
    """
    unique_projections: dict[str, list[dict[str, str]]] = defaultdict(list)
    projections: dict[str, list[dict[str, str]]] = defaultdict(list)
    row_check_exprs: dict[str, list[str]] = defaultdict(list)
    for check_id, check in enumerate(checks):
        if check.row_fails:
            row_check_exprs[check.relation].append(
                f"IF({check.row_fails}, '{check_id}', NULL)"
            )
            continue
        projection = {"number": str(check_id), "value": check.evidence}
        projections[check.relation].append({**projection, "from_parent": "false"})
        if stored and check.test == "unique":
            unique_projections[check.relation].append(projection)
        if check.parent:
            projections[check.parent].append({**projection, "from_parent": "true"})
    for name, exprs in row_check_exprs.items():
        failed_ids_expr = f"nullif(concat_ws(',', {', '.join(exprs)}), '')"
        projections[name].append(
            {"number": "int(NULL)", "value": failed_ids_expr, "from_parent": "false"}
        )

    def union_projections(
        projections_by_table: dict[str, list[dict[str, str]]],
    ) -> DataFrame:
        unioned_df = union_all(
            explode_rows(get_table(name), [], rows)
            for name, rows in projections_by_table.items()
        )
        return unioned_df.filter("value IS NOT NULL")

    check_values_df = union_projections(projections)
    if unique_projections:
        is_unique_check = is_in(
            "number", (i for i, check in enumerate(checks) if check.test == "unique")
        )
        flagged_df = flag_duplicate_candidates(
            check_values_df,
            ["number", "value"],
            among=union_projections(unique_projections),
        )
        check_values_df = flagged_df.filter(
            f"NOT {is_unique_check} OR {MAYBE_DUPLICATE_COLUMN}"
        )

    value_counts_df = aggregate_by(
        check_values_df,
        ["number", "value"],
        occurrences="count(*)",
        in_parent="bool_or(from_parent)",
    )
    check_ids_expr = (
        "IF(number IS NULL, CAST(split(value, ',') AS ARRAY<INT>), array(number))"
    )
    exploded_df = project(
        value_counts_df, "occurrences", "in_parent", number=f"explode({check_ids_expr})"
    )
    check_counts_df = aggregate_by(
        exploded_df.filter("NOT in_parent"),
        ["number"],
        found_rows="sum(occurrences)",
        found_values="count(*)",
        repeated_values="count_if(occurrences > 1)",
    )
    checks_df = create_literal_df(
        check_values_df.sparkSession,
        "number int, relation string, column_name string, test string, severity string",
        [(i, c.relation, c.column, c.test, c.severity) for i, c in enumerate(checks)],
    )
    failures_expr = (
        "coalesce(CASE test WHEN 'unique' THEN repeated_values "
        "WHEN 'accepted_values' THEN found_values ELSE found_rows END, 0)"
    )
    return project(
        checks_df.join(check_counts_df, "number", "left"),
        "relation",
        "column_name",
        "test",
        "severity",
        failures=failures_expr,
        status=f"IF({failures_expr} = 0, '{PASS}', severity)",
    )
