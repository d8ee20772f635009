"""Declarative data quality checks: not null and unique."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from martkit.functions import sql
from martkit.functions.aggregates import row_count
from martkit.operators.relational import aggregates_as_rows, union_all
from martkit.scratch import checkpoint

log = logging.getLogger(__name__)

# Exceptions raised when a relation is missing or unreadable.
READ_ERRORS = (LookupError, PySparkException, Py4JJavaError)


class CheckKind(StrEnum):
    """The constraint to check. Each null row or duplicated value counts as one failure."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A constraint on one column of a named relation."""

    relation: str
    column: str
    kind: CheckKind

    def __post_init__(self) -> None:
        if self.kind not in CheckKind:
            raise ValueError(f"unknown kind of check: {self.kind}")


class BrokenChecksError(RuntimeError):
    """Some checks could not run. `report` lists every check, with null counts for those."""

    def __init__(self, errored_checks: Sequence[Check], report: DataFrame) -> None:
        names = (
            f"{check.kind} on {check.relation}.{check.column}"
            for check in errored_checks
        )
        super().__init__(f"these checks could not run: {', '.join(names)}")
        self.report = report


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with that column named in `column_name`."""
    conditions = [f"{sql.identifier(name)} IS NULL" for name in columns]
    null_columns = [
        when(expr(condition), name) for condition, name in zip(conditions, columns)
    ]
    column_name = explode(array_compact(array(*null_columns))).alias("column_name")
    return df.filter(" OR ".join(conditions)).select(column_name, "*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in `n_records`. Keys containing a null are ignored."""
    non_null_df = df.filter(
        " AND ".join(f"{sql.identifier(key)} IS NOT NULL" for key in keys)
    )
    return (
        non_null_df.groupBy(*keys)
        .agg(row_count().alias("n_records"))
        .filter("n_records > 1")
    )


def count_rule_failures(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return `check_name`, `failures` and `passed` per named SQL failure condition, in one scan."""
    count_exprs = [
        f"struct({sql.literal(name)} AS check_name, count_if({failure_condition}) AS failures)"
        for name, failure_condition in rules.items()
    ]
    return aggregates_as_rows(df, count_exprs).selectExpr("*", "failures = 0 AS passed")


def run_checks(
    spark: SparkSession, relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks eagerly and return a report with one row per check.

    The columns are `relation`, `column_name`, `check_name`, `failures`, `passed` and the
    relation's `row_count`. If a check cannot run because its relation or column is missing or
    unreadable, the remaining checks still run before `BrokenChecksError` is raised.
    """
    try:
        return checkpoint(_build_check_report(relations, checks))
    except READ_ERRORS:
        log.warning("the checks could not run together, so they run one by one")
    reports, errors = [], {}
    for check in checks:
        try:
            reports.append(checkpoint(_build_check_report(relations, [check])))
        except READ_ERRORS as error:
            errors[check], null_sql = error, "CAST(NULL AS BIGINT)"
            reports.append(
                aggregates_as_rows(
                    spark.range(1), [_check_result_sql(check, null_sql, null_sql)]
                )
            )
    if errors:
        raise BrokenChecksError(list(errors), union_all(reports)) from next(
            iter(errors.values())
        )
    return union_all(reports)


def _build_check_report(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Build the report with one scan per relation for not-null checks and one group-by per unique check."""
    reports = []
    not_null_exprs: dict[str, list[str]] = {}
    for check in checks:
        column = sql.identifier(check.column)
        if check.kind == CheckKind.NOT_NULL:
            result_sql = _check_result_sql(
                check, f"count_if({column} IS NULL)", "count(*)"
            )
            not_null_exprs.setdefault(check.relation, []).append(result_sql)
        else:
            value_counts = (
                relations[check.relation].groupBy(col(column).alias("value")).count()
            )
            duplicates_sql = "count_if(value IS NOT NULL AND count > 1)"
            result_sql = _check_result_sql(
                check, duplicates_sql, "coalesce(sum(count), 0)"
            )
            reports.append(aggregates_as_rows(value_counts, [result_sql]))
    reports += [
        aggregates_as_rows(relations[name], exprs)
        for name, exprs in not_null_exprs.items()
    ]
    return union_all(reports)


def _check_result_sql(check: Check, failures_sql: str, row_count_sql: str) -> str:
    return f"""struct(
        {sql.literal(check.relation)} AS relation,
        {sql.literal(check.column)} AS column_name,
        {sql.literal(check.kind)} AS check_name,
        {failures_sql} AS failures,
        {failures_sql} <=> 0 AS passed,
        {row_count_sql} AS row_count)"""
