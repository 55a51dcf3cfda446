"""Data quality rule types and helpers to count, list and flag violations.

Rules only report violations and never modify a table. Nulls pass unless a rule checks for them.
"""

import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.operators.joins import not_null, skew_join, union_by_name
from milkrun.schemas import Tables


@dataclass(frozen=True)
class Rule(ABC):
    """A named expectation on one column of one table."""

    table: str
    column: str
    name: str

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate on rows joined to `lookup`: true on violation, else false or null."""

    def lookup(self, tables: Tables) -> DataFrame | None:
        """Return the rule's lookup table, if any: a unique join key, then one value column."""
        return None

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows that violate the rule, including any lookup column."""
        return _with_lookups(tables, self.table, [self]).filter(self.broken())

    def failures(self, tables: Tables) -> DataFrame:
        """Return a DataFrame whose `count` column sums to the number of violations."""
        return self.violations(tables).groupBy().count()

    def _rows_per_value(self, tables: Tables) -> DataFrame:
        return (
            tables[self.table]
            .filter(not_null(self.column))
            .groupBy(self.column)
            .count()
        )


@dataclass(frozen=True)
class Check(Rule):
    """A row-level rule. `breaks` takes the rule's column and returns the violation predicate."""

    breaks: Callable[[Column], Column]

    def broken(self) -> Column:
        return self.breaks(F.col(self.column))


@dataclass(frozen=True)
class Unique(Rule):
    """A uniqueness constraint. Every row with a duplicated value fails."""

    def broken(self) -> Column:
        return F.expr(f"_shared_{self.column} IS NOT NULL")

    def lookup(self, tables: Tables) -> DataFrame:
        return self.failures(tables).selectExpr(
            self.column, f"true AS _shared_{self.column}"
        )

    def failures(self, tables: Tables) -> DataFrame:
        return self._rows_per_value(tables).filter("count > 1")


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Each value must exist in the column of the same name in the `parent` table."""

    parent: str

    @property
    def _found(self) -> str:
        return f"_{self.column}_in_{self.parent}"

    def broken(self) -> Column:
        return F.expr(f"{self.column} IS NOT NULL AND {self._found} IS NULL")

    def lookup(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(self.column).distinct()
        return parent_keys.withColumn(self._found, F.lit(True))

    def failures(self, tables: Tables) -> DataFrame:
        return self._rows_per_value(tables).join(
            self.lookup(tables), self.column, "left_anti"
        )


@dataclass(frozen=True)
class AtMost(Rule):
    """Values must not exceed the maximum `limit` for their `key` in the `parent` table."""

    parent: str
    key: str
    limit: str

    def broken(self) -> Column:
        return F.expr(f"{self.column} > {self.limit}")

    def lookup(self, tables: Tables) -> DataFrame:
        return (
            tables[self.parent]
            .groupBy(self.key)
            .agg(F.max(self.limit).alias(self.limit))
        )


def required(table: str, column: str) -> Check:
    """Require non-null values."""
    return Check(table, column, "not_null", lambda value: value.isNull())


def positive(table: str, column: str, below: float | None = None) -> Check:
    """Require values greater than zero and, if `below` is given, strictly less than it."""
    if below is None:
        return Check(table, column, "range", lambda value: value <= 0)
    return Check(table, column, "range", lambda value: (value <= 0) | (value >= below))


def between(table: str, column: str, low: float, high: float) -> Check:
    """Require values between `low` and `high`, inclusive."""
    return Check(table, column, "range", lambda value: (value < low) | (value > high))


def not_after(table: str, column: str, cutoff: datetime) -> Check:
    """Require timestamps no later than `cutoff`."""
    return Check(
        table, column, "range", lambda value: value > timestamp_ntz_literal(cutoff)
    )


def one_of(table: str, column: str, allowed: Sequence) -> Check:
    """Require an exact match with one of the `allowed` values."""
    return Check(table, column, "allowed", lambda value: ~value.isin(*allowed))


def matches_pattern(table: str, column: str, pattern: str) -> Check:
    """Require the entire string to match a regular expression; even a trailing newline fails."""
    return Check(
        table, column, "format", lambda value: ~value.rlike(rf"\A(?:{pattern})\z")
    )


def _group_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    grouped = defaultdict(list)
    for rule in rules:
        grouped[rule.table].append(rule)
    return grouped


def _with_lookups(tables: Tables, table: str, rules: Iterable[Rule]) -> DataFrame:
    """Join a table to its rules' lookups. Lookups sharing a join key are merged and joined once."""
    lookups: dict[str, DataFrame] = {}
    for rule in dict.fromkeys(rules):
        if (lookup := rule.lookup(tables)) is not None:
            key = lookup.columns[0]
            lookups[key] = (
                lookups[key].join(lookup, key, "full") if key in lookups else lookup
            )
    df = tables[table]
    for key, lookup in lookups.items():
        df = skew_join(df, lookup, key, "left")
    return df


def flag_violations(
    tables: Tables, table: str, rule_groups: Mapping[str, Iterable[Rule]]
) -> DataFrame:
    """Add one boolean column per rule group, true where the row violates any rule in the group.

    Rules on other tables are ignored. No rows are dropped or duplicated.
    """
    table_rule_groups = {
        label: _group_by_table(rules)[table] for label, rules in rule_groups.items()
    }
    flags = [
        reduce(operator.or_, (rule.broken() for rule in rules), F.lit(False)).alias(
            label
        )
        for label, rules in table_rule_groups.items()
    ]
    joined_df = _with_lookups(
        tables, table, chain.from_iterable(table_rule_groups.values())
    )
    return joined_df.select(*tables[table].columns, *flags)


def with_failure_reasons(
    tables: Tables, table: str, rule_groups: Mapping[str, Iterable[Rule]]
) -> DataFrame:
    """Add `reasons`: the comma-separated labels of the failed rule groups, in order, or null."""
    rules_by_flag = {f"_breaks_{label}": rules for label, rules in rule_groups.items()}
    reasons_sql = ", ".join(
        f"IF(_breaks_{label}, '{label}', NULL)" for label in rule_groups
    )
    return flag_violations(tables, table, rules_by_flag).selectExpr(
        *tables[table].columns, f"nullif(concat_ws(',', {reasons_sql}), '') AS reasons"
    )


def list_violations(
    tables: Tables, rules: Iterable[Rule], value_type: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the row key and the invalid value.

    The row key is the table's first column. Each table is read once, and row-level rules are
    pushed down to the scan as a filter.
    """

    def list_table_violations(table: str, table_rules: list[Rule]) -> DataFrame:
        rule_by_flag = {
            f"_broken_{index}": rule for index, rule in enumerate(table_rules)
        }
        stack_args = ", ".join(
            f"{flag}, '{rule.column}', CAST({rule.column} AS {value_type})"
            for flag, rule in rule_by_flag.items()
        )
        return (
            flag_violations(
                tables, table, {flag: [rule] for flag, rule in rule_by_flag.items()}
            )
            .filter(" OR ".join(rule_by_flag))
            .selectExpr(
                f"'{table}' AS table_name",
                f"CAST({tables[table].columns[0]} AS STRING) AS row_key",
                f"stack({len(rule_by_flag)}, {stack_args}) AS (broken, column_name, bad_value)",
            )
            .filter("broken")
            .drop("broken")
        )

    return union_by_name(
        list_table_violations(table, table_rules)
        for table, table_rules in _group_by_table(rules).items()
    )


def count_failures(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Return the `checked` and `failed` row counts for each rule, including zero counts.

    All row-level rules on a table share one scan, as do rules with the same lookup key. Key
    constraints pre-aggregate counts per value before the shuffle, so hot keys do not cause skew.
    """

    def build_labels(rule: Rule) -> list[Column]:
        labels = {
            "table_name": rule.table,
            "column_name": rule.column,
            "rule_name": rule.name,
        }
        return [F.lit(value).alias(name) for name, value in labels.items()]

    def count_in_one_scan(
        df: DataFrame, reported_rules: list[Rule], evaluated_rules: list[Rule]
    ) -> DataFrame:
        results = []
        for rule in reported_rules:
            failed = (
                F.count_if(rule.broken()) if rule in evaluated_rules else F.expr("0L")
            )
            results.append(F.struct(*build_labels(rule), failed.alias("failed")))
        totals = df.agg(F.expr("count(*) AS checked"), F.array(*results).alias("rules"))
        return totals.selectExpr("checked", "inline(rules)")

    partial_counts = []
    for table, table_rules in _group_by_table(rules).items():
        rules_by_key = defaultdict(list)
        for rule in table_rules:
            lookup = rule.lookup(tables)
            rules_by_key[None if lookup is None else lookup.columns[0]].append(rule)
        partial_counts.append(
            count_in_one_scan(tables[table], table_rules, rules_by_key.pop(None, []))
        )
        for key, key_rules in rules_by_key.items():
            if all(rule.column == key for rule in key_rules):
                failed = F.expr("count AS failed")
                partial_counts += [
                    rule.failures(tables).select(*build_labels(rule), failed)
                    for rule in key_rules
                ]
            else:
                partial_counts.append(
                    count_in_one_scan(
                        _with_lookups(tables, table, key_rules), key_rules, key_rules
                    )
                )
    return (
        union_by_name(partial_counts)
        .groupBy("table_name", "column_name", "rule_name")
        .agg(F.expr("max(checked) AS checked"), F.expr("sum(failed) AS failed"))
    )
