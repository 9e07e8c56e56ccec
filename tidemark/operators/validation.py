"""Validate a DataFrame against named rules, with pre- and post-transforms, and route rows by the result."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

from tidemark.functions.times import timestamp_literal
from tidemark.runtime import as_column

Rule = str | Column
Transform = Callable[[DataFrame], DataFrame]
OnUnknown = Literal["quarantine", "drop"]


@dataclass(frozen=True)
class RuleSet:
    """Named SQL or Column predicates. Each is evaluated separately, so an ``OR`` in one cannot affect another."""

    column_rules: Mapping[str, Rule] = field(default_factory=dict)
    row_rules: Mapping[str, Rule] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if duplicate_names := sorted(self.column_rules.keys() & self.row_rules.keys()):
            raise ValueError(
                f"A column rule and a row rule share a name: {', '.join(duplicate_names)}."
            )

    @property
    def rules(self) -> dict[str, Rule]:
        """All rules in order, column rules first."""
        return {**self.column_rules, **self.row_rules}

    def verdict(self) -> Column:
        """Combine the rules with AND: false if any is false, else null if any is null, else true (or if empty)."""
        return reduce(operator.and_, map(as_column, self.rules.values() or ["true"]))

    def outcomes(self) -> dict[str, Column]:
        """Return one ``<rule>_ok`` column per rule."""
        return {f"{name}_ok": as_column(rule) for name, rule in self.rules.items()}

    def names_where(self, outcome: bool | None) -> Column:
        """Return the comma-separated names of the rules that evaluate to ``outcome``, in rule order."""
        expected = lit(outcome)
        return concat_ws(
            ",",
            *(
                when(as_column(rule).eqNullSafe(expected), name)
                for name, rule in self.rules.items()
            ),
        )

    def first_unmet(self) -> Column:
        """Return the name of the first rule that is false or null, or null if all rules pass."""
        failures = (
            when(as_column(rule), None).otherwise(name)
            for name, rule in self.rules.items()
        )
        return coalesce(*failures, expr("CAST(NULL AS STRING)"))


@dataclass(frozen=True)
class ValidationPipeline:
    """Validation steps for one record type: pre-transforms, rules, then post-transforms that can read ``is_valid``."""

    rules: RuleSet
    before: Sequence[Transform] = ()
    after: Sequence[Transform] = ()

    def with_hooks(
        self, before: Sequence[Transform] = (), after: Sequence[Transform] = ()
    ) -> ValidationPipeline:
        """Return a copy of this pipeline with the ``before`` transforms prepended and ``after`` appended."""
        return replace(
            self, before=(*before, *self.before), after=(*self.after, *after)
        )

    def judge(self, df: DataFrame) -> DataFrame:
        """Run the pipeline and return the transformed records with an ``is_valid`` column."""
        validated_df = apply_transforms(df, self.before).withColumn(
            "is_valid", self.rules.verdict()
        )
        return apply_transforms(validated_df, self.after)


def apply_transforms(df: DataFrame, transforms: Sequence[Transform]) -> DataFrame:
    for transform in transforms:
        df = df.transform(transform)
    return df


def stamp_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load timestamp as ``time_updated``. It is a literal, so it stays the same if the plan is re-executed."""
    load_time = load_time or datetime.now(UTC).replace(tzinfo=None)
    return df.withColumn("time_updated", expr(timestamp_literal(load_time)))


def route_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("is_valid").drop("is_valid")


def route_invalid(
    validated_df: DataFrame, on_unknown: OnUnknown = "quarantine"
) -> DataFrame:
    """Return the invalid rows, including those with a null ``is_valid`` unless ``on_unknown`` is ``"drop"``."""
    conditions = {"quarantine": "is_valid IS NOT TRUE", "drop": "is_valid IS FALSE"}
    if on_unknown not in conditions:
        raise ValueError(f"on_unknown must be one of {', '.join(conditions)}.")
    return validated_df.where(conditions[on_unknown]).drop("is_valid")
