"""Learn an ordered list of threshold rules by sequential covering, with all counting done in Spark.

Follows Cohen's incremental reduced-error pruning (1995): grow a rule on two thirds of the
examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    posexplode,
)

from featuresweep.functions.expressions import double_literal, quoted, string

PRUNING_FRACTION = 1 / 3


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic to a threshold using ``>`` or ``<=``."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"

    def sql(self) -> str:
        return f"{quoted(self.statistic)} {self.comparison} {double_literal(self.threshold)}"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule) or "true"


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Each rule is a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a Spark SQL expression for the description of the first matching rule, or null if none matches."""
        cases = (
            f"WHEN {_rule_to_sql(rule)} THEN {string(' and '.join(map(str, rule)))}"
            for rule in self.rules
        )
        return f"CASE {' '.join(cases)} END" if self.rules else "CAST(NULL AS STRING)"


def learn_decision_list(examples: DataFrame, statistics: Sequence[str]) -> DecisionList:
    """Learn rules that cover the ``positive`` examples using thresholds on the non-null ``statistics``.

    ``examples`` is a materialized sample of bounded size, whose ``lot`` column in [0, 1) sets the grow/prune
    split. Learning stops at the first rule with more false than true positives on the pruning set, or whose
    information gain is below its description length. No rules are learned unless both classes are present.
    Ties between conditions are broken by the widest relative gap between the classes, then by statistic order.
    """
    # Use half of a condition's description length, since many conditions select the same examples.
    condition_bits = math.log2(2 * len(statistics) * max(examples.count(), 1)) / 2
    rules: list[Rule] = []
    while grown_rule := _grow_rule(
        examples.filter(col("lot") >= PRUNING_FRACTION), statistics
    ):
        _, *prefix_coverage = _compute_coverage(
            examples.filter(col("lot") < PRUNING_FRACTION), grown_rule
        )
        margins = [true_pos - false_pos for true_pos, false_pos in prefix_coverage]
        rule = (
            grown_rule[: margins.index(max(margins)) + 1]
            if sum(prefix_coverage[0])
            else grown_rule
        )
        (positives, negatives), *_, (true_pos, false_pos) = _compute_coverage(
            examples, rule
        )
        gain = true_pos * math.log2(
            true_pos / (true_pos + false_pos) * (positives + negatives) / positives
        )
        if (
            max(margins) < 0
            or true_pos <= false_pos
            or gain < condition_bits * len(rule)
        ):
            break
        rules.append(rule)
        examples = examples.filter(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))


def _compute_coverage(examples: DataFrame, rule: Rule) -> list[list[int]]:
    """Count the positives and negatives covered by each prefix of the rule, starting with the empty prefix."""
    predicates = [expr(_rule_to_sql(rule[:length])) for length in range(len(rule) + 1)]
    positive = col("positive")
    return list(
        examples.agg(
            *(
                array(count_if(p & positive), count_if(p & ~positive))
                for p in predicates
            )
        ).first()
    )


def _grow_rule(examples: DataFrame, statistics: Sequence[str]) -> Rule:
    """Greedily add conditions by information gain until no negatives are covered or no condition improves the rule."""
    rule: Rule = ()
    while best := _find_candidate_splits(
        examples.filter(_rule_to_sql(rule)), statistics
    ).first():
        rule += (Condition(statistics[best.place], best.comparison, best.threshold),)
        if best.right == best.covered:
            break
    return rule


def _find_candidate_splits(examples: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Return all conditions with positive gain, best first. Thresholds are midpoints between adjacent values."""
    values = posexplode(
        array(*(col(quoted(name)).cast("double") for name in statistics))
    ).alias("place", "value")
    aggregates = count_if("positive").alias("positives"), count("*").alias("rows")
    counts = (
        examples.select("positive", values).groupBy("place", "value").agg(*aggregates)
    )
    running_window = Window.partitionBy("place").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = counts.withColumns(
        {
            f"{name}_below": F.sum(name).over(running_window)
            for name in ("positives", "rows")
        }
        | {
            f"all_{name}": F.sum(name).over(full_window)
            for name in ("positives", "rows")
        }
        | {"next": lead("value").over(running_window)}
    ).filter("next IS NOT NULL")

    def build_candidate(comparison: str, true_pos: str, covered: str) -> Column:
        return expr(
            f"struct('{comparison}' AS comparison, {true_pos} AS right, {covered} AS covered)"
        )

    below = build_candidate("<=", "positives_below", "rows_below")
    above = build_candidate(
        ">", "all_positives - positives_below", "all_rows - rows_below"
    )
    conditions = splits.select("*", inline(array(below, above))).filter(
        "right * all_rows > covered * all_positives"
    )
    gain = expr("round(right * log2(right / covered * all_rows / all_positives), 9)")
    gap = expr("(next - value) / (abs(next) + abs(value))")
    threshold = expr("coalesce(nullif((value + next) / 2, next), value)")
    return conditions.withColumn("threshold", threshold).orderBy(
        gain.desc(), gap.desc(), "place", "value"
    )
