"""Sample grading with threshold rules. A sample missing a required value does not satisfy the rule."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal, quoted
from aquagrade.functions.numeric import total
from aquagrade.functions.rules import Limit, Rule, best_grade, rule_columns
from aquagrade.operators.cleaning import (
    FeatureColumns,
    model_inputs,
    parse_numeric_columns,
)
from aquagrade.runtime import collect_bounded
from aquagrade.water import (
    LABEL,
    MEASURED_COLUMNS,
    QUALITY_RULES,
    SAMPLE_KEY,
    TREATABLE_RULE,
)

MAX_LIMIT_ROWS = 10_000


def with_label(rows: DataFrame, rules: Sequence[Rule] = QUALITY_RULES) -> DataFrame:
    """Add the quality label to raw records, converting the columns used by the rules to numeric."""
    return parse_numeric_columns(rows, rule_columns(rules)).withColumn(
        LABEL, F.expr(best_grade(rules))
    )


def labelled_inputs(
    rows: DataFrame,
    keep: Sequence[str] = SAMPLE_KEY,
    rules: Sequence[Rule] = QUALITY_RULES,
    features: FeatureColumns = FeatureColumns(),
) -> DataFrame:
    """Return the `keep` columns, the quality label and the model inputs.

    Labelling runs first because it depends on columns that `model_inputs` drops.
    """
    return model_inputs(with_label(rows, rules), [*keep, LABEL], *features)


def check_limits(
    rows: DataFrame, rules: Mapping[str, Rule], keep: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """For each named rule, return a `meets_<name>` flag and a `failed_<name>` array of columns failing their limit."""
    meets_exprs = [
        F.expr(rule.matches()).alias(f"meets_{name}") for name, rule in rules.items()
    ]
    failed_exprs = [
        F.concat(
            *(
                F.when(F.expr(limit.holds()), F.array()).otherwise(
                    F.lit([limit.column])
                )
                for limit in rule.limits
            )
        ).alias(f"failed_{name}")
        for name, rule in rules.items()
    ]
    return parse_numeric_columns(rows, rule_columns(list(rules.values()))).select(
        *keep, *meets_exprs, *failed_exprs
    )


def load_rule_sets(
    limits_df: DataFrame, measures: Sequence[str] = MEASURED_COLUMNS
) -> dict[str, list[Rule]]:
    """Load rule sets from a table of (rule_set, grade, measure_name, lower_limit, upper_limit).

    A rule that references an unknown measure can never match and is skipped; its rule set is still returned.
    """
    limits_by_rule = defaultdict(list)
    for row in collect_bounded(limits_df, MAX_LIMIT_ROWS, "limits"):
        bounds = [
            None if b is None or math.isnan(b) else b
            for b in (row.lower_limit, row.upper_limit)
        ]
        limits_by_rule[row.rule_set, row.grade].append(Limit(row.measure_name, *bounds))
    rule_sets = {name: [] for name, _ in sorted(limits_by_rule)}
    for (name, grade), limits in limits_by_rule.items():
        if all(limit.column in measures for limit in limits):
            rule_sets[name].append(Rule(grade, tuple(dict.fromkeys(limits))))
    return rule_sets


def grade_by_rule_sets(
    rows: DataFrame,
    rule_sets: Mapping[str, Sequence[Rule]],
    keep: Sequence[str] = SAMPLE_KEY,
) -> DataFrame:
    """Return one row per record and rule set with the best `grade` (0 if none) and the rule match count `n_matched`.

    Rules are compiled to SQL expressions, so all rule sets are applied in one scan without a join or shuffle.
    """
    result_structs = ", ".join(
        f"struct({index}, {best_grade(rules)}, {total(f'int({rule.matches()})' for rule in rules)})"
        for index, rules in enumerate(rule_sets.values())
    )
    parsed_df = parse_numeric_columns(
        rows, rule_columns([rule for rules in rule_sets.values() for rule in rules])
    )
    graded_df = parsed_df.selectExpr(
        *map(quoted, keep),
        f"inline(CAST(array({result_structs}) AS array<struct<set_no: int, grade: int, n_matched: int>>))",
    )
    rule_set = F.get(array_literal(list(rule_sets), "array<string>"), "set_no")
    return graded_df.select(*keep, rule_set.alias("rule_set"), "grade", "n_matched")


def audit_missing_values(
    rows: DataFrame, by: Sequence[str], lowest_rule: Rule = TREATABLE_RULE
) -> DataFrame:
    """Count records per group that fail the lowest rule, split by cause: a limit breach or missing values alone."""
    evaluated_df = parse_numeric_columns(rows, rule_columns([lowest_rule])).selectExpr(
        *map(quoted, by), f"{lowest_rule.verdict()} AS verdict"
    )
    counts_df = evaluated_df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(verdict IS NOT TRUE) AS n_other"),
        F.expr("count_if(NOT verdict) AS n_breach"),
        F.expr("count_if(verdict IS NULL) AS n_gap_only"),
    )
    return counts_df.selectExpr("*", "try_divide(n_gap_only, n_other) AS gap_share")
