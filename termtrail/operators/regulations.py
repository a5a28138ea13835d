"""What-if analysis: run the automaton under alternative rule sets and thresholds in a single pass."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail import domain
from termtrail.domain import TransitionRule, Thresholds
from termtrail.errors import InvalidInputError, require_columns
from termtrail.functions.grades import period_class_code
from termtrail.functions.lookups import lookup_by_index
from termtrail.operators.folding import Fold, run_folds
from termtrail.operators.histories import Histories
from termtrail.operators.measures import WindowMeasure, next_value
from termtrail.sources.scratch import collect_bounded

MAX_RULES = 100_000
# A history's first row gets a synthetic period class, indexed after the regular classes.
_ADMISSION = "admission"
_INPUTS = (*domain.PERIOD_CLASSES, _ADMISSION)


class Regulation:
    """Transition rules and the thresholds used to classify periods. Rules may use any states and form cycles."""

    def __init__(
        self,
        rules: Iterable[TransitionRule] = domain.CURRENT_RULES,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        rules = {rule for rule in rules if rule.period_class in domain.PERIOD_CLASSES}
        rules_by_key = {(rule.state, rule.period_class): rule for rule in rules}
        if len(rules_by_key) < len(rules):
            raise InvalidInputError(
                "A rule set has two different rules for one state and period class"
            )
        states = sorted(
            {
                domain.FIRST_TIME,
                *(rule.state for rule in rules),
                *(rule.next_state for rule in rules),
            }
        )
        rules_by_key |= {
            (s, _ADMISSION): TransitionRule(
                s, _ADMISSION, domain.FIRST_TIME, domain.ADMISSION_SYMBOL
            )
            for s in states
        }
        self._codes = {state: code for code, state in enumerate(states)}
        self._cases = [
            rules_by_key.get((s, i), TransitionRule(s, i, s, domain.STAY_SYMBOL))
            for i in _INPUTS
            for s in states
        ]
        self._thresholds = thresholds

    def fold(self) -> Fold:
        transition_table = np.reshape(
            [self._codes[rule.next_state] for rule in self._cases], (len(_INPUTS), -1)
        )
        class_code = period_class_code(F.col("ppp"), F.col("ppa"), self._thresholds)
        return Fold(
            transition_table,
            F.when(F.col("step") == 1, _INPUTS.index(_ADMISSION)).otherwise(class_code),
        )

    def state(self, transition_index: Column) -> Column:
        return lookup_by_index(
            [rule.next_state for rule in self._cases], transition_index
        )

    def symbol(self, transition_index: Column) -> Column:
        return lookup_by_index([rule.symbol for rule in self._cases], transition_index)


def load_rule_sets(rules_df: DataFrame) -> dict[str, list[TransitionRule]]:
    """Collect a rule table to the driver, grouped by ``rule_set``. Rules are configuration and bounded in size."""
    require_columns(rules_df, ("rule_set", *TransitionRule._fields), "transition rules")
    rule_sets: dict[str, list[TransitionRule]] = {}
    for name, *rule_fields in collect_bounded(
        rules_df.select("rule_set", *TransitionRule._fields), MAX_RULES, "rules"
    ):
        rule_sets.setdefault(name, []).append(TransitionRule(*rule_fields))
    return rule_sets


def continuation_measures() -> dict[str, WindowMeasure]:
    """Return the measure to add during cleaning for final-state comparisons: ``continues`` is null on the last row."""
    return {"continues": next_value(F.lit(True))}


def run_rule_sets(
    cleaned: Histories,
    rule_sets: Mapping[str, Iterable[TransitionRule]],
    keep: Sequence[str],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the ``keep`` columns, ``period_class``, ``state`` and ``symbol`` for each rule set and cleaned row."""
    regulations = {
        name: Regulation(rules, thresholds) for name, rules in rule_sets.items()
    }
    classified = cleaned.with_columns(
        _class=period_class_code(F.col("ppp"), F.col("ppa"), thresholds)
    )
    transitions = _unpivot_rule_sets(
        _apply_regulations(classified, regulations.values(), [*keep, "_class"]),
        regulations,
    )
    period_class = lookup_by_index(domain.PERIOD_CLASSES, F.col("_class")).alias(
        "period_class"
    )
    return transitions.select("rule_set", *keep, period_class, "state", "symbol")


def compare_with_current_rules(
    cleaned: Histories,
    rule_sets: Mapping[str, Iterable[TransitionRule]],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count students by final state under the current rules and each rule set. Requires :func:`continuation_measures`."""
    proposals = {
        name: Regulation(rules, thresholds) for name, rules in rule_sets.items()
    }
    baseline = Regulation(thresholds=thresholds)
    n_students = F.col("n_students")
    last_rows = _apply_regulations(
        cleaned, [*proposals.values(), baseline], ["continues"]
    ).where(F.col("continues").isNull())
    current_state = baseline.state(F.col(f"move_{len(proposals)}"))
    return (
        _unpivot_rule_sets(last_rows, proposals)
        .groupBy(
            "rule_set",
            current_state.alias("current_state"),
            F.col("state").alias("proposed_state"),
        )
        .agg(F.count("*").alias("n_students"))
        .withColumn(
            "share",
            n_students
            / F.sum(n_students).over(Window.partitionBy("rule_set", "current_state")),
        )
    )


def sweep_thresholds(cleaned: Histories, grid: Iterable[Thresholds]) -> DataFrame:
    """Count rows by state and students by final state for each threshold pair. Requires :func:`continuation_measures`."""
    grid = list(dict.fromkeys(grid))
    transitions = _apply_regulations(
        cleaned, [Regulation(thresholds=pair) for pair in grid], ["continues"]
    )
    transition_counts = (
        transitions.select(
            "continues",
            F.posexplode(F.array(*transitions.columns[1:])).alias("pair", "move"),
        )
        .groupBy("pair", "move")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("continues").isNull()).alias("last_rows"),
        )
    )
    return transition_counts.groupBy(
        lookup_by_index([float(pair.ppp) for pair in grid], F.col("pair")).alias(
            "ppp_threshold"
        ),
        lookup_by_index([float(pair.ppa) for pair in grid], F.col("pair")).alias(
            "ppa_threshold"
        ),
        Regulation().state(F.col("move")).alias("state"),
    ).agg(F.sum("rows").alias("n_records"), F.sum("last_rows").alias("n_students"))


def _apply_regulations(
    cleaned: Histories, regulations: Iterable[Regulation], keep: Sequence[str]
) -> DataFrame:
    require_columns(cleaned.rows, [*domain.GRADES, *keep], "the automaton")
    return run_folds(cleaned, [regulation.fold() for regulation in regulations], keep)


def _unpivot_rule_sets(
    transitions: DataFrame, regulations: Mapping[str, Regulation]
) -> DataFrame:
    """Unpivot the per-regulation transition columns into one row per input row and rule set."""
    result_type = "struct<rule_set: string, state: string, symbol: string>"
    results = []
    for n, (name, regulation) in enumerate(regulations.items()):
        transition_index = F.col(f"move_{n}")
        results.append(
            F.struct(
                F.lit(name),
                regulation.state(transition_index),
                regulation.symbol(transition_index),
            ).cast(result_type)
        )
    return transitions.select(
        "*", F.inline(F.array(*results).cast(f"array<{result_type}>"))
    )
