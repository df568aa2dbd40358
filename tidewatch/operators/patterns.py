"""Pattern matching over strictly consecutive events."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tidewatch.functions.time import Duration, millis
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.timeline import Timeline


@dataclass(frozen=True)
class Pattern:
    """A sequence of conditions that consecutive events must satisfy in less than ``within``.

    Each of the ``steps`` is a Column or a SQL expression.
    """

    name: str
    steps: Sequence[Column | str]
    within: Duration

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("a pattern needs at least one step")

    def __str__(self) -> str:
        return self.name


def match_patterns(
    events: DataFrame, key: str, patterns: Sequence[Pattern]
) -> DataFrame:
    """Match several patterns in one pass, with the same semantics as ``match_pattern``.

    The result contains the ``pattern`` name, the key, and the matched ``events`` in order.
    """
    conditions = [
        [_to_condition(step) for step in pattern.steps] for pattern in patterns
    ]
    step_flags = array(*(array(*steps) for steps in conditions)).alias("meets")
    event = struct(struct(*events.drop(key).columns).alias("event"), step_flags)
    current_col, *lag_cols = (
        f"_back_{offset}" for offset in range(max(map(len, conditions)))
    )
    timeline = Timeline.of(filter_not_null(events, key, "ts_ms"), [key]).lag(
        event, *lag_cols
    )

    def build_match(pattern_index: int, pattern: Pattern) -> Column:
        steps = [
            col(f"_back_{offset}") for offset in reversed(range(len(pattern.steps)))
        ]
        is_match = steps[-1]["event"]["ts_ms"] - steps[0]["event"]["ts_ms"] < millis(
            pattern.within
        )
        for step_index, step in enumerate(steps):
            is_match &= step["meets"][pattern_index][step_index]
        matched = array(*(step["event"] for step in steps)).alias("events")
        return when(is_match, struct(lit(pattern.name).alias("pattern"), key, matched))

    matches = array_compact(
        array(*(build_match(*item) for item in enumerate(patterns)))
    )
    return timeline.rows.withColumn(current_col, event).select(inline(matches))


def match_pattern(
    events: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Column],
    within: Duration,
) -> DataFrame:
    """Find consecutive events per key that satisfy the conditions in ``steps``, in order.

    Events are ordered by ``ts_ms``, then ``seq``; those with a null key or timestamp are ignored.
    Any intervening event breaks a match, matches may overlap, and the last event must occur less
    than ``within`` after the first. The result contains the keys and one struct per step, named
    after the step and holding that event's non-key columns.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    first_step, last_step = [*steps][0], [*steps][-1]
    non_key_cols = [name for name in events.columns if name not in keys]
    step_flags = struct(*(condition.alias(name) for name, condition in steps.items()))
    event = struct(*non_key_cols, step_flags.alias("_meets"))
    _, *lag_cols = reversed(steps)
    timeline = Timeline.of(filter_not_null(events, *keys, "ts_ms"), keys)
    candidates = timeline.lag(event, *lag_cols).rows.withColumn(last_step, event)

    is_match = col(last_step)["ts_ms"] - col(first_step)["ts_ms"] < millis(within)
    for name in steps:
        is_match &= col(name)["_meets"][name]
    matched = (col(name).dropFields("_meets").alias(name) for name in steps)
    return candidates.filter(is_match).select(*keys, *matched)


def _to_condition(step: Column | str) -> Column:
    return expr(step) if isinstance(step, str) else step
