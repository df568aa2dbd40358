"""Funnel analysis over an ordered sequence of steps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from tidewatch.operators.timeline import Timeline


def compute_funnel(
    events: DataFrame,
    group_keys: Sequence[str],
    entity_key: str,
    steps: Mapping[str, Column],
) -> DataFrame:
    """Count the entities in each group that reached each step, with one column per step name.

    An event is assigned to the first step whose condition it matches, and reaches that step only
    if it occurs at or after an event that reached the previous one. Other events may occur in
    between, and there is no time limit.
    """
    keys = [*group_keys, entity_key]
    step = coalesce(
        *(when(condition, index) for index, condition in enumerate(steps.values()))
    )
    # Unmatched events only keep their group in the result, so their timestamps are irrelevant.
    ts_ms = when(step.isNotNull(), col("ts_ms")).otherwise(0)
    tagged = events.select(
        *keys, ts_ms.alias("ts_ms"), coalesce(step, lit(-1)).alias("_step")
    )
    timeline = Timeline.of(tagged.distinct(), keys, ["ts_ms", "_step"], like=tagged)

    reached_flags = [col("_step") == 0]
    for index in range(1, len(steps)):
        timeline = timeline.running_max(**{f"_ready_{index}": reached_flags[-1]})
        reached_flags.append((col("_step") == index) & col(f"_ready_{index}"))
    return (
        timeline.rows.groupBy(*keys)
        .agg(
            *(
                bool_or(reached).alias(name)
                for name, reached in zip(steps, reached_flags)
            )
        )
        .groupBy(*group_keys)
        .agg(*(count_if(name).alias(name) for name in steps))
    )
