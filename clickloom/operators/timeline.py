"""Timelines of each key's value over time, and as-of joins against them.

A timeline has the columns ``<key>``, ``moment`` and ``value``. A value is valid until the key's next
row; a null moment is an unbounded start, and a null value means that the key has no value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    first,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from clickloom.operators.lookup import lookup
from clickloom.operators.ordered import (
    CountBefore,
    NextValue,
    PreviousValue,
    SumBefore,
    prepare_ordered_scan,
)
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import sized


def build_priority_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Build a timeline of each key's highest-priority value from possibly overlapping intervals.

    An interval assigns ``value`` to the key from ``since`` (inclusive) to ``until`` (exclusive), where null
    is unbounded. ``strength`` is its priority and must be unique within the key. Intervals are never
    self-joined, so any number may overlap.
    """
    start = struct(col("since").alias("moment"), lit(True).alias("opens"), "value")
    end = struct(
        col("until").alias("moment"),
        lit(False).alias("opens"),
        lit(None).alias("value"),
    )
    endpoints = intervals.select(key, "strength", inline(array(start, end))).where(
        "opens OR moment IS NOT NULL"
    )
    steps = sized(
        prepare_ordered_scan(sized(endpoints), [key], ["moment", "opens", "strength"])
        .scan(
            earlier=CountBefore(),
            already_open=SumBefore(when(col("opens"), 1).otherwise(-1)),
            next_edge=NextValue(struct("moment")),
        )
        .rows.selectExpr(
            *endpoints.columns,
            "earlier + 1 AS step",
            "already_open = if(opens, 0, 1) AS alone",
            "next_edge IS NULL OR NOT next_edge.moment <=> moment AS last_of_moment",
        ),
        contested=expr("count_if(last_of_moment AND NOT alone)"),
    )
    # Common case: no other interval is active, so the endpoint alone determines the value.
    timeline = steps.rows.where("last_of_moment AND alone").select(
        key, "moment", "value"
    )
    return (
        timeline.unionByName(_resolve_overlaps(steps.rows, key))
        if steps.measures["contested"]
        else timeline
    )


def _resolve_overlaps(steps: DataFrame, key: str) -> DataFrame:
    """Resolve the value wherever intervals overlap, using a segment tree over each key's steps.

    An interval's step range decomposes into at most two aligned blocks of each power-of-two size.
    Each block keeps its highest-priority interval, and a step looks up its enclosing block at each level.
    """
    overlap_steps = steps.where("last_of_moment AND NOT alone")
    upper_bounds = sized(
        overlap_steps.groupBy(key).agg((F.max("step") + 1).alias("reach"))
    )
    ranges = (
        lookup(steps, upper_bounds, key, spread_by="step")
        .where("step < reach")
        .groupBy(key, "strength")
        .agg(
            F.min("step").alias("low"),
            F.min(expr("if(opens, reach, step)")).alias("high"),
            first("value", ignorenulls=True).alias("value"),
        )
    )
    blocks = (
        ranges.withColumn("level", _explode_levels(col("high") - col("low")))
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first",
            "shiftright(high, level) - 1 AS last",
        )
        .where("first <= last")
        .withColumn(
            "block",
            explode(
                expr(
                    "array(if(first % 2 = 1, first, NULL), if(last % 2 = 0, last, NULL))"
                )
            ),
        )
        .where("block IS NOT NULL")
    )
    block_keys = [key, "level", "block"]
    top_per_block = sized(
        first_per_key(
            blocks.select(*block_keys, "strength", "value"),
            block_keys,
            [desc("strength")],
        )
    )
    probes = (
        overlap_steps.select(key, "moment", "step")
        .withColumn("level", _explode_levels(col("step")))
        .withColumn("block", expr("shiftright(step, level)"))
    )
    candidates = lookup(probes, top_per_block, block_keys, spread_by="step")
    return first_per_key(candidates, [key, "moment"], [desc("strength")]).select(
        key, "moment", "value"
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row per tree level for which ``2 ** level <= size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def values_as_of(
    facts: DataFrame,
    timeline: DataFrame,
    key: str,
    row_id: str,
    delays: Sequence[int] = (0,),
) -> DataFrame:
    """Add a ``values`` array to each fact, holding its key's value as of ``moment`` plus each delay.

    Facts and timeline are merged in time order and values are forward-filled, so the cost is linear
    even for a key with many facts and many values. All delays share one shuffle, because a delayed
    lookup is equivalent to shifting the timeline earlier.
    """
    shifted = timeline.select(
        "*", posexplode(lit(list(delays))).alias("_look", "_delay")
    ).select(
        key,
        (col("moment") - col("_delay")).alias("moment"),
        "_look",
        struct("value").alias("_entry"),
    )
    # Timeline rows have a null row id, so they sort before facts with the same moment.
    merged = facts.unionByName(shifted, allowMissingColumns=True)
    forward_fills = {
        f"_seen_{i}": PreviousValue(when(col("_look") == i, col("_entry")))
        for i in range(len(delays))
    }
    return (
        prepare_ordered_scan(merged, [key], ["moment", row_id, "_look"])
        .scan(**forward_fills)
        .rows.where("_look IS NULL")
        .select(
            *facts.columns,
            array(*(f"{name}.value" for name in forward_fills)).alias("values"),
        )
    )
