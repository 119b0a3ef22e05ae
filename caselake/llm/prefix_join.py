"""Prefix join that matches strings to all their prefixes, as a sort-merge range join using only built-in functions.

The strings that start with a prefix p form the interval from p to p followed by byte 0xFF, which never occurs in UTF-8.
These intervals are either nested or disjoint. Their endpoints are sorted together with the strings, and a sweep line
pushes a prefix at its interval's start and pops it at the end; at each string, the stack holds exactly its prefixes.

Every entry on the stack is a prefix of the current string, so its length identifies it. The stack is therefore a
bitset with one slot per length and tag, push and pop flip a bit, and the sweep is a running XOR. Each range partition
is swept by its own task, starting from the stack carried over from the preceding partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, inline, spark_partition_id

from caselake.functions.expressions import column_list, literal
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import Materializer


def join_prefixes(
    points_df: DataFrame, prefixes_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return one row per point and matching prefix of its ``key``, with the point's columns, ``prefix`` and ``tag``.

    Args:
        points_df: Distinct rows with a non-null string ``key``. Range partitions stay balanced even with a hot key.
        prefixes_df: Any number of rows with non-null ``prefix`` and ``tag``, where ``tag`` has low cardinality.
        materialize: Materializes the sorted rows that the result reads from.
    """
    spark = points_df.sparkSession
    prefixes_df = materialize(
        prefixes_df.select("prefix", "tag")
        .distinct()
        .withColumn("length", F.length("prefix"))
    )
    slots = sorted(prefixes_df.select("length", "tag").distinct().collect())
    if not slots:
        return points_df.filter("false").selectExpr("*", "'' AS prefix", "'' AS tag")
    stack_cols = [f"stack_{word}" for word in range(len(slots) // 64 + 1)]

    slot_rows = [(slot, *length_and_tag) for slot, length_and_tag in enumerate(slots)]
    slots_df = create_literal_df(spark, slot_rows, "slot int, length int, tag string")
    endpoints_df = prefixes_df.join(broadcast(slots_df), ["length", "tag"]).selectExpr(
        "explode(array(binary(prefix), concat(binary(prefix), X'FF'))) AS position",
        *(
            f"if(slot div 64 = {word}, shiftleft(1L, slot % 64), 0L) AS {name}"
            for word, name in enumerate(stack_cols)
        ),
    )
    # Interval endpoints have a null salt (spread), so they sort before the points at the same position.
    salted_df = points_df.selectExpr(
        "*",
        "binary(key) AS position",
        f"xxhash64({column_list(points_df.columns)}) AS spread",
    )
    events_df = salted_df.unionByName(
        endpoints_df, allowMissingColumns=True
    ).repartitionByRange("position", "spread")
    events_df = materialize(events_df.withColumn("part", spark_partition_id()))

    window_sql = "PARTITION BY part ORDER BY position, spread ROWS UNBOUNDED PRECEDING"
    stacks_df = events_df.unionByName(
        _carry_over_stacks(events_df, stack_cols), allowMissingColumns=True
    ).selectExpr(
        "*",
        f"array({', '.join(f'bit_xor({name}) OVER ({window_sql})' for name in stack_cols)}) AS stack",
    )
    slot_structs_sql = ", ".join(
        f"named_struct('slot', {slot}, 'length', {length}, 'tag', {literal(tag)})"
        for slot, (length, tag) in enumerate(slots)
    )
    active_slots_sql = f"filter(array({slot_structs_sql}), entry -> bit_get(stack[int(entry.slot div 64)], entry.slot % 64) = 1)"
    matched_df = stacks_df.filter(
        "spread IS NOT NULL AND exists(stack, word -> word != 0)"
    )
    exploded_df = matched_df.select(*points_df.columns, inline(expr(active_slots_sql)))
    return exploded_df.select(
        *points_df.columns, expr("left(key, length) AS prefix"), "tag"
    )


def _carry_over_stacks(events_df: DataFrame, stack_cols: list[str]) -> DataFrame:
    """Return one event per partition that sorts first and pushes the prefixes left open by preceding partitions."""
    changes_df = events_df.groupBy("part").agg(
        *(expr(f"coalesce(bit_xor({name}), 0L)") for name in stack_cols)
    )
    initial_stacks, stack = [], [0] * len(stack_cols)
    for partition_id, *xor_masks in sorted(changes_df.collect()):
        initial_stacks.append((partition_id, *stack))
        stack = [word ^ mask for word, mask in zip(stack, xor_masks)]
    return create_literal_df(
        events_df.sparkSession,
        initial_stacks,
        ", ".join(["part int", *(f"{name} bigint" for name in stack_cols)]),
    )
