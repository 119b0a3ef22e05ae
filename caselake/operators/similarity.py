"""String similarity self-join by edit distance, without comparing all pairs.

The shorter string is split into segments. ``k`` edits affect at most ``k`` segments, and the rest appear unchanged
in the longer string, shifted by the net length change of the preceding edits. Strings are joined on hashes of
these unchanged segments, so there are no false negatives and only likely matches are compared. This extends
Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012), to multiple matching segments.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame

from caselake.operators.skew import salted_join, lookup_join
from caselake.operators.stack import union_by_name
from caselake.storage.scratch import materialize

# Blocks with more strings than this require three matching segments; one would produce too many candidate pairs.
LARGE_BLOCK_THRESHOLD = 2_000


def find_similar_text_pairs(
    df: DataFrame,
    block_key: str,
    text_column: str,
    max_edits: int = 2,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all pairs (``text_a``, ``text_b``) within a block with an edit ``distance`` of 1 to ``max_edits``.

    Args:
        df: Distinct, non-null combinations of ``block_key`` and ``text_column``. Scanned multiple times.
    """
    large_blocks = materialize(
        df.groupBy(block_key)
        .count()
        .filter(f"count > {large_block_threshold}")
        .select(block_key),
        "blocks",
    )
    if large_blocks.isEmpty():
        tiers = {1: df}
    else:
        tiers = {
            1: lookup_join(df, large_blocks, [block_key], "left_anti"),
            3: lookup_join(df, large_blocks, [block_key], "left_semi"),
        }
    candidates = []
    for num_matching, tier_df in tiers.items():
        alignments = _alignments(num_matching, max_edits)
        unshifted = [
            alignment for alignment in alignments if not any(alignment[num_matching:])
        ]
        shorter_df = _signatures(
            tier_df.selectExpr(block_key, f"{text_column} AS text_a"),
            unshifted,
            num_matching,
            max_edits,
        )
        longer_df = _signatures(
            tier_df.selectExpr(block_key, f"{text_column} AS text_b"),
            alignments,
            num_matching,
            max_edits,
        )
        # Force a sort-merge join: Spark's size estimate ignores the exploded signatures and could trigger a broadcast.
        sides = longer_df, shorter_df.hint("merge")
        join_keys = ["signature", block_key]
        candidates.append(
            sides[0].join(sides[1], join_keys)
            if num_matching == 1
            else salted_join(*sides, join_keys)
        )
    return (
        union_by_name(candidates)
        .filter(
            "length(text_a) < length(text_b) OR length(text_a) = length(text_b) AND text_a < text_b"
        )
        .selectExpr(
            block_key,
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {max_edits}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _alignments(num_matching: int, max_edits: int) -> list[tuple[int, ...]]:
    """Enumerate the alignments of unchanged segments as ``(*segment_indices, *shifts, length_difference)``."""
    segments = range(num_matching + max_edits)
    alignments = set()
    for edited in combinations(segments, max_edits):
        unchanged = [segment for segment in segments if segment not in edited]
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        ):
            if sum(map(abs, length_deltas)) <= max_edits and sum(length_deltas) >= 0:
                shifts = [
                    sum(
                        delta
                        for index, delta in zip(edited, length_deltas)
                        if index < segment
                    )
                    for segment in unchanged
                ]
                alignments.add((*unchanged, *shifts, sum(length_deltas)))
    return sorted(alignments)


def _signatures(
    df: DataFrame, alignments: list[tuple[int, ...]], num_matching: int, max_edits: int
) -> DataFrame:
    """Generate one ``signature`` row per alignment for the string in the last column."""
    text_column = df.columns[-1]
    num_segments = num_matching + max_edits
    hash_inputs = ["size"]
    for index in range(num_matching):
        start, end = (
            f"int(size * (way[{index}] + {offset}) DIV {num_segments})"
            for offset in (0, 1)
        )
        segment_expr = f"substr({text_column}, 1 + {start} + way[{num_matching + index}], {end} - {start})"
        hash_inputs += [f"way[{index}]", segment_expr]
    alignments_sql = ", ".join(f"array{alignment}" for alignment in alignments)
    return (
        df.selectExpr("*", f"explode(array({alignments_sql})) AS way")
        .selectExpr("*", f"length({text_column}) - way[{2 * num_matching}] AS size")
        .selectExpr(*df.columns, f"xxhash64({', '.join(hash_inputs)}) AS signature")
    )
