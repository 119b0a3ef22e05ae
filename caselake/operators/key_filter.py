"""Filter a large table by the keys of a smaller one in a single scan, pruning unmatched rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from caselake.functions.expressions import column_list, literal, named_columns, quoted
from caselake.operators.skew import fits_broadcast

KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4
_BLOOM_MATCH_CONDITION = "_set & _bits = _bits"
_BOUNDED_TYPES = ("string", "int", "bigint", "date", "timestamp_ntz")


def count_matching(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of ``df`` whose keys appear in ``keys_df``, each with its ``count``.

    The key range is pushed down to the scan. If ``keys_df`` is too large to broadcast, a bounded-size Bloom filter
    drops nearly all unmatched rows map-side. Duplicates are counted before the shuffle, so hot keys cause no skew.
    """
    keys, dtypes = list(keys), dict(keys_df.dtypes)
    range_keys = [quoted(key) for key in keys if dtypes[key] in _BOUNDED_TYPES]
    keys_df = keys_df.selectExpr(*map(quoted, keys))
    num_keys, *ranges = keys_df.selectExpr(
        "count(*)", *[f"array(min({key}), max({key}))" for key in range_keys]
    ).collect()[0]
    for key, (lower, upper) in zip(range_keys, ranges):
        df = df.filter(
            "false"
            if lower is None
            else f"{key} >= {literal(lower)} AND {key} <= {literal(upper)}"
        )
    if fits_broadcast(keys_df):
        return df.join(keys_df, keys, "left_semi").groupBy(*df.columns).count()
    counts_df = (
        keep_bloom_matches(df, keys_df, keys, num_keys).groupBy(*df.columns).count()
    )
    return counts_df.join(keys_df.distinct(), keys, "left_semi")


def keep_bloom_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Return the rows whose keys appear in ``keys_df``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter sized for about ``num_keys`` keys, with all bits of a key in one 64-bit word. The
    filter is capped at ``MAX_FILTER_WORDS`` words; additional keys only raise the false positive rate. Both sides
    must have the same key types.
    """
    probe_df, bloom_df = _build_probe_and_bloom_filter(df, keys_df, keys, num_keys)
    return (
        probe_df.join(bloom_df, "_word")
        .filter(_BLOOM_MATCH_CONDITION)
        .select(*df.columns)
    )


def drop_bloom_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Return exactly the rows that ``keep_bloom_matches`` drops, without shuffling ``df``."""
    probe_df, bloom_df = _build_probe_and_bloom_filter(df, keys_df, keys, num_keys)
    return (
        probe_df.join(bloom_df, "_word", "left")
        .filter(f"({_BLOOM_MATCH_CONDITION}) IS NOT TRUE")
        .select(*df.columns)
    )


def _build_probe_and_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = f"xxhash64({column_list(keys)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    probe_columns = named_columns(_word=f"pmod({key_hash}, {num_words})", _bits=mask)
    bloom_df = (
        keys_df.select(*probe_columns)
        .groupBy("_word")
        .agg(*named_columns(_set="bit_or(_bits)"))
    )
    return df.select("*", *probe_columns), broadcast(bloom_df)
