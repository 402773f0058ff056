"""Salted joins that handle skewed keys without dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate
from dealsift.functions.sql import quoted

# The most frequent join keys are salted and broadcast; any other key has under 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 1_000
_MAX_SALTS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    spread_by: str = "spark_partition_id()",
) -> DataFrame:
    """Run an inner, left or semi join, salting hot and null keys in `df` to distribute them across tasks.

    Hot keys are detected with one pass over the join key. Their rows are salted by a hash of `spread_by`, and only
    their lookup rows are replicated. The default is the source partition ID, since nothing else distinguishes
    identical rows. Like a column value, it is stable across task retries.
    """
    key_col = quoted(join_key)
    salt_counts = aggregate(
        df,
        [key_col],
        _salts=f"int(least(ceil(count(*) / {_ROWS_PER_SALT}), {_MAX_SALTS}))",
    )
    hot_keys = F.broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), key_col)
        .limit(_MAX_HOT_KEYS)
    )
    salted = df.join(hot_keys, join_key, "left").selectExpr(
        *map(quoted, df.columns),
        f"pmod(hash({spread_by}), if({key_col} IS NULL, {_MAX_SALTS}, coalesce(_salts, 1))) AS _salt",
    )
    replicated_lookup = lookup.join(hot_keys, join_key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    joined = salted.join(replicated_lookup, [join_key, "_salt"], how)
    lookup_cols = (name for name in joined.columns if name not in salted.columns)
    return joined.selectExpr(*map(quoted, [*df.columns, *lookup_cols]))
