"""The latest whole row per key.

Written as an aggregate rather than a ``row_number`` window: the maximum of a
struct ``(order columns..., payload...)`` is computed partially on every map
task before the shuffle, so a key holding a third of all rows (a monitoring
account, a chatty client) is reduced in parallel instead of being sorted in
one task. Struct comparison ranks a NULL field below any value, so NULL
timestamps lose to any timestamp, exactly the "NULL last" rule; the final
order column (a unique id) breaks ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right with NULL below every value; include a
    unique column last to make the choice deterministic. Output columns are the
    key, then ``order``, then ``payload``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields])
