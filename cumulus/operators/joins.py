"""Joining large row sets to small tables reduced from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a reduced table (a few narrow columns each) that may be broadcast to
# every task; about 100 MB at the limit.
BROADCAST_ROW_LIMIT = 2_000_000


def join_reduced(
    rows: DataFrame,
    reduced: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join `rows` (large) to `reduced`, a small table such as one row per
    (country, date).

    `reduced` is computed once, kept (memory, spilling to disk) and counted in
    the same job. At most `row_limit` rows are broadcast, so `rows` is joined
    where it is read, without a shuffle; adaptive execution alone would
    already have started shuffling `rows` before learning how small the other
    side is. Beyond the limit a shuffle join runs, with adaptive skew
    splitting. A lost block of the kept table is simply recomputed.
    """
    small = reduced.persist()
    if small.count() <= row_limit:
        return rows.join(F.broadcast(small), list(on), how)
    return rows.join(small, list(on), how)
