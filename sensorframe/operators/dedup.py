"""Row deduplication: first delivery of a message, whole-row keep-last per key.

Both are aggregations with a partial (map-side) step, so a hot key is combined
before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import q


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(q(c)) for c in others])
    ordering = F.struct(*[F.col(q(c)) for c in order]) if len(order) > 1 else F.col(q(order[0]))
    chosen = (F.max_by if newest else F.min_by)(row, ordering).alias("__row")
    out = df.groupBy(*[F.col(q(k)) for k in keys]).agg(chosen)
    return out.select(*[F.col(q(k)) for k in keys], *[F.col("__row").getField(c).alias(c) for c in others]).select(
        *[q(c) for c in df.columns]
    )


def first_delivery(raw: DataFrame, id_col: str = "msg_id", seq_col: str = "seq") -> DataFrame:
    """One row per message id: the delivery with the lowest landing sequence.

    Redeliveries repeat the id with a higher sequence; exact copies share the
    sequence, so any of them may stand for the message.
    """
    return _pick(raw, [id_col], [seq_col], newest=False)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` wins, NULLs included."""
    return _pick(df, list(keys), list(order), newest=True)
