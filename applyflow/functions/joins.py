"""Joins of a small, checked side against a large table.

A batch of changes, a set of submitted URLs or a list of requested ids is
usually tiny next to the stored table or the page table. Broadcasting it
lets the large table stream through the join without a shuffle, but only a
side whose size is checked may be broadcast: the side is materialised once
(checkpointed to the shared folder), its bytes are added up, and the broadcast
hint is given only under the bound. Above it, the join shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Largest side, in bytes, that is broadcast to every executor.
BROADCAST_BYTES = 64 << 20


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory; 8 for each one of fixed size."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + F.lit(8)
    if isinstance(kind, StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, ArrayType):
        sizes = F.transform(value, lambda x: value_bytes(x, kind.elementType))
        return F.coalesce(F.aggregate(sizes, F.lit(8).cast("long"), lambda a, b: a + b), F.lit(8).cast("long"))
    return F.lit(8).cast("long")


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take in memory."""
    row = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(8).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def checked_broadcast(side: DataFrame, max_bytes: int = BROADCAST_BYTES, beyond: str | None = None) -> DataFrame:
    """``side`` materialised once, with a broadcast hint when it takes at most ``max_bytes``, else the hint ``beyond``."""
    kept = side.checkpoint(eager=True)
    if table_bytes(kept) <= max_bytes:
        return F.broadcast(kept)
    return kept.hint(beyond) if beyond else kept
