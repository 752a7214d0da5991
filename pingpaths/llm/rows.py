"""Choosing rows of a table by the ids that an operator decided on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A list of up to so many ids (8 MB) is sent to every task; a longer one is shuffled.
BROADCAST_IDS = 1_000_000


def sized(ids: DataFrame, max_rows: int = BROADCAST_IDS) -> DataFrame:
    """`ids`, marked for broadcast if it has at most `max_rows` rows. It is counted, so pass a stored table."""
    return F.broadcast(ids) if ids.limit(max_rows + 1).count() <= max_rows else ids


def kept_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` that an operator's `kept` column keeps; `decisions` must be a stored table.

    Of rows that repeat both id and text one stays. Rows without an id can't be named and all stay.
    """
    dropped = decisions.where(~F.col("kept") & F.col(id_col).isNotNull()).select(id_col)
    out = docs.join(sized(dropped), id_col, "left_anti").select(*docs.columns)
    repeated = decisions.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return out
    named = out.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, "text"])
    return named.union(out.where(F.col(id_col).isNull()))
