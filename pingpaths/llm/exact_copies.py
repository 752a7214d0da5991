"""Exact copies among texts, found by progressive refinement with Spark's own functions.

Texts are first told apart by length, then by a hash of their first characters. Only texts that
still look alike are read in full and compared by SHA-256. All that is shuffled is ids and hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingpaths.config import checkpointed
from pingpaths.llm.rows import sized

PREFIX_CHARS = 64
#: Length and prefix are folded into so many classes. The classes with several texts are sent to all
#: tasks, 8 MB at most whatever the size of the data; a class shared by chance only costs a hash.
CLASSES = 1 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take the faster general function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """Which texts are equal but for the case of A-Z, and which row of each group stays.

    Returns a row for each row of `docs`: the id, `keep_id` (largest id of the group), `group_size`,
    `kept`, and `text_sha256` of the lower-cased text, which is null for texts that were told apart
    without it unless `digest_all` is set.

    Null texts count as empty. Rows that repeat an id and its text are one group and are all kept, as
    the id stays. A row without an id never outranks one with an id. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    prefix = ascii_lower(F.substring(text, 1, PREFIX_CHARS))
    looks = F.pmod(F.xxhash64(F.char_length(text), prefix), F.lit(CLASSES)).cast("int")
    alike = checkpointed(docs.select(looks.alias("looks")).groupBy("looks").count().where("count > 1").select("looks"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), looks.alias("looks")).join(
        F.broadcast(alike.withColumn("alike", F.lit(True))), "looks", "left")
    read = F.lit(True) if digest_all else F.col("alike")
    hashed = checkpointed(rows.select("id", F.coalesce("alike", F.lit(False)).alias("alike"),
                                      F.when(read, F.sha2(ascii_lower(F.col("text")), 256)).alias("text_sha256")))
    groups = checkpointed(hashed.where("alike").groupBy("text_sha256")
                          .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    # Only true copies are joined. A short list of groups goes to every task; otherwise Spark splits large groups.
    same = hashed.where("alike").join(sized(groups), "text_sha256", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
    single = hashed.where("NOT alike").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long"), "text_sha256")
    return same.union(single).select(F.col("id").alias(id_col), "keep_id", "group_size",
                                     F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
