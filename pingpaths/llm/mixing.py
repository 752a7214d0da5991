"""Mixing the sources of a text collection to target weights, with a limit on repetitions.

Water-filling gives each source its share by weight. A source whose share exceeds its size times the
most epochs is clamped there, and the excess goes to the others by weight until no share exceeds
its limit. A share of 1.3 epochs takes every document once and 0.3 of them, chosen in an order that
depends only on the seed and the id, a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingpaths.config import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10  # the seeded order of a source is cut into so many bits of equal parts


def capped_shares(sizes: Mapping, weights: Mapping, total: float, max_epochs: float) -> dict:
    """The share of each source: by weight, none above `max_epochs` times its size.

    The shares add up to `total`, or less where all sources are at their limit.
    """
    limits = {s: max_epochs * n for s, n in sizes.items()}
    shares = {s: 0.0 for s in sizes}
    open_sources = {s for s in sizes if weights[s] > 0 and limits[s] > 0}
    left = float(total)
    while open_sources and left > 0:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight >= limits[s]}
        if not full:
            shares |= {s: left * weights[s] / weight for s in open_sources}
            break
        shares |= {s: limits[s] for s in full}
        left -= sum(limits[s] for s in full)
        open_sources -= full
    return shares


def cycled_weights(sources: list, cycle: tuple = (3, 1, 2)) -> dict:
    """Weights that repeat along the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mixed_sources(docs: DataFrame, weigh: Callable[[list], Mapping] = cycled_weights, total: float = 1.5,
                  max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    `weigh` maps the list of sources to their weights, `total` is the size of the mix against the size of
    `docs`. Sizes are counted in words. Returns a row for each row of `docs`: the id, `source`, `size`,
    `source_size`, `target` (both of the source), `copies` and `taken` (copies times size).

    What a source gives differs from its target by half a document at most, or by half the repeats of
    one id. Null texts have size 0; null is a source of its own. One row for each source passes through
    the driver. An empty table gives an empty mix.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("place"), F.shiftright(order, 64 - BUCKET_BITS).alias("bucket")))
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = capped_shares(sizes, weigh(list(sizes)), total * sum(sizes.values()), max_epochs)
    plan = []
    for number, (source, size) in enumerate(sizes.items()):
        whole = int(targets[source] / size + 1e-9) if size else 0
        plan.append((number, source, size, targets[source], whole, max(0.0, targets[source] - whole * size)))
    kind = docs.schema[source_col].dataType.simpleString()
    shares = F.broadcast(docs.sparkSession.createDataFrame(
        plan, f"number int, its_source {kind}, source_size long, target double, whole int, rest double"))
    planned = rows.join(shares, F.col("source").eqNullSafe(F.col("its_source")))

    # The bucket in which a source's second, partial pass ends; only its documents are put in order.
    along = Window.partitionBy("number").orderBy("bucket")
    ends = (planned.groupBy("number", "rest", "bucket").agg(F.sum("size").alias("size"))
            .withColumn("after", F.sum("size").over(along)).withColumn("before", F.col("after") - F.col("size"))
            .where("before < rest AND rest <= after + 1e-6").select("number", "bucket", "before"))
    inside = Window.partitionBy("number").orderBy("place")
    last = (planned.join(ends, ["number", "bucket"])
            .groupBy("number", "bucket", "rest", "before", "place").agg(F.sum("size").alias("size"))
            .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
            .groupBy("number", "bucket").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("place"))
            .select("number", F.coalesce("place", F.shiftleft("bucket", 64 - BUCKET_BITS) - 1).alias("last_place")))
    again = F.coalesce(F.col("place") <= F.col("last_place"), F.lit(False)).cast("int")
    return (planned.join(F.broadcast(last), "number", "left")
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    (F.col("whole") + again).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
