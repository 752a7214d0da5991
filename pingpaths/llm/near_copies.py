"""Near copies among documents: MinHash with tensored banding, then checks on the full shingle sets.

1. Texts with the same set of shingles form one class, so exact copies cost nothing later.
2. Two small collections of MinHash pairs are computed for each class. Every pair of entries, one
   from each collection, is the key of one table: 40 hash values give 100 tables with keys of four
   values. Two texts of similarity 0.75 meet in no table with a probability of 0.0006.
3. In each bucket, all classes are checked against the one with the smallest id. Links give components.
4. Buckets that still hold several components are searched again without any cap, in blocks of
   bounded size. A block returns one pair of components for each merge, not every similar pair.

A component is a set of documents joined by links; only one document of it needs to stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingpaths.config import bound_python_batches, checkpointed
from pingpaths.llm.components import connected_components
from pingpaths.llm.rows import sized
from pingpaths.llm.shingles import minhashes, mixed, shingle_sets, slices

MIN_PERCENT = 75
ENTRIES = 10  # of each of the two collections; the number of tables is its square
ENTRY_VALUES = 2  # MinHash values that make up an entry
BLOCK_CLASSES = 2048  # classes that a search block takes from either side
_SKETCH = "id long, n_shingles long, set_hash binary, left array<long>, right array<long>"


def _entries(values: np.ndarray) -> list[np.ndarray]:
    """One 64-bit number for each entry, from the hash values of a collection."""
    high, low = values[:, 0::ENTRY_VALUES].astype(np.uint64), values[:, 1::ENTRY_VALUES].astype(np.uint64)
    return list((high << np.uint64(32) | low).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    half = ENTRIES * ENTRY_VALUES
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in slices(texts):
            sets = shingle_sets(texts[part])
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            hashes = np.concatenate(sets)
            values = minhashes(hashes, starts, 2 * half)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)))])
                    for salt in (0x51, 0xA7)]
            totals = np.stack([x[starts[1:]] - x[starts[:-1]] for x in sums], axis=1)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"][part], "n_shingles": sizes, "set_hash": [x.tobytes() for x in totals],
                "left": _entries(values[:, :half]), "right": _entries(values[:, half:])})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in slices(texts):
            sets = [x.view(np.int64) for x in shingle_sets(texts[part])]
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"][part], "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .where(100 * common >= min_percent * union).select("a", "b"))


def _merges(linked: np.ndarray, home: np.ndarray, stray: np.ndarray) -> set[tuple[int, int]]:
    """One pair for each merge of two components, given which rows of either side are linked and their components."""
    waiting, pairs = set(home.tolist()) | set(stray.tolist()), set()
    while waiting:
        reached = [waiting.pop()]
        while reached:
            component = reached.pop()
            for links, own, others in ((linked, home, stray), (linked.T, stray, home)):
                new = set(others[links[own == component].any(axis=0)].tolist()) & waiting
                pairs |= {(component, other) for other in new}
                waiting -= new
                reached += new
    return pairs


def _merges_in_block(block: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Pairs of components that similar texts link, of a block's home classes and its strays.

    Shared shingles are counted by multiplying 0/1 matrices of the shingles that occur in several sets. However many
    texts are alike, there are fewer pairs than components.
    """
    sizes = np.array([len(x) for x in block["shingles"]])
    values = np.concatenate(block["shingles"].tolist())
    owners = np.repeat(np.arange(len(block)), sizes)
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], values[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    often = np.bincount(column)[column] > 1
    owners, column = owners[often], column[often]
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
    home, stray = np.flatnonzero(block["home"]), np.flatnonzero(block["stray"])
    common = np.zeros((len(home), len(stray)), np.float32)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        present = np.zeros((len(block), width), np.float32)
        present[owners[a:b], column[a:b] - begin] = 1
        common += present[home] @ present[stray].T
    common = common.astype(np.int64)
    linked = 100 * common >= min_percent * (sizes[home][:, None] + sizes[stray][None, :] - common)
    component = block["component"].to_numpy()
    return pd.DataFrame(sorted(_merges(linked, component[home], component[stray])), columns=["a", "b"], dtype="int64")


def _merged_components(shared: DataFrame, components: DataFrame, classes: DataFrame, sets: DataFrame,
                              min_percent: int) -> DataFrame:
    """Pairs of components that the buckets still hold apart: similar classes of both met in some table.

    Such classes also share an entry of the first collection, so they are gathered by those. In each
    such group, the largest component is only compared with the strays outside it, and both sides
    are dealt to blocks: no task holds more than two blocks of classes, and no pair is left out.
    """
    labelled = shared.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    mixed_keys = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("key"))
    members = checkpointed(labelled.join(mixed_keys, "key", "left_semi").select("id", "component").distinct())
    rows = members.join(classes.select("id", "left"), "id").select(
        "id", "component", F.posexplode("left").alias("place", "entry"))
    groups = (rows.groupBy("place", "entry", "component").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("place", "entry").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
              .where("n > main.n")
              .select("place", "entry", F.col("main.component").alias("main"),
                      F.ceil(F.col("n") / BLOCK_CLASSES).alias("homes"),
                      F.ceil((F.col("n") - F.col("main.n")) / BLOCK_CLASSES).alias("stray_blocks")))
    dealt = rows.join(groups, ["place", "entry"]).withColumns({
        "home": F.pmod(F.xxhash64("id"), "homes"), "own": F.pmod(F.xxhash64("id", F.lit(1)), "stray_blocks"),
        "is_stray": F.col("component") != F.col("main")})
    cells = F.expr("""array_distinct(concat(
        transform(sequence(0L, stray_blocks - 1), k -> struct(home AS h, k AS k)),
        if(is_stray, transform(sequence(0L, homes - 1), h -> struct(h AS h, own AS k)), array())))""")
    blocks = (dealt.withColumn("cell", F.explode(cells))
              .select("id", "component", "place", "entry", "cell", (F.col("cell.h") == F.col("home")).alias("home"),
                      (F.col("is_stray") & (F.col("cell.k") == F.col("own"))).alias("stray"))
              .join(sets, "id"))
    return blocks.groupBy("place", "entry", "cell").applyInPandas(
        lambda block: _merges_in_block(block, min_percent), "a long, b long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_percent: int = MIN_PERCENT) -> DataFrame:
    """Components of documents linked by a shingle similarity of at least `min_percent`.

    Returns a row for each row of `docs`: the id, `n_shingles`, `class_id` (smallest id with the same
    set of shingles), `component_id` (smallest id reachable over links, the document's own included)
    and `kept` (whether the document is the one that stays for its component).

    Null texts and texts without words have no shingles, link to nothing and stay. Rows that repeat
    an id are copies of each other and have the same values. A row without an id gets the component
    of its equals and doesn't stay if they have ids. Other columns of `docs` are not read.
    """
    bound_python_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = checkpointed(texts.mapInArrow(_sketch, _SKETCH))
    classes = checkpointed(sketches.where("n_shingles > 0").groupBy("n_shingles", "set_hash", "left", "right")
                           .agg(F.min("id").alias("id")))
    keys = (classes.where("id IS NOT NULL").select("id", "right", F.posexplode("left").alias("i", "a"))
            .select("id", "i", "a", F.posexplode("right").alias("j", "b"))
            .select("id", F.xxhash64("i", "a", "j", "b").alias("key")))
    hubs = checkpointed(keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                        .where("hub <> last").select("key", "hub"))
    shared = checkpointed(keys.join(sized(hubs), "key"))
    pairs = checkpointed(shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    wanted = sized(checkpointed(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()))
    sets = checkpointed(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))
    links = checkpointed(_confirmed(pairs, sets, min_percent))
    components = connected_components(links)
    merged = connected_components(_merged_components(shared, components, classes, sets, min_percent))
    own = F.coalesce("component", "id")
    found = (classes.join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("n_shingles", "set_hash", F.col("id").alias("class_id"), own.alias("node"))
             .join(merged, "node", "left")
             .select("n_shingles", "set_hash", "class_id", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(found, ["n_shingles", "set_hash"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
