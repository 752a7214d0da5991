"""Licence notices in texts, found with Spark's own functions.

Texts and notices are compared by shingles of five words, where a word is a run of letters and digits. The
shingles of a text are cut into overlapping windows, and each window keeps its least shingle under a number of
hash functions, each a band of its own. A notice is retrieved if a window of it keeps the same shingle. There
are so many bands that a notice of a single shingle is missed with a probability of 0.002 at most. Then the
share of the notice's shingles that the text really contains decides.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingpaths.config import checkpointed
from pingpaths.llm.license_texts import NOTICES

SHINGLE_WORDS = 5
WINDOW = 8  # shingles; windows overlap by half
MISS = 0.002
BANDS = math.ceil(math.log(MISS) / math.log(1 - 1 / WINDOW))
MIN_CONTAINED = 0.75
_MASKS = random.Random(5)
MASKS = [_MASKS.getrandbits(63) for _ in range(BANDS)]


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `value` computed once and named, wherever Spark moves the expression."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def word_shingles(text: str) -> str:
    """SQL for the hashes of all runs of five words of a text, none for shorter texts."""
    return _let("words", f"filter(split(lower({text}), '[^a-z0-9]+'), w -> w <> '')",
                f"""if(size(words) < {SHINGLE_WORDS}, array(), transform(
                    sequence(1, greatest(1, size(words) - {SHINGLE_WORDS - 1})),
                    i -> xxhash64(slice(words, i, {SHINGLE_WORDS}))))""")


def window_minima(shingles: str, step: int) -> str:
    """SQL for the shingles that stay of all windows: the least of each under every hash function."""
    masks = ", ".join(f"{m}L" for m in MASKS)
    return f"""array_distinct(flatten(transform(
        sequence(1, greatest(1, size({shingles}) - {WINDOW - step}), {step}),
        at -> {_let("own", f"slice({shingles}, at, {WINDOW})",
                    f"transform(array({masks}), mask -> array_min(transform(own, x -> x ^ mask)) ^ mask)")})))"""


def _literal(values: Sequence[int]) -> str:
    return "array(" + ", ".join(f"{v}L" if v > -2 ** 63 else "-9223372036854775807L - 1L" for v in values) + ")"


def _notice_table(spark: SparkSession, notices: Mapping[str, Sequence[str]]) -> tuple[str, str]:
    """The notices' shingles and what their windows keep, and all their shingles, as constants for every task."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    shingles = F.expr(f"array_distinct({word_shingles('text')})")
    hashed = (spark.createDataFrame(rows, "license string, text string").select("license", shingles.alias("shingles"))
              .select("license", "shingles", F.expr(window_minima("shingles", 1)).alias("kept")).collect())
    table = "array(" + ", ".join(
        f"named_struct('license', '{r['license']}', 'shingles', {_literal(r['shingles'])}, 'kept', {_literal(r['kept'])})"
        for r in hashed if r["shingles"]) + ")"
    return table, _literal(sorted({x for r in hashed for x in r["shingles"]}))


def license_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, id_col: str = "doc_id",
                    text_col: str = "text", min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Licences whose notices occur in whole texts.

    Returns a row for each text and licence found: the id, `license`, and `contained`, the largest share of a
    notice's shingles that the text has. A notice is not reported if another one explains all that the text has of
    it and more, as with two versions of a licence. Texts without a notice, null texts and empty ones have no row. Rows that
    repeat an id are scanned each for itself. Notices of fewer than five words are not searched for.
    """
    text = F.col(text_col).cast("string")
    table, all_shingles = _notice_table(docs.sparkSession, notices)
    # Without a shingle of any notice no window can keep one, so such texts need no windows.
    windows = f"if(arrays_overlap(shingles, {all_shingles}), {window_minima('shingles', WINDOW // 2)}, array())"
    retrieved = _let("kept", windows, f"filter({table}, n -> arrays_overlap(n.kept, kept))")
    found = _let("shingles", word_shingles("text"), f"""filter(
        transform({retrieved}, n -> named_struct(
            'license', n.license, 'n', size(n.shingles), 'common', array_intersect(n.shingles, shingles))),
        m -> size(m.common) >= {min_contained} * m.n)""")
    scanned = checkpointed(docs.select(F.col(id_col).alias("id"), text.alias("text"))
                           .select("id", F.expr(found).alias("matches")))
    best = F.expr("""filter(matches, m -> NOT exists(matches, o ->
        (size(o.common) > size(m.common) OR size(o.common) = size(m.common) AND o.n < m.n)
        AND size(array_except(m.common, o.common)) = 0))""")
    return (scanned.select("id", F.explode(best).alias("match"))
            .groupBy(F.col("id").alias(id_col), F.col("match.license").alias("license"))
            .agg(F.max(F.size("match.common") / F.col("match.n")).alias("contained")))
