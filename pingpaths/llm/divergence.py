"""How far the sources of each language differ in their words, and which words set a source apart.

Terms are counted with Spark ML's CountVectorizer, one vocabulary for each language. The documents' sparse vectors
are added up for every language and source. Sources are then compared by their terms' shares; terms that
neither source of a pair has are never listed, as they all add the same amount.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.config import checkpointed, shared_dir
from pingpaths.llm.exact_copies import ascii_lower
from pingpaths.llm.rows import sized

#: Everything in ASCII but letters separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MAX_VOCABULARY = 2**31 - 1
SHARES = 1_000_000_000
#: No language and term look like this one, which keeps the vocabulary from being empty.
_FILLER = " "
#: So many pairs are compared at once.
_PAIRS = 1 << 20


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, plus one. Decimals keep counts of any size exact."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)"),
                                          (total + terms).cast("decimal(19,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Counts of every term in every group, and the terms.

    `docs` has `lang`, `group` and `text`. Terms carry their language before a space, which no term contains, so one
    vectorizer keeps a vocabulary for each language, and documents are counted within it.
    """
    spark = docs.sparkSession
    terms = F.array_remove(F.split(ascii_lower(F.col("text")), SEPARATORS), "")
    words = docs.select("group", F.transform(terms, lambda t: F.concat("lang", F.lit(" "), t)).alias("terms"))
    filler = spark.range(min_docs).select(F.array(F.lit(_FILLER)).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=MAX_VOCABULARY).fit(
        words.select("terms").union(filler))
    vectors = model.transform(words).select("group", F.unwrap_udt("vector").alias("vector"))
    counts = (vectors.select("group", F.explode(F.arrays_zip("vector.indices", "vector.values")).alias("entry"))
              .groupBy("group", F.col("entry.indices").alias("place"))
              .agg(F.sum("entry.values").cast("long").alias("count")))
    path = f"{shared_dir(spark)}/terms-{uuid.uuid4().hex}"
    model.write().save(path)
    named = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("place", "name"))
    return counts, named.where(F.col("name") != _FILLER).select(
        "place", F.regexp_extract("name", "(?s)^(.*) ", 1).alias("lang"), F.substring_index("name", " ", -1).alias("term"))


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that both groups of a pair have add to its distance, beyond what each adds alone."""
    def distance(p, q):
        return (p - q) ** 2 // q

    for batch in batches:
        lists = batch["groups"]
        starts = lists.offsets.to_numpy()
        group, share, unseen = (lists.values.field(i).to_numpy() for i in range(3))
        sizes = np.diff(starts)
        names, group = np.unique(group, return_inverse=True)
        totals: dict[int, int] = {}
        for size in np.unique(sizes[sizes > 1]):
            rows = starts[:-1][sizes == size][:, None] + np.arange(size)
            step, width = max(1, _PAIRS // int(size) ** 2), max(1, _PAIRS // int(size))
            for i in range(0, len(rows), step):
                for j in range(0, size, width):
                    a, b = rows[i:i + step, j:j + width, None], rows[i:i + step, None, :]
                    p, q, p0, q0 = share[a], share[b], unseen[a], unseen[b]
                    more = distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0)
                    pairs, at = np.unique(group[a] * len(names) + group[b], return_inverse=True)
                    sums = np.zeros(len(pairs), np.int64)
                    np.add.at(sums, at.ravel(), more.ravel())
                    for pair, value in zip(pairs.tolist(), sums.tolist(), strict=True):
                        totals[pair] = totals.get(pair, 0) + value
        a, b = np.divmod(np.array(list(totals), np.int64), max(len(names), 1))
        other = a != b
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[a[other]], pa.int64()), pa.array(names[b[other]], pa.int64()),
             pa.array(np.array(list(totals.values()), np.int64)[other])], ["a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compares the sources of each language by how often they use its terms.

    A term is a run of letters, only A-Z lower-cased; all characters beyond ASCII are letters. A language keeps
    the terms of at least `min_docs` of its documents. A term's share in a source is p = 1 + floor(10^9 (count + 1) /
    (all counts + terms)), and p is compared with another share q by floor((p - q)^2 / q).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Part `pair` has a row for each other source of the
    language, `value` being the sum over all terms. Part `term` has the source's terms with a greater share
    than in the whole language, at most `top_terms`. Ranks go by value, then by item.

    Null texts, languages and sources count as empty. Sources without any term are compared like others; where a
    language keeps no term, all values are 0. An empty table gives no rows. Other columns are not read.

    The vocabulary passes through Spark's driver and is sent to every executor, as CountVectorizer works that way.
    """
    named = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(named(lang_col).alias("lang"), named(source_col).alias("source"), named(text_col).alias("text"))
    groups = checkpointed(rows.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()))
    counts, terms = term_counts(rows.join(sized(groups), ["lang", "source"]), min_docs)
    counts = checkpointed(counts)

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("group").agg(F.sum("count").alias("total"))
    groups = checkpointed(
        groups.join(totals, "group", "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
        .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
        .withColumn("unseen", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))))

    # One row for each term, with the groups that have it.
    share = _share(F.col("count"), F.col("total"), F.col("terms"))
    listed = (counts.join(sized(groups), "group").groupBy("place")
              .agg(F.collect_list(F.struct("group", share.alias("share"), "unseen")).alias("groups"),
                   _share(F.sum("count"), F.first("lang_total"), F.first("terms")).alias("lang_share")))
    listed = checkpointed(listed.join(terms.select("place", "term"), "place").drop("place"))
    above = (listed.select("term", "lang_share", F.explode("groups").alias("g")).where("g.share > lang_share")
             .select("g.group", F.col("term").alias("item"), _distance(F.col("g.share"), F.col("lang_share")).alias("value")))
    best = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    top = above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    top = top.join(groups, "group").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")

    # Pairs: first as if no group had any term, then what each group's terms add alone, then those that both have.
    side = lambda name: groups.select("lang", F.col("group").alias(name), F.col("source").alias(f"{name}_source"),
                                      F.col("unseen").alias(f"{name}_unseen"), "terms")
    pairs = side("a").join(side("b").drop("terms"), "lang").where("a <> b")
    unseen = _distance(F.col("a_unseen"), F.col("b_unseen"))
    alike = (counts.groupBy("group", "count").agg(F.count(F.lit(1)).alias("times")).join(groups, "group")
             .select("group", "times", share.alias("share")))
    seen_by = lambda name, distance: (pairs.join(alike, F.col(name) == F.col("group"))
                                      .select("a", "b", (F.col("times") * (distance - unseen)).alias("value")))
    parts = (pairs.select("a", "b", F.coalesce(F.col("terms") * unseen, F.lit(0)).alias("value"))
             .union(seen_by("a", _distance(F.col("share"), F.col("b_unseen"))))
             .union(seen_by("b", _distance(F.col("a_unseen"), F.col("share"))))
             .union(listed.select("groups").mapInArrow(_shared_terms, "a long, b long, value long")))
    order = Window.partitionBy("a").orderBy(F.desc("value"), "b_source")
    compared = (pairs.select("lang", "a", "b", "a_source", "b_source")
                .join(parts.groupBy("a", "b").agg(F.sum("value").alias("value")), ["a", "b"])
                .select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"),
                        F.col("b_source").alias("item"), "value", F.row_number().over(order).alias("rank")))
    return compared.union(top)
