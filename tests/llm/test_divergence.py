"""The comparison of sources against a plain version with Python's integers."""

import re
from collections import Counter, defaultdict

import pytest

from pingpaths.llm.divergence import source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def _plain(rows, min_docs=3, top=200):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in in_docs[lang].items() if n >= min_docs]
        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        ranked = lambda part, source, values: {
            (lang, source, part, item, value, i) for i, (value, _, item) in
            enumerate(sorted((-v, item.encode(), item) for item, v in values.items()), 1) for value in [-value]}
        for s, p in by_source.items():
            out |= ranked("pair", s, {o: sum((p[w] - q[w]) ** 2 // q[w] for w in kept)
                                      for o, q in by_source.items() if o != s})
            own = {w: (p[w] - whole[w]) ** 2 // whole[w] for w in kept if counts[lang, s][w] and p[w] > whole[w]}
            out |= {row for row in ranked("term", s, own) if row[-1] <= top}
    return out


MADE_UP = [  # made up: ties, nulls, other alphabets, languages with and without kept terms, a language with a space
    *[("en", s, t) for s in "ab" for t in ("One two TWO", "two three", "one. four'five", "Élan élan é")],
    ("en", "c", "two two two one"), ("en", None, None), ("en", "empty", ""), ("x y", "a", "once"), ("x y", "b", "upon"),
    (None, "a", "nil nil"), (None, "b", "nil"), (None, "b", "nil\U0001f600 nil"), ("de", "a", "allein")]


def test_made_up_rows(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in MADE_UP], "lang string, source string, text string, group string")
    assert {tuple(r) for r in source_divergence(docs).collect()} == _plain(MADE_UP)
    assert {tuple(r) for r in source_divergence(docs, top_terms=1).collect()} == _plain(MADE_UP, top=1)


def test_no_rows_and_no_terms(spark):
    docs = spark.createDataFrame(MADE_UP[-1:], "lang string, source string, text string")
    assert source_divergence(docs).collect() == []
    assert source_divergence(docs.limit(0)).collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_generated_documents(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("lang", "source", "text")
    found = source_divergence(docs).collect()
    assert {tuple(r) for r in found} == _plain(docs.collect())
    assert len(found) == len(set(found))
