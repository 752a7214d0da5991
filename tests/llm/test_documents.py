"""Document operators against plain-Python versions on small made-up rows and on generated tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import in_a_language
from pingpaths.llm.exact_copies import exact_copies
from pingpaths.llm.language import MARGIN, UNKNOWN, fit_language_model, language_of, least_score, slopes_of_loss
from pingpaths.llm.license_texts import NOTICES
from pingpaths.llm.licenses import license_notices
from pingpaths.llm.mixing import capped_shares, mixed_sources
from pingpaths.llm.near_copies import _merges_in_block, near_copies
from pingpaths.llm.packing import packed_sequences, packing_plan, token_ids

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["odd rows", "sf0.001"])
def docs(request, spark, odd_docs, data_dir):
    return odd_docs if request.param == "odd rows" else spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def _rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_exact_copies_equal_groups_of_lowered_texts(docs):
    groups = defaultdict(list)
    for i, text in _rows(docs):
        groups[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(i)
    expected = Counter((i, max((j for j in ids if j is not None), default=None), len(ids), digest)
                       for digest, ids in groups.items() for i in ids)
    for digest_all in (True, False):
        found = exact_copies(docs, digest_all=digest_all).collect()
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == Counter(
            x[:3] for x in expected.elements())
        if digest_all:
            assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_components_of_all_similar_pairs(docs):
    rows = [(i, _shingles(t)) for i, t in _rows(docs) if i is not None]
    component = {i: i for i, _ in rows}
    for _ in range(len(rows)):
        before = dict(component)
        for n, (i, a) in enumerate(rows):
            for j, b in rows[:n]:
                if component[i] != component[j] and a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if component == before:
            break
    found = [r for r in near_copies(docs).collect() if r["doc_id"] is not None]
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in rows}


def test_equal_shingle_sets_are_one_class_anywhere_in_a_batch(spark):
    rows = [(i, "one text that comes again and again in the same words" if i % 3 == 0 else f"text {i} " + f"w{i} x{i} y " * i)
            for i in range(60)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["class_id"] for r in found if r["doc_id"] % 3 == 0} == {0}


def test_packing_keeps_every_token_once_without_gaps(docs, tokenizer_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    expected, total = Counter(), 0
    for i, text in _rows(docs):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        start = 0
        while start < len(ids):
            n = (len(ids) - start) % 2048 or 2048
            expected[i, start, n, zlib.crc32(ids[start:start + n])] += 1
            start += n
    found = packed_sequences(docs, tokenizer_dir).collect()
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in found) == expected
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-total // 2048) * 1.02 + 1


def test_packing_plan_finds_full_combinations():
    plan = packing_plan({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)  # 38 in all: four sequences
    assert plan["sequence"].max() < 4


def test_mix_meets_its_targets(docs):
    rows = mixed_sources(docs).collect()
    words = Counter((i, len(re.findall("[^\x20\x09-\x0D]+", t or ""))) for i, t in _rows(docs))
    assert Counter((r["doc_id"], r["size"]) for r in rows) == words
    by_source = defaultdict(list)
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        by_source[r["source"]].append(r)
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sources(docs.repartition(5)).collect()))


def test_excess_goes_to_sources_below_their_limit():
    assert capped_shares({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 200, 2) == pytest.approx(
        {"a": 20, "b": 60, "c": 120})
    assert capped_shares({"a": 1}, {"a": 1}, 5, 2) == {"a": 2}


def test_slopes_equal_differences_of_the_loss():
    from pingpaths.llm.language import _start
    rng = np.random.default_rng(3)
    weights = {k: v.astype(float) + 0.1 * rng.normal(size=v.shape) for k, v in _start(rng, 3).items()}
    codes, labels = rng.integers(0, 256, (6, 5)), np.array([0, 1, 2, 0, 1, 2])
    _, slopes = slopes_of_loss(weights, codes, labels)
    for name, values in weights.items():
        place = (codes[0, 2], 5) if name.endswith("bytes") else tuple(n // 2 for n in values.shape)
        values[place] += 1e-5
        up = slopes_of_loss(weights, codes, labels)[0]
        values[place] -= 2e-5
        down = slopes_of_loss(weights, codes, labels)[0]
        values[place] += 1e-5
        assert slopes[name][place] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-7)


def test_languages_of_held_out_documents(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = fit_language_model(docs.where(~held))
    rows = docs.where(held).select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in rows) >= 0.97 * len(rows)
    for r in odd_docs.select("text", language_of(F.col("text"), model).alias("p")).collect():
        letters = any(map(str.isalpha, r["text"] or ""))
        assert (r["p"]["lang"] != UNKNOWN) == letters and 0 <= r["p"]["score"] <= 1


def test_numerals_are_no_letters_and_no_labels_no_language(spark):
    # Texts made up for the test.
    known = [(i, f"{word} word", lang) for i, (word, lang) in enumerate([("the", "en"), ("der", "de")] * 5)]
    schema = "doc_id long, text string, lang string"
    texts = ["5² = 25", "½", "١٢", "①", "", None, "the ½"]
    odd = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], schema)
    for docs, last in ((spark.createDataFrame(known, schema), {"en", "de"}), (odd, {UNKNOWN})):
        found = odd.select("doc_id", language_of(F.col("text"), fit_language_model(docs)).alias("p")).orderBy("doc_id").collect()
        assert [(r.p.lang, r.p.score) for r in found[:-1]] == [(UNKNOWN, 0.0)] * 6 and found[-1].p.lang in last


def test_least_score_counts_every_document(spark):
    """A single document with a low score among 3000 sets the threshold. The texts are made up."""
    class Scores:
        def predict(self, texts):
            return ["en"] * len(texts), [0.5 if text.startswith("rare") else 0.9 for text in texts]

    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "concat(if(id = 1234, 'rare ', ''), repeat('word ', 60)) AS text", "'en' AS lang")
    assert least_score(docs, Scores()) == pytest.approx(0.5 * MARGIN)


def test_documents_in_unknown_languages_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
               "Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心"]
    added = spark.createDataFrame([(-1 - i, f"{text}. " * 9, None) for i, text in enumerate(foreign)] + [(-9, "A.", None), (-10, "12", None)],
                                  docs.schema)
    kept = {r["doc_id"] for r in in_a_language(spark, docs.union(added), "").select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()} | {-9}


def test_licenses_are_found_whole_changed_and_not_elsewhere(spark, odd_docs):
    filler = "some other words that say nothing of the kind " * 9
    rows = [(1, filler + "Released under the MIT License. " + filler), (2, "licensed UNDER the apache license version 2.0"),
            (3, filler), (4, "This work is licensed under the GNU General Public License, version 3."), (5, None), (6, "MIT")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (4, "GPL-3.0")}
    assert license_notices(odd_docs).count() == 0


def test_sister_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
           "any later version.")
    bsd = NOTICES["BSD-2-Clause"][-1].replace("Redistributions in", "2. Redistributions in")
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.")
    texts = {"AGPL-3.0": gnu.format("Affero General"), "LGPL-3.0": gnu.format("Lesser General"), "GPL-3.0": gnu.format("General"),
             "BSD-2-Clause": bsd, "BSD-3-Clause": NOTICES["BSD-3-Clause"][-1], "MIT ISC": NOTICES["MIT"][-1] + " and then " + isc,
             "GPL-3.0 AGPL-3.0": gnu.format("General") + " other parts " + gnu.format("Affero General")}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_notices(docs).collect()}
    assert found == {(i, name) for i, names in enumerate(texts) for name in names.split()}


def test_a_block_of_similar_texts_returns_fewer_pairs_than_texts():
    draw = np.random.default_rng(4)
    common = draw.integers(0, 1 << 62, 90)
    sets = [np.concatenate([common, draw.integers(0, 1 << 62, 10)]) for _ in range(2000)]
    sets += [draw.integers(0, 1 << 62, 100) for _ in range(5)]  # like nothing else
    block = pd.DataFrame({"component": range(2005), "home": True, "stray": True, "shingles": sets})
    merges = _merges_in_block(block, 75)
    assert len(merges) == 1999 and set(merges["a"]) | set(merges["b"]) == set(range(2000))
    assert _merges_in_block(block[2000:], 75).empty


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 1_000_000 + "b", "\u0558 \U00011de3 word", "x" * 100_000, "plain text"])
def test_any_text_gets_the_ids_of_the_tokenizer(tokenizer_dir, text):
    from tokenizers import Tokenizer
    expected = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert token_ids(text, tokenizer_dir).tolist() == [*expected, 0]


def test_python_workers_get_long_texts_in_small_batches(spark):
    docs = spark.range(0, 64, 1, 1).selectExpr("id AS doc_id", "repeat('long text ', 20000) AS text")
    near_copies(docs.limit(1))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = [row["bytes"] for row in docs.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 12_000_000 > 2 * max(found)
