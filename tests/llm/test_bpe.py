"""Encoding and decoding against the tokenizer's own library, on made-up texts and on generated documents."""

import os
import random

import pytest
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from pingpaths.llm.bpe import RARE, SPLIT, decoded_texts, encoded_texts, vocabulary


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def _check(path, texts):
    library, vocab = Tokenizer.from_file(path), vocabulary(path)
    for text, ids in zip(texts, vocab.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert vocab.decode(ids.tolist()) == text


def test_random_texts_get_the_ids_of_the_library(path):
    draw = random.Random(7)
    parts = ["a", "aa", "b", "the", "in", " ", "  ", "\n", "\t", "1", "!!", "é", "你", "​", "<|endoftext|>", "ing", "e",
             "-", "----", "\U0001f600", "'s", "'", "͸", "ͅ", "\U00011de3"]
    _check(path, ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)])
    _check(path, ["".join(draw.choices("est", k=draw.randint(0, 30))) for _ in range(5000)])


def test_long_runs_of_one_character(path):
    _check(path, [c * n for c in "a=- \ne0" for n in (*range(1, 140), 50_000)])


def test_common_characters_are_split_alike_by_both_engines():
    every = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    common = "".join(c for c in every if not RARE.match(c))
    assert [w for w, _ in Split(Regex(SPLIT.pattern), "isolated").pre_tokenize_str(common)] == SPLIT.findall(common)


def test_decoding_broken_sequences(path):
    draw = random.Random(3)
    library, vocab = Tokenizer.from_file(path), vocabulary(path)
    for most in (256, 50_300):
        for _ in range(2000):
            ids = draw.choices(range(most), k=12)
            assert vocab.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("table", ["odd rows", "sf0.001", "empty"])
def test_tables_round_trip(spark, odd_docs, data_dir, path, table):
    docs = {"odd rows": odd_docs, "empty": odd_docs.limit(0)}.get(table)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet") if docs is None else docs
    library = Tokenizer.from_file(path)
    found = decoded_texts(encoded_texts(docs, path), path).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert order((r["doc_id"], r["text"], r["token_ids"]) for r in found) == order(
        (r["doc_id"], r["text"] or "", library.encode(r["text"] or "", add_special_tokens=False).ids)
        for r in docs.collect())
