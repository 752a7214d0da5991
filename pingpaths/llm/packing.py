"""Packing tokenized documents into training sequences of a fixed length, as full as they get.

Each document becomes its tokens and an end token. Only longer ones are cut, into full sequences and
one first piece with the rest. Pieces are packed by minimum bin slack: a sequence takes the longest
piece left and the fullest combination of the others that fits, found by subset sums over the
available lengths. The search sees only how many pieces there are of each length, a few thousand
numbers for any amount of text; which piece goes where then follows from its number within its length.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingpaths.config import checkpointed
from pingpaths.llm.bpe import RARE, SPLIT
from pingpaths.llm.shingles import slices

SEQUENCE_TOKENS = 2048
END_ID = 0
LONG_SPACE = re.compile(r"\s{5000}")
SPECIAL = {"<|endoftext|>": 50256}
_PIECES = "id long, piece int, start long, length long, ids_crc32 long"
_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.int64())


@functools.cache
def _encoding(folder: str):
    """The byte-level vocabulary of 50,257 ids, read from its rank file once in each process."""
    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def _library(folder: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Token ids of a text, followed by the end token.

    The rank file's encoder is several times as fast as the tokenizer's own library and gives the same ids. It can't
    read long runs of white space, and may know other letters among rare characters; such texts go to the library.
    """
    if LONG_SPACE.search(text) or not text.isascii() and RARE.search(text):
        ids = _library(folder).encode(text, add_special_tokens=False).ids
    else:
        ids = _encoding(folder).encode(text, allowed_special="all")
    return np.array([*ids, END_ID], "<u4")


def _cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document."""
    first = length % most or min(length, most)
    return [(0, first), *((start, most) for start in range(first, length, most))]


def _fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best: subset sums as the bits of one integer."""
    reached, steps = 1, []
    fits = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= reached << length * part & fits
            left -= part
            part *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def packing_plan(counts: Mapping[int, int], most: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go, from the number of pieces of each length.

    A row places the pieces numbered `first` to before `last` of a `length`: `each` of them side by side
    in every sequence from `sequence` on, at `offset`. A combination is used again for as long as the
    pieces for it last, which is what the search would find again.
    """
    counts = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = _fullest({n: c for n, c in counts.items() if c}, most - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            rows.append((n, used[n], used[n] + times * k, k, sequence, offset))
            offset += n * k
            used[n] += times * k
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "each", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def packed_sequences(docs: DataFrame, tokenizer_dir: str, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every document's pieces and their places in sequences of at most `most` tokens.

    Returns a row for each piece: the id, `piece` (from 0), `start` (tokens of the document before it),
    `length`, `ids_crc32` (of the token ids as little-endian 32-bit numbers), `sequence_id` and `offset`
    there. Sequences are filled from 0 without gaps.

    Null texts count as empty and yield the end token alone. Rows that repeat an id are packed each
    for itself, as a mix that repeats documents needs it. Other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for part in slices(texts):
                docs, rows = [], []
                for i, text in enumerate(texts[part], part.start):
                    ids = token_ids(text, tokenizer_dir)
                    pieces = _cut(len(ids), most)
                    docs += [i] * len(pieces)
                    rows += [(j, start, n, zlib.crc32(ids[start:start + n])) for j, (start, n) in enumerate(pieces)]
                columns = (np.array(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(docs)), *(pa.array(x, t) for x, t in zip(columns, _TYPES, strict=True))],
                    ["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = checkpointed(texts.mapInArrow(cut, _PIECES))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, most)

    # Number the pieces of each length: many pieces may share one, so they are numbered in parts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    numbered = (dealt.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")))
                .join(starts, ["length", "part"])
                .withColumn("number", F.col("before") + F.col("number") - 1).drop("part", "before"))

    lengths, firsts = plan["length"].to_numpy(), plan["first"].to_numpy()
    shift = max(counts.values(), default=0) + 1
    keys = lengths * shift + firsts
    each, sequences, offsets = (plan[c].to_numpy() for c in ("each", "sequence", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, number = rows["length"].to_numpy(), rows["number"].to_numpy()
            row = np.searchsorted(keys, length * shift + number, side="right") - 1
            along = number - firsts[row]
            yield (rows.drop_columns(["number"])
                   .append_column("sequence_id", pa.array(sequences[row] + along // each[row], pa.int64()))
                   .append_column("offset", pa.array(offsets[row] + along % each[row] * length, pa.int64())))

    return (numbered.select("id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(place, f"{_PIECES}, sequence_id long, offset long").withColumnRenamed("id", id_col))
