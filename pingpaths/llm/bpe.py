"""Encoding texts with a byte-level BPE vocabulary, and decoding them, for whole tables.

A text is split into words, and each distinct word is encoded once. The new words of a batch form a trie, which is
walked depth first. At every node, the encoding of the path so far is given by its last token alone: of all tokens
that end there, exactly one can follow the encoding that ends where it starts. So the encoding of a prefix that many
words share is computed once, and a word's tokens are read back from its end.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import os
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingpaths.llm.shingles import slices

#: Words with an optional space before them, runs of digits, of signs and of white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Unicode gains letters with each version, so characters outside these blocks are split by the tokenizer's own library.
RARE = regex.compile(r"[^\x00-\u0530\u1E00-\u1FFF\u2000-\u206F\u20A0-\u20BF\u3000-\u312F\u4E00-\u9FFF\uAC00-\uD7A3]")
#: Encodings of so many words of at most so many characters are kept from batch to batch.
KEPT_WORDS, KEPT_CHARS = 1 << 19, 64


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable bytes for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary, as read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # A merge joins two tokens; merges with a lower rank come first. Of every token, keep those that stood at its
        # left and at its right edge while it was merged, each with the rank of the merge that ended it.
        self.rank: dict[tuple[int, int], int] = {}
        starts = {i: ((i, math.inf),) for i, token in self.bytes_of.items() if len(token) == 1}
        self.edges, parts = (starts, dict(starts)), {}
        for rank, (left, right) in enumerate(merges):
            whole, pair = ids[left + right], (ids[left], ids[right])
            if whole in parts:
                raise ValueError(f"{left + right!r} is made by several merges")
            self.rank[pair] = rank
            parts[whole] = pair
            for edges, part in zip(self.edges, pair, strict=True):
                edges[whole] = (whole, math.inf), (part, rank), *edges[part][1:]
        stable = set(starts) - set(parts)  # tokens whose own bytes are encoded as that token; others never come up
        for whole, pair in parts.items():
            if stable.issuperset(pair) and all(found == pair for found in self._crossed(*pair)):
                stable.add(whole)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]) or spec["normalizer"]:
            raise ValueError("only plain special tokens and unchanged texts are supported")
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self._ids = {self.bytes_of[i]: i for i in stable}
        self._prefixes = {token[:n] for token in self._ids for n in range(len(token) + 1)}
        self._follows: dict[tuple[int, int], bool] = {}
        self._longer: dict[tuple[bytes, int], bytes] = {}
        self._endings: dict[bytes, list[tuple[int, int]]] = {}  # length and id of the tokens at an end, longest first
        self._packed = {i: i.to_bytes(4, sys.byteorder) for i in (*ids.values(), *self.special.values())}
        self._known: dict[str, bytes] = {}

    # ------------------------------------------------------------ which tokens can stand side by side

    def _crossed(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Merges across the border that would come before those that make `left` and `right`.

        Equal merges go from left to right, so one across the border waits for its like in `left` only.
        """
        for a, a_ended in self.edges[1][left]:
            for b, b_ended in self.edges[0][right]:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_ended and rank <= b_ended:
                    yield a, b

    # ------------------------------------------------------------ tokens that end at a node

    def _step(self, suffix: bytes, byte: int) -> bytes:
        """The longest end of `suffix` and `byte` with which some token starts; its tokens are listed, too."""
        found = suffix + bytes([byte])
        while found not in self._prefixes:
            found = found[1:]
        self._longer[suffix, byte] = found
        if found not in self._endings:
            ends = (found[i:] for i in range(len(found)))
            self._endings[found] = [(len(end), self._ids[end]) for end in ends if end in self._ids]
        return found

    # ------------------------------------------------------------ words and texts

    def _encoded_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Token ids of distinct words, each as four bytes, by one walk over their trie.

        Sorted words are the trie's leaves in depth-first order: from one to the next, the walk goes back to the end of
        their common prefix. Only the path to the current node is held, so very long words need little memory.
        """
        path, longer, endings, follows = b"", self._longer, self._endings, self._follows
        last, suffixes = [-1], [b""]  # of every node on the path: its last token, and the longest end that starts a token
        for leaf, word in sorted((word.encode(), word) for word in words):
            depth = len(os.path.commonprefix([path, leaf]))
            del last[depth + 1:], suffixes[depth + 1:]
            suffix = suffixes[depth]
            for depth, byte in enumerate(leaf[depth:], depth + 1):
                step = suffix, byte
                suffix = longer[step] if step in longer else self._step(suffix, byte)
                for length, token in endings[suffix]:
                    pair = last[depth - length], token
                    if pair not in follows:
                        follows[pair] = pair[0] < 0 or next(self._crossed(*pair), None) is None
                    if follows[pair]:
                        break
                last.append(token)
                suffixes.append(suffix)
            ids, at = [], len(leaf)
            while at:
                ids.append(self._packed[last[at]])
                at -= len(self.bytes_of[last[at]])
            ids.reverse()
            yield word, b"".join(ids)
            path = leaf

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and RARE.search(text):
            return _library_words(text)
        return SPLIT.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. A special token's string in a text becomes that token."""
        pieces = []  # of each text: lists of words, with special tokens between them
        for text in texts:
            ends = [0, *itertools.chain.from_iterable(m.span() for m in self._specials.finditer(text)), len(text)]
            pieces.append([[text[a:b]] if i % 2 else self._words(text[a:b])
                           for i, (a, b) in enumerate(itertools.pairwise(ends))])
        words = {word for text in pieces for part in text[::2] for word in part}
        new = words - self._known.keys()
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known.clear()
            new = words
        self._known.update(self._encoded_words(new))
        specials = {name: self._packed[i] for name, i in self.special.items()}
        out = []
        for text in pieces:
            ids = (b"".join(map((specials if i % 2 else self._known).__getitem__, words)) for i, words in enumerate(text))
            out.append(np.frombuffer(b"".join(ids), np.int32))
        for word in new:
            if len(word) > KEPT_CHARS:
                del self._known[word]
        return out

    @functools.cached_property
    def _pieces(self) -> defaultdict[int, bytes]:
        return defaultdict(bytes, self.bytes_of | {i: name.encode() for name, i in self.special.items()})

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids. Ids outside the vocabulary give nothing, broken characters U+FFFD."""
        return b"".join(map(self._pieces.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def _library_words_splitter():
    from tokenizers.pre_tokenizers import Split
    from tokenizers import Regex
    return Split(Regex(SPLIT.pattern), "isolated")


def _library_words(text: str) -> list[str]:
    return [word for word, _ in _library_words_splitter().pre_tokenize_str(text)]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a tokenizer's JSON file, read once in each process."""
    return Vocabulary(path)


def encoded_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and `token_ids`, an array of the vocabulary's ids for its whole text.

    Null and empty texts give an empty array. Rows without an id and rows that repeat one are encoded like
    others, each for itself. Other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_file)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for part in slices(texts):
                ids = vocab.encode(texts[part])
                starts = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch["id"][part.start:part.start + len(ids)], lists], ["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, token_ids array<int>").withColumnRenamed("id", id_col)


def decoded_texts(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """`encoded` with the text of its token ids in a further column, `text_col`.

    Null ids give a null text. Broken characters become U+FFFD.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_file)
        for batch in batches:
            for row in range(0, max(batch.num_rows, 1), 256):
                part = batch.slice(row, 256)
                texts = [None if not ids.is_valid else vocab.decode(ids.values.to_numpy(zero_copy_only=False).tolist())
                         for ids in part[ids_col]]
                yield part.append_column(text_col, pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, `{text_col}` string")
