"""The language of texts, by a bidirectional gated recurrent network over bytes.

The network reads each word's bytes from both ends and gives every position a probability for each
language. A document's probabilities are the pooled values of all positions of all its words. As the
state starts anew at each word, a word that occurs again costs one lookup.

The network is trained in numpy, by backpropagation through time, on words of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingpaths.config import bound_python_batches
from pingpaths.llm.shingles import slices

UNKNOWN = "und"
STATE = 12
WORD_BYTES = 24  # longer words are cut into pieces of so many bytes
DOCS_PER_LANGUAGE = 400  # labelled documents from which words are taken
WORDS_PER_LANGUAGE = 6000  # words that the network learns from
STEPS, BATCH = 800, 256
REMEMBERED_WORDS = 400_000
LEAST_LETTERS = 200  # in a shorter text, a single unusual line can outweigh the rest
MARGIN = 0.85  # of the lowest score of known documents, as rarer ones may score lower still
_ONE_HOT = np.eye(256, dtype=np.float32)
_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


def _has_letter(text: str | None) -> bool:
    """Whether a text has a letter; numerals such as ½ and ² are none."""
    return bool(text) and any(found[0].isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _start(rng: np.random.Generator, languages: int) -> dict[str, np.ndarray]:
    shape = {"out": (2 * STATE, languages), "out_bias": (languages,)}
    for way in ("ahead", "back"):
        shape |= {f"{way}_bytes": (256, 3 * STATE), f"{way}_gates": (STATE, 2 * STATE), f"{way}_new": (STATE, STATE)}
    return {k: (rng.normal(size=s) * (0.1 if k.endswith("bytes") else s[0] ** -0.5 if len(s) > 1 else 0))
            .astype(np.float32) for k, s in shape.items()}


def _run(weights: dict, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of words of equal length, and what backpropagation needs of each step."""
    state, states, steps = np.zeros((len(codes), STATE), np.float32), [], []
    for t in range(codes.shape[1]):
        given = weights[f"{way}_bytes"][codes[:, t]]
        gates = _sigmoid(given[:, :2 * STATE] + state @ weights[f"{way}_gates"])
        keep, use = gates[:, :STATE], gates[:, STATE:]
        recalled = state @ weights[f"{way}_new"]
        new = np.tanh(given[:, 2 * STATE:] + use * recalled)
        steps.append((state, keep, use, recalled, new))
        state = new + keep * (state - new)
        states.append(state)
    return np.stack(states, axis=1), steps


def _run_back(weights: dict, way: str, codes: np.ndarray, steps: list, slope: np.ndarray, slopes: dict) -> None:
    """Backpropagation through time: adds to `slopes` from the slope at every state."""
    carried = np.zeros_like(slope[:, 0])
    for t in reversed(range(codes.shape[1])):
        state, keep, use, recalled, new = steps[t]
        at = slope[:, t] + carried
        to_new = at * (1 - keep) * (1 - new * new)
        to_keep = at * (state - new) * keep * (1 - keep)
        to_use = to_new * recalled * use * (1 - use)
        to_gates = np.concatenate([to_keep, to_use], axis=1)
        slopes[f"{way}_bytes"] += _ONE_HOT[codes[:, t]].T @ np.concatenate([to_gates, to_new], axis=1)
        slopes[f"{way}_gates"] += state.T @ to_gates
        slopes[f"{way}_new"] += state.T @ (to_new * use)
        carried = at * keep + to_gates @ weights[f"{way}_gates"].T + (to_new * use) @ weights[f"{way}_new"].T


def _position_probabilities(weights: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, ahead_steps = _run(weights, "ahead", codes)
    back, back_steps = _run(weights, "back", codes[:, ::-1])
    states = np.concatenate([ahead, back[:, ::-1]], axis=2)
    scores = states @ weights["out"] + weights["out_bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states, ahead_steps, back_steps


def slopes_of_loss(weights: dict, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions, and its slope for every weight."""
    chances, states, ahead_steps, back_steps = _position_probabilities(weights, codes)
    rows = np.arange(len(codes))
    loss = -np.log(np.maximum(chances[rows, :, labels], 1e-30)).mean()
    error = chances.copy()
    error[rows, :, labels] -= 1
    error /= codes.size
    slopes = {k: np.zeros_like(v) for k, v in weights.items()}
    slopes["out"] += np.einsum("ntk,ntl->kl", states, error)
    slopes["out_bias"] += error.sum(axis=(0, 1))
    to_states = error @ weights["out"].T
    _run_back(weights, "ahead", codes, ahead_steps, to_states[:, :, :STATE], slopes)
    _run_back(weights, "back", codes[:, ::-1], back_steps, to_states[:, ::-1, STATE:], slopes)
    return float(loss), slopes


def _words(text: str) -> list[str]:
    """The words of a text; commas and full stops tell no language and part words like white space."""
    return text.lower().replace(",", " ").replace(".", " ").split()


def _pieces(word: str) -> list[bytes]:
    data = word.encode("utf-8", "surrogatepass")
    return [data[i:i + WORD_BYTES] for i in range(0, len(data), WORD_BYTES)]


@dataclass
class LanguageModel:
    """A trained network. `predict` pools the probabilities of all positions of a text."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    _rows: dict[str, int] = field(default_factory=dict, repr=False)  # where the values of a known word are
    _sums: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "_rows": {}, "_sums": None}

    def _learn(self, words: list[str]) -> None:
        """Sum the logarithms of the position probabilities of each word; the last value counts positions."""
        by_length: dict[int, tuple[list, list]] = {}
        for i, word in enumerate(words):
            for piece in _pieces(word):
                owners, pieces = by_length.setdefault(len(piece), ([], []))
                owners.append(i)
                pieces.append(piece)
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for length, (owners, pieces) in by_length.items():
            for begin in range(0, len(pieces), 2048):
                some = slice(begin, begin + 2048)
                codes = np.frombuffer(b"".join(pieces[some]), np.uint8).reshape(-1, length)
                chances = _position_probabilities(self.weights, codes)[0]
                values = np.log(np.maximum(chances, 1e-6)).sum(axis=1)
                np.add.at(sums, owners[some], np.column_stack([values, np.full(len(values), length)]))
        if self._sums is None or len(self._rows) + len(words) > REMEMBERED_WORDS:
            self._rows, self._sums = {}, sums[:0]
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words)), strict=True))
        self._sums = np.concatenate([self._sums, sums])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its pooled probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for part in slices(texts, 1 << 22):
            counts = [Counter(_words(text)) if self.languages and _has_letter(text) else None for text in texts[part]]
            words = set().union(*filter(None, counts))
            new = [word for word in words if word not in self._rows]
            if len(self._rows) + len(new) > REMEMBERED_WORDS:
                new = list(words)
            if new:
                self._learn(new)
            for i, count in enumerate(counts, part.start):
                if count:
                    rows = np.fromiter(map(self._rows.__getitem__, count), np.int64, len(count))
                    sums = np.fromiter(count.values(), np.float32, len(count)) @ self._sums[rows]
                    pooled = np.exp(sums[:-1] / sums[-1])
                    best = int(pooled.argmax())
                    names[i], scores[i] = self.languages[best], pooled[best] / pooled.sum()
        return names, scores


def train(words: list[str], labels: list[str], counts: list[int], seed: int = 0, steps: int = STEPS) -> LanguageModel:
    """Fit a network to labelled words; frequent words are drawn more often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    weights = _start(rng, len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, weights)
    pieces = [(piece, languages.index(label), count ** 0.5)
              for word, label, count in zip(words, labels, counts, strict=True) for piece in _pieces(word)]
    groups = {}
    for piece, label, count in sorted(pieces):
        groups.setdefault(len(piece), []).append((piece, label, count))
    lengths = sorted(groups)
    data = {n: (np.frombuffer(b"".join(p for p, _, _ in g), np.uint8).reshape(-1, n), np.array([x for _, x, _ in g]),
                np.cumsum([c for _, _, c in g])) for n, g in groups.items()}
    share = np.array([data[n][2][-1] * n ** 0.5 for n in lengths])
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        codes, own, drawn = data[lengths[rng.choice(len(lengths), p=share / share.sum())]]
        rows = np.searchsorted(drawn, rng.random(BATCH) * drawn[-1], side="right")
        _, slopes = slopes_of_loss(weights, codes[rows], own[rows])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope * slope - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, weights)


def _labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, docs_per_language: int, seed: int) -> DataFrame:
    """Text and language of about `docs_per_language` labelled documents of each language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chances = F.broadcast(known.groupBy("lang").count().select(
        "lang", (docs_per_language / F.col("count") * 2.0 ** 32).alias("below")))
    order = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 32))
    return known.join(chances, "lang").where(order <= F.col("below"))


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = DOCS_PER_LANGUAGE, words_per_language: int = WORDS_PER_LANGUAGE,
                       seed: int = 0) -> LanguageModel:
    """Train on a bounded sample: words of about `docs_per_language` labelled documents of each language.

    Rows with a null language or text teach nothing. Without any labelled row the model knows no language.
    """
    bound_python_batches(docs.sparkSession)
    words = (_labelled_sample(docs, id_col, text_col, lang_col, docs_per_language, seed)
             .select("lang", F.explode(F.split(F.lower("text"), r"[\s,.]+")).alias("word")).where(F.col("word") != "")
             .groupBy("lang", "word").count())
    first = Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"))
    rows = words.withColumn("place", F.row_number().over(first)).where(F.col("place") <= words_per_language).collect()
    rows.sort(key=lambda r: (r["lang"], r["place"]))
    return train([r["word"] for r in rows], [r["lang"] for r in rows], [r["count"] for r in rows], seed)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of `lang` and `score` (0 to 1) for a column of whole texts.

    Null texts and texts without a letter are `und` with score 0, and so is every text if the model knows no language.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def least_score(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> float:
    """A score that texts in the model's languages reach, from labelled documents that it has not learned from.

    It lies somewhat below the lowest score among all of them that are rightly recognised. Without such documents
    it is 0.
    """
    text = F.col(text_col)
    found = (docs.where(F.col(lang_col).isNotNull() & has_letters(text))
             .select(F.col(lang_col).alias("lang"), language_of(text, model).alias("found")))
    lowest = found.select(F.min(F.when(F.col("found.lang") == F.col("lang"), F.col("found.score")))).first()[0]
    return MARGIN * (lowest or 0.0)


def has_letters(text: Column) -> Column:
    """Whether a text has enough letters for its score to count."""
    return text.rlike(rf"^\P{{L}}*+(?:\p{{L}}\P{{L}}*+){{{LEAST_LETTERS}}}")


def in_known_language(text: Column, model: LanguageModel, least: float) -> Column:
    """Whether a text is in a language of the model: it has letters and, unless they are few, at least this score."""
    found = language_of(text, model)
    return F.when(found["score"] >= least, found["lang"] != UNKNOWN).otherwise(
        (found["lang"] != UNKNOWN) & ~has_letters(text))
