"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its words' subwords, hashed into a fixed table;
a linear softmax on top names the language. Both are trained by stochastic gradient
descent on a bounded sample of labelled texts. Scores are calibrated on texts held back
from training, and a text whose score is lower than nearly all of theirs is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.sampling import hashed_sample
from corvid.llm.worker import shared

BUCKETS = 1 << 16
UNDETERMINED = "und"
# Words remembered per worker, at about 150 bytes each, and their characters.
MAX_WORDS = 500_000
MAX_CHARACTERS = 20_000_000


def subwords(word: str) -> list[int]:
    """Hashed runs of 2 and 3 letters and the whole word; none for a word without a letter."""
    letters = "".join(filter(str.isalpha, word))
    if not letters:
        return []
    marked = f"<{letters}>"
    runs = [marked, *map("".join, zip(marked, marked[1:])), *map("".join, zip(marked, marked[1:], marked[2:]))]
    return [zlib.crc32(r.encode("utf-8", "replace")) % BUCKETS for r in runs]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``weights`` has a row of scores per subword and a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    temperature: float
    floor: float

    def __hash__(self) -> int:
        return zlib.crc32(self.weights.tobytes())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageModel) and np.array_equal(self.weights, other.weights)

    def chances(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(1, keepdims=True)


class Scorer:
    """Sums the scores of a text's subwords, remembering those of its words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words: dict[str, int] = {}
        self.characters = 0
        self.rows = np.zeros((1 << 14, len(model.languages) + 1), np.float32)

    def logits(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean scores of each text, and whether it has a letter."""
        split = [(t or "").lower().split() or [""] for t in texts]
        flat = list(chain.from_iterable(split))
        if len(self.words) > MAX_WORDS or self.characters > MAX_CHARACTERS:
            self.words.clear()
            self.characters = 0
        for word in set(flat).difference(self.words):
            at = self.words[word] = len(self.words)
            if at == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.characters += len(word)
            ids = subwords(word)
            self.rows[at, :-1] = self.model.weights[ids].sum(0)
            self.rows[at, -1] = len(ids)
        rows = self.rows[np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))]
        starts = np.cumsum([0] + [len(s) for s in split[:-1]])
        sums = np.add.reduceat(rows, starts, axis=0, dtype=np.float64)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1] > 0


def scorer(model: LanguageModel) -> Scorer:
    """The worker's scorer."""
    return shared(Scorer, model)


def labelled_passages(docs: DataFrame, rows: int = 3000, words: int = 100) -> list[tuple[str, str]]:
    """A bounded sample to learn from: (passage, language) of up to ``rows`` documents.

    Documents are drawn by a hash of their id; from each comes one run of 3 to ``words``
    words that starts anywhere. Rows without text or lang are passed over.
    """
    split = F.split("text", r"\s+")
    draw = F.xxhash64("text")
    length = F.pmod(F.shiftright(draw, 8), F.lit(words - 2)) + 3
    start = F.pmod(F.shiftright(draw, 24), F.greatest(F.lit(1), F.size(split) - length + 1)) + 1
    passage = F.array_join(F.slice(split, start.cast("int"), length.cast("int")), " ")
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    return [(r[0], r[1]) for r in hashed_sample(known, rows).select(passage, "lang").collect()]


def train(
    passages: Sequence[tuple[str, str]], size: int = 16, epochs: int = 5, rate: float = 0.5, seed: int = 0
) -> LanguageModel:
    """Fit a model on (passage, language) pairs; every fifth is kept for calibration.

    Without any pair the model knows no language and rejects every text.
    """
    languages = tuple(sorted({lang for _, lang in passages}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    random = np.random.default_rng(seed)
    embed = random.uniform(-1, 1, (BUCKETS, size)) / size
    head = np.zeros((size, len(languages)))
    bags = [np.array(list(chain.from_iterable(map(subwords, p.lower().split()))), np.int64) for p, _ in passages]
    target = np.array([languages.index(lang) for _, lang in passages])
    learn = np.array([i for i, b in enumerate(bags) if len(b) and i % 5], np.int64)
    # Each subword once, with its share of the passage.
    counted = [(ids, n / max(1, n.sum())) for ids, n in (np.unique(b, return_counts=True) for b in bags)]
    steps, step = max(1, epochs * len(learn)), 0
    for _ in range(epochs):
        for i in random.permutation(learn):
            now = rate * (1 - step / steps)
            step += 1
            bag, share = counted[i]
            mean = share @ embed[bag]
            score = mean @ head
            error = np.exp(score - score.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = head @ error
            head -= now * np.outer(mean, error)
            embed[bag] -= np.outer(share, 20 * now * back)
    weights = (embed @ head).astype(np.float32)
    held = [i for i in range(0, len(bags), 5) if len(bags[i])]
    if not held:
        return LanguageModel(languages, weights, 1.0, 0.0)
    logits = np.stack([weights[bags[i]].mean(0) for i in held]).astype(np.float64)
    truth = target[held]

    def loss(temperature: float) -> float:
        chance = LanguageModel(languages, weights, temperature, 0).chances(logits)
        return -np.log(np.maximum(chance[np.arange(len(truth)), truth], 1e-12)).mean()

    temperature = min(np.geomspace(0.05, 5, 41), key=loss)
    chance = LanguageModel(languages, weights, temperature, 0).chances(logits)
    right = chance.argmax(1) == truth
    lowest = float(np.quantile(chance[right].max(1), 0.001)) if right.any() else 0.0
    # Where even the poorest of these texts score well, an even split is still no answer.
    return LanguageModel(languages, weights, float(temperature), min(lowest, 0.5))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_accepted to ``docs``; only text is read.

    A null text and one without a letter are ``und`` with score 0 and are rejected, as are
    texts whose score lies below the model's floor. Columns of these names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_accepted"]
    docs = docs.drop(*added)
    if not model.languages:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"),
                           F.lit(False).alias("lang_accepted"))
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                logits, letters = score.logits(rows.column(column).to_pylist())
                chance = model.chances(logits)
                top = np.where(letters, chance.max(1), 0.0)
                best = np.where(letters, chance.argmax(1), len(model.languages))
                found = [pa.array(names[best], pa.string()), pa.array(top), pa.array(letters & (top >= model.floor))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *found], names=[*rows.schema.names, *added])

    return docs.mapInArrow(run, schema + ", lang_pred string, lang_score double, lang_accepted boolean")
