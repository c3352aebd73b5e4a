"""Toxicity scores from subword embeddings and a linear softmax.

A word is the average of its character n-grams' vectors, so a misspelt word lies near
the one it stands for; a passage is the average of its words.  Insults are a few words
in a long text.  The classifier therefore judges short passages, and a text is as toxic
as its worst one.  Labels mark whole texts: training starts from passages spread over
them and goes on with those that the model itself finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import (distinct, ranges, row_slices, running_hash, span_hash, spans, text_buffer,
                                     word_hashes)

#: Labelled texts of each class that the classifier is fitted on, at most (about).
TEXTS_PER_CLASS = 3000
#: Labelled texts that tell how probable a score makes a toxic text, at most (about); a quarter of all if there are fewer.
CALIBRATION_TEXTS = 20_000
SIZES = (3, 4, 5)
PASSAGE = 3
DIMS, BUCKETS = 12, 1 << 17
STEP_BYTES = 4 << 20
SAMPLE = pa.schema([("text", pa.string()), ("toxic", pa.int32())])

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


@dataclass
class Words:
    """Words of some texts: the n-gram buckets of each distinct word, every word's number, each text's first word."""

    grams: np.ndarray
    first_gram: np.ndarray
    of: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Split texts into words and distinct words into hashed character n-grams, word ends included."""
    data, offsets = text_buffer(texts)
    starts, ends = spans(_WORD[data], offsets)
    first = np.searchsorted(starts, offsets)
    _, example, of = distinct(word_hashes(data, starts, ends))
    # the distinct words, one after the other, each between two spaces
    lengths = ends[example] - starts[example] + 2
    begins = np.cumsum(lengths) - lengths
    letters = np.full(int(lengths.sum()), 32, np.uint8)
    letters[ranges(begins + 1, lengths - 2)] = data[ranges(starts[example], lengths - 2)]
    running = running_hash(letters, fold=True)
    at, word = [], []
    for n in SIZES:
        count = np.maximum(lengths - n + 1, 0)
        begin = ranges(begins, count)
        at.append((span_hash(running, begin, begin + n) % np.uint64(BUCKETS)).astype(np.int64))
        word.append(np.repeat(np.arange(len(lengths)), count))
    grams, word = np.concatenate(at), np.concatenate(word)
    order = np.argsort(word, kind="stable")
    return Words(grams[order], np.searchsorted(word[order], np.arange(len(lengths) + 1)), of, first)


@dataclass
class ToxicityModel:
    """What each n-gram adds to a passage's log-odds, and how the worst passage gives the text's probability."""

    weights: np.ndarray
    slope: float
    offset: float
    wordless: float = 0.0

    def passages(self, words: Words) -> np.ndarray:
        """Log-odds of the passage that begins at each word; it ends with its text."""
        sums = np.concatenate(([0.0], np.cumsum(self.weights[words.grams], dtype=np.float64)))
        word = np.diff(sums[words.first_gram]) / np.maximum(np.diff(words.first_gram), 1)
        total = np.concatenate(([0.0], np.cumsum(word[words.of])))
        last = np.repeat(words.first[1:], np.diff(words.first))
        begin = np.maximum(np.minimum(np.arange(len(words.of)), last - PASSAGE), np.repeat(words.first[:-1], np.diff(words.first)))
        end = np.minimum(begin + PASSAGE, last)
        return (total[end] - total[begin]) / PASSAGE

    def worst(self, words: Words) -> np.ndarray:
        """The highest log-odds of any passage of each text; without words, that of a usual clean text."""
        out = np.full(len(words.first) - 1, self.wordless)
        full = np.diff(words.first) > 0
        if full.any():
            out[full] = np.maximum.reduceat(self.passages(words), words.first[:-1][full])
        return out

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 3, seed: int = 11) -> ToxicityModel:
    """Train vectors and softmax together by gradient descent on passages."""
    random = np.random.default_rng(seed)
    words = words_of(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    last = np.repeat(words.first[1:], np.diff(words.first))
    label = toxic[text].astype(np.int64)
    vectors = random.normal(0, 1 / DIMS, (BUCKETS, DIMS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMS, 2)).astype(np.float32)
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), 1.0, 0.0)
    if not len(label) or label.min() == label.max():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
        return ToxicityModel(model.weights, 0.0, float(np.log(share / (1 - share))))

    def chosen(turn: int) -> np.ndarray:
        """First words of the passages to learn from: spread ones, and later each text's worst."""
        spread = [random.permutation(np.flatnonzero(label == c))[:60_000 if turn == 0 else 20_000 * (1 - c)] for c in (0, 1)]
        if turn == 0:
            return np.concatenate(spread)
        score = model.passages(words)
        order = np.lexsort((-score, text))
        return np.concatenate([*spread, order[words.first[:-1][np.diff(words.first) > 0]]])

    for turn in range(rounds):
        begins = chosen(turn)
        for _ in range(2 if turn == 0 else 4):
            begins = random.permutation(begins)
            for i in range(0, len(begins), 256):
                begin = begins[i:i + 256]
                n = np.minimum(PASSAGE, last[begin] - begin)
                of = words.of[ranges(begin, n)]
                size = np.diff(words.first_gram)[of]
                grams = words.grams[ranges(words.first_gram[of], size)]
                passage = np.repeat(np.repeat(np.arange(len(begin)), n), size)
                # half of the n-grams are left out at random, so that none of a word's decides alone
                share = np.repeat((2 / (PASSAGE * np.maximum(size, 1))).astype(np.float32), size) * (random.random(len(grams)) < 0.5)
                edges = np.searchsorted(passage, np.arange(len(begin)))
                mean = np.add.reduceat(vectors[grams] * share[:, None], edges)
                scores = mean @ softmax
                p = np.exp(scores - scores.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(begin)), label[begin]] -= 1
                back = (p @ softmax.T)[passage] * share[:, None]
                softmax -= 0.01 * (mean.T @ p)
                np.add.at(vectors, grams, -0.5 * back)
        model.weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    model.wordless = float(np.median(model.worst(words)[~toxic]))
    return model


def calibrate(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Set how probable the worst passage makes a toxic text, from labelled texts that the model hasn't seen.

    Workers count texts by label and rounded log-odds; the driver fits a logistic regression to the counts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.round(np.clip(sent.value.worst(words_of(batch["text"])), -50, 50) * 20).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch["toxic"]], names=["step", "toxic"])

    found = texts.select("text", "toxic").mapInArrow(count, "step long, toxic int").groupBy("step", "toxic").count().toPandas()
    if not len(found):
        return replace(model, slope=0.0, offset=-4.6)
    x = np.stack([found["step"] / 20, np.ones(len(found))], axis=1)
    n, toxic, beta = found["count"].to_numpy(), found["toxic"].to_numpy(), np.zeros(2)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * n * (p * (1 - p) + 1e-4)) @ x + 1e-3 * np.eye(2), x.T @ (n * (toxic - p)) - 1e-3 * beta)
    return replace(model, slope=float(beta[0]), offset=float(beta[1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on about ``per_class`` labelled texts of each class at most, chosen by a hash of the id.

    Labels other than 0 and 1, and labelled texts that are null, are ignored.  The fit
    runs in one task, as its sample is bounded; only the model reaches the driver.
    Other labelled texts, in their true mixture, turn its scores into probabilities.
    """
    labels = labels.select(id_col, F.col(label).alias("toxic")).where(f"toxic in (0, 1) and {id_col} is not null")
    counts = dict(labels.groupBy("toxic").count().collect())
    aside = min(0.25, CALIBRATION_TEXTS / max(sum(counts.values()), 1))
    clean_share, toxic_share = (min(1.0 - aside, per_class / max(counts.get(c, 0), 1)) for c in (0, 1))
    share = F.when(F.col("toxic") == 1, toxic_share).otherwise(clean_share)
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).where("text is not null")

    def labelled(chosen: Column) -> DataFrame:  # so few that their labels may be broadcast
        return texts.join(F.broadcast(labels.where(chosen)), id_col).select("text", F.col("toxic").cast("int"))

    sample = labelled(place < share)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, SAMPLE).sort_by([("text", "ascending"), ("toxic", "ascending")])
        model = fit(rows["text"], rows["toxic"].to_numpy() == 1)
        yield pa.RecordBatch.from_pylist([{**vars(model), "weights": model.weights.tobytes()}])

    found = sample.repartition(1).mapInArrow(learn, "weights binary, slope double, offset double, wordless double").first()
    if found is None:
        return fit(pa.array([], pa.string()), np.zeros(0, bool))
    model = ToxicityModel(np.frombuffer(found.weights, np.float32), found.slope, found.offset, found.wordless)
    return calibrate(model, labelled(place >= 1 - aside)) if model.slope else model


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(np.concatenate([np.zeros(0), *(
            sent.value.probability(sent.value.worst(words_of(texts[rows]))) for rows in row_slices(sizes, STEP_BYTES))]))

    return score(text.cast("string"))
