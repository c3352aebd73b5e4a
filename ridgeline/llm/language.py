"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-character sequences, whose probabilities are kept
in arrays sorted by the sequence's code.  A text gets the language with the lowest
cross-entropy per character.  Texts that fit their best language far worse than its own
texts do are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import row_slices
from ridgeline.session import materialize

ORDER = 4
SPACE = 32
#: Characters that are counted, and that are scored, at once.
COUNT_CHARS, SCORE_CHARS = 1 << 20, 1 << 18
#: One labelled text in so many sets the scale of scores and the limits for rejection, and is not counted.
ASIDE = 50
#: A text is rejected from so many times the deviation that one calibration text of its language in 20 exceeds, and
#: never below the least limit.  Wrong labels move the limit only if they are more than that.
SLACK, LEAST_LIMIT = 6.0, 20.0

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Each character's lower-case letter in 16 bits, or a space."""
    if not _letters:
        chars = map(chr, range(0x110000))
        folded = np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE for c in chars), np.uint32, 0x110000)
        _letters.append(((folded ^ (folded >> 16)) & 0xFFFF).astype(np.uint64))
    return _letters[0]


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all four-character sequences, and where each text's begin (n + 1 numbers).

    Case is folded, and what stands between words counts as one space.  Every text
    begins and ends with a space and is seen as if more spaces stood before it.
    """
    sizes = np.fromiter((len(t or "") + 2 for t in texts), np.int64, len(texts))
    raw = "".join(f" {t or ''} " for t in texts).encode("utf-32-le", "surrogatepass")
    codes = _letter_table()[np.frombuffer(raw, np.uint32)]
    starts = np.cumsum(sizes) - sizes
    keep = codes != SPACE
    keep[1:] |= codes[:-1] != SPACE
    keep[starts] = True
    total = np.concatenate(([0], np.cumsum(keep)))
    codes, first = codes[keep], total[np.append(starts, len(keep))]
    since = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    out = codes.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(codes), SPACE, np.uint64)
        earlier[back:] = np.where(since[back:] >= back, codes[:-back], np.uint64(SPACE))
        out |= earlier << np.uint64(16 * back)
    return out, first


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 16 * order) - 1)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class KneserNey:
    """Interpolated Kneser-Ney model of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, letters: int):
        self.floor = -np.log(letters)
        levels = [(grams, counts.astype(float))]
        for order in range(ORDER - 1, 0, -1):  # in lower orders: before how many different characters
            shorter, n = np.unique(levels[-1][0] & _mask(order), return_counts=True)
            levels.append((shorter, n.astype(float)))
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for order, (keys, n) in enumerate(reversed(levels), 1):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            context, of, follow = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(of, n)
            backoff = discount * follow / total
            lower = np.exp(self.log_probability(keys & _mask(order - 1), order - 1))
            self.grams.append((keys, np.log(np.maximum(n - discount, 0) / total[of] + backoff[of] * lower)))
            self.contexts.append((context, np.log(backoff)))

    def unseen(self) -> KneserNey:
        """The part that sequences need which no language has."""
        out = copy(self)
        out.grams = [*self.grams[:-1], (np.zeros(0, np.uint64), np.zeros(0))]
        return out

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each sequence's last character after the ones before it."""
        if not order:
            return np.full(len(keys), self.floor)
        known, logs = self.grams[order - 1]
        at, there = _found(known, keys)
        out = np.empty(len(keys))
        out[there] = logs[at[there]]
        if not there.all():
            rest = keys[~there]
            contexts, backoff = self.contexts[order - 1]
            at, seen = _found(contexts, rest >> np.uint64(16))
            out[~there] = self.log_probability(rest & _mask(order - 1), order - 1) + np.where(seen, backoff[at], 0)
        return out


@dataclass
class LanguageModel:
    """Models of all languages over one sorted array of sequences, with what calibration found."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def sent(self, spark: SparkSession) -> Broadcast:
        """The model for the workers, without what ``keys`` and ``logs`` hold already."""
        return spark.sparkContext.broadcast(replace(self, models=[m.unseen() for m in self.models]))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character under each language (rows: texts), and the number of characters."""
        out, lengths = [np.zeros((0, len(self.languages)))], [np.zeros(0, np.int64)]
        sizes = np.fromiter((len(t or "") + 2 for t in texts), np.int64, len(texts))
        for rows in row_slices(sizes, SCORE_CHARS):
            codes, first = sequences(texts[rows])
            at, there = _found(self.keys, codes)
            logs = self.logs[at]
            if not there.all():
                logs[~there] = np.stack([m.log_probability(codes[~there]) for m in self.models], axis=1)
            n = np.diff(first)
            out.append(-np.add.reduceat(logs, first[:-1], axis=0, dtype=np.float64) / n[:, None])
            lengths.append(n)
        return np.concatenate(out), np.concatenate(lengths)

    def deviation(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much worse than usual a text fits each language; short texts may deviate more."""
        return (entropies - self.usual) * _weight(lengths)[:, None]


def count_sequences(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over all texts; each task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                texts = batch.column(0).filter(pa.array(langs == lang)).to_pylist()
                for rows in row_slices(np.array([len(t) for t in texts]), COUNT_CHARS):
                    grams, n = np.unique(sequences(texts[rows])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    return (docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Models of all labelled languages, from every text that has both text and label.

    The driver gets the distinct sequences of each language, whose number depends on
    its spelling and hardly on the corpus.  About one text in fifty, and at least one of
    each language, is set aside for calibration.  Without labelled texts the model knows
    no language.
    """
    docs = (docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
            .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text")))
    # a language's least hash is always set aside and its greatest always counted; a language of one text uses it for both
    ends = docs.groupBy("lang").agg(F.min("hash").alias("least"), F.max("hash").alias("greatest"))
    docs = docs.join(F.broadcast(ends), "lang")
    aside = (F.pmod("hash", F.lit(ASIDE)) == 0) | (F.col("hash") == F.col("least"))
    counted = count_sequences(docs.where(~aside | (F.col("hash") == F.col("greatest"))), "text", "lang").toPandas()
    if counted.empty:
        return LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
    counted["gram"] = counted["gram"].to_numpy(np.int64).view(np.uint64)
    letters = max(2, len(np.unique(counted["gram"].to_numpy() & _mask(1))))
    languages, models = [], []
    for lang, part in counted.sort_values("gram").groupby("lang"):
        languages.append(lang)
        models.append(KneserNey(part["gram"].to_numpy(), part["n"].to_numpy(), letters))
    keys = np.unique(counted["gram"].to_numpy())
    model = LanguageModel(languages, models, keys, np.stack([m.log_probability(keys) for m in models], axis=1).astype(np.float32))
    calibrate(model, docs.where(aside).select("text", "lang"))
    return model


def calibrate(model: LanguageModel, texts: DataFrame) -> None:
    """Set each language's usual entropy, the limit for rejection and the sharpness of scores from labelled texts."""
    sent = model.sent(texts.sparkSession)
    scales = np.geomspace(0.05, 4, 12)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(sent.value.languages)}
        for batch in batches:
            entropies, lengths = sent.value.entropies(batch.column(0).to_pylist())
            truth = np.array([number[lang] for lang in batch.column(1).to_pylist()], np.int64)
            rows = np.arange(len(truth))
            losses = np.stack([-np.log(np.maximum(_shares(entropies, lengths, s)[rows, truth], 1e-9)) for s in scales], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(truth), pa.array(entropies[rows, truth]), pa.array(_weight(lengths)),
                                              pa.array(list(losses), pa.list_(pa.float64()))], names=["lang", "entropy", "weight", "losses"])

    fits = materialize(texts.mapInArrow(measure, "lang long, entropy double, weight double, losses array<double>"), "language_fits")
    sent.unpersist()
    usual = fits.groupBy("lang").agg(F.percentile_approx("entropy", 0.5).alias("usual"))
    model.usual = np.array([r.usual for r in usual.orderBy("lang").collect()])
    deviation = (F.col("entropy") - F.col("usual")) * F.col("weight")
    high = fits.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.percentile_approx(deviation, 0.95).alias("high"))
    model.limit = np.array([max(SLACK * r.high, LEAST_LIMIT) for r in high.orderBy("lang").collect()])
    losses = fits.agg(*(F.avg(F.col("losses")[i]) for i in range(len(scales)))).first()
    model.sharpness = float(scales[int(np.argmin(losses))])


def _weight(lengths: np.ndarray) -> np.ndarray:
    """What a text's deviation counts for."""
    return np.sqrt(np.minimum(lengths, 400))


def _shares(entropies: np.ndarray, lengths: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language: likelihoods, tempered because characters depend on each other."""
    logs = -entropies * (sharpness * np.sqrt(lengths))[:, None]
    shares = np.exp(logs - logs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each text.

    A null text or one without a letter has the language ``und``, score 0, and is
    rejected.  Ties go to the language that comes first in the alphabet.  A model that
    knows no language calls every text ``und`` and rejects only those without letters.
    """
    sent = model.sent(spark)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        model = sent.value
        if not model.languages:
            wordless = [not any(map(str.isalpha, t.as_py() or "")) for t in texts]
            return pa.array([{"lang": "und", "score": 0.0, "rejected": w} for w in wordless],
                            pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))
        entropies, lengths = model.entropies(texts.to_pylist())
        best = entropies.argmin(axis=1)
        rows = np.arange(len(best))
        empty = lengths <= 2
        score = np.where(empty, 0.0, _shares(entropies, lengths, model.sharpness)[rows, best])
        rejected = empty | (model.deviation(entropies, lengths)[rows, best] > model.limit[best])
        lang = np.where(empty, "und", np.array(model.languages, object)[best])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], ["lang", "score", "rejected"])

    # so that a filter on the result doesn't judge every text twice
    return judge.asNondeterministic()(text.cast("string"))
