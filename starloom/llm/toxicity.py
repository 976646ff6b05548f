"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed into one embedding table, together with their first letters,
so that inflected forms of a word share what was learned. Filters over one, two
and three neighbouring words are max-pooled over the whole text and feed a
logistic output. Every language gets a decision threshold of its own, and the
score is shifted so that 0.5 is that threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hashing import NOT_ALPHANUMERIC, word_hashes
from starloom.llm.language_id import SAMPLE_PER_LANGUAGE, LanguageProfiles, learn_profiles
from starloom.llm.sampling import key_remainder, labelled_sample

SAMPLE_PER_LABEL = 2500
BUCKETS = 1 << 17
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
PREFIXES = (4, 5)
LEAST_FOR_THRESHOLD = 10
_CHUNK = 1 << 16


def word_features(text: str | None) -> np.ndarray:
    """Table rows of every word: one for the word, one for each prefix length; row 0 is padding.

    Padding at the end gives even an empty text a window of each width.
    """
    hashes = np.stack(word_hashes((text or "").lower(), NOT_ALPHANUMERIC, PREFIXES), 1)
    rows = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return np.vstack([rows, np.zeros((max(WIDTHS), rows.shape[1]), np.int64)])


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    seed: int = 7
    tables: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.tables = {"words": draw(0.05, BUCKETS, DIMENSIONS), "out": draw(0.3, len(WIDTHS) * FILTERS),
                       "bias": np.zeros(1, np.float32)}
        for w in WIDTHS:
            self.tables[f"filter{w}"] = draw(0.5 / np.sqrt(w), w * DIMENSIONS, FILTERS)
            self.tables[f"shift{w}"] = np.zeros(FILTERS, np.float32)
        self.tables["words"][0] = 0

    def _windows(self, words: np.ndarray, width: int) -> np.ndarray:
        """Filter outputs at every start of ``width`` neighbouring words."""
        n = len(words) - width + 1
        filters = self.tables[f"filter{width}"].reshape(width, DIMENSIONS, FILTERS)
        return sum(words[k : k + n] @ filters[k] for k in range(width))

    def logit(self, rows: np.ndarray) -> float:
        """Log-odds of the positive label; long texts go through in overlapping pieces."""
        pooled = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
        for start in range(0, len(rows) - max(WIDTHS) + 1, _CHUNK):
            words = self.tables["words"][rows[start : start + _CHUNK + max(WIDTHS) - 1]].sum(1)
            pooled = np.maximum(pooled, np.concatenate([self._windows(words, w).max(0) for w in WIDTHS]))
        active = np.maximum(pooled + np.concatenate([self.tables[f"shift{w}"] for w in WIDTHS]), 0)
        return float(active @ self.tables["out"] + self.tables["bias"][0])

    def _gradients(self, rows: np.ndarray, label: int, grads: dict[str, np.ndarray], touched: list) -> None:
        """Add one text's gradients; only the windows that won the pooling get any."""
        t = self.tables
        words = t["words"][rows].sum(1)
        picked, pooled = [], []
        for w in WIDTHS:
            outputs = self._windows(words, w)
            picked.append(outputs.argmax(0))
            pooled.append(outputs[picked[-1], np.arange(FILTERS)] + t[f"shift{w}"])
        pooled = np.concatenate(pooled)
        active = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ t["out"] + t["bias"][0], -30, 30))) - label
        grads["out"] += error * active
        grads["bias"] += error
        back = error * t["out"] * (pooled > 0)
        for i, w in enumerate(WIDTHS):
            g = back[i * FILTERS : (i + 1) * FILTERS]
            if not g.any():
                continue
            spans = picked[i][:, None] + np.arange(w)
            grads[f"shift{w}"] += g
            grads[f"filter{w}"] += (g[:, None] * words[spans].reshape(FILTERS, -1)).T
            to_words = (g[:, None] * t[f"filter{w}"].T).reshape(-1, DIMENSIONS)
            touched.append((rows[spans.ravel()], to_words))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 32,
              rate: float = 0.05) -> None:
        """Adagrad over ``steps`` batches; embeddings that no batch touched end as zero."""
        t, rng = self.tables, np.random.default_rng(self.seed)
        squares = {k: np.full_like(v, 1e-4) for k, v in t.items()}
        seen = np.zeros(BUCKETS, bool)
        order = np.zeros(0, np.int64)
        for _ in range(steps if len(texts) else 0):
            if len(order) < batch:
                order = np.r_[order, rng.permutation(len(texts))]
            now, order = order[:batch], order[batch:]
            grads = {k: np.zeros_like(v) for k, v in t.items() if k != "words"}
            touched: list[tuple[np.ndarray, np.ndarray]] = []
            for i in now:
                self._gradients(texts[i], int(labels[i]), grads, touched)
            for k, g in grads.items():
                g /= len(now)
                squares[k] += g * g
                t[k] -= rate * g / np.sqrt(squares[k])
            if touched:
                rows = np.concatenate([r for r, _ in touched])
                change = np.concatenate([g for _, g in touched]) / len(now)
                used, inverse = np.unique(rows.ravel(), return_inverse=True)
                g = np.zeros((len(used), DIMENSIONS), np.float32)
                np.add.at(g, inverse.ravel(), np.repeat(change, rows.shape[1], 0))
                squares["words"][used] += g * g
                t["words"][used] -= rate * g / np.sqrt(squares["words"][used])
                seen[used] = True
        t["words"][~seen] = 0
        t["words"][0] = 0


def best_threshold(logits: np.ndarray, labels: np.ndarray, negative_weight: float) -> float:
    """Log-odds with the least weighted errors; the middle of the widest such gap."""
    order = np.argsort(logits)
    x, y = logits[order], labels[order]
    missed = np.r_[0, np.cumsum(y == 1)]
    false = np.r_[np.cumsum((y == 0)[::-1])[::-1], 0] * negative_weight
    edges = np.r_[x[0] - 1, x, x[-1] + 1]
    errors = missed + false
    gaps = np.where(errors <= errors.min() + 1e-9, np.diff(edges), -1)
    at = int(np.argmax(gaps))
    return float((edges[at] + edges[at + 1]) / 2)


@dataclass
class ToxicityModel:
    """A trained classifier with one threshold for each language."""

    net: ConvolutionalClassifier
    profiles: LanguageProfiles
    thresholds: dict[str, float]
    default: float

    def score(self, text: str | None) -> float:
        """0 to 1, higher for texts likelier to be toxic; 0.5 is the threshold of the text's own language."""
        threshold = self.thresholds.get(self.profiles.predict(text)[0], self.default) if self.thresholds else self.default
        return float(1 / (1 + np.exp(-np.clip(self.net.logit(word_features(text)) - threshold, -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", per_label: int = SAMPLE_PER_LABEL,
                   per_language: int = SAMPLE_PER_LANGUAGE) -> ToxicityModel:
    """Fit on a bounded sample: at most ``per_label`` texts of each value of ``toxic``.

    ``docs`` has ``key``, ``text`` and ``lang``; ``labels`` has ``key`` and
    ``toxic`` (0, 1 or null). A quarter of the sample sets the thresholds. A
    language gets its own where that quarter holds ten texts of each label in
    it. Without a toxic example no text counts as toxic: every score is near 0.
    """
    profiles = learn_profiles(docs, key, per_language=per_language)
    sample = labelled_sample(labels, docs, key, "toxic", per_label).toPandas()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    sample = sample.sort_values(["text", "label"], ignore_index=True)
    y = sample["label"].to_numpy(np.int64)
    rows = [word_features(t) for t in sample["text"]]
    net = ConvolutionalClassifier()
    calibrate = np.random.default_rng(net.seed).random(len(y)) < 0.25
    fit = np.flatnonzero(~calibrate)
    toxic, clean = fit[y[fit] == 1], fit[y[fit] == 0]
    fit = np.r_[np.resize(toxic, max(len(toxic), len(clean))), clean]  # both labels weigh the same
    net.train([rows[i] for i in fit], y[fit])
    held = np.flatnonzero(calibrate)
    logits = np.array([net.logit(rows[i]) for i in held])
    languages = np.array([profiles.predict(sample["text"][i])[0] for i in held])
    share = {v: totals.get(v, 0) / max(1, int((y == v).sum())) for v in (0, 1)}
    weight = share[0] / share[1] if share[1] else 1.0

    def threshold(mask: np.ndarray) -> float | None:
        enough = min((y[held][mask] == v).sum() for v in (0, 1)) >= LEAST_FOR_THRESHOLD
        return best_threshold(logits[mask], y[held][mask], weight) if enough else None

    found = {str(x): threshold(languages == x) for x in set(languages)}
    overall = threshold(np.ones(len(held), bool))
    return ToxicityModel(net, profiles, {k: v for k, v in found.items() if v is not None},
                         np.inf if not len(toxic) else 0.0 if overall is None else overall)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column; null and empty texts get a score too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score.asNondeterministic()(text)  # evaluated once, however often it is used


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out fifth are never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = key_remainder("doc_id", 5) == 0
    model = train_toxicity(docs.where(~held_out), labels.where(~held_out))
    return (
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    toxicity_score(model, F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents scored below 0.5, all columns kept; the model learns from ``labels`` of these documents."""
    model = train_toxicity(docs, labels)
    verdict = "_" + "_".join(docs.columns)  # longer than any column's name, so it clashes with none
    return (docs.withColumn(verdict, toxicity_score(model, docs["text"]))
            .where(F.col(f"`{verdict}`") < 0.5).select(*(f"`{c}`" for c in docs.columns)))
