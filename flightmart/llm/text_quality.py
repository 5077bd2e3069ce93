"""Quality classifier: a generalised additive model with pairwise interactions over surface features of a text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The model learns from at most this many labelled documents, chosen by a hash of their ids.
MOST_LABELLED = 20_000

#: One document in so many is held out.
HELD_OUT_IN = 5

#: Documents with at least this score pass.
PASSING = 0.3

FEATURES = (
    "words", "word_length", "distinct_words", "distinct_lines", "line_length",
    "upper_case", "digits", "sentence_marks", "exclamations", "symbols", "other_scripts",
)

# classes of bytes: 0 lower case and white space, then as counted below
_BYTE_CLASS = np.zeros(256, np.uint8)
for _class, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _BYTE_CLASS[list(_characters)] = _class
_BYTE_CLASS[128:] = 6


def features(text: str) -> list[float]:
    """The values of ``FEATURES``; shares are of the text's words, lines or bytes."""
    words, lines, data = text.split(), text.split("\n"), text.encode("utf-8", "replace")
    n, size = max(len(words), 1), max(len(data), 1)
    counts = np.bincount(_BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=7)[1:] / size
    return [len(words), len(text) / n, len(set(words)) / n, len(set(lines)) / len(lines), len(text) / len(lines), *counts.tolist()]


@dataclass
class AdditiveModel:
    """Log-odds as a sum of looked-up values: one table per feature and one per interacting pair."""

    cuts: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, values[:, f], side="right") for f, cuts in enumerate(self.cuts)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, text: Column) -> Column:
        """The probability of label 1 for each text; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            return pd.Series(sigmoid(model.log_odds(model.bins(np.array([features(t or "") for t in texts])))))

        return scores(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut of a row of bins that explains most; (0, 0) when none helps."""
    if len(gradient) < 2:
        return 0.0, 0
    g, h = gradient.cumsum(), weight.cumsum()
    explained = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
    best = int(explained.argmax())
    return (float(explained[best]), best + 1) if explained[best] > 0 else (0.0, 0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree of depth two over a row of bins."""
    values, middle = np.zeros(len(gradient)), _best_cut(gradient, weight)[1]
    for low, high in ((0, middle), (middle, len(gradient))):
        cut = low + _best_cut(gradient[low:high], weight[low:high])[1]
        for a, b in ((low, cut), (cut, high)):
            if b > a:
                values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first feature once and then, on either side, the second."""
    values, best = np.zeros(gradient.shape), (0.0, 0, (0, 0))
    g, h = gradient.cumsum(axis=0), weight.cumsum(axis=0)
    for middle in range(1, len(gradient)):
        sides = ((g[middle - 1], h[middle - 1]), (g[-1] - g[middle - 1], h[-1] - h[middle - 1]))
        gains, cuts = zip(*(_best_cut(*side) for side in sides))
        if sum(gains) > best[0]:
            best = sum(gains), middle, cuts
    gain, middle, cuts = best
    for rows, cut in ((slice(0, middle), cuts[0]), (slice(middle, None), cuts[1])):
        for columns in (slice(0, cut), slice(cut, None)):
            if gradient[rows, columns].size:
                values[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1)
    return gain, values


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 30, most_pairs: int = 4, rate: float = 0.15, most_bins: int = 32) -> AdditiveModel:
    """Boosts shallow trees on one feature after the other, in cycles, then on the pairs that explain most of the rest.

    Without labels the score is 0.5 everywhere, and with one kind of label close to that label's.
    """
    quantiles = np.linspace(0, 1, most_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(values[:, f], quantiles)) if len(values) else np.zeros(0) for f in range(len(FEATURES))])
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    model.intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(values), np.full(len(labels), model.intercept)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * _shallow_tree(*sums(bins[:, f], len(table)))
            table += step
            total += step[bins[:, f]]
    grids = {}
    for a in range(len(FEATURES)):
        for b in range(a + 1, len(FEATURES)):
            shape = len(model.tables[a]), len(model.tables[b])
            cells = bins[:, a] * shape[1] + bins[:, b]
            gain, _ = _pair_tree(*(s.reshape(shape) for s in sums(cells, shape[0] * shape[1])))
            grids[a, b] = gain, shape, cells
    strongest = sorted(grids, key=lambda pair: (-grids[pair][0], pair))[:most_pairs]
    model.pairs = {pair: np.zeros(grids[pair][1]) for pair in strongest}
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            _, shape, cells = grids[pair]
            step = rate * _pair_tree(*(s.reshape(shape) for s in sums(cells, shape[0] * shape[1])))[1]
            table += step
            total += step.ravel()[cells]
    return model


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_IN == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> AdditiveModel:
    """The model of ``labels.quality`` (0 or 1), learnt from documents that are not held out.

    Labels that are null or belong to no document are ignored.  At most ``most_labelled`` documents reach the
    driver, as the few numbers of ``FEATURES`` each.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labelled)

    @F.pandas_udf("array<double>")
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t or ""))

    # the sample's size is bounded
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", values("text").alias("values")).toPandas()
    found = found.sort_values(["doc_id", "label"])
    return fit(np.array(found["values"].tolist(), float).reshape(-1, len(FEATURES)), found["label"].to_numpy(float))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its quality score and whether it passes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASSING).cast("int"))
