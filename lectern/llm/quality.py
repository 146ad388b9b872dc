"""Text quality by a generalised additive model with pairwise interactions.

Every feature is a number taken from the text's bytes and cut into a few bins. Shallow trees are
boosted feature by feature, in turn, each fitted to what the others leave, and their sum is one
lookup table for each feature; afterwards the pairs of features that explain most of the rest get
tables of their own. Scoring a text adds one entry of each table, so every score can be explained
by its terms.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import in_fold, labelled_texts, read_table, utf8

# Kinds of bytes. Bytes of characters outside ASCII count as small letters.
SMALL, CAPITAL, DIGIT, SPACE, LINE, STOP, MARK, SYMBOL = range(8)
KINDS = 8
KIND_OF_BYTE = np.full(256, SYMBOL, np.uint8)
KIND_OF_BYTE[ord("a"):ord("z") + 1] = SMALL
KIND_OF_BYTE[128:] = SMALL
KIND_OF_BYTE[ord("A"):ord("Z") + 1] = CAPITAL
KIND_OF_BYTE[ord("0"):ord("9") + 1] = DIGIT
for _kind, _characters in ((SPACE, b" \t"), (LINE, b"\r\n\v\f"), (STOP, b".,;:'\"-()"), (MARK, b"!?")):
    KIND_OF_BYTE[list(_characters)] = _kind

FEATURES = ["log_length", "word_length", "small", "capital", "digit", "line", "stop", "mark", "symbol",
            "symbol_words", "distinct_words", "repeated"]
#: Bytes looked at together, so that memory does not follow the longest text.
BLOCK = 1 << 20


def features(data: np.ndarray) -> list[float]:
    """The features of one text, over all of its bytes."""
    counts, edges = np.zeros(KINDS), np.zeros(2)
    words: list[np.ndarray] = []
    for start in range(0, len(data), BLOCK):
        block = data[start:start + BLOCK]
        kinds = KIND_OF_BYTE[block]
        counts += np.bincount(kinds, minlength=KINDS)
        blank = (kinds == SPACE) | (kinds == LINE)
        ends = np.flatnonzero(blank[1:] & ~blank[:-1])
        edges += len(ends), np.count_nonzero(kinds[ends] == SYMBOL)
        # A word's key: the sum of its bytes, each times a factor for its place in the word.
        starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
        if len(starts):
            borders = np.concatenate([[0], starts, [len(block)]])
            places = np.arange(len(block)) - np.repeat(borders[:-1], np.diff(borders))
            words.append(np.add.reduceat((block * ~blank).astype(np.int64) * (places * 7919 + 31) ** 2, starts))
    keys = np.concatenate(words) if words else np.zeros(0, np.int64)
    pairs = keys[:-1] * 1_000_003 + keys[1:]
    n = max(1, len(data))
    return [np.log1p(len(data)), (len(data) - counts[SPACE] - counts[LINE]) / max(1, len(keys)),
            *(counts[[SMALL, CAPITAL, DIGIT, LINE, STOP, MARK, SYMBOL]] / n), edges[1] / max(1, edges[0]),
            len(np.unique(keys)) / max(1, len(keys)), 1 - len(np.unique(pairs)) / max(1, len(pairs))]


def feature_rows(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    return np.array([features(data[a:b]) for a, b in zip(bounds, bounds[1:])]).reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]                       # by feature, the borders of its bins
    tables: list[np.ndarray]                     # by feature, the log-odds of each bin
    base: float = 0.0
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, rows[:, i], side="right") for i, cuts in enumerate(self.cuts)], 1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for i, j, table in self.pairs:
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(rows))))


def shallow_tree(slope: np.ndarray, weight: np.ndarray, splits: int = 2, ridge: float = 2.0) -> np.ndarray:
    """Newton steps of the best tree with few splits over ordered bins, given their sums."""
    step, pieces = np.zeros(len(slope)), [(0, len(slope))]
    worth = lambda g, h: g * g / (h + ridge)
    for _ in range(splits):
        best = (1e-9, None, 0)
        for piece in pieces:
            g, h = slope[slice(*piece)], weight[slice(*piece)]
            if len(g) > 1:
                left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
                gain = worth(left_g, left_h) + worth(g.sum() - left_g, h.sum() - left_h) - worth(g.sum(), h.sum())
                if gain.max() > best[0]:
                    best = (gain.max(), piece, piece[0] + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        pieces.remove(best[1])
        pieces += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in pieces:
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + ridge)
    return step


def fit_additive(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15,
                 interactions: int = 4) -> AdditiveModel:
    """Cyclic boosting over all features, then over the pairs that explain most of what is left."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T] \
        if len(rows) else [np.zeros(0)] * rows.shape[1]
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(cuts, [np.zeros(len(c) + 1) for c in cuts], float(np.log(rate_of_ones / (1 - rate_of_ones))))
    if not 0 < labels.sum() < len(labels):
        return model
    at = model.bins(rows)
    total = model.log_odds(at)

    def rest():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = rest()
            step = rate * shallow_tree(np.bincount(at[:, i], slope, len(table)), np.bincount(at[:, i], weight, len(table)))
            table += step
            total += step[at[:, i]]

    def grid(i: int, j: int):
        shape = len(model.tables[i]), len(model.tables[j])
        flat = at[:, i] * shape[1] + at[:, j]
        return [np.bincount(flat, x, shape[0] * shape[1]).reshape(shape) for x in rest()]

    def quarters(slope: np.ndarray, weight: np.ndarray, ridge: float = 5.0):
        """The best split of both features at once: its gain, and the step in each quarter."""
        g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
        parts = [[x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
                  x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]] for x in (g, h)]
        gain = sum(a * a / (b + ridge) for a, b in zip(*parts))
        if not gain.size:
            return 0.0, np.zeros(slope.shape)
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        a, b, c, d = (p[i, j] / (q[i, j] + ridge) for p, q in zip(*parts))
        low_i, low_j = np.arange(slope.shape[0])[:, None] <= i, np.arange(slope.shape[1])[None, :] <= j
        return gain[i, j], np.where(low_i, np.where(low_j, a, b), np.where(low_j, c, d))

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: -quarters(*grid(*p))[0])[:interactions]
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for i, j in ranked]
    for _ in range(rounds // 5):
        for i, j, table in model.pairs:
            step = rate * quarters(*grid(i, j))[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0,
                sample: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` from the features of at most about ``sample`` labelled texts.

    Only the features of that sample, a dozen numbers for each text, reach the session's process.
    """
    def measure(batches):
        for batch in batches:
            rows = feature_rows(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.FixedSizeListArray.from_arrays(rows.ravel(), len(FEATURES))
                                              .cast(pa.list_(pa.float64()))], ["doc_id", "label", "features"])

    chosen = labelled_texts(docs, labels, "quality", folds, held, sample)
    table = (chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text")
             .mapInArrow(measure, "doc_id long, label int, features array<double>")
             .toPandas().sort_values(["doc_id", "label"]))
    rows = np.array(table.features.tolist()).reshape(-1, len(FEATURES))
    return fit_additive(rows, table.label.to_numpy(float))


def scorer(spark: SparkSession, model: AdditiveModel):
    """A function from a text column to its quality, from 0 to 1; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(feature_rows(texts)), pa.float64())

    return score


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0,
                  threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; fold ``held`` is never learned from."""
    score = scorer(docs.sparkSession, fit_quality(docs, labels, folds, held))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held).alias("held_out"),
                         score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
