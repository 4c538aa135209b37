"""Text quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed text feature gives a document its score s; ordered thresholds t
turn it into probabilities of the grades 0 (worst) to G: P(grade <= g) = sigmoid(t[g] - s).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.encoding import runs

BUCKETS = 1 << 18
# Words and runs of signs; a word counts as a whole and by its first letters, so that a model knows its other forms too.
FEATURE, STEM = re.compile(r"[^\W\d_]+|[^\w\s]+"), 4
# Rated documents that must share a feature before it gets a weight.
LEAST_DOCUMENTS = 5


def features(text: str) -> np.ndarray:
    """Hash buckets of the distinct features of a whole text.

    Features are words and their stems in lower case, signs, and the text's shares (in tenths) of signs,
    of words in capitals and of words that repeat the one before.
    """
    found = FEATURE.findall(text)
    words = {x.lower() for x in set(found)}
    names = {x[:STEM] for x in words} | {f"={x}" for x in words if len(x) > STEM}
    shares = {
        "signs": len(found) - sum(map(str.isalpha, found)),
        "capitals": sum(map(str.isupper, found)),
        "repeats": sum(map(eq, found, found[1:])),
    }
    names.update(f"{k} {10 * n // max(1, len(found))}" for k, n in shares.items())
    hashed = np.fromiter(map(crc32, "\n".join(names).encode("utf-8", "replace").split(b"\n")), np.int64, len(names))
    return np.unique(hashed % BUCKETS)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray  # by bucket
    thresholds: np.ndarray  # ascending, one fewer than grades

    def score(self, text: str) -> float:
        return float(self.weights[features(text)].sum())

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= g) for every score (rows) and every grade but the highest (columns)."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds[None, :], -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood with L2 decay by Adam steps over all given rows.

    Thresholds are a first value and positive gaps, so they stay in order. Features of
    fewer than LEAST_DOCUMENTS rows keep weight zero.
    """
    common = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=BUCKETS) >= min(LEAST_DOCUMENTS, 1 + len(rows) // 10)
    rows = [x[common[x]] for x in rows]
    lengths = np.array([len(x) for x in rows])
    flat, owner = np.concatenate([np.zeros(0, np.int64), *rows]), np.repeat(np.arange(len(rows)), lengths)
    used, place = np.unique(flat, return_inverse=True)
    top = int(grades.max())
    share = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / len(grades)
    first = np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1))
    values = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, ends = values[: len(used)], values[len(used) :]
        thresholds = np.cumsum(np.append(ends[:1], np.exp(ends[1:])))
        score = np.bincount(owner, weights[place], len(rows))
        below = np.column_stack([np.zeros(len(rows)), OrdinalModel(weights, thresholds).at_most(score), np.ones(len(rows))])
        row = np.arange(len(rows))
        upper, lower = below[row, grades + 1], below[row, grades]
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        # Gradients of the mean negative log-likelihood.
        slope = np.bincount(place, ((up - down) / len(rows))[owner], len(used)) + decay * weights
        by_threshold = np.array([down[grades == g + 1].sum() - up[grades == g].sum() for g in range(top)]) / len(rows)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([slope, later[:1], later[1:] * np.exp(ends[1:])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = values[: len(used)]
    return OrdinalModel(weights, np.cumsum(np.append(values[len(used)], np.exp(values[len(used) + 1 :]))))


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = 10_000) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents, drawn by the hash of doc_id.

    docs: doc_id, text. ratings: doc_id, grade (0 = worst, without gaps). Rows with a null
    id or grade take no part; a null text is empty. Needs rated documents of at least two different grades, unless
    there are no documents at all: then there is nothing to rate, and the model knows no features.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([features(x) for run in runs(pc.fill_null(texts, "")) for x in run.to_pylist()], pa.list_(pa.int32()))

    # The sample's ids are bounded by sample_rows; only hashed features reach the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", buckets("text").alias("found"))
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades = rows["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        if docs.isEmpty():
            return OrdinalModel(np.zeros(BUCKETS), np.zeros(1))
        raise ValueError("the rated documents need at least two different grades")
    return fit_ordinal([np.asarray(x.values, np.int64) for x in rows["found"]], grades)


def rate(model: OrdinalModel, text: str | Column = "text") -> Column:
    """Column struct<expected_grade, tail_probability> of a text column.

    tail_probability is the chance of the highest grade; a null text is rated as empty.
    """
    from pyspark import SparkContext

    held = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("expected_grade double, tail_probability double")
    def rated(texts: pa.Array) -> pa.Array:
        model = held.value
        scores = np.array([model.score(x) for run in runs(pc.fill_null(texts, "")) for x in run.to_pylist()], float)
        above = 1 - model.at_most(scores)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])], ["expected_grade", "tail_probability"])

    return rated.asNondeterministic()(text)  # evaluated once, even where a filter uses it


def accepted(rated: str | Column = "rated", least: float = 0.8) -> Column:
    """True where a document belongs to the highest grade with a probability of ``least`` or more."""
    return (F.col(rated) if isinstance(rated, str) else rated)["tail_probability"] >= least
