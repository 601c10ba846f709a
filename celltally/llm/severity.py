"""Grade documents by the severity of their toxic language.

A cumulative-link model: one weight per word or word beginning gives a
document its score s, and the ordered thresholds b1 < b2 < ... that all grades
share turn it into P(grade >= k) = 1 / (1 + exp(bk - s)).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from celltally.llm.samples import labelled_sample
from celltally.llm.words import ALPHANUMERIC, mix, split_words, text_runs

#: Labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000
BEGINNING = 5
GRADES = 3


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word and of its beginning, repeats included."""
    whole = split_words(texts, ALPHANUMERIC)
    start = split_words(texts, ALPHANUMERIC, prefix=BEGINNING)
    text = whole.text_of_word()
    return np.r_[text, text], np.r_[whole.hashes, mix(start.hashes + np.uint64(BEGINNING))]


def _held(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every text's distinct features."""
    owner, feature = _features(texts)
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
    return owner[new], feature[new]


def fit_severity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    rows: int = SAMPLE_ROWS,
) -> SeverityModel:
    """Learn from about ``rows`` documents of ``docs`` with a grade in ``labels``.

    Grades are integers from 0 (clean) upwards. If there are only 0 and 1, the
    toxic documents are graded 1 to 3 by how many different telling features
    they hold: features at least twenty times as common in toxic documents as in
    clean ones. Without labels of both kinds the model calls nothing toxic.

    Spark counts the features first. Only those that set toxic and clean documents
    apart, and where they occur, are sent to the driver.
    """
    sample = labelled_sample(docs.select(key, F.col(text).alias("text")), labels, key, F.col(label).cast("int"), rows)
    sample = sample.select("text", "label")
    known, telling = _setting_apart(sample)
    if not len(known):
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES, 20.0))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, "text"):
            owner, feature = _held(run.column("text"))
            at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
            hit = known[at] == feature
            owner, at = owner[hit], at[hit].astype(np.int32)
            ends = np.searchsorted(owner, np.arange(run.num_rows + 1))
            packed = [at[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([run.column("label"), pa.array(packed, pa.binary())], names=["label", "places"])

    found = sample.mapInArrow(locate, "label int, places binary").toArrow()
    lists = [np.frombuffer(x.as_py(), np.int32) for x in found.column("places")]
    grades = np.maximum(found.column("label").to_numpy().astype(np.int64), 0)
    return _fit(known, telling, lists, grades)


def _setting_apart(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features whose share in toxic documents differs from that in clean ones by over
    three standard errors, sorted, and whether each is telling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, "text"):
            owner, feature = _held(run.column("text"))
            toxic = run.column("label").to_numpy() > 0
            known, place = np.unique(feature, return_inverse=True)
            bad = np.bincount(place, weights=toxic[owner], minlength=len(known)).astype(np.int64)
            every = np.bincount(place, minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(bad), pa.array(every)], names=["feature", "bad", "every"])

    toxic, clean = sample.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    if not toxic or not clean:
        return np.empty(0, np.uint64), np.empty(0, bool)
    counts = sample.mapInArrow(count, "feature bigint, bad bigint, every bigint")
    counts = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("every").alias("every")).where("every >= 3")
    share_bad, share_clean = F.col("bad") / toxic, (F.col("every") - F.col("bad")) / clean
    error = F.sqrt(F.col("every") / (toxic + clean) * (1 / toxic + 1 / clean))
    apart = counts.where(F.abs(share_bad - share_clean) > 3 * error)
    found = apart.select("feature", (share_bad > 20 * share_clean).alias("telling")).toArrow()
    known = found.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(known)
    return known[order], found.column("telling").to_numpy()[order]


def _fit(known: np.ndarray, telling: np.ndarray, lists: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Weigh the ``known`` features; ``lists`` holds their places in each document."""
    row = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
    column = np.concatenate(lists)
    if grades.max() == 1:
        toxic = grades > 0
        held = np.bincount(row[telling[column]], minlength=len(lists))[toxic]
        grades = grades.copy()
        grades[toxic] = 1 + np.searchsorted(np.quantile(held, np.arange(1, GRADES) / GRADES), held, side="left")
    weights, thresholds = _descend(row, column, grades, len(known))
    chosen = weights != 0
    return SeverityModel(known[chosen], weights[chosen], thresholds)


def _descend(row, column, grades, n_features, steps=400, rate=0.05, sparsity=2e-4):
    """Adam on the likelihood of the grades, pulling small weights to zero."""
    top = int(grades.max())
    n = len(grades)
    w = np.zeros(n_features)
    b = np.log([(np.sum(grades < k) + 1) / (np.sum(grades >= k) + 1) for k in range(1, top + 1)])
    x = np.r_[w, b]
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        w, b = x[:n_features], x[n_features:]
        s = np.bincount(row, weights=w[column], minlength=n)
        f = np.c_[np.zeros(n), _sigmoid(b - s[:, None]), np.ones(n)]  # P(grade < k) for k = 0 to top + 1
        at = np.arange(n)
        low, high = f[at, grades], f[at, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        slope = 1 - low - high  # of the negative log-likelihood by s
        by_threshold = np.bincount(grades, low * (1 - low) / chance, top + 2)
        by_threshold -= np.bincount(grades + 1, high * (1 - high) / chance, top + 2)
        g = np.r_[np.bincount(column, slope[row], n_features), by_threshold[1:-1]] / n
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        size = rate / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
        x = x - size * mean / (1 - 0.9**t)
        pull = np.minimum(size[:n_features], 50.0) * sparsity
        x[:n_features] = np.sign(x[:n_features]) * np.maximum(np.abs(x[:n_features]) - pull, 0)
        x[n_features:] = np.maximum.accumulate(x[n_features:] + np.arange(top) * 1e-6)
    return x[:n_features], x[n_features:]


def grade_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (the expected grade), ``toxicity`` (the chance of any
    grade above 0) and ``grade`` (the number of grades at least as likely reached as not).

    Every word of the whole text counts once, however often it stands there.
    A null or empty text has no features and gets the score of a text
    without telling words. Columns with these names are replaced.
    """
    added = [StructField("severity", DoubleType()), StructField("toxicity", DoubleType()), StructField("grade", IntegerType())]
    docs = docs.drop(*(f.name for f in added))
    schema = StructType([*docs.schema, *added])
    arrow = to_arrow_schema(schema)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, text):
            owner, feature = _features(run.column(text))
            scores = np.zeros(run.num_rows)
            if len(model.features):
                at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
                hit = model.features[at] == feature
                pairs = np.unique(owner[hit] * len(model.features) + at[hit])
                scores += np.bincount(
                    pairs // len(model.features), weights=model.weights[pairs % len(model.features)], minlength=run.num_rows
                )
            reached = model.chances(scores)
            columns = [reached.sum(axis=1), reached[:, 0], (reached >= 0.5).sum(axis=1)]
            new = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[-3:])]
            yield pa.RecordBatch.from_arrays([*run.columns, *new], names=schema.names)

    return docs.mapInArrow(grade, schema)
