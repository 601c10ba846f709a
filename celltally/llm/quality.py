"""Judge the quality of whole texts from their bytes with a small convolutional network.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of each chunk, and each filter keeps its strongest response
there. A hidden layer turns these into one judgement of the chunk; the mean over
all chunks gives the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from celltally.llm.samples import labelled_sample
from celltally.llm.words import text_runs, utf8

#: Labelled documents that a network is fitted on, each with its whole text.
SAMPLE_ROWS = 6_000

CHUNK, OVERLAP = 256, 32
EMBEDDING, WIDTH, STRIDE, FILTERS, HIDDEN = 6, 8, 2, 24, 16
#: Chunks worked on together.
BATCH = 512


def _chunks(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of each chunk, text of each chunk); an empty text has one chunk."""
    lengths = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // (CHUNK - OVERLAP)))
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[owner] + within * (CHUNK - OVERLAP), owner


def _cut(raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The bytes of chunks, filled up with zeros after the end of their text."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, raw[np.minimum(at, len(raw) - 1)] if len(raw) else 0, 0).astype(np.uint8)


class QualityNetwork:
    """The weights, all in single precision."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.embedding = draw.standard_normal((256, EMBEDDING)).astype(np.float32)
        self.embedding[0] = 0
        self.filters, self.bias = normal(WIDTH * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32)
        self.hidden, self.hidden_bias = normal(FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32)
        self.out, self.out_bias = normal(HIDDEN, 1), np.zeros(1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """What each filter answers at each of its places."""
        n = len(chunks)
        flat = self.embedding[chunks].reshape(n, CHUNK * EMBEDDING)
        patches = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * EMBEDDING, axis=1)[:, :: STRIDE * EMBEDDING]
        return (np.ascontiguousarray(patches).reshape(-1, WIDTH * EMBEDDING) @ self.filters).reshape(n, -1, FILTERS)

    def judge(self, chunks: np.ndarray) -> np.ndarray:
        """One number for each chunk; above 0 speaks for a good text."""
        out = np.empty(len(chunks), np.float32)
        for a in range(0, len(chunks), BATCH):
            pooled = self.responses(chunks[a : a + BATCH]).max(axis=1) + self.bias
            hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
            out[a : a + BATCH] = (hidden @ self.out + self.out_bias)[:, 0]
        return out

    def slopes(self, chunks: np.ndarray, owner: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss over the texts that the chunks belong to."""
        place = np.empty((len(chunks), FILTERS), np.int64)
        pooled = np.empty((len(chunks), FILTERS), np.float32)
        for a in range(0, len(chunks), BATCH):
            responses = self.responses(chunks[a : a + BATCH])
            place[a : a + BATCH] = at = responses.argmax(axis=1)
            pooled[a : a + BATCH] = np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.bias
        before = pooled @ self.hidden + self.hidden_bias
        hidden = np.maximum(before, 0)
        judged = (hidden @ self.out + self.out_bias)[:, 0]
        size = np.bincount(owner, minlength=len(good))
        score = np.bincount(owner, judged, len(good)) / size
        d_judged = (((_chance(score) - good) / size)[owner] / len(good)).astype(np.float32)[:, None]
        d_before = (d_judged @ self.out.T) * (before > 0)
        d_pooled = d_before @ self.hidden.T
        d_embedding, d_filters = np.zeros((256, EMBEDDING)), np.zeros_like(self.filters)
        for a in range(0, len(chunks), BATCH):
            # Only the winning place of each filter passes its slope on.
            part, slope = chunks[a : a + BATCH], d_pooled[a : a + BATCH]
            codes = part[np.arange(len(part))[:, None, None], place[a : a + BATCH, :, None] * STRIDE + np.arange(WIDTH)]
            patch = self.embedding[codes].reshape(len(part), FILTERS, WIDTH * EMBEDDING)
            d_filters += np.einsum("nf,nfk->kf", slope, patch)
            d_patch = (slope[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
            d_embedding += np.stack([np.bincount(codes.ravel(), d_patch[:, e], 256) for e in range(EMBEDDING)], axis=1)
        d_embedding[0] = 0
        return [
            d_embedding, d_filters, d_pooled.sum(0), pooled.T @ d_before, d_before.sum(0), hidden.T @ d_judged, d_judged.sum(0),
        ]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    rows: int = SAMPLE_ROWS, epochs: int = 12,
) -> QualityNetwork:
    """Learn from about ``rows`` documents of ``docs`` whose ``label`` is 1 (good) or 0.

    All of their texts is read, chunk by chunk. Without labels the network judges by its random first weights.
    """
    sample = labelled_sample(docs.select(key, F.col(text).alias("text")), labels, key, F.col(label).cast("int"), rows)

    found = sample.select("text", "label").toArrow()
    good = (found.column("label").to_numpy() > 0).astype(np.float32)
    return _fit(found.column("text").combine_chunks(), good, epochs)


def _fit(found: pa.Array, good: np.ndarray, epochs: int, rate: float = 0.004, texts: int = 64) -> QualityNetwork:
    network = QualityNetwork()
    draw = np.random.default_rng(3)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    step, steps = 0, max(1, epochs * -(-len(found) // texts))
    for _ in range(epochs):
        order = draw.permutation(len(found))
        for a in range(0, len(order), texts):
            chosen = order[a : a + texts]
            raw, offsets = utf8(found.take(pa.array(chosen)))
            starts, owner = _chunks(raw, offsets)
            slopes = network.slopes(_cut(raw, offsets, starts, owner), owner, good[chosen])
            step += 1
            size = rate * (1 - step / (steps + 1))
            for w, g, (mean, square) in zip(network.weights(), slopes, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def judge_quality(docs: DataFrame, network: QualityNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is good.

    All of every text is read. A null or empty text is judged as a chunk of
    nothing. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema, StructField("score", DoubleType())])
    kind = to_arrow_schema(schema).types[-1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, text):
            raw, offsets = utf8(run.column(text))
            starts, owner = _chunks(raw, offsets)
            total = np.zeros(run.num_rows)
            for a in range(0, len(starts), BATCH):
                part = owner[a : a + BATCH]
                total += np.bincount(part, network.judge(_cut(raw, offsets, starts[a : a + BATCH], part)), run.num_rows)
            score = _chance(total / np.bincount(owner, minlength=run.num_rows))
            yield pa.RecordBatch.from_arrays([*run.columns, pa.array(score, kind)], names=schema.names)

    return docs.mapInArrow(judge, schema)
