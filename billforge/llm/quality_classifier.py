"""Document grades by ordinal regression on hashed text.

A cumulative-link model has one weight for each hashed text feature, shared by
all grades, and one threshold between each grade and the next:
P(grade > j) = logistic(score - threshold[j]). It gives an expected grade to
rank documents by and tail probabilities to select them with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import textbatch
from billforge.llm.sampling import labelled_documents

#: Weights are shared by features with the same hash of this many bits.
BITS = 18
#: About as many labelled documents are used for training, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: A document is kept if its grade is the highest with at least this probability.
KEEP = 0.5
#: Texts become features up to this many bytes at a time. Each byte takes eight in several arrays,
#: which then stay in a core's cache; with 1 MB at a time, tasks side by side wait for memory.
GROUP_BYTES = 1 << 17

_SAME = np.uint64(0xA24BAED4963EE407)
_HEAD = np.uint64(0xC2B2AE3D27D4EB4F)
_TAIL = np.uint64(0x9FB21C651E98DF25)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """One row for each score: the probability of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hashed feature and value (1 + log of the count), sorted by text.

    Features are the words, their first four and five bytes (which inflected
    forms share), their last two bytes (which show attached symbols), and words
    that repeat the word before.
    """
    start, end, owner = textbatch.words(data, offsets)
    if not len(start):
        return owner, owner, np.zeros(0)
    prefix = textbatch.prefix_hash(data)
    word = textbatch.span_hash(prefix, start, end)
    tail = textbatch.span_hash(prefix, np.maximum(start, end - 2), end) ^ _TAIL
    long = [np.flatnonzero(end - start > n) for n in (4, 5)]
    heads = [textbatch.span_hash(prefix, start[at], start[at] + n) ^ _HEAD for at, n in zip(long, (4, 5), strict=True)]
    again = np.flatnonzero((word[1:] == word[:-1]) & (owner[1:] == owner[:-1]))
    feature = np.concatenate((word, textbatch.mix(tail), *map(textbatch.mix, heads), np.full(len(again), _SAME)))
    whose = np.concatenate((owner, owner, *(owner[at] for at in long), owner[again]))
    key = (whose.astype(np.int64) << BITS) | (feature >> np.uint64(64 - BITS)).astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    return key >> BITS, key & ((1 << BITS) - 1), 1 + np.log(count)


def fit_ordinal(
    rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, passes: int = 6,
    rate: float = 0.07, sparsity: float = 1.0, seed: int = 7,
) -> OrdinalModel:
    """Fit weights and thresholds one example at a time.

    `rows` holds feature numbers and values. Each weight has its own step
    size and stays zero until its evidence exceeds `sparsity`, so words that
    say nothing about the grade add no noise to long texts.
    """
    size = 1 << BITS
    pull, energy = np.zeros(size), np.zeros(size)
    share = np.array([(grades > j).mean() for j in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    cut = np.log((1 - share) / share)

    def weight(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) > sparsity, -(z - np.sign(z) * sparsity) * rate / (1 + np.sqrt(energy[at])), 0.0)

    order = np.random.default_rng(seed)
    step = 0
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weight(at)
            score = float(w @ value)
            y = int(grades[i])
            upper = 1.0 if y == levels - 1 else 1 / (1 + np.exp(np.clip(score - cut[y], -50, 50)))
            lower = 0.0 if y == 0 else 1 / (1 + np.exp(np.clip(score - cut[y - 1], -50, 50)))
            slope = (1 - upper - lower) * value
            grown = np.sqrt(energy[at] + slope**2)
            pull[at] += slope - (grown - np.sqrt(energy[at])) / rate * w
            energy[at] += slope**2
            step += 1
            pace = 0.5 / np.sqrt(100 + step)
            inside = max(upper - lower, 1e-9)
            if y < levels - 1:
                cut[y] += pace * min(upper * (1 - upper) / inside, 5)
            if y > 0:
                cut[y - 1] -= pace * min(lower * (1 - lower) / inside, 5)
            cut = np.maximum.accumulate(cut)
    return OrdinalModel(weight(np.arange(size)), cut)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, grade, features and their values of every text."""
    for batch in batches:
        numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(1)], ["row", "text"])
        for row, data, offsets in textbatch.texts(iter([numbered]), GROUP_BYTES):
            owner, feature, value = text_features(data, offsets)
            edge = pa.array(np.searchsorted(owner, np.arange(len(row) + 1)), pa.int32())
            some = batch.slice(int(row[0]), len(row))
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0), some.column(2), pa.ListArray.from_arrays(edge, pa.array(feature, pa.int32())),
                    pa.ListArray.from_arrays(edge, pa.array(value.astype(np.float32))),
                ],
                ["doc_id", "grade", "feature", "value"],
            )


def _fitter(levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grades = [], []
        for batch in batches:
            grades.extend(batch.column(1).to_pylist())
            for feature, value in zip(batch.column(2), batch.column(3), strict=True):
                rows.append((feature.values.to_numpy(), value.values.to_numpy()))
        if rows:
            model = fit_ordinal(rows, np.array(grades), levels)
            used = np.flatnonzero(model.weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array([used]), pa.array([model.weights[used]]), pa.array([model.thresholds])],
                ["feature", "weight", "threshold"],
            )

    return fit


def train(docs: DataFrame, grades: DataFrame, levels: int, training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit the model on about `training_rows` of the graded documents.

    `grades` has `doc_id` and `grade`, an integer from 0 to levels - 1; rows
    with a null are left out, and of several grades of a document the lowest
    counts. Without any graded document all weights are zero. Texts become
    features where they are read; only the features of the chosen documents
    go to the one task that fits the model.
    """
    grades = grades.dropna().groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    rows = labelled_documents(docs, grades, training_rows)
    found = (
        rows.select("doc_id", "text", "grade")
        .mapInArrow(_featured, "doc_id long, grade int, feature array<int>, value array<float>")
        .repartition(1)
        .sortWithinPartitions("doc_id", "feature", "value")  # the rows' order must not change the model
        .mapInArrow(_fitter(levels), "feature array<long>, weight array<double>, threshold array<double>")
        .first()
    )
    model = OrdinalModel(np.zeros(1 << BITS, np.float32), np.zeros(levels - 1))
    if found is not None:
        model.weights[np.array(found.feature, np.int64)] = found.weight
        model.thresholds = np.array(found.threshold)
    return model


def _above(model: OrdinalModel, texts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    ids, data, offsets = texts
    owner, feature, value = text_features(data, offsets)
    return model.above(np.bincount(owner, model.weights[feature] * value, len(ids)))


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """`doc_id`, `expected_grade` and `top_probability` of every document.

    A null or empty text has the score 0, which is what the thresholds say
    about a text without known words.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in textbatch.texts(batches, GROUP_BYTES):
            above = _above(model, texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[0], pa.int64()), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                ["doc_id", "expected_grade", "top_probability"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    return docs.mapInArrow(scored, "doc_id long, expected_grade double, top_probability double")


def select_documents(docs: DataFrame, model: OrdinalModel, keep: float = KEEP) -> DataFrame:
    """The rows of `docs` whose grade is the highest with the probability `keep` at least."""
    at = docs.columns.index("text")

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = pa.array(np.arange(batch.num_rows))
            numbered = pa.RecordBatch.from_arrays([number, batch.column(at)], ["row", "text"])
            top = [_above(model, texts)[:, -1] for texts in textbatch.texts(iter([numbered]), GROUP_BYTES)]
            if top:
                yield batch.filter(pa.array(np.concatenate(top) >= keep))

    return docs.mapInArrow(selected, docs.schema)


def suitability_grades(labels: DataFrame) -> DataFrame:
    """Grades from reviewers' labels: 0 toxic, 1 of low quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when((F.col("quality") == 0) & (F.col("toxic") == 0), 1)
    return labels.select("doc_id", grade.when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade of every document and whether it is kept, by a model of the labelled ones."""
    model = train(docs, suitability_grades(labels), levels=3)
    return score(docs, model).withColumn("kept", F.col("top_probability") >= KEEP)


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grades of the table `documents`, learned from the table `labels`."""
    return grade_documents(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    )
