"""Text quality by a vote of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import long_texts, read_table, stored
from courtside.llm.wordsplit import split_words, text_chunks

LABELLED = 5000
TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
FOLDS = 3
HELD_OUT_FOLD = 1


def is_held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is set aside for evaluation and never learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def word_terms(word: str) -> tuple[str, str]:
    """The two terms of a word: what it says, and how it is written."""
    bare = word.strip()
    if not bare.isalpha():
        return bare[:8], "<signs>" if len(bare) > 1 else "<sign>"
    return bare.lower(), "<capitals>" if len(bare) > 1 and bare.isupper() else "<word>"


AGAIN, RUN = "<again>", "<run>"


def repeated(at: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words equal one of the two before them in their text, and which of these follow another such word."""
    again = np.zeros(len(at), dtype=bool)
    for back in (1, 2):
        again[back:] |= (at[back:] == at[:-back]) & (text_of[back:] == text_of[:-back])
    run = again.copy()
    run[:2] = False
    run[2:] &= again[1:-1] & again[:-2]
    return again, run


def count_terms(texts: Sequence[str | None], number_of: dict[str, int]) -> np.ndarray:
    """Term counts of each text, as an array of texts by terms; terms without a number are left out.

    Repeated words also count as the terms for repetition.
    """
    words, firsts = split_words(texts)
    terms = [word_terms(w) for w in words.dictionary.to_pylist()]
    at, size = words.indices.to_numpy(), len(number_of)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    again, run = repeated(at, text_of)
    counts = np.zeros(len(texts) * size)
    numbers = np.array([[number_of.get(t, -1) for t in pair] for pair in terms], dtype=np.int64).reshape(-1, 2)
    for number in (numbers[at, 0], numbers[at, 1], np.where(again, number_of.get(AGAIN, -1), -1),
                   np.where(run, number_of.get(RUN, -1), -1)):
        known = number >= 0
        counts += np.bincount(text_of[known] * size + number[known], minlength=len(counts))
    return counts.reshape(len(texts), size)


@dataclass
class NeighbourVote:
    """Labelled latent vectors and the way from term counts to such a vector."""

    number_of: dict[str, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.axes)

    def scores(self, texts: Sequence[str | None], block: int = 512) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by cosine similarity."""
        base = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(texts), base)
        k = min(self.neighbours, len(self.labels))
        if not k:
            return out
        for first, last in text_chunks(texts):
            places = self.place(count_terms(texts[first:last], self.number_of)).astype(np.float32)
            for start in range(0, len(places), block):
                cosines = places[start:start + block] @ self.vectors.T
                nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 4
                total = weight.sum(axis=1)
                vote = (weight * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
                rows = slice(first + start, first + start + len(cosines))
                out[rows] = np.where(total > 0, vote, base)
        return np.clip(out, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality", labelled: int = LABELLED,
        terms: int = TERMS, dimensions: int = DIMENSIONS) -> NeighbourVote:
    """Learn from ``labelled`` documents at most, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label_column`` (0 or 1).  Held-out documents and null labels are left out.
    The sample's term counts are reduced to the ``terms`` most widespread terms, and their weighted matrix to
    its ``dimensions`` leading singular vectors.  These bounds hold for whatever is collected and broadcast.
    Without usable labels every text scores 0.5.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & ~is_held_out())
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(labelled))
    sample = (long_texts(docs).select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_words([text])[0]
                named = [word_terms(w) for w in words.dictionary.to_pylist()]
                at = words.indices.to_numpy()
                found = Counter(t for k in at.tolist() for t in named[k])
                again, run = repeated(at, np.zeros(len(at)))
                found.update({AGAIN: int(again.sum()), RUN: int(run.sum())})
                found = +found
                rows.append((list(found), list(found.values())))
            yield pd.DataFrame({"label": batch["label"].to_numpy(), "terms": [r[0] for r in rows],
                                "counts": [r[1] for r in rows]})

    seen = stored(sample.mapInPandas(counted, "label int, terms array<string>, counts array<long>"), "term-counts")
    spread = (seen.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
              .orderBy(F.desc("texts"), "term").limit(terms).collect())
    number_of = {r["term"]: k for k, r in enumerate(spread)}
    known = F.broadcast(seen.sparkSession.createDataFrame(list(number_of.items()), "term string, number int"))
    cells = (seen.withColumn("text_id", F.monotonically_increasing_id())
             .select("text_id", "label", F.explode(F.arrays_zip("terms", "counts")).alias("cell"))
             .select("text_id", "label", F.col("cell.terms").alias("term"), F.col("cell.counts").alias("count"))
             .join(known, "term").groupBy("text_id", "label")
             .agg(F.collect_list("number").alias("numbers"), F.collect_list("count").alias("counts"))
             .orderBy("text_id").collect()) if number_of else []
    counts = np.zeros((len(cells), len(number_of)), dtype=np.float32)
    for row, cell in zip(counts, cells, strict=True):
        row[cell["numbers"]] = cell["counts"]
    weights = np.log((1 + len(cells)) / (1 + np.array([r["texts"] for r in spread]))) + 1
    weighted = _unit(np.log1p(counts) * weights)
    model = NeighbourVote(number_of, weights, _leading_axes(weighted, dimensions), np.zeros((0, 1)), np.zeros(0))
    if len(cells):
        model.vectors = model.place(counts).astype(np.float32)
        model.labels = np.array([c["label"] for c in cells], dtype=np.float64)
    return model


def _leading_axes(rows: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration from a fixed start."""
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], min(count, *rows.shape)))
    for _ in range(rounds if axes.size else 0):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    return axes


def score(docs: DataFrame, model: NeighbourVote, score_column: str = "score") -> DataFrame:
    """``docs`` with the probability-like score of each whole text, from 0 (poor) to 1 (good).

    Null and empty texts have no neighbours and get the share of good labels.  An existing column named
    ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def voted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return long_texts(docs).withColumn(score_column, voted(F.col("text").cast("string")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs.select("doc_id", "text"), fit(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5."""
    name = "_quality_score"
    while name in docs.columns:
        name += "_"
    return score(docs, fit(docs, labels), name).where(F.col(name) >= 0.5).drop(name)
