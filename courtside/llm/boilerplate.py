"""Quality rules on lines: a conditional random field tells content from boilerplate, and a text needs enough content."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.quality import is_held_out
from courtside.llm.tables import long_texts, read_table
from courtside.llm.wordsplit import text_chunks

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2
LEAST_CONTENT = 0.5
#: Bounds of what is learned from: labelled documents, and pieces of their lines with the length of a piece.
LABELLED, PIECES, PIECE_LINES = 4000, 4000, 32

_FACTORS = np.random.default_rng(12).integers(1, 2**63, size=WINDOW_WORDS + 1, dtype=np.uint64) | np.uint64(1)
SPACE, SMALL, CAPITAL, DIGIT, SYMBOL, MARK = range(6)


def _byte_kinds() -> np.ndarray:
    """The kind of every byte.  Bytes outside ASCII count as small letters."""
    kinds = np.full(256, MARK, dtype=np.uint8)
    kinds[[*range(9, 14), 32]] = SPACE
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = SMALL, CAPITAL, DIGIT, SMALL
    kinds[list(SYMBOLS)] = SYMBOL
    return kinds


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class LineScan:
    """The lines of a batch of texts: counts for each text, and for each line with a word the features to judge it by.

    Words are runs of anything but ASCII white space.  Lines end at line feeds.
    """

    FEATURES = ["always", "length", "symbols", "capitals", "digits", "marks", "wordless", "word_length", "sentence",
                "repeated", "duplicate", "first"]

    def __init__(self, texts: Sequence[str | None]):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        size = len(encoded)
        data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        kinds = _byte_kinds()[data]
        text_ends = np.cumsum([len(e) + 1 for e in encoded]) if size else np.zeros(0, dtype=int)
        in_word = np.concatenate([[False], kinds != SPACE])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2], edges[1::2]
        text_of = np.searchsorted(text_ends, starts, side="right")
        breaks = np.flatnonzero(data == 10)
        line_of = np.searchsorted(breaks, starts)
        per_text = lambda where, weights=None: np.bincount(where, weights, minlength=size).astype(np.int64)[:size]

        characters = (kinds != SPACE) & ((data & 0xC0) != 0x80)
        self.n_words = per_text(text_of)
        repeated = self._repeated(data, kinds, starts, ends, text_of)
        self.n_repeat_words = per_text(text_of, repeated)
        per_word = lambda flags: np.add.reduceat(flags, starts, dtype=np.int32) if len(starts) else np.zeros(0, dtype=np.int32)
        word_chars, symbols = per_word(characters), per_word(kinds == SYMBOL)
        self.word_chars, self.n_symbols = per_text(text_of, word_chars), per_text(text_of, symbols)

        self.lines, first_word = np.unique(line_of, return_index=True)
        self.text_of_line = text_of[first_word]
        cuts = np.concatenate([[0], breaks + 1]).astype(np.int32)
        same = pa.BinaryArray.from_buffers(pa.binary(), len(breaks), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        key = same.dictionary_encode().indices.to_numpy()[self.lines] + self.text_of_line * np.int64(len(breaks) + 1)
        duplicate = np.ones(len(key), dtype=bool)
        duplicate[np.unique(key, return_index=True)[1]] = False
        self.n_dup_lines = per_text(self.text_of_line, duplicate)

        def per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_word, dtype=np.float64) if len(first_word) else np.zeros(0)

        self.line_words = per_line(np.ones(len(starts)))
        chars, capitals, small = per_line(word_chars), per_line(per_word(kinds == CAPITAL)), per_line(per_word(kinds == SMALL))
        last_byte = data[ends[np.append(first_word[1:], len(ends))[:len(first_word)] - 1] - 1] if len(ends) else data[:0]
        first_line = np.diff(self.text_of_line, prepend=-1) != 0
        self.features = np.column_stack([
            np.ones(len(chars)), np.minimum(np.log1p(self.line_words) / 5, 1), per_line(symbols) / np.maximum(chars, 1),
            capitals / np.maximum(capitals + small, 1), per_line(per_word(kinds == DIGIT)) / np.maximum(chars, 1),
            per_line(per_word(kinds == MARK)) / np.maximum(chars, 1),
            per_line(per_word((kinds == SMALL) | (kinds == CAPITAL) | (kinds == DIGIT)) == 0) / np.maximum(self.line_words, 1),
            np.minimum(chars / np.maximum(self.line_words, 1) / 20, 1), np.isin(last_byte, list(b".?!")),
            per_line(repeated) / np.maximum(self.line_words, 1), duplicate, first_line]).astype(np.float64)
        #: Where each text's lines start in the arrays of lines, and one more at the end.
        self.firsts = np.searchsorted(self.text_of_line, np.arange(size + 1))
        #: The number of each line within its text, from 0.
        text_start = np.concatenate([[0], np.searchsorted(breaks, text_ends[:-1])]) if size else breaks
        self.numbers = self.lines - text_start[self.text_of_line]

    @staticmethod
    def _repeated(data: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Which words stand in a window of words that its text has twice or more; windows are told by 64-bit hashes."""
        covered = np.zeros(len(starts) + 1, dtype=np.int32)
        if len(starts) < WINDOW_WORDS:
            return covered[:-1] > 0
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kinds != SPACE])])
        numbers = _mixed(words.dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1))
        count = len(starts) - WINDOW_WORDS + 1
        window = text_of[:count].astype(np.uint64) * _FACTORS[-1]
        for k in range(WINDOW_WORDS):
            window += numbers[k:k + count] * _FACTORS[k]
        window = _mixed(window)
        whole = text_of[:count] == text_of[WINDOW_WORDS - 1:]
        ordered = np.sort(window[whole])
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            found = np.flatnonzero(whole & (again[np.minimum(np.searchsorted(again, window), len(again) - 1)] == window))
            np.add.at(covered, found, 1)
            np.add.at(covered, np.minimum(found + WINDOW_WORDS, len(starts)), -1)
        return np.cumsum(covered[:-1]) > 0


@dataclass
class LineField:
    """A linear-chain conditional random field over lines with two labels: 0 is boilerplate, 1 is content.

    ``weights`` score a line's features for content against boilerplate, and ``steps[i, j]`` scores label j after i.
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(LineScan.FEATURES)))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a text's lines, by the Viterbi algorithm; ties count as content."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        poor = good = 0.0
        from_good: list[tuple[bool, bool]] = []
        for score in (features @ self.weights).tolist():
            from_good.append((good + s10 >= poor + s00, good + s11 >= poor + s01))
            poor, good = max(poor + s00, good + s10), max(poor + s01, good + s11) + score
        labels = np.zeros(len(from_good), dtype=bool)
        now = good >= poor
        for k in range(len(labels) - 1, -1, -1):
            labels[k] = now
            now = from_good[k][now]
        return labels

    def learn(self, features: np.ndarray, labels: np.ndarray, used: np.ndarray, rounds: int = 200) -> None:
        """Raise the likelihood of ``labels`` (pieces by lines) by gradient steps; ``used`` tells lines from padding."""
        spread = features[used].std(axis=0)
        spread[spread == 0] = 1
        scaled, width = features / spread, features.shape[2]
        both = used[:, 1:]
        seen = np.array([[(both & (labels[:, :-1] == i) & (labels[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
        at, slopes, squares = np.concatenate([self.weights * spread, self.steps.ravel()]), 0.0, 0.0
        for turn in range(1, rounds + 1):
            content, steps = self._expected(scaled @ at[:width], at[width:].reshape(2, 2), used)
            slope = np.concatenate([((labels - content) * used).ravel() @ scaled.reshape(-1, width), (seen - steps).ravel()])
            slope = slope / max(used.sum(), 1) - 1e-5 * at
            slopes, squares = 0.9 * slopes + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
            at = at + 0.2 * (slopes / (1 - 0.9**turn)) / (np.sqrt(squares / (1 - 0.99**turn)) + 1e-8)
        self.weights, self.steps = at[:width] / spread, at[width:].reshape(2, 2)

    @staticmethod
    def _expected(scores: np.ndarray, steps: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of content for each line and the expected number of steps, by the forward-backward algorithm."""
        good = 1 / (1 + np.exp(-np.clip(scores.T, -50, 50)))
        used, (s00, s01, s10, s11) = used.T, np.exp(np.clip(steps, -30, 30)).ravel()
        # The share of content among the ways to a line, and among those from it on.
        ahead, back = good.copy(), np.full_like(good, 0.5)
        for k in range(1, len(good)):
            g, p = good[k], ahead[k - 1]
            content = ((1 - p) * s01 + p * s11) * g
            ahead[k] = content / (content + ((1 - p) * s00 + p * s10) * (1 - g))
        for k in range(len(good) - 2, -1, -1):
            to_good, to_poor = good[k + 1] * back[k + 1], (1 - good[k + 1]) * (1 - back[k + 1])
            content = s10 * to_poor + s11 * to_good
            back[k] = np.where(used[k + 1], content / (content + s00 * to_poor + s01 * to_good), 0.5)
        content = ahead * back / (ahead * back + (1 - ahead) * (1 - back))
        p, to_good, to_poor = ahead[:-1], (good * back)[1:], ((1 - good) * (1 - back))[1:]
        pairs = np.stack([(1 - p) * s00 * to_poor, (1 - p) * s01 * to_good, p * s10 * to_poor, p * s11 * to_good])
        return content.T, (pairs / pairs.sum(axis=0) * used[1:]).sum(axis=(1, 2)).reshape(2, 2)


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality", labelled: int = LABELLED, pieces: int = PIECES) -> LineField:
    """Learn the field from ``labelled`` documents at most, chosen by a hash of their id, in ``pieces`` pieces at most.

    ``labels`` has ``doc_id`` and ``label_column`` (0 or 1); of repeated ids the largest label counts.  Held-out
    documents are left out.  At first all lines take the label of their document, each as a piece of its own.  As poor
    documents also have ordinary lines, theirs are then labelled anew by what was learned, and the field is learned from
    whole pieces.  Without usable labels
    every line is content.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & ~is_held_out())
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(labelled))
    sample = (long_texts(docs).select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, label in batch.itertuples(index=False):
                found = LineScan([text]).features.astype(np.float32)
                parts = [found[k:k + PIECE_LINES].tobytes() for k in range(0, len(found), PIECE_LINES)]
                yield pd.DataFrame({"doc_id": doc_id, "piece": range(len(parts)), "label": label, "features": parts})

    rows = (sample.mapInPandas(cut, "doc_id long, piece int, label int, features binary")
            .orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "features").limit(pieces).collect())
    model = LineField()
    if not rows:
        return model
    width = len(LineScan.FEATURES)
    found = [np.frombuffer(r["features"], dtype=np.float32).reshape(-1, width) for r in rows]
    features = np.zeros((len(rows), max(map(len, found)), width))
    used = np.zeros(features.shape[:2], dtype=bool)
    for k, lines in enumerate(found):
        features[k, :len(lines)], used[k, :len(lines)] = lines, True
    good = np.array([r["label"] for r in rows], dtype=bool)[:, None]
    single = np.broadcast_to(good, used.shape)[used].astype(float)[:, None]
    model.learn(features[used][:, None], single, np.ones_like(single, dtype=bool))
    model.learn(features, (good | (features @ model.weights > 0)).astype(float), used)
    return model


JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long, "
          "boilerplate array<int>")


def judge_lines(docs: DataFrame, model: LineField, column: str = "lines") -> DataFrame:
    """``docs`` with a struct of what their lines tell; an existing ``column`` is replaced.

    It holds the text's counts of words, characters in words, symbols, lines equal to an earlier one, and words in
    repeated windows; the number of words in lines marked as content; and the numbers of the lines marked as
    boilerplate, from 0.  Lines without a word are not marked.  A null or empty text has no lines.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(JUDGED)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.tolist()
            parts = [_judge(shared.value, texts[a:b]) for a, b in text_chunks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else _judge(shared.value, [])

    return long_texts(docs).withColumn(column, judged(F.col("text").cast("string")))


def _judge(model: LineField, texts: Sequence[str | None]) -> pd.DataFrame:
    scan = LineScan(texts)
    content, poor = np.zeros(len(texts), dtype=np.int64), []
    for k, (a, b) in enumerate(zip(scan.firsts, scan.firsts[1:], strict=False)):
        labels = model.label(scan.features[a:b])
        content[k] = scan.line_words[a:b][labels].sum()
        poor.append(scan.numbers[a:b][~labels].astype(np.int32))
    return pd.DataFrame({"n_words": scan.n_words, "word_chars": scan.word_chars, "n_symbols": scan.n_symbols,
                         "n_dup_lines": scan.n_dup_lines, "n_repeat_words": scan.n_repeat_words,
                         "content_words": content, "boilerplate": pd.Series(poor, dtype=object)})


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every text of ``documents``: it must pass the base rules, and half its words must stand in content lines.

    The base rules ask for ten words, and that at most a fifth of the words stand in repeated windows.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MOST_REPEATED))
    content = F.col("content_words") >= LEAST_CONTENT * F.col("n_words")
    return (judge_lines(docs, fit(docs, read_table(spark, folder, "labels"))).select("doc_id", "lines.*")
            .select("doc_id", *counts, failed.alias("base_failed"), (~failed & content).alias("kept"), "content_words"))
