"""Removing paragraphs and passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.buckets import Forest, candidate_pairs, compare_in_buckets
from courtside.llm.components import connected_components
from courtside.llm.tables import long_texts, read_table, stored
from courtside.llm.wordsplit import text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A repeated passage is cut from this many words on, or if it is the whole text.
PASSAGE_WORDS = 20
WINDOW_WORDS = 24
ANCHOR_REACH = 4
#: Bands of MinHash values.  Paragraphs of similarity 0.8 share one of them with a chance of 99.7 %.
BANDS, BAND_ROWS = 8, 3

_FACTORS = np.random.default_rng(5).integers(1, 2**63, size=(BANDS * BAND_ROWS + 256 + SHINGLE_WORDS + 1), dtype=np.uint64) | np.uint64(1)
_BYTES, _PLACES, _MINIMA = _FACTORS[:256], _FACTORS[256:256 + SHINGLE_WORDS], _FACTORS[256 + SHINGLE_WORDS + 1:]
_BASE = int(_FACTORS[256 + SHINGLE_WORDS])
_BYTES = np.concatenate([_BYTES[:65], _BYTES[97:123], _BYTES[91:]])  # A-Z count as a-z


def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(size - 1, 0), base, dtype=np.uint64))])[:size]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class WordScan:
    """The words of a batch of texts, as arrays: byte positions, line numbers and shingle hashes.

    Words are runs of anything but ASCII white space, compared without regard to the case of A-Z.
    """

    def __init__(self, texts: Sequence[str | None]):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        self.text_starts = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
        data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        word = np.concatenate([[False], ~space])
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.text_starts, self.starts, side="right") - 1
        self.line = np.cumsum(data == 10)[self.starts] if len(data) else self.starts
        inverse = pow(_BASE, -1, 1 << 64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_BASE, len(data)))])
        hashes = _mixed((sums[self.ends] - sums[self.starts]) * _powers(inverse, len(data))[self.starts])
        #: A hash of the words from each word on, as many as a shingle has; it may run into the next line.
        self.shingles = np.zeros(len(hashes), dtype=np.uint64)
        for k, factor in enumerate(_PLACES):
            self.shingles[:max(len(hashes) - k, 0)] += hashes[k:] * factor
        self.shingles = _mixed(self.shingles)

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and word after the last of each line with enough words to compare."""
        cuts = np.flatnonzero(np.diff(self.line, prepend=-1, append=-1)) if len(self.line) else self.line
        first, last = cuts[:-1], cuts[1:]
        enough = last - first >= SHINGLE_WORDS
        return first[enough], last[enough]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and word after the last of the windows that the text itself chooses.

        A window starts where a shingle's hash is the smallest within a few words, so a passage has the same
        windows wherever it stands.  Where words repeat so that such places tie, one in every window's length is
        taken.
        """
        size = len(self.shingles)
        if size < WINDOW_WORDS:
            return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
        padded = np.concatenate([np.full(ANCHOR_REACH, 2**64 - 1, dtype=np.uint64), self.shingles,
                                 np.full(ANCHOR_REACH, 2**64 - 1, dtype=np.uint64)])
        least = np.ones(size, dtype=bool)
        for k in range(1, ANCHOR_REACH + 1):
            least &= self.shingles <= padded[ANCHOR_REACH - k:][:size]
            least &= self.shingles <= padded[ANCHOR_REACH + k:][:size]
        first = np.flatnonzero(least[:size - WINDOW_WORDS + 1])
        fresh = np.diff(first, prepend=-size) > ANCHOR_REACH
        along = (first - np.maximum.accumulate(np.where(fresh, first, 0))) // WINDOW_WORDS
        first = first[fresh | (np.diff(along, prepend=0) != 0)]
        first = first[self.text[first] == self.text[first + WINDOW_WORDS - 1]]
        return first, first + WINDOW_WORDS

    def digests(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the words from ``first`` up to ``last``, from those of their shingles."""
        powers = _powers(_BASE, len(self.shingles))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.shingles * powers)])
        back = _powers(pow(_BASE, -1, 1 << 64), len(self.shingles))
        total = (sums[last - SHINGLE_WORDS + 1] - sums[first]) * back[first]
        return _mixed(total + (last - first).astype(np.uint64)).view(np.int64)

    def bands(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The MinHash bands of paragraphs, one row each."""
        edges = np.stack([first, last - SHINGLE_WORDS + 1], axis=1).ravel()
        out = np.zeros((len(first), BANDS), dtype=np.uint64)
        for k, factor in enumerate(_MINIMA):
            least = np.minimum.reduceat(_mixed(self.shingles * factor), edges)[::2] if len(first) else out[:, 0]
            out[:, k // BAND_ROWS] = _mixed(out[:, k // BAND_ROWS] * _PLACES[0] + least + np.uint64(k // BAND_ROWS))
        return out.view(np.int64)


def find_units(docs: DataFrame) -> DataFrame:
    """Paragraphs and windows of every text: ``doc_id``, bytes ``from_byte`` to ``to_byte``, ``digest``, ``bands``.

    A window has no bands.  ``from_byte`` and ``to_byte`` count from the start of the text in UTF-8.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, end in text_chunks(texts):
                words = WordScan(texts[start:end])
                for kind in ("paragraphs", "windows"):
                    first, last = getattr(words, kind)()
                    text = words.text[first]
                    yield pd.DataFrame({
                        "doc_id": ids[start:end][text], "from_byte": words.starts[first] - words.text_starts[text],
                        "to_byte": words.ends[last - 1] - words.text_starts[text], "digest": words.digests(first, last),
                        "bands": pd.Series(list(words.bands(first, last)), dtype=object) if kind == "paragraphs" else None})

    return (long_texts(docs).where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInPandas(scan, "doc_id long, from_byte int, to_byte int, digest long, bands array<long>"))


def similar_paragraphs(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Links (left_id, right_id) between digests of paragraphs whose shingles have a Jaccard similarity of 0.8.

    ``paragraphs`` has one row (digest, doc_id, from_byte, to_byte, bands) per different paragraph.  Those that
    share a band are read again from ``docs`` and compared by their whole sets of shingles.
    """
    bands = paragraphs.select("digest", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    colliding = stored(bands.join(shared, "bucket"), "shared-bands")
    wanted = stored(colliding.select("digest").distinct().join(paragraphs, "digest").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("digest", "from_byte", "to_byte")).alias("spans")), "wanted-paragraphs")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data = text.encode("utf-8", "replace")
                words = WordScan([data[s["from_byte"]:s["to_byte"]].decode() for s in spans])
                first = np.searchsorted(words.text, np.arange(len(spans) + 1))
                yield pd.DataFrame({"digest": [s["digest"] for s in spans], "shingles": [
                    np.unique(words.shingles[a:b - SHINGLE_WORDS + 1]).view(np.int64)
                    for a, b in zip(first, first[1:], strict=False)]})

    texts = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(wanted, "doc_id")
             .dropDuplicates(["doc_id"]).select("text", "spans"))
    sets = texts.mapInPandas(shingled, "digest long, shingles array<long>")

    def compare(groups: pd.DataFrame) -> pd.DataFrame:
        sets, forest = groups["shingles"].to_numpy(), Forest(len(groups))
        sizes = np.array([len(s) for s in sets])
        for i, j in candidate_pairs(groups):
            open_ = forest.apart(i, j) & (np.minimum(sizes[i], sizes[j]) >= SIMILARITY * np.maximum(sizes[i], sizes[j]))
            i, j = i[open_], j[open_]
            common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                               for a, b in zip(i, j, strict=True)], dtype=float)
            alike = common >= SIMILARITY * (sizes[i] + sizes[j] - common)
            forest.join(i[alike], j[alike])
        return forest.links(groups["id"].to_numpy())

    rows = colliding.join(sets, "digest").select("bucket", F.col("digest").alias("id"), "shingles")
    return compare_in_buckets(rows, compare, "left_id long, right_id long", block_rows=256)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What to cut from which document: ``doc_id`` and ``spans``, an array of (from_byte, to_byte, first_doc_id).

    Two units are compared.  A paragraph is a line of five words or more; paragraphs with a similarity of 0.8 form
    components.  A passage inside a line is found by its windows of 24 words, which must be equal, since a
    change inside so short a window puts it under 0.8.  Of each component, the paragraphs in the document with
    the smallest id stay, and those in other documents are cut; the same holds for equal windows.
    """
    units = stored(find_units(docs), "text-units")
    classes = stored(units.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
        F.min_by(F.struct("doc_id", "from_byte", "to_byte", "bands"), F.struct("doc_id", "from_byte")).alias("unit"))
        .where("unit.bands is not null or first_doc_id < last_doc_id"), "unit-classes")
    links = similar_paragraphs(docs, classes.where("unit.bands is not null").select("digest", "unit.*"))
    components = connected_components(links)
    joined = (components.join(classes, F.col("id") == F.col("digest")).select("component_id", "digest", "first_doc_id"))
    similar = joined.join(joined.groupBy("component_id").agg(F.min("first_doc_id").alias("kept_doc_id")), "component_id")
    kept = stored(
        classes.where("first_doc_id < last_doc_id").select("digest", F.col("first_doc_id").alias("kept_doc_id"))
        .unionByName(similar.select("digest", "kept_doc_id")).groupBy("digest")
        .agg(F.min("kept_doc_id").alias("kept_doc_id")), "repeated-units")
    return (units.select("doc_id", "from_byte", "to_byte", "digest").join(kept, "digest").where("doc_id > kept_doc_id")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                "from_byte", "to_byte", F.col("kept_doc_id").alias("first_doc_id")))).alias("spans")))


SPANS = "array<struct<from_byte: int, to_byte: int, first_doc_id: long>>"


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated paragraphs and passages cut from ``text``, plus the column ``repeats``.

    Repeats that follow each other count as one passage.  It is cut if it has 20 words or is all that the text holds, so
    a text keeps a short sentence that others have too, and a short copy of a whole text goes.  ``repeats`` lists what was
    cut: its bytes in the old text, and the document that keeps it.  It is null where nothing was.  White space around a
    cut stays on one side.  Rows with a null text or id stay as they are, and rows that share an id are treated alike.
    An existing column ``repeats`` is replaced.
    """
    spans = stored(repeated_spans(docs), "repeated-spans")

    @F.pandas_udf(f"text string, repeats {SPANS}")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        chosen = [_passages((t or "").encode("utf-8", "replace"), s) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame({"text": pd.Series([_cut(t, s) for t, s in zip(texts, chosen, strict=True)], dtype=object),
                             "repeats": pd.Series(chosen, dtype=object)})

    marked = docs.drop("repeats").join(
        spans.select(F.col("doc_id").alias("_cut_id"), F.col("spans").alias("_spans")), F.col("doc_id") == F.col("_cut_id"),
        "left").withColumn("_cut", without(F.when(F.col("_spans").isNotNull(), F.col("text").cast("string")), "_spans"))
    return marked.withColumns({"repeats": F.col("_cut.repeats"), "text": F.when(F.col("_cut.repeats").isNull(), F.col("text"))
                               .otherwise(F.col("_cut.text"))}).drop("_cut_id", "_spans", "_cut")


def _passages(data: bytes, spans) -> list[dict] | None:
    """The spans that are cut: those in runs of enough words, or that leave no other word in the text."""
    runs, end = [], -1
    for span in spans if spans is not None else []:
        if not runs or data[end:span["from_byte"]].strip():
            runs.append([])
        runs[-1].append(dict(span))
        end = max(end, span["to_byte"])
    held = [len(data[run[0]["from_byte"]:max(s["to_byte"] for s in run)].split()) for run in runs]
    whole = len(runs) == 1 and held[0] < PASSAGE_WORDS and held[0] == len(data.split())
    return [s for run, count in zip(runs, held, strict=True) if count >= PASSAGE_WORDS or whole for s in run] or None


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    data, kept, at = text.encode("utf-8", "replace"), [], 0
    for span in spans:
        if span["from_byte"] > at:
            kept.append(data[at:span["from_byte"]])
        at = max(at, span["to_byte"] + (data[span["to_byte"]:span["to_byte"] + 1].isspace()))
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns: repeats are cut, and documents of which only white space is left are dropped.

    A document that had no text before is kept.  ``n_chars``, if present, is the length of the new text.
    """
    cut = cut_repeats(docs.withColumnRenamed("repeats", "_own_repeats")).where("repeats is null or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("repeats").isNull(), F.col("n_chars"))
                             .otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return cut.drop("repeats").withColumnRenamed("_own_repeats", "repeats")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``documents`` from which something is cut, with the text that is left."""
    return (cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).where("repeats is not null")
            .select("doc_id", "text", "repeats"))
