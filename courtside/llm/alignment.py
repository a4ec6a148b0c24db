"""Aligning the tokens that two tokenizers give the same text, and counting which ids stand for each other.

Both encode a text with a space before it.  Where tokens of both end at the same byte, the text is cut: the tokens
between two cuts are a group, and every token of the one tokenizer is linked with every token of the other in its group.
How many documents link two ids tells how well one can replace the other, for instance to hand a model's predictions
on to a model with another vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from courtside.llm.bpe import byte_characters, read_tokenizer
from courtside.llm.tables import long_texts, read_table, stored

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_CHARACTERS = 4_000_000
REMEMBERED = 350_000

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in slices.  No token crosses a single space before a word, so slices end there.
SLICE_CHARACTERS = 1_000_000
WORD_SPACE = re.compile(r"(?<=[^ ]) (?=\S)")

#: One row for each document; the first of a block also has the block's different pairs and how its windows use them.
BLOCK_SCHEMA = ("block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, windows binary, "
                "pairs array<long>, pair_documents array<int>, window_pairs binary, window_sizes binary")


class Aligner:
    """A byte-level tokenizer (A) and a tokenizer of pieces (B), made once in each process from their files' content."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.tokenizer_json, self.piece_model = tokenizer_json, piece_model

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def labels(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes that each id stands for, for both tokenizers.  Special tokens of A stand for nothing."""
        parsed, to_byte, pieces = json.loads(self.tokenizer_json), byte_characters(), self.pieces
        special = {t["id"] for t in parsed["added_tokens"]}
        spelled = {i: bytes(to_byte[c] for c in t) for t, i in parsed["model"]["vocab"].items() if i not in special}
        return ([spelled.get(i, b"") for i in range(max(spelled) + 1)],
                [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else
                 pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())])

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        """A.  Its ids ascend in the order of its merges."""
        ranks = {label: i for i, label in enumerate(self.labels[0]) if label}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def measures(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, each id's number of bytes, and whether it starts with a space."""
        return [(np.array([len(s) for s in labels]), np.array([s.startswith(b" ") for s in labels])) for labels in self.labels]

    @cached_property
    def lengths(self) -> tuple[list[int], list[int], list[str]]:
        """Each id's number of bytes for both tokenizers, and the ids as text."""
        a, b = ([*map(len, labels)] for labels in self.labels)
        return a, b, [*map(str, range(max(len(a), len(b))))]

    @cached_property
    def windows(self) -> dict[tuple[bytes, bytes], tuple[str, int, bytes]]:
        return {}

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of both tokenizers for a whole text, packed as unsigned 32-bit integers.

        There are none if the text is null or empty, or if the bytes of its tokens aren't those of the text.
        """
        a, b, start = [], [], 0
        while text and start < len(text):
            cut = WORD_SPACE.search(text, start + SLICE_CHARACTERS) if len(text) - start > SLICE_CHARACTERS else None
            part = text[start:cut.start() if cut else len(text)]
            found, whole = (self.tokenizer.encode_ordinary(" " + part), self.pieces.encode(part)), (" " + part).encode()
            if any(b"".join([labels[i] for i in ids]) != whole for ids, labels in zip(found, self.labels, strict=True)):
                return b"", b""
            a.append(array("I", found[0]).tobytes())
            b.append(array("I", found[1]).tobytes())
            start += len(part) + 1
        return b"".join(a), b"".join(b)

    def cut(self, ids: list[tuple[bytes, bytes]]) -> tuple[list[tuple[bytes, bytes]], np.ndarray]:
        """The windows of all texts, each as the ids of both tokenizers, and the number of windows before each text.

        A window starts where tokens of both start with a space, so both end together before it.
        """
        sides, starts = [], []
        for side, (lengths, spaced) in enumerate(self.measures):
            flat = np.frombuffer(b"".join([pair[side] for pair in ids]), dtype="<u4")
            start = np.cumsum(lengths[flat]) - lengths[flat]
            sides.append(flat.tobytes())
            starts.append((start, start[spaced[flat]]))
        anchors = np.intersect1d(starts[0][1], starts[1][1], assume_unique=True)
        cuts = [[*(4 * np.searchsorted(start, anchors)).tolist(), len(flat)] for (start, _), flat in zip(starts, sides, strict=True)]
        (a, b), (cuts_a, cuts_b) = sides, cuts
        windows = [(a[i:j], b[k:m]) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False)]
        ends = np.cumsum([0, *[len(pair[0]) for pair in ids]])
        return windows, np.searchsorted(cuts_a[:-1], ends)

    def align(self, window: tuple[bytes, bytes]) -> tuple[str, int, bytes]:
        """A window's groups as text, their number, and its links, packed as 64-bit integers: the id of A times 2^32 plus that of B."""
        found = self.windows.get(window)
        if found is None:
            found = self._align(*[memoryview(side).cast("I").tolist() for side in window])
            if len(self.windows) > REMEMBERED:
                self.windows.clear()
            if len(window[0]) < 1000:
                self.windows[window] = found
        return found

    def _align(self, a: list[int], b: list[int]) -> tuple[str, int, bytes]:
        lengths_a, lengths_b, text_of = self.lengths
        names, links, first_a, first_b, at_b, ahead = [], [], 0, 0, 0, 0
        for at_a, token in enumerate(a, 1):
            ahead += lengths_a[token]
            while ahead > 0:
                ahead -= lengths_b[b[at_b]]
                at_b += 1
            if ahead == 0:
                own, other = a[first_a:at_a], b[first_b:at_b]
                names.append(f"{','.join([text_of[x] for x in own])}|{','.join([text_of[x] for x in other])}")
                links += [(x << 32) + y for x in own for y in other]
                first_a, first_b = at_a, at_b
        return ";".join(names), len(names), array("q", links).tobytes()

    def block(self, name: str, doc_ids: pa.Array, texts: Sequence[str | None]) -> pa.RecordBatch:
        """The rows of :data:`BLOCK_SCHEMA` for some documents."""
        ids = [self.encode(t) for t in texts]
        windows, firsts = self.cut(ids)
        number: dict[tuple[bytes, bytes], int] = {}
        used = np.array([number.setdefault(w, len(number)) for w in windows], dtype=np.int32)
        aligned = [self.align(w) for w in number]
        names = [x[0] for x in aligned]
        groups, sizes = (np.array(x, dtype=np.int64) for x in ([x[1] for x in aligned], [len(x[2]) // 8 for x in aligned]))
        links = np.frombuffer(b"".join([x[2] for x in aligned]), dtype=np.int64)
        pairs, uses = np.unique(links, return_inverse=True)
        before = np.concatenate([[0], np.cumsum(sizes)])
        holding = np.zeros(len(pairs), dtype=np.int32)
        rows = []
        for (a, b), first, last in zip(ids, firsts, firsts[1:], strict=False):
            own = used[first:last]
            different = np.unique(own)
            places = np.repeat(before[different] - np.concatenate([[0], np.cumsum(sizes[different])])[:-1], sizes[different])
            holding[uses[places + np.arange(len(places))]] += 1
            digest = hashlib.sha256(";".join([names[w] for w in own.tolist()]).encode()).hexdigest() if len(own) else ""
            rows.append((len(a) // 4, len(b) // 4, int(groups[own].sum()), int(sizes[own].sum()), digest, own.tobytes()))
        once = [None] * (len(rows) - 1)
        return pa.RecordBatch.from_arrays([
            pa.array([name] * len(rows)), doc_ids,
            *[pa.array([r[k] for r in rows], kind) for k, kind in enumerate([*[pa.int64()] * 4, pa.string(), pa.binary()])],
            pa.array([pairs, *once], pa.list_(pa.int64())), pa.array([holding, *once], pa.list_(pa.int32())),
            pa.array([uses.astype(np.int32).tobytes(), *once], pa.binary()),
            pa.array([sizes.astype(np.int32).tobytes(), *once], pa.binary())],
            names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])


def aligned_blocks(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Encode and align all texts, in blocks of about four million characters; see :data:`BLOCK_SCHEMA`."""
    shared = docs.sparkSession.sparkContext.broadcast(Aligner(tokenizer_json, piece_model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            at = 0
            for row, text in enumerate(batch.column(1).to_pylist(), 1):
                texts.append(text)
                held += len(text or "")
                if held >= BLOCK_CHARACTERS:
                    ids.append(batch.column(0).slice(at, row - at))
                    yield shared.value.block(f"{part}-{number}", pa.concat_arrays(ids), texts)
                    number, ids, texts, held, at = number + 1, [], [], 0, row
            if at < len(batch):
                ids.append(batch.column(0).slice(at))
        if texts:
            yield shared.value.block(f"{part}-{number}", pa.concat_arrays(ids), texts)

    return stored(long_texts(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(aligned, BLOCK_SCHEMA), "aligned-blocks")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For every two linked ids, ``pair``, ``id_a`` and ``id_b``, the number of ``documents`` that link them.

    ``is_best`` marks the most frequent partners of ``id_a``, ties included.
    """
    each = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "pair_documents")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_documents").alias("documents"))
    id_a = F.shiftright("pair", 32)
    highest = F.max("documents").over(Window.partitionBy("id_a"))
    return counts.select("pair", id_a.alias("id_a"), F.col("pair").bitwiseAND(2**32 - 1).alias("id_b"), "documents") \
        .withColumn("is_best", F.col("documents") == highest)


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row for each row of ``docs``, telling how the tokens of its text align.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` links; ``n_best`` counts the links to a partner
    that no other exceeds in documents, and ``count_sum`` sums up the documents of all links.  ``groups_sha256`` is the
    digest of the groups as text.  A text that is null or empty, or that either tokenizer doesn't give back exactly, has no
    tokens.  Repeated rows count as documents of their own.

    The counts of all documents return to the blocks, where each different pair stands once however many texts use it.
    """
    blocks = aligned_blocks(docs, tokenizer_json, piece_model)
    own = blocks.where("pairs is not null").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("at", "pair"))
    known = own.join(pair_counts(blocks).hint("merge"), "pair").select("of_block", "at", "documents", "is_best")

    def told(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["window_sizes"].notna()].iloc[0]
        uses, sizes = (np.frombuffer(head[c], dtype=np.int32) for c in ("window_pairs", "window_sizes"))
        ends = np.cumsum(sizes, dtype=np.int64)
        order = np.argsort(counts["at"].to_numpy())
        windows = [np.frombuffer(w, dtype=np.int32) for w in rows["windows"]]
        for name, column in (("n_best", "is_best"), ("count_sum", "documents")):
            sums = np.concatenate([[0], np.cumsum(counts[column].to_numpy()[order].astype(np.int64)[uses])])
            of_window = sums[ends] - sums[ends - sizes]
            rows[name] = [int(of_window[w].sum()) for w in windows]
        return rows[result]

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    types = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in result)
    return blocks.drop("pairs", "pair_documents").groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(told, types)


def read_piece_model(folder: str | None = None, name: str = PIECE_FILE) -> bytes:
    """The content of a piece model's file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every text of ``documents``."""
    return align_tokens(read_table(spark, folder, "documents"), read_tokenizer(), read_piece_model())
