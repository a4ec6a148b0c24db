"""Byte-pair encoding with an automaton over tokens, and decoding from its arc labels."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import long_texts, read_table
from courtside.llm.wordsplit import split_words, text_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
START = -1
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenAutomaton:
    """A deterministic automaton that accepts exactly the token sequences that byte-pair encoding produces.

    Its states are "after token t" and its arcs are labelled with tokens.  It starts with one arc for every
    byte from every state, and each merge of u and v into w, in order of priority, adds one gadget:

    - wherever an arc u leads, an arc w now leads too, to a copy of the state that v had led to;
    - the state after u loses its arc v.

    Copies and arcs are kept as references to what they were copied from, with the time of the copy, so the
    automaton takes memory in proportion to the merges.  A removed arc is missing in a copy if it was removed
    before the copy was made.  Each word has one path whose labels spell it, and that path is its encoding.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], labels: dict[int, bytes], special: dict[str, int]):
        self.labels, self.special = labels, special
        self.removed: dict[tuple[int, int], int] = {}
        self.copied_state: dict[int, tuple[int, int]] = {}
        self.copied_arc: dict[int, tuple[int, int]] = {}
        self.token_of: dict[bytes, int] = {}
        merged = {w for _, _, w in merges}
        for token, label in labels.items():
            if token not in merged and len(label) == 1:
                self.token_of[label] = token
        for time, (u, v, w) in enumerate(merges):
            if self._has_arc(u, v):
                self.copied_state[w] = (v, time)
                self.copied_arc[w] = (u, time)
                self.token_of[labels[w]] = w
                self.removed[u, v] = time
        self.longest = max(map(len, self.token_of), default=1)
        self._arcs: dict[tuple[int, int], bool] = {}

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no arc on the way of its copies was removed in time."""
        removed = self.removed
        state_copied = NEVER
        while True:
            arc, arc_copied = token, NEVER
            while True:
                time = removed.get((state, arc))
                if time is not None and time < state_copied and time <= arc_copied:
                    return False
                if arc not in self.copied_arc:
                    break
                arc, arc_copied = self.copied_arc[arc]
            if state not in self.copied_state:
                return True
            state, state_copied = self.copied_state[state]

    @cached_property
    def encoder(self) -> WordEncoder:
        """An encoder of texts that remembers words; one per process that holds the automaton."""
        def encode_words(words: list[str]) -> list[bytes]:
            return [array("I", [self.special[w]] if w in self.special else self.encode(w.encode())).tobytes()
                    for w in words]

        return WordEncoder(encode_words, self.special)

    def encode(self, word: bytes) -> list[int]:
        """The tokens on the path that spells ``word``.

        The longest arc is tried first.  A path that can't be continued is taken back by one arc, which is
        then replaced by the next shorter one.  Only one path leads to each place in the word, so a place that
        was left once is never tried again.
        """
        token_of, arcs = self.token_of, self._arcs
        if word in token_of:
            return [token_of[word]]
        if len(arcs) > 200_000:
            arcs.clear()
        path: list[int] = []
        ends = [0]
        length = self.longest
        size = len(word)
        left: set[int] = set()
        while ends[-1] < size:
            begin, state = ends[-1], path[-1] if path else START
            for end in range(min(size, begin + length), begin, -1):
                token = token_of.get(word[begin:end])
                if token is None or end in left:
                    continue
                if (open_ := arcs.get((state, token))) is None:
                    open_ = arcs[state, token] = self._has_arc(state, token)
                if open_:
                    path.append(token)
                    ends.append(end)
                    length = self.longest
                    break
            else:
                path.pop()
                left.add(ends.pop())
                length = self.longest
        return path


def compile_automaton(tokenizer_json: str) -> TokenAutomaton:
    """The automaton of a byte-level BPE vocabulary, from the text of its ``tokenizer.json``."""
    parsed = json.loads(tokenizer_json)
    vocabulary, to_byte = parsed["model"]["vocab"], byte_characters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    labels = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items() if token not in special}
    labels |= {i: text.encode() for text, i in special.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
    return TokenAutomaton([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], labels, special)


class WordEncoder:
    """Encodes texts word by word.

    ``encode_words`` gives the tokens of each word of a list, as little-endian unsigned 32-bit integers.
    Words met before are remembered, up to ``remembered`` of them at a time.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], special: dict[str, int],
                 remembered: int = 150_000):
        self.encode_words, self.special, self.remembered = encode_words, special, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and where each text's ids start (one more at the end)."""
        words, firsts = split_words(texts, tuple(self.special))
        distinct = words.dictionary.to_pylist()
        known = self.known
        new = [w for w in distinct if w not in known]
        if len(known) + len(new) > self.remembered:
            known = {w: known[w] for w in distinct if w in known}
        known.update(zip(new, self.encode_words(new), strict=True))
        self.known = known
        each = [known[w] for w in distinct]
        lengths = np.fromiter(map(len, each), dtype=np.int64, count=len(each))
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        flat = np.frombuffer(b"".join(each), dtype=np.uint32)
        lists = pa.LargeListArray.from_arrays(pa.array(ends // 4, pa.int64()), pa.array(flat))
        taken = lists.take(words.indices)
        starts = np.concatenate([[0], np.cumsum(lengths[words.indices.to_numpy()] // 4)])
        return taken.flatten().to_numpy(), starts[firsts]


class Decoder:
    """Turns ids into text by joining the labels of their arcs."""

    def __init__(self, labels: dict[int, bytes]):
        self.labels = pa.array([labels.get(i, b"") for i in range(max(labels, default=-1) + 1)], pa.large_binary())

    def decode(self, ids: np.ndarray) -> str:
        spelled = self.labels.take(pa.array(ids))
        first, last = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[[spelled.offset, spelled.offset + len(ids)]]
        return spelled.buffers()[2][first:last].to_pybytes().decode("utf-8", "replace") if len(ids) else ""


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_json: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  A special token's string in a text becomes that token.  An existing
    column named ``ids_column`` is replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer_json))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = automaton.value.encoder
        for texts in batches:
            texts, out = texts.tolist(), []
            for first, last in text_chunks(texts):
                ids, starts = encoder.encode(texts[first:last])
                out += [ids[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False)]
            yield pd.Series(out, dtype=object)

    return long_texts(docs).withColumn(ids_column, packed(F.col(text_column).cast("string")))


def decode(encoded: DataFrame, tokenizer_json: str, ids_column: str = "token_ids",
           text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its packed ids spell; null ids spell the empty text.

    Bytes that are no valid UTF-8 become the replacement character.
    """
    labels = encoded.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer_json).labels)

    @F.pandas_udf("string")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(labels.value)
        for packed in batches:
            yield pd.Series([decoder.decode(np.frombuffer(ids or b"", dtype=np.uint32)) for ids in packed], dtype=object)

    return long_texts(encoded).withColumn(text_column, spelled(ids_column))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``; one row per document with the digests of both results."""
    tokenizer = read_tokenizer()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``token_ids`` and their number, ``n_tokens``."""
    return encode(docs, read_tokenizer()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))
