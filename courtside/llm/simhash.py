"""Near-duplicate documents by SimHash fingerprints, searched with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.buckets import Forest, candidate_pairs, compare_in_buckets
from courtside.llm.components import connected_components
from courtside.llm.tables import long_texts, read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 24


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A bit is set if more than
    half of the shingles' hashes set it.  A text with fewer words than a shingle counts as one shingle;
    one without words, or null, has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = np.frombuffer(b"".join([digest(s, seed) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``."""
    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return long_texts(docs).select(F.col(id_column).alias("doc_id"), bits(F.col(text_column).cast("string")).alias("bits"))


def pivot_fingerprints(count: int = PIVOTS) -> np.ndarray:
    """The reference fingerprints, drawn once and for all from a fixed seed."""
    return np.random.default_rng(HASH_SEED).integers(-2**63, 2**63, size=count, dtype=np.int64)


def _sections(max_bits: int) -> list[int]:
    """Masks that cut a fingerprint into ``max_bits + 2`` sections, as signed integers."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (left_id, right_id) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``distinct`` has one row (id, bits) per different fingerprint.  The distance of a fingerprint to each
    pivot is tabled by section.  Two fingerprints that differ in few bits agree fully in at least two
    sections, so their distance tables agree there: the join uses the tables of every two sections as its
    key.  Pairs whose distance to any pivot differs by more than ``max_bits`` can't be near and are
    discarded; the others are verified bit by bit.  The links are a forest with the same components as all
    near pairs, so a group of n near copies gives about n links per block and not n squared.
    """
    pivots = pivot_fingerprints()
    masks = _sections(max_bits)
    tables = distinct.select("id", "bits", *[
        F.expr(f"array({', '.join(f'cast(bit_count((bits ^ {p}L) & {_literal(m)}) as tinyint)' for p in pivots)})")
        .alias(f"section_{k}") for k, m in enumerate(masks)])
    keys = F.array(*[F.xxhash64(F.lit(100 * a + b), f"section_{a}", f"section_{b}")
                     for a, b in combinations(range(len(masks)), 2)])
    rows = tables.select("id", "bits", F.explode(keys).alias("bucket"))

    def compare(groups: pd.DataFrame) -> pd.DataFrame:
        bits = groups["bits"].to_numpy().view(np.uint64)
        distances = np.bitwise_count(bits[:, None] ^ pivots.view(np.uint64)[None, :]).astype(np.int8)
        forest = Forest(len(bits))
        for i, j in candidate_pairs(groups):
            open_ = forest.apart(i, j)
            i, j = i[open_], j[open_]
            possible = np.abs(distances[i] - distances[j]).max(axis=1, initial=0) <= max_bits
            i, j = i[possible], j[possible]
            near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
            forest.join(i[near], j[near])
        return forest.links(groups["id"].to_numpy())

    return compare_in_buckets(rows, compare, "left_id long, right_id long")


def _literal(value: int) -> str:
    return f"{value}L" if value != -2**63 else "(-9223372036854775807L - 1L)"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints with at most
    ``max_bits`` differing bits.  Equal fingerprints are collapsed before the search.  Null and empty texts
    share fingerprint zero and are linked like others.  Repeated rows each get their result.  A row without
    an id takes part but names no component; if all rows of a component lack one, its id is null.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    components = connected_components(near_fingerprints(distinct.where("id is not null"), max_bits))
    reached = (distinct.join(components, "id", "left")
               .select("bits", F.coalesce("component_id", "id").alias("component_id")))
    return prints.join(reached, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows without an id are kept, since no other row can stand for them by name.
    """
    copies = (near_duplicates(docs).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("copy_id")).distinct())
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
