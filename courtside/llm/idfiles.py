"""Writing a corpus as files of range-coded token ids, and reading them back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from courtside.llm import rangecoder
from courtside.llm.bpe import read_tokenizer
from courtside.llm.bytetokens import ByteTokenizer
from courtside.llm.tables import long_texts, read_table
from courtside.llm.wordsplit import text_chunks
from courtside.session import run_folder, shuffle_partitions

END_ID = 2
SEGMENT_IDS = 4_000_000
SCHEMA = "part int, segment int, first_id long, doc_ids array<long>, lengths array<long>, ids binary"


def write_ids(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``doc_id``.

    Each file holds segments: whole documents of about four million ids, with the documents' ids and lengths beside one
    range-coded frame.  ``end_id`` follows each document; a null text has only that.  Rows without an id come first,
    and repeated rows are written repeatedly.  A document longer than a segment gets one of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_json))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, first_id = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def segment() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "segment": [number], "first_id": [first_id], "doc_ids": [doc_ids],
                                 "lengths": [lengths], "ids": [rangecoder.encode(np.concatenate(ids))]})

        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            for start, end in text_chunks(texts, 4_000_000):
                flat, firsts = shared.value.encode(texts[start:end])
                ids.append(np.insert(flat, firsts[1:], end_id))
                doc_ids += [None if n is None else int(n) for n in names[start:end]]
                lengths += (np.diff(firsts) + 1).tolist()
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, first_id = number + 1, first_id + held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if doc_ids:
            yield segment()

    (long_texts(docs, 2000).select("doc_id", F.col("text").cast("string").alias("text"))
     .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(segments, SCHEMA).write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files of ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids before the document in the whole corpus, and ``ids`` are packed as little-endian
    unsigned 32-bit integers.  To find it, one number per file is summed up and broadcast.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("part_ids"))
    before = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, lengths = rangecoder.decode(row.ids), np.asarray(row.lengths, dtype=np.int64)
                ends = np.cumsum(lengths)
                for start in range(0, len(ends), 1000):
                    some = slice(start, start + 1000)
                    yield pd.DataFrame({
                        "part": row.part, "doc_id": pd.array(row.doc_ids[some], dtype="Int64"),
                        "at": row.first_id + ends[some] - lengths[some], "n_tokens": lengths[some],
                        "ids": [ids[b - n:b].tobytes() for b, n in zip(ends[some], lengths[some], strict=True)]})

    found = files.mapInPandas(documents, "part int, doc_id long, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to the shared folder and describe each document as it is read back."""
    path = run_folder(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), read_tokenizer(), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
