"""Language of a text by word frequencies, backing off to character n-grams for unseen words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.quality import is_held_out
from courtside.llm.tables import long_texts, read_table, stored
from courtside.llm.wordsplit import split_words, text_chunks

UNDETERMINED = "und"
LABELLED = 1500
SPREAD = 1 << 40
TABLE_ROWS = 20_000
LONGEST_GRAM = 4


def letters_of(word: str) -> str:
    """The word in lower case, or nothing if it isn't made of letters.  An ending such as ``'s`` loses its apostrophe."""
    bare = word.strip().removeprefix("'")
    return bare.lower() if bare.isalpha() else ""


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word, whose ends are marked by a space."""
    framed = f" {word} "
    return [framed[k:k + size] for k in range(len(framed) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: one row for each known word, and one for each known n-gram."""

    languages: list[str]
    prior: np.ndarray
    word_row: dict[str, int]
    word_logs: np.ndarray
    gram_row: dict[str, int]
    gram_logs: np.ndarray

    def word_scores(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The score of each word in each language, and which words are made of letters.

        A known word has its log frequency.  Another has the mean log frequency of its longest n-grams that
        the model knows, or zero in every language if it knows none of them.
        """
        scores = np.zeros((len(words), len(self.languages)))
        lettered = np.zeros(len(words), dtype=bool)
        known, known_row, unseen, unseen_row, share = [], [], [], [], []
        for k, word in enumerate(words):
            bare = letters_of(word)
            if not bare:
                continue
            lettered[k] = True
            if (row := self.word_row.get(bare)) is not None:
                known.append(k)
                known_row.append(row)
                continue
            for size in range(LONGEST_GRAM, 0, -1):
                if rows := [r for g in grams(bare, size) if (r := self.gram_row.get(g)) is not None]:
                    unseen += [k] * len(rows)
                    unseen_row += rows
                    share += [1 / len(rows)] * len(rows)
                    break
        scores[known] = self.word_logs[known_row]
        for language in range(len(self.languages) if unseen else 0):
            scores[:, language] += np.bincount(unseen, np.multiply(self.gram_logs[unseen_row, language], share), len(words))
        return scores, lettered

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability among the model's languages."""
        names, chances = [], []
        for first, last in text_chunks(texts):
            words, firsts = split_words(texts[first:last])
            scores, lettered = self.word_scores(words.dictionary.to_pylist())
            at = words.indices.to_numpy()
            text_of, count = np.repeat(np.arange(last - first), np.diff(firsts)), last - first
            has_letters = np.bincount(text_of, lettered[at], count) > 0
            total = np.stack([np.bincount(text_of, s[at], count) for s in scores.T], axis=1) + self.prior \
                if self.languages else np.zeros((count, 1))
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            told = has_letters & bool(self.languages)
            names += [self.languages[b] if t else UNDETERMINED for b, t in zip(best, told, strict=True)]
            chances.append(np.where(told, chance, 0.0))
        return names, np.concatenate(chances) if chances else np.zeros(0)


def fit(docs: DataFrame, labelled: int = LABELLED, table_rows: int = TABLE_ROWS) -> LanguageModel:
    """Learn from the text and ``lang`` of ``labelled`` documents per language at most, chosen by a hash of their id.

    Held-out documents and null languages are left out.  How frequent a language is, is counted over all other
    documents.  The ``table_rows`` most frequent words and n-grams of each language are kept, which bounds what is
    collected and broadcast.
    """
    usable = (docs.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col("lang").cast("string").alias("language")))
    sizes = stored(usable.groupBy("language").agg(F.count(F.lit(1)).alias("documents")), "language-sizes")
    # The hash spreads ids evenly, so this bound leaves about twice the rows wanted, however many documents there are.
    spread = F.pmod(F.xxhash64("labelled_id"), F.lit(SPREAD)).alias("spread")
    likely = (usable.select("*", spread).join(sizes, "language")
              .where(F.col("spread") / SPREAD <= F.lit(2.0 * labelled + 50) / F.col("documents")))
    by_hash = Window.partitionBy("language").orderBy("spread", "labelled_id")
    sample = (likely.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= labelled)
              .select("labelled_id", "language").distinct())
    texts = (long_texts(docs).select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
             .select(F.col("text").cast("string").alias("text"), "language"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, group in batch.groupby("language"):
                for first, last in text_chunks(group["text"].tolist()):
                    words, _ = split_words(group["text"].tolist()[first:last])
                    bare = [letters_of(w) for w in words.dictionary.to_pylist()]
                    counts = np.bincount(words.indices.to_numpy(), minlength=len(bare))
                    rows = pd.DataFrame({"language": language, "word": bare, "count": counts})
                    yield rows[rows["word"] != ""]

    counts = stored(texts.mapInPandas(counted, "language string, word string, count long")
                    .groupBy("language", "word").agg(F.sum("count").alias("count")), "word-counts")
    pieces = counts.select("language", "count", F.concat(F.lit(" "), "word", F.lit(" ")).alias("framed"))
    by_size = [pieces.select("language", "count", F.explode(F.expr(
        f"transform(sequence(1, greatest(char_length(framed) - {size - 1}, 1)), k -> substring(framed, k, {size}))"))
        .alias("word")) for size in range(1, LONGEST_GRAM + 1)]
    gram_counts = by_size[0]
    for more in by_size[1:]:
        gram_counts = gram_counts.unionByName(more)
    gram_counts = (gram_counts.where("word <> ' '").groupBy("language", "word").agg(F.sum("count").alias("count")))
    languages = sorted(r[0] for r in counts.select("language").distinct().collect())
    documents = {r["language"]: r["documents"] for r in sizes.collect()}
    prior = np.log([documents[name] / sum(documents.values()) for name in languages])
    word_row, word_logs = _log_table(counts, languages, table_rows)
    gram_row, gram_logs = _log_table(gram_counts, languages, table_rows)
    return LanguageModel(languages, prior, word_row, word_logs, gram_row, gram_logs)


def _log_table(counts: DataFrame, languages: list[str], rows: int) -> tuple[dict[str, int], np.ndarray]:
    """The most frequent entries of each language, with smoothed log frequencies in all of them."""
    order = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).collect()
    row_of = {word: k for k, word in enumerate(sorted({r["word"] for r in top}))}
    table = np.full((len(row_of), len(languages)), 0.5)
    for r in top:
        table[row_of[r["word"]], languages.index(r["language"])] += r["count"]
    return row_of, np.log(table / table.sum(axis=0)) if len(table) else table


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if the model learned no
    language.  Of equally likely languages, the first in alphabetical order is taken.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, chance double")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, chances = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"language": pd.Series(names, dtype=object), "chance": chances})

    found = long_texts(docs).withColumn("lang_pred", told(F.col("text").cast("string")))
    return found.withColumns({"score": F.col("lang_pred.chance"), "lang_pred": F.col("lang_pred.language")})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model fitted on the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return identify(docs.select("doc_id", "text"), fit(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
