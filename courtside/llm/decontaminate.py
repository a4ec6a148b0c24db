"""Finding benchmark items in documents, also where their numbers, names or units were exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, stored

WINDOW_WORDS = 5
MIN_SHARE = 0.8
MIN_LITERAL_WORDS = 3
CLAUSE_ENDS = r"[.!?:;\n\r\u3002\uFF01\uFF1F]+"
#: Thai, Lao, Burmese, Khmer, kana and Han, which are written without spaces.  Ranges are much faster than script names.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "yards", "miles", "mg", "g", "kg", "lb", "lbs", "pounds",
         "tons", "ml", "l", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months",
         "years", "percent", "dollars", "cents", "euros", "degrees"]


def words_of(text: Column) -> Column:
    """Words and numbers of a text, without punctuation; none for a null text.

    Where words are written without spaces, each character is one.
    """
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")),
                                F.lit(rf"([\p{{L}}&&[^{UNSPACED}]][\p{{L}}\p{{M}}&&[^{UNSPACED}]]*|\p{{L}}\p{{M}}*"
                                      r"|\p{N}+(?:[.,]\p{N}+)*)"), 1)


def template_word(word: Column) -> Column:
    """The word, or a placeholder for its kind: a number, a unit, or a name (any word with a capital)."""
    return (F.when(word.between("0", "9~"), "<number>").when(word.isin(UNITS), "<unit>")
            .when(F.lower(word) != word, "<name>").otherwise(word))


def folded(word: Column) -> Column:
    """The word in lower case, with ss for ß, whose capitals are SS."""
    return F.replace(F.lower(word), F.lit("ß"), F.lit("ss"))


def reading_of(word: Column, reading: Column | int) -> Column:
    """The word as written in reading 0, and without its case in reading 1, which has no names."""
    return F.when(F.lit(reading) == 0, word).otherwise(folded(word))


def word_hashes(words: str, reading: int) -> Column:
    """A hash of each template word of the array column ``words``."""
    read = F.transform(F.col(words), folded) if reading else F.col(words)
    return F.transform(read, lambda w: F.xxhash64(template_word(w)))


def template_windows(words: str, reading: int, size: int = WINDOW_WORDS) -> Column:
    """A hash of each run of ``size`` template words in the array column ``words``."""
    hashed = word_hashes(words, reading)
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    bound = F.transform(F.array(F.struct(hashed.alias("h"), starts.alias("s"))), lambda x: F.transform(
        x["s"], lambda k: F.xxhash64(*[F.get(x["h"], k + n) for n in range(size)])))
    return F.get(bound, F.lit(0))


def plain_windows(words: str, size: Column | int) -> Column:
    """A hash of each run of ``size`` words in the array column ``words``, without placeholders or regard to case."""
    size = F.lit(size)
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    bound = F.transform(F.array(F.transform(F.col(words), folded)), lambda x: F.transform(
        starts, lambda k: F.xxhash64(F.slice(x, k + 1, size))))
    return F.get(bound, F.lit(0))


def item_windows(items: DataFrame) -> DataFrame:
    """The windows to search items by: ``item_id``, ``reading``, ``item_at``, ``window`` and its ``size``.

    Items that have no window with enough literal words are read without placeholders, as reading 2.  The window of
    an item under five words is the whole item; it is met by whole clauses only.
    """
    def searched(reading: int) -> DataFrame:
        literal = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, WINDOW_WORDS),
                                  lambda w: template_word(reading_of(w, reading)) == reading_of(w, reading)))
        return (items.select("item_id", "item_words", F.posexplode(template_windows("item_words", reading))
                             .alias("item_at", "window")).where(literal >= MIN_LITERAL_WORDS)
                .select("item_id", F.lit(reading).alias("reading"), "item_at", "window", F.lit(WINDOW_WORDS).alias("size")))

    templates = searched(0).unionByName(searched(1))
    size = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    others = (items.where(F.size("item_words") > 0).join(templates.select("item_id").distinct(), "item_id", "left_anti")
              .select("item_id", F.lit(2).alias("reading"), size.alias("size"),
                      F.posexplode(plain_windows("item_words", size)).alias("item_at", "window")))
    return templates.unionByName(others)


def document_windows(texts: DataFrame, plain: bool) -> DataFrame:
    """The windows of documents in their readings, each once a place: ``doc_id``, ``doc_at``, ``window`` and ``theirs``.

    Windows without placeholders are added if ``plain`` is set.  ``theirs`` has a hash of each of the
    window's words without its case, so later steps need no text.
    """
    fields = [f"word_{n}" for n in range(WINDOW_WORDS)]
    struct = f"array<struct<{', '.join(f'{f}: long' for f in fields)}>>"

    def beside(hashes: Column) -> Column:
        """For every place, the hashes from there on: shifted copies of the array beside each other."""
        return F.get(F.transform(F.array(hashes), lambda h: F.arrays_zip(
            *[F.slice(h, n + 1, F.size(h)) for n in range(WINDOW_WORDS)]).cast(struct)), F.lit(0))

    hashes = {"written": word_hashes("words", 0), "folded": word_hashes("words", 1),
              "theirs": F.transform("words", lambda w: F.xxhash64(folded(w)))}
    columns = [beside(h).alias(name) for name, h in hashes.items()]
    windows = [F.xxhash64(*[f"place.{name}.{f}" for f in fields]) for name in ("written", "folded")]
    if plain:
        columns.append(plain_windows("words", WINDOW_WORDS).alias("plain"))
        windows.append(F.col("place.plain"))
    return (texts.select("doc_id", F.posexplode(F.arrays_zip(*columns)).alias("doc_at", "place"))
            .where(f"place.theirs.{fields[-1]} is not null")
            .select("doc_id", "doc_at", F.array(*[f"place.theirs.{f}" for f in fields]).alias("theirs"),
                    F.explode(F.array_distinct(F.array(*windows))).alias("window")))


def document_clauses(docs: DataFrame) -> DataFrame:
    """The clauses of documents in the columns of :func:`document_windows`, to find items of a few words by.

    A clause is what stands between line breaks or marks such as a full stop, a question mark or a colon.
    """
    clauses = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), CLAUSE_ENDS)
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(clauses).alias("doc_at", "clause")).select(
        "doc_id", "doc_at", F.lit(None).cast("array<long>").alias("theirs"),
        F.xxhash64(F.transform(words_of(F.col("clause")), folded)).alias("window"))


def occurrences(places: DataFrame) -> DataFrame:
    """``places`` with the column ``occurrence``: which of an item's matches in a document belong together.

    Within one copy of an item, ``doc_at - item_at`` changes only by the words that were added or left out.  The
    matches are grouped at its steps of more than four words, at those of more than half the item, and all together,
    so each match is in three occurrences.  The first tells copies that follow each other apart, even of items that
    repeat themselves; the others allow for longer additions.
    """
    along = Window.partitionBy("doc_id", "item_id", "reading").orderBy("shift")
    stepped = (places.withColumn("shift", F.col("doc_at") - F.col("item_at"))
               .withColumn("step", F.col("shift") - F.lag("shift").over(along)))
    run = lambda reach: F.sum(F.when(F.col("step") > reach, 1).otherwise(0)).over(along)
    return (stepped.withColumn("runs", F.array(run(F.lit(WINDOW_WORDS - 1)), run(F.col("item_length") / 2), F.lit(0).cast("long")))
            .withColumn("occurrence", F.explode(F.transform("runs", lambda r, k: F.struct(k.alias("reach"), r.alias("run")))))
            .drop("shift", "step", "runs"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items that stand in documents: one row per ``doc_id`` and ``item_id``.

    Both texts are reduced to templates in which numbers, names and units are placeholders, and their windows
    of five template words are joined.  An item is found if in one of its occurrences at least ``min_share`` of its
    windows are met and its slots are filled consistently: of the places where one of the item's values was
    replaced, at least ``min_share`` carry that value's most frequent replacement.  So a document may hold the same
    item several times with different values.

    Names are told by their capitals, so copies in lower case or in capitals have other templates.  Items are
    therefore searched in a second reading too, in lower case and with placeholders for numbers and units only,
    and are found if either reading finds them.

    ``share`` is the share of windows found, ``slot_share`` that of consistent slots (1 without slots), and
    ``reworded`` tells whether any slot has another value than in the item, apart from case; all three
    describe the occurrence closest to the item.  Windows with fewer than three literal words are too common to search by.
    Items with no other windows are searched by their words as they are; an item under five words must be a clause of its
    own, so that common words don't count as a leak.  Null texts, texts without words, and rows without an id find nothing.  Repeated documents give one row for each item.
    """
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).where("item_id is not null")
             .dropDuplicates(["item_id"]))
    windows = stored(item_windows(items), "item-windows")
    sizes = windows.groupBy("item_id", "reading").agg(
        F.count("*").alias("item_windows"), (F.max("item_at") + WINDOW_WORDS).alias("item_length"))
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words")).where("doc_id is not null")
    place = ["doc_id", "item_id", "reading", "item_at", "doc_at", "theirs"]
    long = windows.where(F.col("size") == WINDOW_WORDS)
    met = document_windows(texts, not long.where("reading = 2").isEmpty()).join(long, "window").select(*place)
    short = windows.where(F.col("size") < WINDOW_WORDS)
    if not short.isEmpty():
        met = met.unionByName(document_clauses(docs).join(short, "window").select(*place))

    def well_met(places: DataFrame, *match: str) -> DataFrame:
        return (places.groupBy(*match).agg(F.collect_set(F.struct("item_at", "doc_at", "theirs")).alias("met"))
                .join(sizes, ["item_id", "reading"])
                .withColumn("share", F.size(F.array_distinct("met.item_at")) / F.col("item_windows"))
                .where(F.col("share") >= min_share))

    match = ["doc_id", "item_id", "reading", "occurrence"]
    places = well_met(met, *match[:3]).select(*match[:3], "item_length", F.inline("met"))
    found = stored(well_met(occurrences(places), *match).select(*match, "share", "met"), "found-items")

    steps = F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1))
    pairs = F.flatten(F.transform("met", lambda m: F.transform(steps, lambda k: F.struct(
        (m["item_at"] + k).alias("item_at"), (m["doc_at"] + k).alias("doc_at"),
        reading_of(F.get("item_words", m["item_at"] + k), F.col("reading")).alias("ours"), F.get(m["theirs"], k).alias("theirs")))))
    slots = (found.join(items, "item_id")
             .select(*match, F.explode(F.array_distinct(F.filter(
                 pairs, lambda p: (F.col("reading") < 2) & (template_word(p["ours"]) != p["ours"])))).alias("slot"))
             .groupBy(*match, F.xxhash64(folded(F.col("slot.ours"))).alias("ours"), "slot.theirs").agg(F.count("*").alias("places"))
             .groupBy(*match, "ours")
             .agg(F.max("places").alias("agreeing"), F.sum("places").alias("places"),
                  F.max_by("theirs", F.struct("places", F.col("theirs") == F.col("ours"), "theirs")).alias("value"))
             .groupBy(*match)
             .agg((F.sum("agreeing") / F.sum("places")).alias("slot_share"),
                  F.max(F.col("value") != F.col("ours")).alias("reworded")))
    told = (found.select(*match, "share").join(slots, match, "left")
            .select(*match, "share", F.coalesce("slot_share", F.lit(1.0)).alias("slot_share"),
                    F.coalesce("reworded", F.lit(False)).alias("reworded"))
            .where(F.col("slot_share") >= min_share))
    closest = F.max_by(F.struct("share", "slot_share", "reworded"), F.struct("share", -F.col("reading"), ~F.col("reworded"), "slot_share"))
    return told.groupBy("doc_id", "item_id").agg(closest.alias("closest")).select("doc_id", "item_id", "closest.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in a document of ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which an item of ``benchmark`` stands."""
    leaked = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
