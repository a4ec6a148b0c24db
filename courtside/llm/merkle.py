"""A Merkle manifest of a dataset: one digest for the whole, and for every row the proof that it belongs to it.

Rows are the leaves.  The leaves of a group, such as a source, are hashed in runs of 16 neighbours up to one digest, and
the digests of all groups likewise up to the root.  Whoever keeps the root can check a single row with its proof, and
whoever keeps the digests of the groups can tell which source was changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, stored
from courtside.session import shuffle_partitions

RUN_LENGTH = 16
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A node's siblings before and after it in their run, joined; from the leaf's own level up to the root.
PATH = "array<struct<before: binary, after: binary>>"


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def run_digest(digests: Column) -> Column:
    """The digest of joined digests, which are hashed as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def place_leaves(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place``, counted from 0 within their ``tree`` by ``order``, and the tree's ``size``.

    The leaves are dealt into ranges over all trees, so a large tree is ranked by many tasks.  Only the sizes of the
    ranges are summed up, a row for each range and tree.  Leaves that tie may stand in either order.
    """
    ranges = shuffle_partitions(leaves.sparkSession)
    ranged = stored(leaves.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id()), "leaves")
    sizes = ranged.groupBy("range", "tree").agg(F.count("*").alias("held"))
    ranges_of_tree = Window.partitionBy("tree")
    known = sizes.select("range", "tree", F.sum("held").over(ranges_of_tree).alias("size"),
                         (F.sum("held").over(ranges_of_tree.orderBy("range")) - F.col("held")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order)) - 1
    placed = ranged.withColumn("within", within).join(known, ["range", "tree"]) \
        .withColumn("place", F.col("earlier") + F.col("within")).drop("range", "within", "earlier")
    return stored(placed, "placed-leaves")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests of the others in their run, joined, as ``before`` and ``after``.

    Every node computes the places of its siblings from its own slot in the run, and an equijoin on the place brings
    its digest there.  The single node of a finished tree has no run and stays out.
    """
    open_ = nodes.where("size > 1")
    first = F.col("place") - F.col("place") % RUN_LENGTH
    length = F.least(F.lit(RUN_LENGTH), F.col("size") - first)
    # A node that is alone in its run meets only itself, which adds nothing.
    sent = (open_.withColumn("shift", F.explode(F.sequence(F.least(F.lit(1), length - 1), length - 1)))
            .select("tree", (first + (F.col("place") - first + F.col("shift")) % length).alias("place"),
                    F.struct("place", "digest").alias("sibling")))
    met = open_.hint("merge").join(sent, ["tree", "place"]).groupBy("tree", "place").agg(
        *[F.first(c).alias(c) for c in nodes.columns if c not in ("tree", "place")],
        F.sort_array(F.collect_list("sibling")).alias("met"))

    def joined(keep) -> Column:
        return F.aggregate(F.filter("met", keep), F.lit(b""), lambda sum_, m: F.concat(sum_, m["digest"]))

    return met.withColumns({"before": joined(lambda m: m["place"] < F.col("place")),
                            "after": joined(lambda m: m["place"] > F.col("place"))}).drop("met")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, each node with its siblings, and the trees' tops.

    ``tops`` has one row for each tree: its ``digest``, and its ``height``, the number of levels below it.
    """
    levels, nodes, tops = [], leaves, []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if largest <= 1:
            return levels, stored(reduce(DataFrame.unionByName, tops), "tree-tops")
        levels.append(stored(with_siblings(nodes), "tree-level"))
        nodes = levels[-1].where(F.col("place") % RUN_LENGTH == 0).select(
            "tree", F.expr(f"place div {RUN_LENGTH}").alias("place"),
            F.ceil(F.col("size") / RUN_LENGTH).alias("size"), run_digest(F.concat("digest", "after")).alias("digest"))
        largest = -(-largest // RUN_LENGTH)


def hand_down(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The ``row`` and ``digest`` of all leaves, with their ``path`` and the column ``found`` of their tree's top.

    ``tops`` has ``tree``, ``height``, ``found`` and the ``path`` that leads on from the tree's top.  Both are handed
    from parents to their children, 16 at most, so the leaves of a large tree never meet at one key.
    """
    def tops_at(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), "path", "found")

    above = tops_at(len(levels))
    for height in reversed(range(len(levels))):
        own = F.array(F.struct("before", "after")).cast(PATH)
        nodes = levels[height].withColumn("parent", F.expr(f"place div {RUN_LENGTH}")).join(above.hint("merge"), ["tree", "parent"])
        if height:
            above = stored(nodes.select("tree", F.col("place").alias("parent"), F.concat(own, "path").alias("path"), "found")
                           .unionByName(tops_at(height)), "paths")
        else:
            above = nodes.select("row", "digest", F.concat(own, "path").alias("path"), "found")
    single = leaves.where("size = 1").join(tops_at(0), "tree").select("row", "digest", "path", "found")
    return above.unionByName(single) if levels else single


def manifest(rows: DataFrame, order: str, group: str, digest: str = "digest") -> DataFrame:
    """``rows`` with ``path``, ``group_digest`` and ``root``, for rows that carry their own ``digest``.

    Groups are ordered by their text in UTF-8, the null group first, and rows by the column ``order``, nulls first, and
    then by their digest.  Repeated rows are leaves of their own.  Without rows there is no root, and the result is
    empty.  Existing columns with the names of new ones are replaced.
    """
    row = F.struct(*[c for c in rows.columns if c not in ("path", "group_digest", "root")])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = place_leaves(rows.select(tree.alias("tree"), F.col(digest).alias("digest"), row.alias("row")),
                          f"row.{order}", "digest")
    levels, tops = grow(leaves)
    groups = place_leaves(tops.select(F.lit("").alias("tree"), "digest", F.struct("tree", "height").alias("row")), "row.tree")
    group_levels, root = grow(groups)
    root = root.select("tree", "height", F.array().cast(PATH).alias("path"), F.col("digest").alias("found"))
    known = stored(hand_down(groups, group_levels, root).select(
        "row.*", "path", F.struct(F.col("digest").alias("group_digest"), F.col("found").alias("root")).alias("found")), "groups")
    return hand_down(leaves, levels, known).select("row.*", "path", "found.*")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, step: run_digest(F.concat(step["before"], below, step["after"])))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    return run_digest(F.aggregate(path, F.lit(b""), lambda sum_, step: F.concat(sum_, step["before"], step["after"])))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents`` by source, tried out on texts that were changed.

    For a fifth of the documents, chosen by their id, the capitals A to Z of the text are put in lower case.  Then each
    document's digest is computed again and folded along its old path.  ``verified`` tells whether that gives the root:
    it fails exactly where a text had capitals to lose.
    """
    docs = read_table(spark, folder, "documents").select(*DOCUMENT_COLUMNS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    others = [F.col(c) for c in DOCUMENT_COLUMNS if c != "text"]
    rows = docs.select(
        "doc_id", "source", row_digest([*others, F.col("text")]).alias("digest"),
        F.when(changed, row_digest([*others, F.translate("text", CAPITALS, CAPITALS.lower())])).alias("changed_digest"))
    found = manifest(rows, "doc_id", "source").withColumn(
        "folded", folded(F.coalesce("changed_digest", "digest"), F.col("path")))
    text = lambda column: F.lower(F.hex(column))
    return found.select(
        "doc_id", text("digest").alias("leaf"), text("group_digest").alias("subroot"), text("root").alias("root"),
        text(proof_digest(F.col("path"))).alias("proof_sha256"), text("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"))
