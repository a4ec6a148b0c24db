"""The manifest against a plain recursive version, on small made-up rows."""

import hashlib

import pytest

from courtside.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for each leaf its siblings from the bottom up."""
    level, proofs, above = leaves, [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + 16, len(level))) for k in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in above[k]:
                    proofs[leaf] += [level[j] for j in run if j != k]
        above = [[leaf for k in run for leaf in above[k]] for run in runs]
        level = [digest(*[level[k] for k in run]) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    """doc_id -> (leaf, group digest, root, digest of the proof)."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for group in groups:
        held = sorted((r[0], leaf(r)) for r in rows if r[1] == group)
        trees.append((held, *plain_tree([h for _, h in held])))
    root, upper = plain_tree([top for _, top, _ in trees])
    return sorted((i, h, top, root, digest(*proof, *above)) for (held, top, proofs), above in zip(trees, upper)
                  for (i, h), proof in zip(held, proofs))


def write(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, path string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 16, "": 1, "b": 2}, {"only": 1}, {"only": 33},
                                   {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_manifest_equals_plain_tree(spark, tmp_path, sizes):
    rows = [(1000 * g + 7 * k, source, None if k % 5 == 0 else "en", k, None if k % 11 == 3 else f"Text é {k}" if k % 2 else "text")
            for g, (source, size) in enumerate(sizes.items()) for k in range(size)]
    got = merkle.document_manifest(spark, write(spark, tmp_path, [(*r, "own") for r in rows])).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == plain_manifest(rows)
    import zlib
    changed = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] and r[4] != r[4].lower()}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark, tmp_path):
    rows = [(1, "a", "en", 1, "same", "own")] * 40 + [(None, "a", None, None, None, "own")]
    got = merkle.document_manifest(spark, write(spark, tmp_path, rows)).collect()
    assert len(got) == 41 and len({r["root"] for r in got}) == 1 and all(r["verified"] for r in got)


def test_no_rows_have_no_root(spark, tmp_path):
    assert merkle.document_manifest(spark, write(spark, tmp_path, [])).collect() == []


def test_long_text_is_hashed_whole(spark, tmp_path):
    long = "word " * 400_000
    rows = [(1, "a", "en", 1, long + "x"), (2, "a", "en", 1, long + "y")]
    got = merkle.document_manifest(spark, write(spark, tmp_path, [(*r, "own") for r in rows])).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == plain_manifest(rows)
