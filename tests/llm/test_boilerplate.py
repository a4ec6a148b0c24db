"""Line labelling against plain counts, all label sequences, and held-out documents."""

import itertools
import os
import re

import numpy as np
import pytest

from courtside.llm import boilerplate

# Made-up texts: null, empty, white space only, repeated lines and words, other white space, a very long one.
TEXTS = [None, "", " \n \n", "a\n\na\na b c d e a b c d e f\n a", "x " * 12, "\n\n\nq", "Fünf # Wörter\x0b& mehr | hier.\r\nEnde hier",
         "one two three four", "one two three four five " * 3, "long text of many words. " * 60_000, "a\n\na\na b c d e a b c d e f\n a"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, again = {}, set()
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k:k + 5]), []).append(k)
    for places in windows.values():
        if len(places) > 1:
            again.update(k + n for k in places for n in range(5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_version(spark, tmp_path):
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(TEXTS)], "doc_id long, text string, lines string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in boilerplate.line_quality(spark, str(tmp_path)).collect()}
    for k, text in enumerate(TEXTS):
        n, chars, symbols, lines, again = plain_counts(text)
        assert tuple(got[k])[1:6] == (n, chars, symbols, lines, again)
        assert got[k]["base_failed"] == (n < 10 or 100 * again > 20 * n)
        assert got[k]["kept"] == (not got[k]["base_failed"])  # nothing was learned, so every line is content


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert boilerplate.judge_lines(docs, boilerplate.LineField()).collect() == []


def test_labels_are_the_most_probable_of_all_sequences():
    rng = np.random.default_rng(3)
    for size in range(1, 8):
        model = boilerplate.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(size, 3))
        scores = features @ model.weights

        def total(labels):
            return sum(s for s, y in zip(scores, labels) if y) + sum(model.steps[i, j] for i, j in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=size), key=total)
        assert model.label(features).astype(int).tolist() == list(best)


def test_expected_labels_equal_those_of_all_sequences():
    rng = np.random.default_rng(4)
    scores, steps = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    used = np.array([[True, True, True, True, False]])
    content, moves, all_ = np.zeros(4), np.zeros((2, 2)), 0.0
    for labels in itertools.product((0, 1), repeat=4):
        weight = np.exp(sum(s for s, y in zip(scores[0], labels) if y) + sum(steps[i, j] for i, j in itertools.pairwise(labels)))
        all_ += weight
        content += weight * np.array(labels)
        for i, j in itertools.pairwise(labels):
            moves[i, j] += weight
    got_content, got_moves = boilerplate.LineField._expected(scores, steps, used)
    assert np.allclose(got_content[0, :4], content / all_) and np.allclose(got_moves, moves / all_)


def test_held_out_documents_are_judged_as_labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(boilerplate.is_held_out())
    rows = boilerplate.line_quality(spark, folder).where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    right = sum(r["kept"] == bool(r["quality"]) for r in rows)
    assert len(rows) > 50 and right >= 0.95 * len(rows)


@pytest.mark.parametrize("column", ["boilerplate"])
def test_boilerplate_lines_are_named(spark, column):
    model = boilerplate.LineField(np.eye(len(boilerplate.LineScan.FEATURES))[0] - 20 * np.eye(len(boilerplate.LineScan.FEATURES))[2])
    docs = spark.createDataFrame([(1, "An ordinary line.\n\n### | ### | ###\nAnother line.")], "doc_id long, text string")
    assert boilerplate.judge_lines(docs, model).select(f"lines.{column}").first()[0] == [2]
