"""The corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def sentence(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(count)) + "."


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    question = "If a train covers 120 miles in 3 hours how far will it travel within 5 hours at that speed?"
    shared = sentence(99, 60)
    texts = {k: "\n".join(sentence(10 * k + n, 25) for n in range(4)) for k in range(60)}
    poor = {k: " ".join(f"### {w} ***" for w in sentence(5000 + k, 60).split()) for k in range(60, 100)}
    odd = {100: None, 101: "", 102: texts[3], 103: f"{texts[4]} {question}", 104: f"{sentence(1040, 40)}\n{shared}",
           105: f"{sentence(1050, 40)}\n{shared}", 106: "Thank you."}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in (texts | poor | odd).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(100)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(texts) <= set(got) and all(got[k]["text"] == t for k, t in texts.items())
    assert not set(poor) & set(got) and not {102, 103} & set(got)
    assert got[104]["text"].endswith(shared) and shared not in got[105]["text"]
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) for r in got.values())


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars int"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
