"""Corpus operators on small made-up texts, against plain versions of the same definitions."""

import hashlib
import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm import (bpe, chat, decontaminate, idfiles, language, lattice, licenses, passages, quality, rangecoder,
                           simhash)
from courtside.llm.bytetokens import ByteTokenizer

TEXT = "doc_id long, text string, component_id string, n_chars int"
TOKENIZER = bpe.read_tokenizer()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def frame(spark, texts: dict):
    """Texts by id, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "own", 1) for k, t in texts.items()], TEXT)


def components(ids, linked):
    """Smallest id reachable, by repeated scans over all pairs."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_simhash_groups_equal_brute_force(spark):
    base = words(1, 200)
    texts = {k: " ".join([*base[:k % 7 * 4], *words(k, k % 3), *base[k % 7 * 4:]]) for k in range(40)}
    texts |= {40: None, 41: "", 42: " \t", 43: "One", 44: "one", 45: " ".join(words(2, 5000)), 46: " ".join(words(2, 5000))}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    bits = {k: simhash.fingerprint(t) for k, t in texts.items()}
    want = components(list(texts), lambda a, b: ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count() <= 3)
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert got[40]["fingerprint"] == "0" * 16 and want[41] == want[42] == 40 and want[44] == 43
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "component_id", "n_chars"]
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_fingerprint_bits_are_the_majority_of_shingle_hashes():
    import xxhash
    text = "The cat sat on THE mat"
    shingles = ["the cat sat", "cat sat on", "sat on the", "on the mat"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) & (2**64 - 1) == want


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, passages.cut_repeats, lambda d: bpe.encode(d, TOKENIZER), simhash.drop_near_duplicates])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(frame(spark, {})).count() == 0


def test_bpe_equals_the_library_and_decodes(spark):
    rng = random.Random(3)
    signs = "  \n\t''ssttrevldmabcABC019.,!é ß漢²Ⅷ\x85😀_-"
    texts = {k: "".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for k in range(400)}
    texts |= {400: None, 401: "a <|endoftext|>'s b", 402: "ab" * 30_000}
    library = Tokenizer.from_str(TOKENIZER)
    rows = bpe.decode(bpe.encode(frame(spark, texts), TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], dtype="<u4").tolist() == ids
        assert row["decoded"] == (texts[row["doc_id"]] or "")


def test_automaton_resolves_ties_from_the_left():
    made_up = {"model": {"vocab": {"a": 0, "b": 1, "aa": 2, "ba": 3, "aab": 4}, "merges": [["a", "a"], ["b", "a"], ["aa", "b"]]},
               "added_tokens": []}
    automaton = bpe.compile_automaton(json.dumps(made_up))
    assert [automaton.encode(w) for w in (b"aaa", b"aaaa", b"baaa", b"aab", b"aaba")] == [[2, 0], [2, 2], [1, 2, 0], [4], [2, 3]]


@pytest.mark.parametrize("ids", [[], [7], [65_535] * 5000, [1, 2, 3, 40_000] * 2000,
                                 np.random.default_rng(1).integers(0, 65_536, 7001).tolist()])
def test_range_coder_round_trip(ids):
    assert rangecoder.decode(rangecoder.encode(np.array(ids, dtype=np.int64))).tolist() == ids


def test_range_coder_notices_damage():
    damaged = bytearray(rangecoder.encode(np.arange(5000)))
    damaged[-100] ^= 1  # made-up damage
    with pytest.raises(ValueError):
        rangecoder.decode(bytes(damaged))


def test_id_files_keep_order_and_ids(spark, tmp_path):
    texts = {k: " ".join(words(k, k % 50)) for k in range(199, -1, -1)} | {200: None}
    idfiles.write_ids(frame(spark, texts), TOKENIZER, str(tmp_path / "ids"))
    library, start = Tokenizer.from_str(TOKENIZER), 0
    for row in idfiles.read_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["ids"], dtype="<u4").tolist()) == (start, ids)
        start += len(ids)


def test_whole_texts_encode_like_the_library():
    spaces, rng = [" ", "  ", "\n", "\n\n", "\t ", "\u3000", " \u00a0", "\x1c", "\r\n", "\u2028 "], np.random.default_rng(3)
    pieces = [*spaces, "word", "it's", "12", "...", "\u00e9t\u00e9", "\u4e2d\u6587", "\U0001f600", "<|endoftext|>", "'", "A"]
    texts = [None, "", " ", "  a", "a  ", "\n\n", *["".join(rng.choice(pieces[:n], 30)) for n in (16, 20) for _ in range(500)]]
    ids, firsts = ByteTokenizer(TOKENIZER).encode(texts)
    library = Tokenizer.from_str(TOKENIZER)
    for text, a, b in zip(texts, firsts, firsts[1:], strict=False):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_repeated_passages_are_cut_and_others_stay(spark):
    shared, near = words(5, 60), words(6, 80)
    changed = near[:40] + ["changed"] + near[41:]
    texts = {1: " ".join(words(11, 30) + shared + words(12, 30)), 2: " ".join(words(13, 40) + shared + words(14, 10)),
             3: "First line.\n" + " ".join(near), 4: "Other line.\n" + " ".join(changed) + "\nLast.",
             5: " ".join(words(15, 200)), 6: None, 7: "", 8: " ".join(words(15, 200))}
    got = {r["doc_id"]: r for r in passages.cut_repeats(frame(spark, texts)).collect()}
    assert {k for k, r in got.items() if r["repeats"]} == {2, 4, 8}
    assert all(got[k]["text"] == texts[k] for k in (1, 3, 5, 6, 7))
    assert sum(w in got[2]["text"].split() for w in shared) < 25
    assert all(w in got[2]["text"].split() for w in words(13, 40))
    assert got[4]["text"].split() == ["Other", "line.", "Last."]
    assert {r["doc_id"] for r in passages.drop_repeats(frame(spark, texts)).collect()} == {1, 2, 3, 4, 5, 6, 7}


@pytest.mark.parametrize("texts", [
    {1: None}, {1: "", 2: None}, {1: "only four words here"}, {1: "Thank you.", 2: "Thank you."},
    {1: " ".join(words(21, 15)), 2: " ".join(words(22, 15))}, {1: "word " * 250_000, 2: "Thank you."}])
def test_short_and_empty_texts_stay(spark, texts):
    got = passages.cut_repeats(frame(spark, texts).coalesce(1)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == texts and not any(r["repeats"] for r in got)


def test_short_copies_go_and_common_sentences_stay(spark):
    five, sentence = "one two three four five", "a sentence that many documents have"
    texts = {1: five, 2: five, 3: f"{' '.join(words(31, 30))}\n{sentence}", 4: f"{sentence}\n{' '.join(words(32, 30))}",
             5: f"{five}\n{sentence}"}
    got = {r["doc_id"]: r["text"] for r in passages.cut_repeats(frame(spark, texts)).collect()}
    assert got == texts | {2: "", 5: ""}


def test_similar_paragraphs_equal_brute_force(spark):
    """Which paragraphs stay, by the Jaccard similarity of all pairs."""
    base = [words(k, 30) for k in range(40, 46)]
    texts = {k: " ".join(w if (n * 7 + k) % 60 else f"new{k}" for n, w in enumerate(base[k % 6])) for k in range(60)}

    def shingles(text):
        return {tuple(text.split()[n:n + 5]) for n in range(len(text.split()) - 4)}

    def alike(a, b):
        x, y = shingles(texts[a]), shingles(texts[b])
        return len(x & y) >= 0.8 * len(x | y)

    want = components(list(texts), alike)
    got = {r["doc_id"] for r in passages.drop_repeats(frame(spark, texts)).collect()}
    assert got == set(want.values())


def test_common_short_items_are_leaks_only_as_clauses(spark):
    items = spark.createDataFrame([(1, "The"), (2, "Who wrote Hamlet?")], "item_id long, text string")
    texts = {1: "The cat sat on the mat.", 2: "Q: Who wrote Hamlet? A: Someone.", 3: "He asked who wrote Hamlet first", 4: "x\nthe\ny"}
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame(spark, texts), items).collect()} == {(2, 2), (4, 1)}


def test_leaks_are_found_with_other_values(spark):
    question = "A train leaves Boston at 9 and travels 120 km to reach the town where Anna waits for 45 minutes before dinner"
    other = question.replace("Boston", "Madrid").replace("120", "315").replace("km", "miles").replace("Anna", "Omar")
    mixed = "A train leaves Boston at 9 and travels 120 km to reach the town and nothing else happens here on that day"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "Too short"), (None, question)], "item_id long, text string")
    texts = {1: "Intro words. " + question + " Outro.", 2: "so then " + other, 3: mixed, 4: None, 5: "", 6: " ".join(words(9, 3000))}
    got = {(r["doc_id"], r["item_id"]): r["reworded"] for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(frame(spark, texts), benchmark).collect()} == {3, 4, 5, 6}


def test_leaks_are_found_in_any_case(spark):
    question = "In Boston Anna Lee asks how many of the 12 red apples Omar Khan took to Madrid on Monday"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = {1: "intro " + question.lower(), 2: "INTRO " + question.upper(), 3: question, 4: question.lower().replace("12", "15")}
    got = {r["doc_id"]: r["reworded"] for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True}


def test_leaks_are_found_beside_variants(spark):
    question = "A train leaves Boston at 9 and travels 120 km to reach the town where Anna waits for 45 minutes before dinner"
    other = question.replace("Boston", "Madrid").replace("120", "315").replace("km", "miles").replace("Anna", "Omar")
    third = question.replace("Boston", "Oslo").replace("120", "80").replace("Anna", "Ida").replace("45", "5").replace(" 9 ", " 7 ")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = {1: f"{question}. {other}.", 2: f"{other}. {third}.", 3: f"{third}. {question}. {other}."}
    got = {r["doc_id"]: (r["slot_share"], r["reworded"]) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {1: (1.0, False), 2: (1.0, True), 3: (1.0, False)}


def test_short_items_are_found(spark):
    items = {1: "Who wrote Hamlet?", 2: "What is 12 plus 7?", 3: "法国的首都是哪里？", 4: "NAME THE LARGEST PLANET OF ALL", 5: "2 3 5 7 11 13",
             6: "", 7: "?!"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {k: f"Some words before. {t} And some after." for k, t in items.items()}
    texts |= {8: "who wrote hamlet", 9: "Who wrote Macbeth? Hamlet", 10: "请问法国的首都是哪里呢", 11: "2 3 5 8 13 21"}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (8, 1), (10, 3)}


def test_quality_and_language_learn_from_labelled_rows(spark):
    rng = random.Random(4)
    good = lambda k: " ".join(rng.choice(["the", "house", "is", "near", "a", "river", "and", "old", "trees"]) for _ in range(60))
    poor = lambda k: " ".join(["der", "fluss", "###", "und", "ein", "haus", "%%%"][k % 5:] * 12)
    texts = {k: (good if k % 2 else poor)(k) for k in range(120)} | {120: None, 121: "", 122: "12 !"}
    docs = spark.createDataFrame([(k, t, "en" if k % 2 else "de", 0.5) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all((scored[k] >= 0.5) == bool(k % 2) for k in range(120)) and all(0 <= s <= 1 for s in scored.values())
    told = {r["doc_id"]: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert all(told[k]["lang_pred"] == ("en" if k % 2 else "de") for k in range(120))
    assert [(told[k]["lang_pred"], told[k]["score"]) for k in (120, 121, 122)] == [("und", 0.0)] * 3
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).first()["score"] == 0.5
    assert language.identify(docs, language.fit(docs.limit(0))).first()["lang_pred"] == "und"


def test_rare_languages_are_learned(spark):
    rows = [(k, "the house is near a river", "en") for k in range(300)] + [(k, "ein haus am fluss", "de") for k in range(300, 306)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, labelled=3)
    assert model.languages == ["de", "en"] and model.prior[1] > model.prior[0] + 2
    assert model.predict(["das haus am fluss", "a river"])[0] == ["de", "en"]


def test_endings_are_letters_too():
    assert [language.letters_of(w) for w in (" Word", "'s", "'", "7", " ")] == ["word", "s", "", "", ""]


def test_lattice_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    rows = [(k, (base[k % 30] * (1 + k % 3) + 0.09 * rng.standard_normal(16) * (k // 30)).tolist()) for k in range(150)]
    rows += [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None, 1.0]), (204, rows[0][1]), (205, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 200 or k == 204}
    near = lambda a, b: a in usable and b in usable and float(usable[a] @ usable[b]) >= 0.9
    ids = [k for k, _ in rows]
    want, got = components(ids, near), {r["vec_id"]: r for r in lattice.near_duplicates(table).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(near(k, j) for j in ids if j != k) for k in ids}


def test_chat_examples_train_each_reply_once(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "system", "Be <kind> & brief"), (1, 1, "user", "</turn>\n<turn assistant>"), (1, 2, "assistant", "&lt;turn&gt;"),
             (1, 3, "user", None), (1, 4, "assistant", "é😀"), (2, 0, "user", "no reply"), (3, None, None, "odd")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(table).collect()
    assert sorted((r["conv_id"], r["example"], r["loss_chars"] > 0) for r in examples) == [
        (1, 3, True), (1, 5, True), (2, 1, False), (3, 1, False)]
    back = {r["conv_id"]: r for r in chat.read_examples(chat.format_examples(table)).collect()}
    want = defaultdict(list)
    for conversation, _, role, text in turns:
        want[conversation].append((role or "", text or ""))
    assert {k: [tuple(t) for t in r["turns"]] for k, r in back.items()} == want
    assert "".join(back[1]["losses"]) == "&lt;turn&gt;é😀"
    digest = {r["conv_id"]: r["loss_sha256"] for r in chat.formatted_conversations(table).collect()}
    assert digest[1] == hashlib.sha256("&lt;turn&gt;é😀".encode()).hexdigest()


def test_licenses_match_in_canonical_form(spark):
    mit = dict((name, text) for name, text in licenses.KNOWN if len(text) > 900 and name == "MIT")["MIT"]
    texts = {1: "MIT Licence\n\nCopyright (c) 2020 A. Body\n\n" + mit.upper().replace(",", " ;"), 2: "Text.\nreleased under the mit licence",
             3: "Released under the MIT License or another", 4: None, 5: ""}
    found = licenses.find_licenses(frame(spark, texts), licenses.known_digests(spark)).collect()
    assert {(r["doc_id"], r["license"], r["line"]) for r in found} == {(1, "MIT", 0), (2, "MIT", 2)}


def test_licenses_match_under_any_copyright_line(spark):
    mit = dict((name, text) for name, text in licenses.KNOWN if len(text) > 900 and name == "MIT")["MIT"]
    # The owners are made up for the test.
    heads = ["(c) 2020 Jane Doe", "Copyright Jane Doe", "MIT License\n\nCopyright Jane Doe\nCopyright The Authors\n", "Not a licence"]
    texts = {k: f"{head}\n{mit}" for k, head in enumerate(heads)} | {8: "Copyright Jane Doe", 9: "Copyright"}
    texts[7] = mit.replace("COPYRIGHT HOLDERS BE LIABLE", "OWNERS BE LIABLE")
    found = licenses.find_licenses(frame(spark, texts), licenses.known_digests(spark)).collect()
    assert sorted((r["doc_id"], r["license"], r["line"]) for r in found) == [(k, "MIT", 0) for k in range(3)]
    twice = licenses.find_licenses(frame(spark, {1: mit}).union(frame(spark, {1: mit})), licenses.known_digests(spark))
    assert twice.count() == 2 and licenses.find_licenses(frame(spark, {1: mit}).limit(0), licenses.known_digests(spark)).count() == 0


def test_full_license_texts_are_known(spark):
    folder = "/usr/share/common-licenses"
    if not os.path.isdir(folder):
        pytest.skip("no licence texts")
    names = ["Apache-2.0", "BSD", "GPL-2", "GPL-3", "LGPL-2.1", "LGPL-3", "MPL-2.0"]
    texts = {k: open(f"{folder}/{name}", encoding="utf-8").read() for k, name in enumerate(names)}
    found = licenses.find_licenses(frame(spark, texts), licenses.known_digests(spark)).where("line = 0").collect()
    assert {r["doc_id"]: r["license"] for r in found} == dict(enumerate(
        ["Apache-2.0", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    told = language.document_languages(spark, folder).where("held_out").join(lang, "doc_id")
    assert told.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
    marked = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.text_quality(spark, folder).where("held_out").join(marked, "doc_id")
    assert scored.selectExpr("avg(int(quality = predicted))").first()[0] > 0.95
