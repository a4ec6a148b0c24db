"""Token alignment against a plain version with both tokenizers' libraries, on made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from courtside.llm import alignment, bpe

# Made-up texts: null, empty, odd spaces, control strings, other scripts, repeated rows, one longer than a slice.
TEXTS = [None, "", " x", "x ", "a  b", "a\n \nb c", "<|endoftext|> </s> <s>x", "▁x", "日本語 テキスト", "don't 's  's", "a \x00 b",
         "😀 x😀 é", "The quick brown fox jumps over the lazy dog. " * 3, "The quick brown fox", "The quick brown fox",
         "a" * 300 + " " + "=" * 77 + "  " * 9 + "b", "unbelievable antidisestablishmentarianism 12345678 " * 30]


def plain_alignment(texts):
    """One tuple for each text, from whole texts and a byte-by-byte cut."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    to_byte = bpe.byte_characters()

    def spelled_a(i):
        return bytes(to_byte[c] for c in first.id_to_token(i))

    def spelled_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, documents = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(spelled_a, a)) != whole or b"".join(map(spelled_b, b)) != whole:
            found.append(([], [], []))
            continue
        ends = [[len(b"".join(spell(i) for i in ids[:k + 1])) for k in range(len(ids))] for ids, spell in ((a, spelled_a), (b, spelled_b))]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), ends)))
            start = end
        found.append((a, b, groups))
        documents.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for a, b, groups in found:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
                    sum(documents[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return out


def aligned(spark, texts):
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], "doc_id long, text string, block string, pairs int")
    found = alignment.align_tokens(docs.repartition(3), bpe.read_tokenizer(), alignment.read_piece_model())
    return [tuple(r)[1:] for r in sorted(found.collect())]


def test_alignment_equals_plain_version(spark):
    assert aligned(spark, TEXTS) == plain_alignment(TEXTS)


def test_slices_and_small_blocks_change_nothing():
    aligner = alignment.Aligner(bpe.read_tokenizer(), alignment.read_piece_model())
    for text in TEXTS:
        whole = aligner.encode(text)
        aligner_slice, alignment.SLICE_CHARACTERS = alignment.SLICE_CHARACTERS, 20
        try:
            assert aligner.encode(text) == whole
        finally:
            alignment.SLICE_CHARACTERS = aligner_slice


def test_very_long_text(spark):
    text = " ".join(f"word{k % 977} and {k}" for k in range(150_000))
    (row,) = aligned(spark, [text])
    assert row[0] > 450_000 and row[2] <= min(row[:2]) and row[3] >= row[2]


def test_empty_table(spark):
    assert aligned(spark, []) == []


def test_pair_counts_name_the_best_partners(spark):
    docs = spark.createDataFrame([(1, "hello world"), (2, "hello there"), (3, "hello")], "doc_id long, text string")
    blocks = alignment.aligned_blocks(docs, bpe.read_tokenizer(), alignment.read_piece_model())
    rows = alignment.pair_counts(blocks).collect()
    assert max(r["documents"] for r in rows) == 3
    assert all(r["is_best"] == (r["documents"] == max(s["documents"] for s in rows if s["id_a"] == r["id_a"])) for r in rows)
