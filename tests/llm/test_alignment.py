"""Token alignment against a plain version that compares every end of every token."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from clickwise.llm.alignment import align_tokens, byte_of, parts_of

#: Odd texts: none, empty, blanks, control strings, characters that a tokenizer rewrites, bytes without a piece.
ODD = [None, "", " ", "\n\n\t x", "<|endoftext|> <s> </s> <0x41>", "▁ looks like a space", "日本語 テキスト 🎉🎉", "a\x00b\x0bc\r\nd", "é" * 300, "wordwordword" * 50]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    of = byte_of()

    def piece(k):
        text = second.id_to_piece(k)
        return bytes([int(text[3:5], 16)]) if second.is_byte(k) else text.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(of[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [piece(k) for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(([], []))
            continue
        ends = []
        for side in (a_bytes, b_bytes):
            at, own = 0, []
            for token in side:
                at += len(token)
                own.append(at)
            ends.append(own)
        shared = set(ends[0]) & set(ends[1])
        common = sorted(shared)
        groups, start = [], 0
        for end in common:
            groups.append(",".join(str(k) for k, e in zip(a, ends[0]) if start < e <= end) + "|" + ",".join(str(k) for k, e in zip(b, ends[1]) if start < e <= end))
            start = end
        at_end = dict(zip(ends[1], b))
        links = [(x, y) for x, e in zip(a, ends[0]) if e in shared for y in [at_end[e]]]
        counts.update(links)
        rows.append((links, groups, len(a), len(b)))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for links, groups, *sizes in rows:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield (*(sizes or (0, 0)), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)


def invented_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("etaoinshrdlué") for _ in range(rng.randint(1, 12))) for _ in range(80)]
    return [" ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]


def test_alignment_equals_the_plain_version(spark):
    texts = ODD + invented_texts()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a int, same string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs).collect()}
    for k, row in enumerate(plain_alignment(texts)):
        assert found[k] == row, texts[k]


def test_texts_are_cut_where_no_token_crosses():
    texts = [" ".join(invented_texts()), " no  space " + "x" * 500, "1 2 a 3 4b 5 c\td e\x1c f\u2003g .h ' s 's 't ve" * 3]
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in texts:
        parts = parts_of(text, 40)
        assert " ".join(parts) == text
        assert [k for p in parts for k in first.encode(" " + p).ids] == first.encode(" " + text).ids
        assert [k for p in parts for k in second.encode(p)] == second.encode(text)


def test_an_empty_table_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (4, None)], "doc_id long, text string")
    assert align_tokens(docs.where("false")).collect() == []
    found = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align_tokens(docs).collect())
    assert found == [(0, 2, 4), (0, 2, 4), (4, 0, 0)]
