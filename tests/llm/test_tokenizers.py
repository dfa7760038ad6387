"""SentencePiece encoding and the alignment of two tokenizers, against the tokenizers' own libraries.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from terrace.llm import alignment, pieces

ALPHABETS = ["ab ", "the in", "aeinrst ", " \n\t", "日本語中文的 ", "éàüß ", "0123456789 .,", "🎉🙂▁ a", "\x00﻿z ", "аеионтсрвл "]
ODD = [None, "", " ", "   ", "a", "▁▁ a", "\x00", "<s> </s> <0x41> <|endoftext|>", " " * 3000 + "x", "a" * 5000, "the" * 2000, "日本語🎉 naïve"]


def mixed_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(0, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def model(folder) -> pieces.PieceModel:
    return pieces.PieceModel(os.path.join(folder, "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(folder) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def test_ids_equal_those_of_the_library(model, library):
    texts = [*ODD, *mixed_texts(4000)]
    ids, bounds = model.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [library.encode(t or "") for t in texts]


def test_text_longer_than_one_chunk(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 997)
    monkeypatch.setattr(pieces, "LONG_WORD", 40)
    texts = [" ".join(mixed_texts(300)), "", "x" * 2000, "the" * 700]
    ids, bounds = model.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [library.encode(t) for t in texts]


def test_any_ids_decode_as_in_the_library(model, library):
    rng = random.Random(5)
    lists = [[rng.choice((rng.randrange(300), rng.randrange(32_000))) for _ in range(rng.randint(0, 8))] for _ in range(4000)]
    bounds = np.cumsum([0, *map(len, lists)])
    assert model.decode(np.array([i for ids in lists for i in ids]), bounds) == [library.decode(ids) for ids in lists]


def test_columns_are_added_to_the_rows(spark, model, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, "same", "same"])]
    df = spark.createDataFrame([*rows, (None, "same", None)], "doc_id long, text string, ids string")
    out = pieces.decode_ids(pieces.encode_texts(df, "text", "ids", model), "ids", "decoded", model).collect()
    assert len(out) == len(rows) + 1
    for row in out:
        assert list(row["ids"]) == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(list(row["ids"]))
    assert pieces.encode_texts(df.filter("false"), "text", "ids", model).count() == 0


def brute_force(folder: str, texts: list[str | None]) -> list[tuple]:
    """Tokens, groups and links of each text one by one, with both libraries."""
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: bytes([b]) for c, b in alignment._byte_letters().items()}
    found, documents = [], Counter()
    for text in texts:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        bytes_a = [b"".join(byte[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append(None)
            continue
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append([[i for i, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))])
            start = end
        links = Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b)
        documents.update(links.keys())
        found.append((len(a), len(b), groups, links))
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    out = []
    for item in found:
        if item is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = item
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out.append((
            n_a, n_b, len(groups), links.total(), sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()), hashlib.sha256(written.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("sent", [1_000_000, 20])
def test_alignment(spark, folder, model, monkeypatch, sent):
    """Also with few id pairs sent to all tasks, and with links listed in small parts."""
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", sent)
    monkeypatch.setattr(alignment, "LINKS", 50 if sent < 100 else alignment.LINKS)
    short = [t[:400] if t else t for t in ODD]
    texts = [*short, *mixed_texts(60), *["the same text, three times"] * 3]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, pairs string")
    one = alignment.ByteModel(os.path.join(folder, "byte_bpe_50k.json"))
    out = {r["id"]: tuple(r)[1:] for r in alignment.align_tokenizers(df, "doc_id", "text", one, model).collect()}
    assert [out[i] for i in range(len(texts))] == brute_force(folder, texts)
    assert alignment.align_tokenizers(df.filter("false"), "doc_id", "text", one, model).count() == 0


def test_millions_of_blanks(folder):
    one = alignment.ByteModel(os.path.join(folder, "byte_bpe_50k.json"))
    assert len(one.encode(" " * 2_000_000)) == 2_000_000
