"""Packing: exact ids, gapless sequences, every capacity kept, few sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsflow.llm import packing
from newsflow.llm.tokens import text_encoder, vocabulary_path

ODD = ["", " ", "a   b  c\n\n d  \n", "it's  'll ok.\x1c\x1d e", "<|endoftext|> hi", "\r\n\r\n a", "\xe9 　\xa0 z y", "日本 12３"]


def test_ids_equal_the_tokenizers_library():
    tokenizer, plain = Tokenizer.from_file(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    plain.encode_special_tokens = True
    encoder, rng = text_encoder(vocabulary_path()), random.Random(1)
    texts = ODD + ["a <|endoftext|><|endoftext|>\n b<|endoftext|>", "<|endoftext |>"] + ["".join(rng.choices("ab .,'s\n\t \xe91\xa0\u3000\u2028\x1c\u6f22", k=60)) for _ in range(400)]
    for text in texts:
        for encode, library in ((encoder.encode_with_added, tokenizer), (encoder.encode, plain)):
            ids = np.frombuffer(encode(text), dtype="<u4").tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids
            assert encoder.decode(ids) == text


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.geometric(1 / 300, 3000), 2048)
    for capacity in (packing.Capacity(rule=rule), packing.Capacity(documents=3, attention=1_500_000, rule=rule)):
        sequence, offset = packing.best_fit(lengths, capacity)
        members = defaultdict(list)
        for length, s, o in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), strict=True):
            members[s].append((o, length))
        for own in members.values():
            own.sort()
            assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
            assert sum(n for _, n in own) <= capacity.tokens and len(own) <= capacity.documents
            assert len(own) == 1 or sum(n * n for _, n in own) <= capacity.attention
    assert len(set(packing.best_fit(lengths, packing.Capacity(rule=rule))[0].tolist())) <= 1.02 * lengths.sum() / 2048 + 1


def test_all_tokens_are_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARE", 40)
    texts = ODD + [None, "word " * 2047, "word " * 2048, "long text, " * 9000] + [f"text {i} " * (i * 3) for i in range(80)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, "twice", 1), (5, "twice", 1), (None, "no id", 1)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset int"), with_ids=True).collect()
    encoder, found, sequences = text_encoder(vocabulary_path()), defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        found[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows[: len(texts)]:
        if doc_id != 5:
            pieces = sorted(found[doc_id])
            assert b"".join(p[2] for p in pieces) == encoder.encode_with_added(text or "") + bytes(4)
            assert [p[0] for p in pieces] == list(range(len(pieces))) and all(len(p[2]) == 8192 for p in pieces[1:])
    assert len(found[5]) == 3 and len(found[None]) == 1
    for own in sequences.values():
        own.sort()
        assert own[-1][0] + own[-1][1] == sum(n for _, n in own) <= 2048
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty).count() == 0
