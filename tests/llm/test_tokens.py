"""Token files and packing: exact round trips and complete, gapless sequences on made-up texts."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbeam import workspace
from riskbeam.llm import packing, range_coder, token_files, tokens

# Made up for the test: odd white space, joined marks, capitals, special-token strings and the mark between words.
ODD_TEXTS = [None, "", " ", "one", "One  TWO\n\nthree\tfour", "a b c\x1cd\x85e", "é ́x", "it's ΟΔΥΣΣΕΥΣ €5 5€ €",
             "<|endoftext|> a<|endoftext|>b", "12345 1 2", "!?! $$$ a$b", "Straße, ÀÉÎ... foo_bar C++ (x) İstanbul 5 µm ªº a̧! É'tait", "word " * 5000, "x" * 3000]


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 9000, list(range(5000)), np.random.default_rng(1).integers(0, 1 << 30, 5000),
    np.random.default_rng(2).zipf(1.4, 20000).clip(0, 40000), [3, 1, 4, 1, 5] * 2500,
])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_repeating_ids_take_less_room_than_random_ones():
    repeating = range_coder.encode(np.array(list(range(100)) * 300, np.uint32))
    random = range_coder.encode(np.random.default_rng(3).integers(0, 100, 30000).astype(np.uint32))
    assert len(repeating) < len(random) / 3


def test_a_damaged_block_is_found():
    data = bytearray(range_coder.encode(np.arange(9000, dtype=np.uint32) % 700))
    data[-200] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))
    with pytest.raises(ValueError):
        range_coder.decode(b"something else entirely")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_agrees_with_whole_texts(name):
    path = tokens.default_tokenizer(name)
    whole = Tokenizer.from_file(path)
    got = tokens.TextEncoder(path).encode(ODD_TEXTS)
    for text, ids in zip(ODD_TEXTS, got):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, make_documents, tokenizer, monkeypatch):
    rows = [(i * 7 % 13, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "s"), (5, "again", None)]
    path = workspace.fresh_folder(spark, "test-tokens")
    docs = make_documents(rows).withColumns({"part": F.lit("clash"), "ids": F.lit(1)})
    token_files.write_tokens(docs, path, tokenizer)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    whole = Tokenizer.from_file(tokenizer)
    want = Counter((i, tuple(whole.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, _ in rows)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in got) == want
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in got), key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(len(got))]


def test_token_files_of_an_empty_table(spark, make_documents, tokenizer):
    path = workspace.fresh_folder(spark, "test-tokens")
    token_files.write_tokens(make_documents([]), path, tokenizer)
    assert token_files.read_tokens(spark, path).count() == 0


def test_fillings_pack_every_piece_within_few_sequences():
    rng = np.random.default_rng(5)
    for histogram in ({2048: 3}, {1: 5}, {1500: 4, 548: 4}, {1025: 7}, Counter(rng.integers(1, 2049, 20000).tolist())):
        plan = packing.fill_sequences(dict(histogram))
        packed = Counter()
        for filling, times in plan:
            assert sum(n * k for n, k in filling) <= 2048
            packed.update({n: k * times for n, k in filling})
        assert +packed == Counter(histogram)
        bound = max(-(-sum(n * k for n, k in histogram.items()) // 2048), sum(k for n, k in histogram.items() if n > 1024))
        assert sum(times for _, times in plan) <= bound * 1.01 + 1


def check_packed(rows, capacity=2048):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_pieces_cover_every_document(make_documents, tokenizer):
    rows = [(i % 11, t, "s") for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "no id", "s")]
    got = packing.pack(make_documents(rows).withColumn("length", F.lit("clash")), tokenizer).collect()
    whole = Tokenizer.from_file(tokenizer)
    want = Counter()
    for i, t, _ in rows:
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            want[i, piece, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    assert check_packed(got) <= -(-sum(r["length"] for r in got) // 2048) + 1
    assert packing.pack(make_documents([]), tokenizer).count() == 0
