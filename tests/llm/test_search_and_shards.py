"""Lexical search, whitening and token shards against plain versions on small rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from marketlens.llm import lexical_search, wavelet_tokens, whitening


def _plain_ranking(docs, items):
    """Every document scored against every item, one term at a time."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, found in counts:
            score = 0
            for term in set(terms(text)) & set(found):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held[term] + 1)))
                norm = 50 + 50 * found.total() * total // length
                score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 20 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:50])]
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("block", [20_000_000, 40])
def test_ranking_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 50)
    pick = random.Random(4)
    words = ["Tea", "tea", "caf\xe9", "CAF\xc9", "a1", "x_y", "the", "the", "the", "résumé", "日本", "KK", "-", "end."]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(1, 30)))) for i in range(150)]
    docs += [(7, "tea"), (7, "tea"), (None, "tea tea"), (200, None), (201, ""), (202, "?! ..."), (203, "the " * 5000)]
    items = [(1, "Tea, the a1"), (2, "r\xe9sum\xe9 x"), (3, None), (4, "!"), (5, "absent"), (6, "tea"), (6, "日本 the")]
    got = lexical_search.ranked(
        spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id long, text string, score long, item_id string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    merged = [(1, items[0][1]), (2, items[1][1]), (5, "absent"), (6, "tea 日本 the")]
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == _plain_ranking(docs, merged)


def test_ranking_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "tea", 1)], "doc_id long, text string, item_id long")
    assert lexical_search.ranked(none, some).count() == lexical_search.ranked(some, none).count() == 0


def test_whitening_equals_a_dense_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(500, 12)) @ pick.normal(size=(12, 12))).tolist()
    rows = [*enumerate(vectors), (3, vectors[3]), (None, vectors[4]), (901, None), (902, [None] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0])]
    got = whitening.whitened(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(4)).collect()
    kept = rows[:502]
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    deviations = {i: int(((n * v.astype(object) - x.sum(0)) ** 2).sum()) for (i, _), v in zip(kept, x)}
    assert all(r.deviation == deviations[r.vec_id] for r in got)
    by_id = {(r.vec_id, r.component): r for r in got}
    for c in range(8):
        mine = np.array([by_id[i, c + 1].whitened for i, _ in kept])
        assert np.allclose(mine, want[:, c], atol=1e-8) or np.allclose(-mine, want[:, c], atol=1e-8)
        assert by_id[0, c + 1].explained == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_whitening_of_equal_or_missing_vectors_is_empty(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_wavelet_matrix_answers_like_an_array():
    pick = np.random.default_rng(5)
    for ids in (np.empty(0, np.uint16), np.zeros(3, np.uint16), pick.integers(0, 50_000, 300).astype(np.uint16), (pick.zipf(1.3, 70_000) % 70_000).astype(np.uint32)):
        matrix = wavelet_tokens.WaveletMatrix.of(ids)
        assert (matrix.all() == ids).all() and (matrix.at(np.arange(len(ids))) == ids).all()
        for token in {*ids[:20].tolist(), 0, 1, 99_999, 1 << 20}:
            assert (matrix.places(token) == np.flatnonzero(ids == token)).all()
            assert matrix.count(token, len(ids) // 3) == (ids[len(ids) // 3 :] == token).sum()


def test_shards_return_the_tokens_of_the_library(spark, tmp_path):
    pick = random.Random(6)
    texts = ["".join(pick.choices(" \n\t\x1c\x85\xa0 　1\xb2,.!'st\xe9日\U0001f600_ab", k=pick.randrange(40))) for _ in range(300)]
    texts += [None, "", "wow! <|endoftext|> it's", "z" * 3000, "long text " * 2000, " a\xa0b c\x1f d", "\xa0\n x\u2003 y", "\n\na \n"]
    rows = [*enumerate(texts), (4, "tea"), (None, "tea")]
    path = str(tmp_path / "shards")
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(6)
    wavelet_tokens.write_shards(docs, wavelet_tokens.tokenizer_file(), path, shard_ids=500)
    shards = wavelet_tokens.read_shards(spark, path)
    library = Tokenizer.from_file(wavelet_tokens.tokenizer_file())
    library.encode_special_tokens = True
    want = {(i, t): library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}

    got = wavelet_tokens.documents(shards).orderBy("start").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in got) == sorted((i is not None, i or 0, ids) for (i, _), ids in want.items())
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) for r in got])[:-1].tolist()
    for digest, row in zip(wavelet_tokens.document_checksums(shards).orderBy("start").collect(), got):
        assert (digest.doc_id, digest.start, digest.n_tokens) == (row.doc_id, row.start, len(row.ids))
        assert digest.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())

    assert shards.count() > 5
    every = Counter(token for ids in want.values() for token in ids)
    tokens = [0, 1, 262, 11, 50_255]
    assert {r.token: r.n for r in wavelet_tokens.token_counts(shards, tokens).collect()} == {t: every[t] for t in tokens}
    places = {(r.doc_id, r.place) for r in wavelet_tokens.occurrences(shards, 11).collect()}
    assert places == {(i, p) for (i, _), ids in want.items() for p, token in enumerate(ids) if token == 11}


def _encoded_and_calls(tokenizer, texts):
    """The ids of all texts, and how many texts the library got for them."""
    encoder, given = wavelet_tokens._Encoder(tokenizer), []

    class Counting:
        def encode_batch_fast(self, batch, **options):
            given.extend(batch)
            return library.encode_batch_fast(batch, **options)

    library, encoder.library = encoder.library, Counting()
    rows = [row for rows in encoder.encode(pa.array(texts, pa.string())) for row in rows.to_pylist()]
    return [np.frombuffer(row, f"<u{encoder.width}").tolist() for row in rows], len(given)


def test_different_words_are_encoded_together(monkeypatch):
    monkeypatch.setattr(wavelet_tokens, "SLICE_BYTES", 3_000)
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefgh\xe9", k=7)) + pick.choice(["", "", ",", "'s", "'ll.", "!?", "\xa0", "\u2026,", "_1"]) for _ in range(5_000)]
    texts = [pick.choice(["", " ", "\n\n", ","]) + " ".join(words[i : i + 100]) + pick.choice(["", " ", "\n \n"]) for i in range(0, 5_000, 100)]
    library = Tokenizer.from_file(wavelet_tokens.tokenizer_file())
    with open(wavelet_tokens.tokenizer_file(), encoding="utf-8") as file:
        got, calls = _encoded_and_calls(file.read(), ["", *texts, ""])
    assert got == [[0], *(library.encode(text).ids + [0] for text in texts), [0]]
    assert calls < 1_500


def test_tokenizers_that_drop_white_space_encode_like_the_library():
    library = Tokenizer(WordLevel({"?": 0, "tea": 1, "a_b": 2, ",": 3}, unk_token="?"))
    library.pre_tokenizer = Whitespace()
    texts = ["tea a_b, tea", " tea,\n\ntea cup ", "", "a_b"]
    assert _encoded_and_calls(library.to_str(), texts)[0] == [library.encode(text).ids + [0] for text in texts]


def test_no_documents_give_no_shards(spark, tmp_path):
    path = str(tmp_path / "shards")
    wavelet_tokens.write_shards(spark.createDataFrame([], "doc_id long, text string"), wavelet_tokens.tokenizer_file(), path)
    assert wavelet_tokens.document_checksums(wavelet_tokens.read_shards(spark, path)).count() == 0
