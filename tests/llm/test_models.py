"""Tokeniser round trips, vector groups, learned models and the pipeline on small rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from marketlens.llm import byte_bpe, licences, line_crf, vector_duplicates
from marketlens.llm.tables import read


def test_tokens_equal_the_tokenizer_library(spark):
    path = byte_bpe.ranks_file()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [None, "", "It's  a   test.\n\n\tit's", "naïve Größe 日本語 😀😀", "a" * 200 + "  ", "\x1c\x85 x <|endoftext|>", "word " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.token_digests(rows, path).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_any_mix_of_characters_is_split_and_merged_as_by_the_library():
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library, coder = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), byte_bpe.ByteBpe(ranks)
    pick = random.Random(3)
    texts = ["".join(pick.choices(" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b1\xb2,.'st\xe9\u65e5\U0001f600_", k=pick.randrange(14))) for _ in range(5_000)]
    for text in [*texts, "".join(pick.choices("abcdefgh", k=100_000))]:  # the last is one long word
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_ids_join_the_documents_and_decode_to_their_texts(spark):
    rows = [(1, "Gr\xf6\xdfe 12", "old"), (2, None, None), (3, "", "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_bpe.tokenised(docs, byte_bpe.ranks_file())
    assert got.columns == docs.columns
    back = got.select("doc_id", byte_bpe.token_bytes(got["ids"], byte_bpe.ranks_file()).alias("again")).collect()
    assert sorted((r.doc_id, bytes(r.again).decode()) for r in back) == [(1, "Gr\xf6\xdfe 12"), (2, ""), (3, ""), (3, "")]


@pytest.mark.parametrize("shard", [4_000, 40])
def test_vector_groups_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_duplicates, "SHARD", shard)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(30, 16))
    vectors = [(centres[i % 30] + pick.normal(size=16) * 0.05).tolist() for i in range(400)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {i: set() for i in range(len(rows))}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for a in unit:
        for b in unit:
            if a != b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98:
                links[a].add(b)
    got = {r.vec_id: r for r in vector_duplicates.vector_duplicates(table).collect()}
    found, true = sum(r.n_links for r in got.values()), sum(map(len, links.values()))
    assert len(got) == len(rows) and 0.99 * true <= found <= true and true > 1000
    assert all(got[i].n_links == 0 and got[i].kept for i, near in links.items() if not near)
    assert all(got[i].component_id == got[j].component_id for i, near in links.items() for j in near)


def test_quality_scores_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = read(spark, root, "labels")
    rows = line_crf.quality_scores(read(spark, root, "documents"), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x\n" * 5000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in line_crf.quality_scores(odd, labels.limit(0)).collect())


def test_licences(spark):
    texts = [
        "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.", "Released under the MIT License.", "A driver's license is needed to rent a car.", None, "",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.licence_scan(rows).collect()}
    assert got == {0: "apache", 1: "mit", 2: None, 3: None, 4: None, 5: "gpl"}


@pytest.mark.parametrize("rows", [0, 40])
def test_pipeline(spark, tmp_path, rows):
    text = " ".join(f"w{i}" for i in range(80))
    table = [(i, f"{text} {' '.join(f'v{i}x{j}' for j in range(60 if i % 2 else 0))}", "en", f"s{i % 3}", 1) for i in range(rows)]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    kept = {r.doc_id for r in result.collect()}
    assert kept <= {0, *range(1, rows, 2)} and bool(kept) == bool(rows)
