"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import line_quality, mixing, near_duplicates, pseudonyms, repeated_passages, secret_scan

SCHEMA = "doc_id long, text string, source string, class_id int, row string, component string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain texts, copies, near copies, shared passages, empty, missing, short and long texts."""
    base, passage = words(300, 1), words(60, 2)
    near = [" ".join("x" if i == k * 30 else w for i, w in enumerate(base.split())) for k in range(8)]
    half = [" ".join("y" + str(i) if i % 12 == k else w for i, w in enumerate(base.split())) for k in range(3)]
    shared = [f"{words(80, 10 + k)} \t{passage}\n{words(50, 30 + k)}" for k in range(4)]
    return [
        base, base, base.upper().replace("W", "w"), *near, *half, *shared, None, None, "", " \n\t ", "one", "One", "one two three", "one two  three",
        words(20_000, 5), f"{passage} {passage}", passage, "é ß\x1c\x85   é", "a b c d e f g a b c d e f g",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last three columns clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "r", "c") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_large_group_of_near_copies_is_joined(spark):
    """More near copies than a posting list may hold: links come from blocks."""
    base = words(200, 3).split()
    rows = [(i, " ".join(f"n{i}" if j == i else w for j, w in enumerate(base))) for i in range(150)]
    rows += [(1000 + i, words(100, 100 + i)) for i in range(5)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < 1000 else i for i, _ in rows}


def test_the_most_frequent_shingles_are_found_within_a_limit(spark):
    counts = spark.range(11_000).select(F.col("id").alias("shingle"), F.when(F.col("id") < 500, 900).when(F.col("id") < 10_500, 80).otherwise(70).alias("count"))
    some = counts.where(near_duplicates._most_frequent(counts, 5_500)).groupBy("count").count().collect()
    got = dict(map(tuple, some))
    assert got[900] == 500 and 4_700 < got[80] < 5_300 and 70 not in got
    assert counts.where(near_duplicates._most_frequent(counts, 11_000)).count() == 11_000
    assert counts.where(near_duplicates._most_frequent(counts.limit(0), 5)).count() == 11_000


def test_repeated_passages_match_brute_force(docs, texts):
    all_words = [split(t) for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in all_words for i in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(all_words):
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.passage_digests(docs).collect()} == expected


def test_line_rules(spark, docs, texts):
    got = {r.doc_id: r for r in line_quality.judged(docs).collect()}
    assert set(got) == set(range(len(texts)))
    repeats = got[len(texts) - 1]
    assert (repeats.n_words, repeats.word_chars, repeats.n_repeat_words, repeats.kept) == (14, 14, 14, False)
    assert got[0].kept and not got[texts.index(None)].kept
    # A footer on every document of a host goes; documents that hold little else are rejected.
    footer = "Contact us\tat  " + " ".join(f"place{i % 9} number{i}" for i in range(10, 34)) + " now"
    rows = [(i, f"{words(100, i)}\n{footer}", "h") for i in range(30)] + [(99, f"{words(30, 99)}\n{footer.upper()}", "h"), (100, "a\na\n\n#a$", None)]
    got = {r.doc_id: r for r in line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].n_removed == 52 for i in range(30))
    assert not got[99].kept and not got[99].base_failed
    assert (got[100].n_dup_lines, got[100].n_symbols, got[100].n_removed) == (1, 2, 0)


def test_boilerplate_lines_leave_the_texts(spark):
    menu = "Home | News | Contact page 7"
    rows = [(i, f"{menu}\n{words(60, i)}\n\n{menu.upper()}\n{words(5, 900 + i)}", "h", 0) for i in range(30)] + [(30, None, "h", 0), (31, "", "h", 0), (32, menu, "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    whole = {i: f"{words(60, i)}\n\n{words(5, 900 + i)}" for i in range(30)}
    assert {r.doc_id: r.text for r in line_quality.cleaned(docs).collect()} == {**whole, 30: None, 31: "", 32: ""}
    assert {r.doc_id: (r.text, r.n_chars) for r in line_quality.keep_good(docs).collect()} == {i: (t, len(t)) for i, t in whole.items()}


def test_boilerplate_is_common_to_unrelated_texts(spark):
    """A footer on 5% of a large host goes; the lines of many near copies stay."""
    rows = [(i, words(60, i) + ("\nAll about our shop" if i % 20 == 0 else ""), "h") for i in range(2000)]
    base = [words(20, 5000 + i) for i in range(20)]
    rows += [(3000 + i, "\n".join([*base, f"version{i} of this text"]), "h") for i in range(300)]
    got = {r.doc_id: r for r in line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].n_removed == (4 if i % 20 == 0 else 0) for i in range(2000))
    assert all(got[3000 + i].kept and got[3000 + i].n_removed == 0 for i in range(300))


def test_secrets(spark):
    # All credentials here are made up for the test.
    pattern = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    owned, copied = "Zx9" + "aB3d" * 6, "Qw7" + "eR5t" * 6
    texts = [
        'é TOKEN = "abcdefgh12" password: short token=secret :abcdefghij', "AKIAABCDEFGHIJKL34 AKIA12", "0123456789abcdef" * 2 + "AKIA" + "A" * 20,
        f"see {owned} here", *[f"copy {copied} {'again ' * i}" for i in range(4)], None, "",
    ]
    rows = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan.secret_report(rows).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in pattern.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest()
    assert got[3].spans == "owned:4:31" and got[4].spans == "" and got[4].n_copied == 0
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(rows).collect()}
    assert masked[3] == "see [SECRET] here" and masked[4] == texts[4] and masked[8] is None


def test_secrets_of_one_owner_stay_live(spark):
    # All credentials here are made up for the test.
    one, mirrored = "Zx9" + "aB3d" * 6, "Qw7" + "eR5t" * 6
    rows = [(i, f"page {i} {one}", "a") for i in range(30)] + [(100 + i, f"see {mirrored}", f"s{i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.n_live, r.n_copied) for r in secret_scan.secret_report(docs).collect()} == {(1, 0)}
    assert {r.text for r in secret_scan.mask_secrets(docs).collect()} == {f"page {i} [SECRET]" for i in range(30)} | {"see [SECRET]"}


def test_secrets_in_environment_files(spark):
    # The key is made up for the test.
    docs = spark.createDataFrame([(1, "export AWS_SECRET_ACCESS_KEY=" + "aB3/" * 10 + "\n", "a")], "doc_id long, text string, source string")
    assert secret_scan.secret_report(docs).first().spans == "owned:29:69"
    assert secret_scan.mask_secrets(docs).first().text == "export AWS_SECRET_ACCESS_KEY=[SECRET]\n"


def test_pseudonyms_keep_formats_and_links(spark):
    # All numbers here are made up for the test.
    text = "card 4111 1111 1111 1111 and 4111111111111112, born 1999-12-31 or 2000-02-29 not 2001-02-30, +1 (212) 555-0147, a.b@mail.example, 10.0.0.255"
    rows = spark.createDataFrame([(1, text), (2, f"again {text}"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert got[2] == f"again {got[1]}" and got[3] is None and got[4] == ""
    form = r"card (\d{4} \d{4} \d{4} \d{4}) and 4111111111111112, born (\d{4}-\d\d-\d\d) or (\d{4}-02-29) not 2001-02-30, \+1 \(\d{3}\) \d{3}-\d{4}, user-\w+@mail.invalid, [\d.]+"
    found = re.fullmatch(form, got[1])
    assert found and "4111 1111 1111 1111" not in got[1] and "555-0147" not in got[1] and "1999-12-31" not in got[1]
    digits = [int(d) for d in re.sub(" ", "", found[1])][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_cards_beside_other_numbers(spark):
    # All numbers here are made up for the test.
    texts = ["4111 1111 1111 1111 123", "4111 1111 1111 1111 12/25", "1234 4111 1111 1111 1111", "4111-1111-1111-1111 5500 0000 0000 0004 77", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    card = pseudonyms.pseudonymise(spark.createDataFrame([(1, "4111 1111 1111 1111")], "doc_id long, text string"), "key").first().text
    assert card != "4111 1111 1111 1111"
    assert got[:3] == [f"{card} 123", f"{card} 12/25", f"1234 {card}"] and got[4] == texts[4]
    assert got[3].startswith(card.replace(" ", "-") + " ") and got[3].endswith(" 77") and "5500 0000 0000 0004" not in got[3]


def test_feistel_network_is_a_permutation(spark):
    left, right = pseudonyms.permuted(F.col("id") % 13, F.floor(F.col("id") / 13), 13, 7, "key")
    assert spark.range(91).select(left * 7 + right).distinct().count() == 91


def test_mixture(spark, docs, texts):
    got = mixing.mixture_report(docs).collect()
    assert len(got) == len(texts) and all(r.taken <= 3 * r["size"] for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixture_report(docs).collect()))
    rows = [(i, words(10 + i % 40, i), s) for i, s in enumerate(["a"] * 600 + ["b"] * 200 + ["c"] * 100 + [None] * 300)]
    report = mixing.mixture_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in report)
    assert abs(sum(r.target for r in report) - total) < 1e-3 * total
    assert all(abs(r.taken - r.target) <= 50 and r.target <= 3 * r.source_size + 1e-6 for r in report)
    assert any(r.target == 3 * r.source_size for r in report)


def test_stages_keep_rows_apart_whatever_their_ids(spark):
    # The passwords are made up for the test.
    texts = [f"{words(60, i)} password: made-up-{i:04}" for i in range(6)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a"), (8, texts[4], "a"), (8, texts[4], "a"), (None, texts[4], "a"), (9, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pairs = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    everything = Counter((i, t) for i, t, _ in rows)
    assert pairs(line_quality.keep_good(docs)) == everything
    assert pairs(near_duplicates.keep_one_per_group(docs)) == Counter({(i, t): 1 for i, t, _ in rows if (i, t) != (None, texts[4])})
    assert pairs(secret_scan.mask_secrets(docs)) == Counter((i, t[: t.index("password")] + "[SECRET]") for i, t, _ in rows)
    taken = mixing.mixture_report(docs).agg(F.sum("taken")).first()[0]
    mixed = pairs(mixing.mixed(docs))
    assert sum(n * len(t.split()) for (_, t), n in mixed.items()) == taken and any(i is None for i, _ in mixed)


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, near_duplicates.keep_one_per_group, repeated_passages.passage_digests, line_quality.judged, line_quality.keep_good,
    secret_scan.secret_report, secret_scan.mask_secrets, mixing.mixture_report, mixing.mixed,
])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_input_columns_named_like_row_keys(spark):
    """A column that only looks like a key is data: equal values don't mix rows up."""
    # The passwords are made up for the test.
    texts = [f"{words(60, 1)} password: made-up-0001", words(60, 2), f"{words(60, 3)}"]
    docs = spark.createDataFrame([(i, t, "a", 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, row_key long, row_key_ long")
    assert {r.doc_id: r.n_live for r in secret_scan.secret_report(docs).collect()} == {0: 1, 1: 0, 2: 0}
    assert {r.doc_id: r.n_words for r in line_quality.judged(docs).collect()} == {i: len(t.split()) for i, t in enumerate(texts)}
    for stage in (line_quality.keep_good, near_duplicates.keep_one_per_group, secret_scan.mask_secrets, mixing.mixed):
        got = stage(docs)
        assert got.columns == docs.columns
        assert {(r.doc_id, r.row_key, r.row_key_) for r in got.collect()} <= {(i, 0, 0) for i in range(3)}
    assert near_duplicates.keep_one_per_group(docs).count() == 3


def test_very_long_texts_take_seconds(spark):
    # The checksums, keys and numbers are made up for the test.
    sums = "\n".join(f"{i:064x}  file{i}" for i in range(100_000))
    random_keys = "\n".join(f"Zx{i:06}" + "aB3d" * 5 for i in range(20_000))
    docs = spark.createDataFrame([(1, sums, "a"), (2, random_keys, "a")], "doc_id long, text string, source string")
    started = time.monotonic()
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == "\n".join(f"[SECRET]  file{i}" for i in range(100_000)) and masked[2] == "\n".join(["[SECRET]"] * 20_000)
    texts = ["a" * 1_000_000, "a." * 300_000 + "@" + "b." * 300_000, " ".join(str(1000 + i % 9000) for i in range(50_000)), "x@y.org;" * 20_000]
    got = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert got[0].text == texts[0] and len(got[2].text) == len(texts[2]) and got[3].text.count("@mail.invalid;") == 20_000
    assert time.monotonic() - started < 120
