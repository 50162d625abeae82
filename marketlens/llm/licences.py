"""Licence scan by a trained classifier of paragraphs, confirmed by templates.

Wrapped lines are read as one paragraph, and comment signs are ignored.  A long paragraph
is taken sentence by sentence, and only sentences with a word that every licence notice
holds are looked at.

A logistic regression over hashed one- and two-word features gives each sentence a licence
family or "unknown".  It learns from the names below in sentences that grant a licence
and in sentences that deny or merely mention one, from standard file headers, and from
sentences of the corpus.  A prediction counts only if the sentence also holds a name of the
family, or most two-word phrases of its standard text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import texthash

#: Names and identifiers of each licence family, in lower case and without punctuation between words.
NAMES = {
    "agpl": ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl", "agplv3", "agpl-3.0", "agpl-3.0-only", "agpl-3.0-or-later"),
    "apache": ("apache license", "apache software license", "apache public license", "apache 2.0", "apache-2.0", "apache 2 license"),
    "bsd": ("bsd license", "bsd-style license", "bsd 2-clause", "bsd 3-clause", "2-clause bsd", "3-clause bsd", "bsd-2-clause", "bsd-3-clause", "new bsd", "simplified bsd"),
    "cc-by": ("cc by", "cc-by", "cc-by-3.0", "cc-by-4.0", "creative commons attribution", "creative commons attribution 4.0"),
    "cc-by-nc": ("cc by-nc", "cc-by-nc", "cc-by-nc-4.0", "creative commons attribution-noncommercial", "creative commons attribution noncommercial"),
    "cc-by-sa": ("cc by-sa", "cc-by-sa", "cc-by-sa-3.0", "cc-by-sa-4.0", "creative commons attribution-sharealike", "creative commons attribution sharealike"),
    "cc0": ("cc0", "cc0 1.0", "cc0-1.0", "creative commons zero"),
    "gpl": (
        "gnu general public license", "gnu gpl", "gpl", "gplv2", "gplv3", "gpl v2", "gpl v3", "gpl-2.0", "gpl-3.0", "gpl-2.0-only", "gpl-3.0-only",
        "gpl-2.0-or-later", "gpl-3.0-or-later",
    ),
    "lgpl": (
        "gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl", "lgplv2.1", "lgplv3",
        "lgpl-2.1", "lgpl-3.0", "lgpl-2.1-only", "lgpl-2.1-or-later", "lgpl-3.0-only", "lgpl-3.0-or-later",
    ),
    "mit": ("mit license", "mit-license", "mit-licensed", "license mit", "spdx-license-identifier mit", "licensed under mit", "under mit", "under the mit"),
    "mpl": ("mozilla public license", "mpl", "mpl 2.0", "mpl-2.0", "mplv2"),
}
#: Standard sentences that grant a licence without its name.
TEXTS = {
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "cc0": ("the person who associated a work with this deed has dedicated the work to the public domain by waiving all rights under copyright law",),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction",),
}
#: Standard file headers; ``{}`` is a name of the family.
HEADERS = (
    "licensed under the {} version 2.0 the license you may not use this file except in compliance with the license",
    "you can redistribute it and or modify it under the terms of the {} as published by the foundation either version 3 of the license or at your option any later version",
    "see the {} for more details", "you should have received a copy of the {} along with this program if not see the web site",
    "this source code form is subject to the terms of the {} v. 2.0", "if a copy of the {} was not distributed with this file you can obtain one at the web site",
    "use of this source code is governed by a {} that can be found in the license file", "spdx-license-identifier {}",
)
#: Sentences that place something under a licence.
GRANTS = (
    "{}", "{} copyright 2020 the authors", "license {}", "licensed under {}", "licensed under the {}", "released under the {}", "this work is licensed under the {} version 3",
    "this project is available under the terms of {}", "all code is published under the {}", "the software is distributed under {} see the license file", "made available under {}",
    "dual licensed under the {} and a commercial license", "photos are shared under {}", "it is free software covered by the {}",
)
#: Sentences that deny a licence, or only talk about it.
DENIALS = (
    "this is not released under the {}", "this work is not licensed under {}", "the code is not available under the {}", "it is no longer distributed under the {}",
    "not under the {}", "this was never published under {}", "we do not accept code under the {}", "they aren't subject to the {}", "the images are not part of what the {} covers", "these are not {}", "it cannot be used under the {}",
    "unlike the {} our terms forbid copies", "this license is incompatible with the {}", "an article about the history of the {}", "what does the {} mean for companies",
    "the lecture compares the {} with other licenses", "many people prefer the {} to other terms", "rather than the {} we chose our own terms",
)
#: Sentences with the words of licences that name none.
OTHERS = (
    "all rights reserved", "a driver's license is required to rent a car", "the license fee is due every year", "the general public may enter", "see the license agreement with your vendor",
    "the apache helicopter landed", "an apache web server", "redistribution of wealth", "the house of commons", "i hereby declare", "a fishing license", "his license was revoked",
    "please send it to me and cc the manager", "unlicensed copies are illegal", "the license plate was stolen",
)
FAMILIES = ("unknown", *NAMES)
#: Different texts, at most, and characters from the start of each, that show the classifier what is no licence.
SAMPLED_DOCUMENTS, SAMPLED_CHARACTERS = 200, 10_000
#: Share of a standard text's two-word phrases that a sentence must hold, and least probability against "unknown".
LEAST_SHARED, LEAST_PROBABILITY = 0.8, 0.5
#: Characters of a sentence that are read on each side of a licence word.
REACH = 300
#: Every name and standard text holds one of these.
KEY = re.compile(r"licen[cs]e|gpl|\bmpl|apache|bsd|\bcc(?:0|\b)|\bcommons\b|\bhereby\b|redistribution|public\W{1,9}domain|under\W{1,9}(?:the\W{1,9})?mit\b", re.I)
_BLANK = r"\n[^\S\n]*(?:[*#/;%-]+[^\S\n]*)?(?=\n)"
_BLANKS, _BREAK = re.compile(_BLANK), re.compile(_BLANK + r"|(?<=[.!?])\s[\s*#/]*(?=[A-Z])")
_BITS = 16
_JOINED = str.maketrans({c: " " for c in ",;:()[]{}<>\"'*#/"})


def _plain(text: str) -> str:
    """Lower-case words without the punctuation around them, in one spelling."""
    words = (word.strip(".!?&$%|-") for word in text.lower().replace("licence", "license").translate(_JOINED).split())
    return " ".join(word for word in words if word)


def sentences(text: str) -> Iterator[tuple[int, int, str]]:
    """Paragraph, line and words of each sentence with a licence word; both count from 0."""
    paragraph = line = last = done = 0
    for key in KEY.finditer(text):
        if key.end() <= done:
            continue
        paragraph += len(_BLANKS.findall(text, last, key.start()))
        line += text.count("\n", last, key.start())
        last, low, high = key.start(), max(0, key.start() - REACH), key.end() + REACH
        before = [b.end() for b in _BREAK.finditer(text, low, key.start())]
        after = _BREAK.search(text, key.end(), high)
        done = after.start() if after else min(high, len(text))
        yield paragraph, line, _plain(text[before[-1] if before else low : done])


def _features(rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows one after another, and their bounds by row."""
    numbers, sizes = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for part in texthash.words(rows):
        starts, pairs = part.windows(2)
        owners = np.concatenate((np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds)), part.texts_of(starts)))
        numbers.append((np.concatenate((part.hashes, pairs)) >> np.uint64(64 - _BITS)).astype(np.int64)[np.argsort(owners, kind="stable")])
        sizes.append(np.bincount(owners, minlength=len(part.bounds) - 1))
    return np.concatenate(numbers), np.cumsum(np.concatenate(sizes))


def _phrases(words: str) -> set[tuple[str, str]]:
    split = words.split()
    return set(zip(split, split[1:]))


def confirmed(words: str, family: str) -> bool:
    """Whether a sentence holds a name of the family, or most of a standard text."""
    if any(f" {name} " in f" {words} " for name in NAMES[family]):
        return True
    held = _phrases(words)
    return any(len(held & text) >= LEAST_SHARED * len(text) for text in map(_phrases, TEXTS.get(family, ())))


class LicenceModel:
    """Weights per feature and family, with a temperature that calibrates the probabilities."""

    def __init__(self, corpus: list[str]) -> None:
        """Train on the notices above and on sentences of a corpus; those that name a licence are left out."""
        rows = [(text, FAMILIES.index(family)) for family, texts in TEXTS.items() for text in texts for _ in GRANTS]
        for number, family in enumerate(FAMILIES[1:], 1):
            for name in NAMES[family]:
                rows += [(_plain(notice.format(name)), number) for notice in (*GRANTS, *HEADERS)]
                rows += [(_plain(denial.format(name)), 0) for denial in DENIALS]
        rows += [(_plain(text), 0) for text in OTHERS for _ in range(5)]
        rows += [(text, 0) for text in corpus if not any(confirmed(text, family) for family in NAMES)]
        labels = np.array([label for _, label in rows])
        numbers, bounds = _features([text for text, _ in rows])
        sizes = np.diff(bounds)
        used, codes = np.unique(numbers, return_inverse=True)
        owners = np.repeat(np.arange(len(rows)), sizes)
        weight = (1 / np.sqrt(np.maximum(sizes, 1)))[owners][:, None]
        spread = np.arange(len(rows)) % 5 == 4  # a fifth sets the temperature
        importance = np.where(labels == 0, (labels > 0).sum() / (labels == 0).sum(), 1.0) * ~spread
        by_code, uses = np.argsort(codes, kind="stable"), np.bincount(codes)
        first_uses, filled = np.cumsum(uses) - uses, np.flatnonzero(sizes)
        target, found = np.eye(len(FAMILIES))[labels], np.zeros((len(used), len(FAMILIES)))
        scores = np.zeros_like(target)
        for _ in range(300):
            scores[filled] = np.add.reduceat(found[codes] * weight, bounds[:-1][filled])
            wrong = (target - _softmax(scores)) * importance[:, None]
            found += np.add.reduceat((wrong[owners] * weight)[by_code], first_uses) / np.sqrt(1 + uses)[:, None] - 1e-4 * found
        self.weights = np.zeros((1 << _BITS, len(FAMILIES)), np.float32)
        self.weights[used] = found
        loss = lambda t: -np.log(_softmax(scores[spread] / t)[np.arange(spread.sum()), labels[spread]] + 1e-12).mean()
        self.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)

    def classify(self, rows: list[str]) -> list[list[tuple[str, float]]]:
        """Families that each sentence grants, with their probability against "unknown"."""
        numbers, bounds = _features(rows)
        sums, some = np.zeros((len(rows), len(FAMILIES))), np.flatnonzero(np.diff(bounds))
        if len(some):
            sums[some] = np.add.reduceat(self.weights[numbers], bounds[:-1][some], axis=0)
        scores = sums / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None] / self.temperature
        chances = 1 / (1 + np.exp(np.clip(scores[:, :1] - scores[:, 1:], -50, 50)))
        return [
            [(FAMILIES[1 + i], float(chance[i])) for i in np.flatnonzero(chance >= LEAST_PROBABILITY) if confirmed(words, FAMILIES[1 + i])]
            for words, chance in zip(rows, chances)
        ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def notices(texts: list[str | None], model: LicenceModel) -> list[list[dict]]:
    """Licence notices of each text by line; a paragraph has one per family, the surest."""
    places = [list(sentences(text or "")) for text in texts]
    different = list(dict.fromkeys(words for rows in places for _, _, words in rows))
    families = dict(zip(different, model.classify(different)))
    found = []
    for rows in places:
        best: dict[tuple[int, str], dict] = {}
        for paragraph, line, words in rows:
            for family, chance in families[words]:
                if chance > best.get((paragraph, family), {"probability": 0})["probability"]:
                    best[paragraph, family] = {"line": line, "licence": family, "probability": chance}
        found.append(sorted(best.values(), key=lambda n: (n["line"], n["licence"])))
    return found


def licence_scan(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, probability, n_licences, licences`` per document.

    ``licences`` lists the notices as line number, family and probability; a paragraph
    under several licences has one for each.  ``licence`` is the surest of them, the
    earliest among equals, and is missing where there is none.  Missing and empty texts
    have none.  Repeated rows come back as often as they came.
    """
    # The texts are chosen by their hashes, so no others come to the driver.
    hashed = docs.where("text is not null").select(F.substring("text", 1, SAMPLED_CHARACTERS).alias("start"), F.xxhash64("text").alias("hash"))
    chosen = [row["hash"] for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLED_DOCUMENTS).collect()]
    sample = hashed.where(F.col("hash").isin(chosen)).dropDuplicates(["hash"]).orderBy("hash").toPandas()
    model = LicenceModel([_plain(part) for start in sample["start"] for part in _BREAK.split(start)])
    kind = pa.list_(pa.struct([("line", pa.int64()), ("licence", pa.string()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = notices(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "licences"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licences array<struct<line:long,licence:string,probability:double>>"
    )
    best = F.get(F.array_sort(F.transform("licences", lambda x: F.struct((-x["probability"]).alias("p"), x["line"].alias("line"), x["licence"].alias("licence")))), F.lit(0))
    return found.select("doc_id", best["licence"].alias("licence"), (-best["p"]).alias("probability"), F.size("licences").cast("long").alias("n_licences"), "licences")
