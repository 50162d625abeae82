"""Licence notices in wordings that the classifier has not seen in training."""

from __future__ import annotations

import time

import pytest

from marketlens.llm import licences

#: Made-up and standard notices with the family that each grants.
GRANTED = [
    ("MIT License\n\nCopyright (c) 2021 A. Person", "mit"), ("Apache License 2.0", "apache"), ("# SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl"),
    ("GPLv3", "gpl"), ("Our tools are open source (BSD 3-Clause).", "bsd"), ("You may copy these pictures under CC BY-SA 4.0.", "cc-by-sa"),
    (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General\n * Public License as published by\n * the Free Software Foundation, either version 3 of the License", "gpl"),
    ("This library is distributed in the hope that it will be useful. See the GNU\nLesser General Public License for more details.", "lgpl"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights", "mit"),
    ("// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.", "mpl"), ("Except where noted, text on this site is under a Creative Commons Attribution 4.0 International licence.", "cc-by"),
    ("The data set has been placed under CC0 by its makers.", "cc0"), ("The server part is offered under the GNU Affero General Public License, version 3.", "agpl"),
    ("Contributions are accepted under the MIT licence.", "mit"), ("Everything in this folder: Apache-2.0", "apache"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Weather today\nReleased under the MIT License.\nNo rain is expected", "mit"),
]
#: Made-up sentences that grant none.
NOT_GRANTED = [
    "This is not released under the MIT license.", "The plugin isn't available under the GPL.", "These files are not covered by the Apache License.", "It was never under the BSD license.",
    "A driver's license is needed to rent a car.", "Der Vertrag gilt nur mit Lizenz.", "The redistribution of land began in 1950.", "I hereby apply for the job.", "Apache tribes lived there.",
    "All rights reserved. See the licence agreement.", "She studied at MIT under a famous teacher.", "The general public license the hall for weddings.", "", "...", "Please cc by noon the whole team not me.",
]


@pytest.fixture(scope="module")
def model():
    return licences.LicenceModel(["the weather is fine today", "prices rose again in may"])


def test_precision_and_recall_on_notices_kept_from_training(model):
    texts = [text for text, _ in GRANTED] + NOT_GRANTED
    wanted = [{family} for _, family in GRANTED] + [set() for _ in NOT_GRANTED]
    got = [{notice["licence"] for notice in found} for found in licences.notices(texts, model)]
    right = sum(len(a & b) for a, b in zip(got, wanted))
    wrong = [(text, a, b) for text, a, b in zip(texts, got, wanted) if a != b]
    assert right >= 0.9 * len(GRANTED) and right >= 0.9 * sum(map(len, got)), wrong


def test_every_name_is_looked_at():
    names = [name for group in (licences.NAMES, licences.TEXTS) for texts in group.values() for name in texts]
    assert [name for name in names if not licences.KEY.search(name)] == []


def test_paragraphs(model):
    text = "Title\n\nThis tool is released under the MIT License.\nCopies are under the MIT License.\n\nLicensed under the MIT License and the Apache License, Version 2.0."
    found, = licences.notices([text], model)
    assert [(n["line"] > 4, n["licence"]) for n in found] == [(False, "mit"), (True, "apache"), (True, "mit")]


def test_documents(spark):
    long = "license " * 200_000 + "x" * 1_000_000 + "\n\nReleased under the MIT License."
    texts = ["Some text.\nLicensed under the Apache License,\nVersion 2.0.\nMore text.", None, "", "plain", long, "GPLv3"]
    rows = spark.createDataFrame([*enumerate(texts), (None, "GPLv3"), (5, "GPLv3")], "doc_id long, text string").selectExpr("*", "'x' as licence", "1 as line")
    started = time.time()
    got = [(r.doc_id, r.licence, r.n_licences) for r in licences.licence_scan(rows).collect()]
    assert sorted(got, key=str) == sorted([(0, "apache", 1), (1, None, 0), (2, None, 0), (3, None, 0), (4, "mit", 1), (5, "gpl", 1), (5, "gpl", 1), (None, "gpl", 1)], key=str)
    assert time.time() - started < 60
    assert licences.licence_scan(rows.limit(0)).collect() == []
