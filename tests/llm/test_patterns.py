"""Periodic runs, licence statements and spelling variants against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import license_scans, periodic_runs, spelling_variants

ODD_TEXTS = [None, "", "  \n", "one", "a b " * 12, "a b " * 11 + "a", "x\x0by\t" * 40, "é ü ß " * 30, "z" * 30_000]


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smallest = end > start and not any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if smallest and len(stretch) >= max(24, 3 * period):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_the_definition(letters):
    rng = np.random.default_rng(letters)
    for _ in range(150):
        words = rng.integers(0, letters, rng.integers(1, 120))
        for _ in range(2):  # plant repeats, also inside each other
            at, period, times = rng.integers(0, len(words)), rng.integers(1, 20), rng.integers(2, 7)
            words = np.concatenate((words[:at], np.tile(words[at : at + period], times), words[at:]))
        assert periodic_runs.runs_of(words) == runs_by_definition(words.tolist())


def test_document_runs(spark):
    block = [f"w{i}" for i in range(50)]
    texts = ODD_TEXTS + [" ".join(["start", *block * 4, "w0", "end"]), " ".join(block), " ".join(["a"] * 30 + ["b", "c"] * 15)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in periodic_runs.document_runs(docs.union(docs.limit(1))).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_definition(words)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=None)
        want = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join("%d,%d,%d\n" % r for r in runs), " ".join(kept))]
        assert tuple(rows[doc_id]) == (doc_id, len(runs), *want, *digests), text
    assert periodic_runs.document_runs(docs.limit(0)).count() == 0


def test_licence_statements():
    scan = license_scans.Scanner(license_scans.signature_rules()).scan
    labels = lambda text: {(label, begin, end) for label, begin, end, _, _ in scan(text)[1]}
    assert labels("Licensed under the Apache License, Version 2.0.") == {("apache-2.0", 0, 8)}
    assert labels("GNU Lesser General Public License v2.1") == {("lgpl-2.1", 0, 7), ("gpl", 2, 5)}  # a counted phrase stays
    assert labels("see SPDX-License-Identifier: MIT License") == {("mit", 1, 6)}
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy") == {("mit", 0, 13)}
    assert labels("Je viens avec toi mit dem Apache") == {("apache", 6, 7)} and labels("general public licenses") == set()


def test_scanner_needs_every_keyword_and_drops_what_is_covered():
    rules = [
        license_scans.rule("inner", 1, 0.5, "b", "b"),
        license_scans.rule("outer", 2, 0.5, "a c", "a b c"),
        license_scans.rule("high", 3, 0.5, "b", "b c"),
        license_scans.rule("gated", 9, 0.5, "b missing", "b"),
    ]
    found = license_scans.Scanner(rules).scan("x A-b c b")[1]
    assert [(label, begin, end) for label, begin, end, *_ in found] == [("outer", 1, 4), ("high", 2, 4), ("inner", 4, 5)]


def test_document_licences(spark, tmp_path):
    texts = ODD_TEXTS + ["CC-BY cc by, CC BY!", "All rights reserved. General Public License; all rights\nreserved", "é" * 9 + " cc by9"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {r.doc_id: r for r in license_scans.document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        row = rows[doc_id]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cut = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[cut:] == b[cut + 1 :] if len(a) < len(b) else len(a) == len(b) and a[cut + 1 :] == b[cut + 1 :])


def test_spelling_forms_equal_brute_force(spark):
    """Made-up words: random short ones over few letters, so that many are one letter apart, and a chain of forms."""
    rng = np.random.default_rng(1)
    counts = Counter({"".join(rng.choice(list("abé"), rng.integers(4, 9))): int(2 ** rng.uniform(1, 12)) for _ in range(700)})
    counts |= {"chainwordaaa": 3, "chainwordaab": 6, "chainwordabb": 12, "chainwordbbb": 24, "chainworbbbb": 48, "x" * 300: 9, "x" * 299: 3}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 99, "x")], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_forms(spark, rows).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        assert got[word] == (form[word], root, n, len(near[word]), words.get(form[word])), word
    assert len(got) == len(words) and got["chainwordaaa"][1] == "chainworbbbb"
    assert spelling_variants.spelling_forms(spark, rows.limit(0)).count() == 0


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 3)
    texts = ["Été ÉTÉ été d'été", "naïve中文naïve Łódź", None, "", "ABC abc_abc 1a2"]
    got = spelling_variants.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert {tuple(r) for r in got} == set(Counter(words).items())
    assert spelling_variants.word_counts(spark.createDataFrame([], "text string")).where(F.col("n") > 0).count() == 0
