"""Phrase counts and scores against a plain count of all word windows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm.collocations import chunk_dictionary, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, score string"


def expected(rows: list[tuple], least: int, longest: int, best: int, percent: int = 100) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = {}
    for lang, f in counts.items():
        total = sum(c for g, c in f.items() if len(g) == 1)
        candidates = [g for g, c in f.items() if len(g) > 1 and c >= least]
        found = []
        for g in candidates:
            inside = any(len(h) > len(g) and 100 * f[h] >= percent * f[g] and any(h[i : i + len(g)] == g for i in range(len(h))) for h in candidates)
            if not inside:
                score, k = min((1000 * f[g] * total // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                found.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]], total))
        result[lang] = [(i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right, n) in enumerate(sorted(found)[:best], 1)]
    return {lang: rows for lang, rows in result.items() if rows}


def found(spark, rows: list[tuple], **settings) -> dict[str, list[tuple]]:
    by_lang: dict[str, list[tuple]] = {}
    for r in collocations(spark.createDataFrame(rows, SCHEMA), **settings).collect():
        by_lang.setdefault(r["lang"], []).append(tuple(r)[1:])
    return {lang: sorted(rows) for lang, rows in by_lang.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with repeated passages, long pieces, odd spacing and missing values."""
    rng = np.random.default_rng(3)
    words = ["a", "b", "C", "dé", "e f", "g#", "Ä", "h"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30), p=[0.3, 0.2, 0.15, 0.1, 0.1, 0.05, 0.05, 0.05])) for _ in range(60)]
    texts += [" ".join(rng.choice(words, 900)), "a a a a a a a", texts[0], texts[0], "  b\t\tC,b C;b\tC\nb\x0bC  ", "", " . , ", "a b c. " * 300]
    return [(i, t, ["en", "fr", None][i % 3], "x", 1, None) for i, t in enumerate(texts)] + [(None, None, "en", None, None, None)]


@pytest.mark.parametrize("settings", [{"least": 5, "longest": 5, "best": 2000}, {"least": 9, "longest": 3, "best": 7, "covered_percent": 60}])
def test_equals_a_plain_count(spark, rows, settings):
    want = expected(rows, settings["least"], settings["longest"], settings["best"], settings.get("covered_percent", 100))
    assert found(spark, rows, **settings) == want


def test_repeated_text_is_one_chunk_and_every_word_counts_once(spark, rows):
    once, thrice = (chunk_dictionary(spark.createDataFrame(r, SCHEMA), 5).toPandas() for r in (rows, rows * 3))
    assert len(once) == len(thrice) and 3 * once["times"].sum() == thrice["times"].sum()
    words = sum(len(re.findall("[^ \t.,;:!?\n-\r]+", t or "")) for _, t, *_ in rows)
    assert (once["starts"] * once["times"]).sum() == words


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
