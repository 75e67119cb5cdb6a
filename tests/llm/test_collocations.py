"""Phrase mining against counts made one phrase at a time.  All texts are invented for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ridewire.llm import collocations

SCHEMA = "text string, lang string, words string, n long, score double"


def by_hand(rows: list[tuple], top: int, least: int) -> set[tuple]:
    count, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                count.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inside = set()
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                shorter = (lang, *words[i:i + size])
                if 100 * a >= 80 * candidates[shorter]:
                    inside.add(shorter)
    found: dict[str, list] = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) in inside:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = count[(lang, *words[:k])], count[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "of", "New", "york", "city", "café", "x", "a b", " ", "long" * 40]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]

    def text(n: int) -> str:
        return "".join(w + m for w, m in zip(rng.choices(words, [9, 8, 5, 5, 4, 2, 2, 1, 1, 1], k=n), rng.choices(marks, k=n)))

    made = [(text(rng.randrange(60)), rng.choice(["en", "en", "de", None])) for _ in range(400)]
    passage = "one passage that stands in a third of all rows and is never changed"
    made += [(passage, "en")] * 200 + [(None, "en"), ("", None), ("...", "fr"), (text(3000), "en"), ("same words", "und")]
    return made


@pytest.mark.parametrize("budget, top", [(1_000_000, 2000), (500, 25)])
def test_phrases(spark, rows, budget, top):
    docs = spark.createDataFrame([(*r, "x", None, 1.0) for r in rows], SCHEMA).repartition(5)
    found = collocations.mine_phrases(docs, top=top, least=30, budget=budget)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = found.collect()
    assert len(found) > 40 and {tuple(r) for r in found} == by_hand(rows, top, 30)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "PORTION_BYTES", 10)
    parts = collocations._parts(["one two three four, five six seven. eight", "no end in sight for this text", None])
    assert parts == [b"one two three four", b" five six seven", b" eight", b"no end in sight for this text", b""]


def test_large_groups_are_divided():
    groups = collocations.group_prefixes(np.array([3, 4, 0, 25, 2, 9]), 10)
    assert groups.first.tolist() == [0, 0, 0, 1, 4, 5] and groups.parts.tolist() == [1, 1, 1, 3, 1, 1]


def test_nothing_to_mine(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.mine_phrases(spark.createDataFrame([("rare words", "en", None, None, None)], SCHEMA)).count() == 0
