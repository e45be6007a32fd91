"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

from scholarlake.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            length = k - start + period
            if k > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            k += k == start
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng: random.Random) -> list[bytes]:
    words = rng.choices([b"a", b"b", b"c"][:rng.randint(1, 3)], k=rng.randint(0, 60))
    phrase = rng.choices([b"a", b"b", b"c", b"d", b"e"], k=rng.randint(1, 9))
    return words + (phrase * 12)[:rng.choice([0, rng.randint(1, 90)])] + rng.choices([b"a", b"b"], k=rng.randint(0, 9))


def test_runs_of_random_texts():
    rng = random.Random(5)
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        assert [[tuple(run) for run in runs.tolist()] for runs in periodic_runs.runs_of_texts(texts)] == [plain_runs(t) for t in texts]


def test_long_texts():
    assert periodic_runs.runs_of_texts([[b"a"] * 100_000, [b"a", b"b"] * 30_000])[1].tolist() == [[0, 60_000, 2]]
    numbers = [b"%d" % (k // 8) for k in range(20_000)]
    interleaved = [word for number in numbers for word in (b"a", number)]  # 2,500 runs that overlap by one word
    assert len(periodic_runs.runs_of_texts([interleaved])[0]) == 2500


def test_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "é é\té é\né é é", "no no", *[b"  ".join(made_up_text(rng)).decode() for _ in range(40)]]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[3], "x"), (None, "a b " * 5, None)]
    docs = spark.createDataFrame(rows, "id long, text string, runs string").repartition(3)  # runs: a name the operator uses itself
    want = []
    for key, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((key, runs, " ".join(w for k, w in enumerate(words) if k not in repeated)))
    got = periodic_runs.collapse_runs(docs, docs.columns[:1] + ["runs"])
    assert got.columns == ["id", "runs", "collapsed_text"]
    assert sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed_text) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0), ["id"]).count() == 0
