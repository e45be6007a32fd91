"""Each text operator against a brute-force version, an exact round trip or held-out labels.

All texts are made up for the tests: random words, with copies, edits, nulls and empty texts.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scholarlake.llm import (archives, decontaminate, language, licenses, line_dedup, near_duplicates, packing, quality,
                             repeats, toxicity)
from scholarlake.session import shared_dir

SCHEMA = "doc_id long, text string, score string"  # score: a further column whose name operators use themselves


def words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "Two Words"]
    base = ["\n".join(" ".join(words(rng, rng.randint(5, 40))) for _ in range(6)) for _ in range(12)]
    for text in base:
        edited = text.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [text, text, " ".join(edited), text[:len(text) // 2] + "\n" + " ".join(words(rng, 30))]
    texts.append("long " * 3000 + base[0])
    return [(k, text, "x") for k, text in enumerate(texts)] + [(3, "one", "x"), (None, base[1], "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_strings(docs, rows):
    data = [(k, (t or "").encode()) for k, t, _ in rows]
    found = collections.Counter(t[i:i + 200] for _, t in data for i in range(len(t) - 199))
    want = collections.Counter()
    for k, text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if found[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        want[k, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert collections.Counter(tuple(r) for r in repeats.remove_repeats(docs).collect()) == want


def test_difference_cover():
    assert len({(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}) == repeats.PERIOD


def test_surroundings_that_differ_in_high_bits_only_are_told_apart(spark):
    sent = repeats.Sent(np.array([5, 5, 6, 6], np.uint64), np.array([1, 1 + (1 << 32), 7, 7], np.uint64))
    rows = spark.createDataFrame(pa.Table.from_batches([sent.rows(0, 1)]))
    answers = [a.asDict() for a in repeats.sort_names(rows).first().answers]
    assert sent.verdicts(answers).tolist() == [repeats.OPEN, repeats.OPEN, repeats.REPEATED, repeats.REPEATED]


def test_a_block_sends_a_common_string_once():
    names = np.repeat(np.array([5, 9], np.uint64), 100_000)
    sent = repeats.Sent(names, np.arange(1, len(names) + 1, dtype=np.uint64))
    assert sent.names.tolist() == [5, 9] and sent.reach.tolist() == [repeats.MIXED] * 2
    assert set(sent.verdicts([{"bucket": 0, "states": bytes(2)}])) == {repeats.OPEN}


def component_rows(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs."""
    sets = {}
    for k, text, _ in rows:
        parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)}
        sets[k] = runs or ({tuple(parts)} if parts else set())
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and 100 * len(x & y) >= percent * len(x | y)]
    group = {k: k for k in sets}
    before = None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min((g for g in (group[a], group[b]) if g is not None), default=None)
    return {(k, len(s), group[k]) for k, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups(docs, rows, size, percent):
    found = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == component_rows(rows, size, percent)


def test_separate_copies_of_one_text_are_linked_with_each_other(spark):
    rng = random.Random(11)
    base, rows = words(rng, 150), []
    for _ in range(60):  # copies edited in 1 to 12 places, and some edited again a little
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 12)):
            copy[at] = rng.choice(["new", "other", "x" + copy[at]])
        rows.append((len(rows), " ".join(copy), "x"))
        for _ in range(rng.choice([0, 0, 1, 2])):
            copy[rng.randrange(150)] = "again"
            rows.append((len(rows), " ".join(copy), "x"))
    want = component_rows(rows, 4, 85)
    assert 5 < len({group for _, _, group in want}) < len(rows) - 5
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == want


def test_copies_edited_in_different_places_are_not_compared_by_shingles(spark):
    base = [f"word{k}" for k in range(150)]
    edited = lambda *places: " ".join("new" if k in places else word for k, word in enumerate(base))
    texts = [edited(), edited(70), edited(*range(5, 145, 20)), edited(*range(15, 145, 20))]
    sets = near_duplicates.document_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"], 4)
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (2, 3)], "a long, b long")
    found = near_duplicates.close_pairs(pairs, sets.drop("set_key").withColumnRenamed("doc_id", "set_key"), 85)
    assert [(r.a, r.b) for r in found.collect()] == [(0, 1)]


def test_repeated_lines(docs, rows):
    lines = [(k, n, set(line.lower().split())) for k, text in sorted({(k, t) for k, t, _ in rows if k is not None and t})
             for n, line in enumerate(text.split("\n"))]
    lines = [(None, n, set(line.lower().split())) for k, t, _ in rows if k is None for n, line in enumerate(t.split("\n"))] + lines
    lines = [line for line in lines if line[2]]
    want = {(k, n) for at, (k, n, s) in enumerate(lines) if any(100 * len(s & o) >= 80 * len(s | o) for _, _, o in lines[:at])}
    result = line_dedup.drop_repeated_lines(docs).collect()
    assert len(result) == len(rows)
    assert {(r.doc_id, n) for r in result for n in r.removed_lines} == want


def test_repeated_lines_store_less_than_the_text(spark):
    rng = np.random.default_rng(5)
    texts = ["\n".join(" ".join(f"{word:05x}" for word in rng.integers(0, 16**5, 40)) for _ in range(20)) for _ in range(200)]
    texts.append(texts[0].replace("\n", " more\n"))
    folder = Path(shared_dir(spark), "scholarlake", "line_dedup")
    before = set(folder.rglob("*.parquet"))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found if r.removed_lines} == {200: list(range(20))}
    assert sum(file.stat().st_size for file in set(folder.rglob("*.parquet")) - before) < sum(map(len, texts))


def test_long_lines_with_some_words_in_common_are_not_compared_by_words(spark):
    words = [f"word{k}" for k in range(160)]
    texts = [" ".join(words[:100]), " ".join(words[5:105]), " ".join(words[60:160])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = line_dedup.sketched_lines(docs, np.zeros(line_dedup.RARITY_SLOTS, dtype=np.uint8)).select(
        F.col("place.doc_id").alias("id"), "n", "bitmaps")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in line_dedup.close_pairs(pairs, sets).collect()] == [(0, 1)]


def test_short_lines_and_all_white_space(spark):
    texts = ["Home\n\nhome \n \nabout us", "About\tus\r\none two three four", "one two three four five\none two three six",
             "静かな 夜の 海\n静かな\u3000夜の\u3000海\n静かな夜の海", "静かな夜の海\none two three"]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {0: [2], 1: [0], 2: [0], 3: [1], 4: [0]}


def test_all_white_space_parts_words(spark):
    spaces = line_dedup.ASCII_SPACES + line_dedup.WIDE_SPACES
    assert set(spaces) == {chr(c) for c in range(0x3001) if chr(c).isspace()} - set(" \n")
    rows = spark.createDataFrame([(f"é{space}b",) for space in spaces] + [("a\tb",), ("a\nb",)], "text string")
    found = [r[0] for r in rows.select(line_dedup.plain_spaces(rows.text)).collect()]
    assert found == ["é b"] * len(spaces) + ["a b", "a\nb"]


def test_quality_figures(docs, rows):
    for r in quality.judge_quality(docs.where("doc_id is not null")).collect():
        text = r.text or ""
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(parts[i:i + 8]) for i in range(len(parts) - 7))
        repeated = {i + k for i in range(len(parts) - 7) if runs[tuple(parts[i:i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(parts), sum(map(len, parts)), len(repeated))
        assert not (r.kept and r.base_failed)


def test_packing_round_trip(docs, rows):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, ["doc_id"], tokenizer, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    filled = packed.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and len(filled) <= 1.05 * packed.length.sum() / 256 + 1
    coder = packing.Tokenizer.from_file(tokenizer)
    tokens = sum(len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert packed.length.sum() == tokens


def test_archive_round_trip(spark):
    pages = [(3, "http://a b\n", "x" * 200), (1, None, "x" * 200), (None, "u", "x" * 200), (5, "u", None), (6, "u", "é"), (7, "u", "é")]
    found = archives.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found} == {
        (3, "revisit", 1, 200), (1, "response", None, 200), (None, "revisit", 1, 200), (5, "response", None, 0),
        (6, "response", None, 2), (7, "response", None, 2)}
    with pytest.raises(ValueError):
        archives.parse_record(archives.format_record(1, "u", b"abc", "0" * 64, None, "2020-01-01T00:00:00Z"))


def test_benchmark_passages(spark):
    passage = " ".join(words(random.Random(5), 50))
    edited = passage[:60] + "zz" + passage[62:120] + passage[122:]
    texts = [(1, f"before {edited} after"), (2, passage.upper()), (3, passage[:90]), (4, None), (5, ""), (2, passage)]
    found = decontaminate.mark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame([(9, passage), (8, None), (7, "short")], "item_id long, text string"))
    assert sorted((r.doc_id, [p.item_id for p in r.passages]) for r in found.collect()) == [
        (1, [9]), (2, [9]), (2, [9]), (3, []), (4, []), (5, [])]


def test_short_benchmark_passages(spark):
    letters = "abcdefghijklmnopqrstuvwxy0123456789"
    items, texts = [(0, "?!")], [(0, "----")]
    for size in range(1, 36):
        edits = int(size * decontaminate.EDIT_RATE)
        edited = list(letters[-size:])
        for k in range(edits):
            edited[(k + 1) * size // (edits + 1)] = "z"
        items.append((size, letters[-size:]))
        texts.append((size, f"before {''.join(edited)} after"))
    found = decontaminate.mark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    edits = {r.doc_id: {p.item_id: p.edits for p in r.passages}.get(r.doc_id) for r in found}
    assert edits == {0: None} | {size: int(size * decontaminate.EDIT_RATE) for size in range(1, 36)}


def test_license_places(spark):
    texts = [(1, "Released under the MIT License. Under the MIT license!"), (2, "GNU General Public License, version 3"), (3, None),
             (1, "Released under the MIT License. Under the MIT license!")]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found if r.doc_id < 3) == [
        (1, 9, 2, 1, 5, "mit", "mit"), (1, 9, 2, 1, 5, "mit", "mit"), (2, 6, 0, None, None, "", "gpl-3")]


def test_quoted_parts_of_licenses(spark):
    want = {
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License": "gpl-3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "agpl-3",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Text: CC BY 4.0": "cc-by", "Text: CC BY-SA 4.0": "cc-by-sa", "Data: CC0 1.0": "cc0",
        "The software is provided to all members without a fee": "",
        licenses.TEXTS[list(licenses.TEXT_FILES).index("GPL-3")].text: "gpl-3",
    }
    found = licenses.scan_licenses(spark.createDataFrame([(t,) for t in want], "text string"), ["text"]).collect()
    assert {r.text: r.labels for r in found} == want


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    rows = []
    for k in range(400):
        toxic = k % 5 == 0
        text = words(rng, 40, "abcde" if k % 2 else "vwxyz") + ["blarg" + rng.choice("aeiou")] * toxic
        rng.shuffle(text)
        rows.append((k, " ".join(text), "a" if k % 2 else "v", int(toxic)))
    rows.append((400, None, None, 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.learn_languages(table.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, model, ["doc_id"]).collect()}
    assert found[400] == "und" and all(found[k] == lang for k, _, lang, _ in rows[200:400])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        table, toxicity.learn_toxicity(table.where("doc_id < 200")), ["doc_id"]).collect()}
    assert all((scores[k] > 0.3) == bool(toxic) for k, _, _, toxic in rows[200:])


def test_language_of_a_text_does_not_depend_on_its_neighbours():
    scores = np.random.default_rng(4).normal(size=(3, language.SLOTS)).astype(np.float32)
    model = language.LanguageModel(("a", "b", "c"), scores)
    texts = ["la", "", "x", "é", "el la", "y", "une très longue phrase " * 40, "la"]
    shares = [language.language_shares(model, pa.array([t.encode()]))[0] for t in texts]
    for order in (slice(None), slice(None, None, -1)):
        assert np.allclose(language.language_shares(model, pa.array([t.encode() for t in texts[order]])), shares[order])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert licenses.scan_licenses(none, ["doc_id"]).count() == 0
    assert packing.pack_documents(none, ["doc_id"], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert archives.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(toxicity.labelled_sample(none, labels)), ["doc_id"]).count() == 0
    model = language.learn_languages(none.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify_languages(none, model, ["doc_id"]).count() == 0


def test_token_ids_of_capitals_that_lower_to_two_characters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        word_ids = packing.WordIds(file.read())
    for text in ("Σ İ.", "ΑΣ aİ) b", "İ;", "Σ I.", "ΣİΣ!? İ:"):
        ids = np.frombuffer(word_ids.of_text(text), dtype="<u4").tolist()
        assert ids == word_ids.tokenizer.encode(text, add_special_tokens=False).ids, text
