"""Stretches of text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that is at least LEAST_PERIODS * q and LEAST_WORDS words long and that no neighbouring word
extends.  All runs of a text are found exactly, of any period.

Candidates lie on harmonic grids: a run of period q covers LEAST_PERIODS neighbouring
multiples of q, and these words are equal.  How far the text really repeats around a
candidate is the length of the common extension of two places.  A run-length grammar
answers it: recompression alternately replaces blocks of one symbol and pairs of symbols by
new ones until little is left, and equal stretches of text get equal symbols but for a few
at their ends.  So two places are compared by climbing the grammar while symbols agree,
and descending again where they differ.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scholarlake.llm.arrays import mix, text_slices

LEAST_PERIODS = 4
LEAST_WORDS = 6

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass
class Level:
    """One string of symbols and its parsing into groups, the symbols of the next level.

    Groups are blocks of one symbol, or pairs of a left and a right symbol; others stand alone.
    """

    symbols: np.ndarray
    first: np.ndarray  # place of each group's first symbol; one more for the end
    closing: np.ndarray | None  # in a pair level: whether a symbol ends its group wherever it stands; None in a block level

    def __post_init__(self):
        self.group = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def mirrored(self) -> Level:
        """The same level of the reversed text: left symbols become right ones."""
        closing = None if self.closing is None else ~self.closing[::-1]
        return Level(self.symbols[::-1], len(self.symbols) - self.first[::-1], closing)

    def step(self, a: np.ndarray, b: np.ndarray, climbing: bool) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols to pass from places with equal symbols, and whether the next ones surely differ."""
        if self.closing is None:
            left_a, left_b = self.first[self.group[a] + 1] - a, self.first[self.group[b] + 1] - b
            return np.minimum(left_a, left_b), left_a != left_b
        steps = self.closing[a].astype(np.int64) if climbing else np.ones(len(a), np.int64)
        return steps, np.zeros(len(a), bool)


def compress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a string: its levels from the text upwards, until one symbol is left."""
    levels = []
    for attempt in itertools.count():
        edges = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        if len(edges) + 1 < len(symbols):
            first = np.concatenate([[0], edges, [len(symbols)]])
            levels.append(Level(symbols, first, None))
            symbols = pd.factorize(symbols[first[:-1]] << 32 | np.diff(first))[0]
        if len(symbols) == 1:
            return levels
        # A symbol's side is a bit of its number, scrambled anew each time.
        right = mix((symbols + (attempt << 40)).astype(np.uint64)) >> np.uint64(63) == 1
        paired = right[1:] & ~right[:-1]  # the symbol pairs with the one before
        if paired.any():
            first = np.concatenate([[0], np.flatnonzero(~paired) + 1, [len(symbols)]])
            levels.append(Level(symbols, first, right))
            second = np.where(np.diff(first) == 2, symbols[first[1:] - 1] + 1, 0)
            symbols = pd.factorize(symbols[first[:-1]] << 32 | second)[0]


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of different places, how many symbols from there on are equal."""
    start, a, b = a, a.copy(), b.copy()
    stopped = np.full(len(a), -1)
    active = np.arange(len(a))
    for depth, level in enumerate(levels):
        equal = level.symbols[a[active]] == level.symbols[b[active]]
        stopped[active[~equal]] = depth
        active = active[equal]
        steps, over = level.step(a[active], b[active], climbing=True)
        a[active] += steps
        b[active] += steps
        stopped[active[over]] = depth
        active = active[~over]
        if not len(active):
            break
        a[active], b[active] = level.group[a[active]], level.group[b[active]]
    for depth in range(stopped.max(initial=0) - 1, -1, -1):
        level, active = levels[depth], np.flatnonzero(stopped > depth)
        a[active], b[active] = level.first[a[active]], level.first[b[active]]
        active = active[level.symbols[a[active]] == level.symbols[b[active]]]
        steps, _ = level.step(a[active], b[active], climbing=False)
        a[active] += steps
        b[active] += steps
    return a - start


def grid_candidates(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) wherever LEAST_PERIODS neighbouring multiples of a period up to ``longest`` hold equal symbols."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low = 1
    while low <= longest:
        period = np.arange(low, min(2 * low, longest + 1))
        multiples = np.arange(-(-len(symbols) // low))
        grid = period[:, None] * multiples
        inside = grid < len(symbols)
        words = np.where(inside, symbols[np.where(inside, grid, 0)], -1)
        same = (words[:, 1:] == words[:, :-1]) & inside[:, 1:]
        width = same.shape[1] - LEAST_PERIODS + 2
        if width > 0:
            hit = np.logical_and.reduce([same[:, k:k + width] for k in range(LEAST_PERIODS - 1)])
            row, column = np.nonzero(hit)
            places.append(grid[row, column])
            periods.append(period[row])
        low *= 2
    return np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a string as rows (start, length, period), by start, then period.

    The string's first and last symbol stand nowhere else; ``longest`` is the greatest period looked for.
    """
    place, period = grid_candidates(symbols, longest)
    found = [np.zeros((0, 3), np.int64)]
    if len(place):
        levels = compress(symbols)
        mirrored, last = [level.mirrored() for level in levels], len(symbols) - 1
        # Neighbouring candidates of one period mostly lie in the same run: try the first of
        # each series, then all that its run does not cover.
        series = np.cumsum(np.concatenate([[True], (np.diff(place) != period[1:]) | (np.diff(period) != 0)])) - 1
        tried = np.concatenate([[0], np.flatnonzero(np.diff(series)) + 1])
        for attempt in range(2):
            at, step = place[tried], period[tried]
            behind = at + step + common_extension(levels, at, at + step)
            before = common_extension(mirrored, last - at + 1, last - at - step + 1)
            found.append(np.column_stack([at - before, behind - at + before, step]))
            if attempt == 0:
                ends = behind
                tried = np.flatnonzero(place + (LEAST_PERIODS - 1) * period >= ends[series])
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats with multiples of its period; the smallest stands first.
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without what each run repeats after its first period."""
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words)


def _joined(texts: list[np.ndarray], first_free: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one string, parted by symbols of their own, and where each text starts (and one more would)."""
    marks = np.arange(first_free, first_free + len(texts) + 1)[:, None]
    string = np.concatenate([marks[0], *[part for text, mark in zip(texts, marks[1:]) for part in (text, mark)]])
    return string, np.cumsum([1, *[len(text) + 1 for text in texts]])


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    names: defaultdict = defaultdict(itertools.count().__next__)
    named = [np.fromiter(map(names.__getitem__, words), np.int64, len(words)) for words in texts]
    longest = max(map(len, texts), default=0) // LEAST_PERIODS
    string, starts = _joined(named, len(names))
    # Most texts hold no candidate; the grammar is built for the others only.
    chosen = np.unique(np.searchsorted(starts, grid_candidates(string, longest)[0], "right") - 1)
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if len(chosen):
        string, starts = _joined([named[k] for k in chosen], len(names))
        found = find_runs(string, longest)
        cuts = np.searchsorted(found[:, 0], starts)
        for k, a, b, start in zip(chosen, cuts, cuts[1:], starts):
            runs[k] = found[a:b] - [start, 0, 0]
    return runs


def collapse_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of all documents with ``runs`` and ``collapsed_text``.

    ``runs`` lists all runs of the whole text by start, then period; words are parted by
    ASCII white space and numbered from 0.  ``collapsed_text`` holds the words joined by one
    space, without those that a run repeats after its first period.  A null text has no words.
    Kept columns named ``runs`` or ``collapsed_text`` are replaced.
    """
    keep = [c for c in keep if c not in ("runs", "collapsed_text")]

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            texts = [(text or "").encode().split() for text in batch.column("__text").to_pylist()]
            runs = runs_of_texts(texts)
            rows = np.concatenate(runs)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
            spans = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                 pa.array([collapse(words, r) for words, r in zip(texts, runs)], pa.binary()).cast(pa.string())],
                names=[*keep, "runs", "collapsed_text"])

    rows = docs.select(*keep, docs["text"].alias("__text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(collapsed, f"{schema}, runs {RUNS_TYPE}, collapsed_text string")
