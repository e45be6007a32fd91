"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Word beginnings that mark labelled toxic texts form a trie.  Its product with
Levenshtein automata of one edit is a single deterministic automaton, which all
words of many texts walk through together.  Each term found is judged by the
words around it: within quotation marks or after a reporting word it counts as
quoted, else as used.  A logistic model weighs used and quoted, exact and
misspelled terms into a score.

Rows: a null or empty text has no terms and gets the model's lowest score; with no
labelled rows, or only one kind of label, every score is 0.  Repeated rows, null
ids and further columns pass through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scholarlake.llm.arrays import NOT_ALPHANUMERIC, Words, text_bytes, text_slices

SHORTEST_TERM, LONGEST_TERM = 4, 12
CONTEXT_WORDS = 8
QUOTE_MARKS = '"“”„«»'
REPORTING_WORDS = {"said", "says", "wrote", "writes", "quoted", "called", "reported", "dit", "écrit", "sagte",
                   "schrieb", "dijo", "escribió"}
FEATURES = 5
NO_MATCH = 2  # more edits than the automaton allows


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, the automaton over bytes, and the weights of the features."""

    terms: tuple[str, ...]
    byte_class: np.ndarray  # class of each byte value
    steps: np.ndarray  # state x class -> state; state 0 can no longer match
    edits: np.ndarray  # edits of the best term that ends in a state, else NO_MATCH
    weights: np.ndarray  # one per feature, then the constant


def learn_terms(labelled: DataFrame, max_terms: int = 256, min_evidence: float = 14.0) -> list[str]:
    """Word beginnings far more frequent in toxic texts than chance allows.

    ``labelled`` has text and toxic.  The evidence of a term is the number of texts
    that hold it times the divergence of its toxic share from the overall share.
    """
    word = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{%d,}" % SHORTEST_TERM), F.lit(0)))
    begins = F.flatten(F.transform(word, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST_TERM), F.least(F.length(w), F.lit(LONGEST_TERM))), lambda n: F.substring(w, F.lit(1), n))))
    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not totals.n or not totals.toxic or totals.toxic == totals.n:
        return []
    share = totals.toxic / totals.n
    p = F.col("toxic") / F.col("n")
    part = lambda q, base: F.when(q > 0, q * F.log(q / base)).otherwise(0.0)
    found = (labelled.select("toxic", F.explode(F.array_distinct(begins)).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= 3) & (p > 0.7))
             .withColumn("evidence", F.col("n") * (part(p, share) + part(1 - p, 1 - share)))
             .where(F.col("evidence") >= min_evidence)
             .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(20 * max_terms).collect())
    chosen: list[str] = []
    for row in found:
        if len(chosen) < max_terms and not any(row.term.startswith(t) or t.startswith(row.term) for t in chosen):
            chosen.append(row.term)
    return chosen


def build_automaton(terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One automaton for the words that begin with a term, or with one edit of it.

    A state is the set of trie nodes reachable so far with the fewest edits each.
    """
    children: list[dict[int, int]] = [{}]
    final: set[int] = set()
    for term in terms:
        node = 0
        for byte in term.encode():
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
        final.add(node)
    letters = sorted({b for c in children for b in c})
    byte_class = np.zeros(256, dtype=np.int64)
    byte_class[letters] = np.arange(1, len(letters) + 1)

    def closed(nodes: dict[int, int]) -> frozenset[tuple[int, int]]:
        for node, used in list(nodes.items()):  # a term's letter may be missing from the word
            if used == 0:
                for child in children[node].values():
                    nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    start = closed({0: 0})
    number = {frozenset(): 0, start: 1}
    waiting, steps = [start], {0: [0] * (len(letters) + 1)}
    while waiting:
        state = waiting.pop()
        row = []
        for byte in [None, *letters]:
            after: dict[int, int] = {}
            for node, used in sorted(state, key=lambda x: x[1]):
                if byte in children[node]:
                    after[children[node][byte]] = min(used, after.get(children[node][byte], 1))
                if used == 0:
                    for other in (node, *children[node].values()):
                        after.setdefault(other, 1)
            target = closed(after)
            if target not in number:
                number[target] = len(number)
                waiting.append(target)
            row.append(number[target])
        steps[number[state]] = row
    edits = np.full(len(number), NO_MATCH, dtype=np.int8)
    for state, k in number.items():
        edits[k] = min((used for node, used in state if node in final), default=NO_MATCH)
    return byte_class, np.array([steps[k] for k in range(len(number))], dtype=np.int64), edits


def match_words(model: ToxicityModel, words: Words) -> np.ndarray:
    """Fewest edits between each word's beginning and a term; NO_MATCH if more than one."""
    best = np.full(len(words.starts), NO_MATCH, dtype=np.int8)
    active = np.flatnonzero(words.ends - words.starts >= SHORTEST_TERM - 1)
    at = words.starts[active]
    state = np.ones(len(active), dtype=np.int64)
    while len(active):
        state = model.steps[state, model.byte_class[words.data[at]]]
        best[active] = np.minimum(best[active], model.edits[state])
        at = at + 1
        go_on = (state != 0) & (at < words.ends[active]) & (best[active] > 0)
        active, at, state = active[go_on], at[go_on], state[go_on]
    return best


def is_quoted(before: str, after: str) -> bool:
    """Whether the words around a term mark it as somebody else's."""
    marks = sum(before.count(q) for q in QUOTE_MARKS)
    return (marks % 2 == 1 and any(q in after for q in QUOTE_MARKS)) or not REPORTING_WORDS.isdisjoint(before.split())


def text_features(model: ToxicityModel, lowered: pa.Array) -> np.ndarray:
    """Per text: used and quoted exact terms, used and quoted misspelled ones (logarithms), and the densest context."""
    data, offsets = text_bytes(lowered)
    words = Words(data, offsets, NOT_ALPHANUMERIC)
    edits = match_words(model, words)
    hits = np.flatnonzero(edits < NO_MATCH)
    counts = np.zeros((len(lowered), FEATURES))
    if not len(hits):
        return counts
    text = np.searchsorted(words.first, hits, side="right") - 1
    low = np.maximum(hits - CONTEXT_WORDS, words.first[text])
    high = np.minimum(hits + CONTEXT_WORDS, words.first[text + 1] - 1)
    exact = np.concatenate([[0], np.cumsum(edits == 0)])
    dense = exact[high + 1] - exact[low]
    raw = data.tobytes()
    decode = lambda a, b: raw[a:b].decode("utf-8", "ignore")
    for k, t, a, b, near in zip(hits, text, words.starts[low], words.ends[high], dense):
        a, b = max(a - 1, offsets[t]), min(b + 1, offsets[t + 1])
        quoted = is_quoted(decode(a, words.starts[k]), decode(words.ends[k], b))
        counts[t, 2 * int(edits[k]) + quoted] += 1
        counts[t, 4] = max(counts[t, 4], near)
    return np.log1p(counts)


def fit_weights(features: np.ndarray, toxic: np.ndarray, shrink: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; ``shrink`` keeps the weights finite."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + shrink * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (toxic - p) - shrink * weights)
    return weights


def learn_toxicity(labelled: DataFrame, max_terms: int = 256) -> ToxicityModel:
    """Learn the lexicon and the weights from a bounded set of rows with text and toxic (0 or 1)."""
    labelled = labelled.where(F.col("toxic").isNotNull())
    terms = learn_terms(labelled, max_terms)
    model = ToxicityModel(tuple(terms), *build_automaton(terms), weights=np.zeros(FEATURES + 1))
    if not terms:
        model.weights[-1] = -math.inf
        return model
    columns = [f"f{k}" for k in range(FEATURES)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = text_features(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("toxic")], [*columns, "toxic"])

    rows = (labelled.select(F.lower("text").cast("binary").alias("text"), F.col("toxic").cast("double"))
            .mapInArrow(features, StructType([StructField(c, DoubleType()) for c in [*columns, "toxic"]])).toPandas())
    model.weights[:] = fit_weights(rows[columns].to_numpy(), rows["toxic"].to_numpy())
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, taken in the order of a hash of their ids.

    Only this bounded list of ids is broadcast.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str], score_column: str = "score") -> DataFrame:
    """``columns`` of every document, and its toxicity from 0 to 1 as ``score_column``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = docs.select(*columns, F.lower("text").cast("binary").alias("__lowered"))
    schema = StructType([*kept.schema.fields[:-1], StructField(score_column, DoubleType())])
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in text_slices(batches, "__lowered"):
            x = text_features(learned, batch.column("__lowered"))
            z = x @ learned.weights[:-1] + learned.weights[-1]
            values = pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))) if learned.terms else np.zeros(len(x)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names)

    return kept.mapInArrow(score, schema)
