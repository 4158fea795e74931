"""Toxicity scores from a weighted lexicon that is learnt from labelled texts.

Texts are folded first: lower case, letters without accents, look-alike letters
of other scripts and digits or signs that stand for letters as those letters.
Lexicon entries are beginnings of words, found by an Aho-Corasick automaton.
Words that contain an entry but occur in harmless texts are exceptions and
count nothing. The summed weights, normalised by the length of the text, give
the score by a logistic curve.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored, texts

#: Labelled texts that the lexicon is learnt from, about and at most.
SAMPLE = 20_000
#: Lexicon entries, at most.
ENTRIES = 5_000
#: Evidence, as a log-likelihood ratio, that an entry marks toxic texts.
EVIDENCE = 16.0
_SHORTEST, _LONGEST = 4, 8
#: Entries that a task counts before it passes them on.
_HELD = 200_000

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKE = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k",
              "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "υ": "u", "ν": "v", "ι": "i", "κ": "k", "τ": "t"}
#: Digits and signs written for letters. l and i share a form, as 1 and | stand for both.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}


def _fold_table() -> dict[int, str]:
    """What each character becomes; whatever is no letter then becomes a space."""
    table: dict[int, str] = {}
    for code in [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x2070), *range(0xFF00, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code).lower())
        plain = "".join(LOOK_ALIKE.get(c, c) for c in plain if not unicodedata.combining(c))
        plain = "".join(SUBSTITUTES.get(c, c) for c in plain)
        table[code] = "".join(c if c.isalpha() else " " for c in plain)
    # Joiners, soft hyphens, apostrophes and combining accents vanish.
    table.update(dict.fromkeys([0xAD, 0x27, 0x2019, *range(0x200B, 0x2010), *range(0x300, 0x370)], ""))
    return table


_FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The folded words of a text, with a space around each."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts words and beginnings of words occur."""
    def counted():
        for toxic, own in enumerate(counts):
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.keys(), pa.string()), pa.array([toxic] * len(own), pa.int32()), pa.array(own.values(), pa.int64())],
                    ["entry", "toxic", "texts"])
                own.clear()

    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(fold(text.as_py()).split())
            counts[toxic].update({f" {w[:n]}" for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)})
            counts[toxic].update(f" {w} " for w in words)
            counts[toxic][""] += 1
            if sum(map(len, counts)) > _HELD:
                yield from counted()
    yield from counted()


def _matcher(lexicon: dict[str, float], exceptions: set[str]):
    """A function that sums the weights in a folded text."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        automaton.add_word(entry, (len(entry), weight))
    for entry in exceptions:
        automaton.add_word(entry, (len(entry), None))
    if not len(automaton):
        return lambda text: 0.0
    automaton.make_automaton()

    def total(text: str) -> float:
        best: dict[int, float] = {}
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight is None:
                best[start] = 0.0
            elif best.get(start, 1.0):
                best[start] = max(best.get(start, 0.0), weight)
        return sum(best.values())
    return total


def _inputs(text: str, total) -> tuple[float, float]:
    """(summed weights, the same per square root of a hundred words)."""
    weight = total(text)
    return np.log1p(weight), np.log1p(weight / np.sqrt(text.count(" ") / 100 + 1))


def _evidence(column: pa.Array, total) -> np.ndarray:
    """The two inputs of the score for every text."""
    return np.array([_inputs(fold(t.as_py()), total) for t in column]).reshape(-1, 2)


def _measured(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _matcher(*model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), *map(pa.array, _evidence(batch.column("text"), total).T)], ["toxic", "x", "y"])
    return run


def _scored(model):
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, exceptions, curve = model.value
        total = _matcher(lexicon, exceptions)
        for text in column:
            yield pa.array(1 / (1 + np.exp(-(_evidence(text, total) @ curve[1:] + curve[0]))))
    return run


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton steps."""
    x = np.c_[np.ones(len(x)), x]
    curve, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ curve))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ curve)
        curve += step
        if abs(step).max() < 1e-8:
            break
    return curve


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """(lexicon, exceptions, curve) from ``labels`` (doc_id, toxic 0 or 1).

    About ``sample`` labelled texts are used, chosen by a hash of doc_id. An
    entry's weight is the log of how much more often toxic texts have it.
    Without toxic or without other texts the lexicon is empty.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    counts = stored(rows.mapInArrow(_features, "entry string, toxic int, texts long").groupBy("entry").agg(
        F.sum(F.col("texts") * F.col("toxic")).alias("bad"), F.sum(F.col("texts") * (1 - F.col("toxic"))).alias("good")), "entries")
    sizes = counts.where("entry = ''").first()
    if sizes is None or not sizes["bad"] or not sizes["good"]:
        return {}, set(), np.array([-3.0, 0.0, 0.0])
    share = sizes["bad"] / (sizes["bad"] + sizes["good"])
    part = lambda n, p: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("bad") + F.col("good")) * p))).otherwise(0.0)
    rated = counts.where("entry != ''").withColumn("evidence", part("bad", share) + part("good", 1 - share)).withColumn(
        "weight", F.log((F.col("bad") + 0.5) / (sizes["bad"] + 1)) - F.log((F.col("good") + 0.5) / (sizes["good"] + 1)))
    lexicon = {r["entry"]: r["weight"] for r in rated.where((F.col("evidence") >= EVIDENCE) & (F.col("weight") >= 2)).orderBy(
        F.desc("evidence"), "entry").limit(ENTRIES).collect()}
    starts = F.array(*(F.substring("entry", 1, n + 1) for n in range(_SHORTEST, _LONGEST + 1)))
    exceptions = {r["entry"] for r in rated.where(F.col("entry").endswith(" ") & (F.col("good") > 2) & (F.col("weight") < 0)).where(
        F.arrays_overlap(starts, F.array(*map(F.lit, lexicon)) if lexicon else F.array().cast("array<string>"))).orderBy(
        F.desc("good"), "entry").limit(ENTRIES).collect()}
    model = docs.sparkSession.sparkContext.broadcast((lexicon, exceptions))
    seen = rows.mapInArrow(_measured(model), "toxic int, x double, y double").toArrow()
    values = np.c_[seen["x"].to_numpy(), seen["y"].to_numpy()]
    return lexicon, exceptions, _logistic(values, seen["toxic"].to_numpy().astype(float))


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to its score, learnt from ``docs`` and ``labels``.

    Rows can be filtered by it as they are read, whatever their doc_id.
    """
    score = F.arrow_udf(_scored(docs.sparkSession.sparkContext.broadcast(learn(docs, labels))), "double")
    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row; a score of 0.5 or more means toxic.

    Only texts decide a score. Null and empty texts score as texts without any
    entry do.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), scorer(docs, labels)(F.col("text")).alias("score"))
