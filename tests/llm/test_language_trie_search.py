"""Language identification, conversation beginnings and ranked search against brute force and held-out rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from courtline.llm import language, prefix_trie, ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def written():
    """Made-up texts in three made-up languages, which share most letters."""
    rng = random.Random(21)
    parts = {"aa": ["ta", "ko", "mi", "ren", "os"], "bb": ["ta", "kö", "sch", "ren", "eit"], "cc": ["ατ", "κο", "μι", "ρεν", "ος"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5)))
    return [(i, lang, " ".join(word(lang) for _ in range(rng.randrange(4, 60))) + rng.choice(["", ".", " 12!"]))
            for i, lang in enumerate(rng.choices(["aa", "bb", "cc"], [6, 3, 1], k=400))]


def test_languages_of_held_out_texts(spark, written):
    frame = spark.createDataFrame(written, "doc_id long, lang string, text string")
    odd = [(1000, None, None), (1001, None, ""), (1002, "aa", " 12 .!\n"), (1003, None, written[0][2].upper()), (None, "bb", "x" * 300_000), (1004, None, "ταος")]
    docs = frame.union(spark.createDataFrame(odd, frame.schema)).selectExpr("*", "1 as score", "'a' as bucket")
    got = {r["doc_id"]: r for r in language.identify(docs, frame.where("doc_id % 4 != 0")).collect()}
    assert len(got) == 406 and all(0 <= r["score"] <= 1 for r in got.values())
    held = [got[i]["lang_pred"] == lang for i, lang, _ in written if i % 4 == 0]
    assert sum(held) / len(held) >= 0.98
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in (1000, 1001, 1002))
    assert got[1003]["lang_pred"] == got[0]["lang_pred"] and got[1004]["lang_pred"] == "cc"


def test_languages_without_rows_or_labels(spark, written):
    frame = spark.createDataFrame(written[:5], "doc_id long, lang string, text string")
    assert language.identify(frame.limit(0), frame).count() == 0
    unknown = language.identify(frame, frame.withColumn("lang", frame["lang"].substr(9, 1)).where("lang != ''")).collect()
    assert {(r["lang_pred"], r["score"]) for r in unknown} == {("und", 0.0)}


def beginnings(conversations):
    """The trie by a dictionary of all beginnings."""
    turns = {i: [(role or "", text or "") for role, text in own or []] for i, own in conversations}
    members = defaultdict(list)
    for i in sorted(turns):
        for depth in range(len(turns[i]) + 1):
            members[tuple(turns[i][:depth])].append(i)
    children = Counter(own[:-1] for own in members if own)
    leaves, saved = Counter(), Counter()
    for own, ids in members.items():
        for depth in range(len(own) + 1):
            leaves[own[:depth]] += own not in children
            saved[own[:depth]] += (len(ids) - 1) * len(own[-1][1]) if own else 0
    digest = lambda own: hashlib.sha256(",".join(str(i) for i in members[own] if len(turns[i]) == len(own)).encode()).hexdigest()
    return sorted((ids[0], len(own), members[own[:-1]][0] if own else -1, len(ids), children[own], leaves[own], saved[own], digest(own))
                  for own, ids in members.items())


@pytest.mark.parametrize("block", [1, 9, 60, 1 << 18])
def test_beginnings_equal_a_dictionary(spark, block):
    rng = random.Random(22)
    # Made-up turns of few texts, so that many conversations start alike.
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "é", "hello", "a:b", None]))
    conversations = [(i * 3 % 301 - 20, [turn() for _ in range(rng.randrange(7))]) for i in range(250)]
    conversations += [(1000 + i, [("user", "same"), ("assistant", "copy")] * 3) for i in range(80)] + [(2000, None), (2001, [])]
    frame = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    more = spark.createDataFrame([(None, [("user", "nobody's")])], frame.schema)
    got = prefix_trie.prefix_trie(frame.union(more).selectExpr("*", "1 as depth", "'x' as node"), block).na.fill(-1, ["parent_conv_id"])
    assert sorted(map(tuple, got.collect())) == beginnings(conversations)
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0


def ranked(docs, queries, best):
    """Scores of all documents for all queries."""
    terms = lambda text: TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, own) for i, own in held if own]
    total, df = sum(sum(own.values()) for _, own in held), Counter(t for _, own in held for t in own)
    out = []
    for item in sorted({i for i, _ in queries if i is not None}):
        asked, scores = {t for i, text in queries if i == item for t in terms(text)}, []
        for i, own in held:
            m = 50 + 50 * sum(own.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in asked if own[t])
            scores += [(-score, i)] if score and i is not None else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best])]
    return out


def test_ranks_equal_scores_of_all_documents(spark):
    rng = random.Random(23)
    text = lambda most: " ".join(f"w{min(int(rng.paretovariate(0.6)), 300)}" for _ in range(rng.randrange(most))) + rng.choice(["", ".", "-É x_y"])
    docs = [(i, text(80)) for i in range(900)] + [(900, None), (901, ""), (902, " .,"), (None, "w7 w8"), (903, "w299 " * 50_000)]
    docs += [(1000 + i, "w250 W251 w1") for i in range(90)] + [(5, "w250 w251 W1")] * 2
    queries = [(i, text(30)) for i in range(12)] + [(20, "w250 w251"), (20, "w1"), (20, "w1"), (21, None), (22, "?"), (None, "w1"), (23, "absent")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as score").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for best in (3, 50):
        got = sorted(map(tuple, ranked_search.search(frame, asked, best).collect()))
        assert got == ranked(docs, queries, best)
    assert ranked_search.search(frame.limit(0), asked).count() == ranked_search.search(frame, asked.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    import numpy as np
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                read.append(len(range(*key.indices(len(self)))))
            return np.asarray(super().__getitem__(key))

    ids = np.arange(50_000)
    lists = [(ids.view(Counted), np.r_[np.full(5, 1000), np.full(49_995, 1)])]
    docs, scores = ranked_search.best_documents(lists, ids, best=5)
    assert docs.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [1000] * 5 and sum(read) == ranked_search.FIRST_READ
