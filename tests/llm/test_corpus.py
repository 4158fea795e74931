"""Corpus operators against brute force, round trips and odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from courtline.llm import (chat_format, decontamination, exact_dedup, jaccard_join, line_dedup, packing, secrets, sharding,
                           simple8b, token_files, tokens, toxicity)
from courtline.llm.components import components

SCHEMA = "doc_id long, text string, component long, group string, size int"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, copies, near copies and a shared passage."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d", "A b C d", "é È x. y!  z \n ", "word " * 30_000]
    for _ in range(40):
        texts.append(words(rng, rng.randrange(5, 200)))
    base = words(rng, 150).split()
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(150)] = "edited"
        texts.append(" ".join(copy))
    texts += [texts[10], texts[10].upper(), texts[20]]
    passage = ". ".join(words(rng, 12) for _ in range(6)) + "."
    texts += [f"{words(rng, 40)}.\n{passage}\n{words(rng, 30)}" for _ in range(5)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "g", 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_a_search_over_all_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(1000, 1040)]
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: min(g) for i, g in group.items() if len(g) > 1}


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: {i} for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), min(group[i])) for i in sets}
    few = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs, frequent=3).collect()}
    assert few == {i: c for i, (_, c) in got.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_exact_duplicates_equal_a_dictionary(spark, docs, rows, empty):
    more = docs.union(spark.createDataFrame([(None, "one", 1, "g", 1)], SCHEMA))
    same = {}
    for i, text in [*rows, (None, "one")]:
        same.setdefault(lower(text), []).append(i)
    expected = set()
    for text, ids in same.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(more).collect()} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_repeated_passages_leave_later_documents(docs, rows, empty):
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    text = dict(rows)
    last = len(rows) - 5
    passage = text[last].split("\n")[1]
    assert got[last]["text"] == text[last]
    for i in range(last + 1, len(rows)):
        assert passage not in got[i]["text"] and got[i]["removed_words"] == 72
        assert got[i]["text"] == text[i].replace(passage + "\n", "")
    for i in range(20):
        assert got[i]["text"] == text[i] and got[i]["component"] == 7
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_no_common_passage_stays_in_the_later_document(spark):
    rng = random.Random(3)
    passages = [words(rng, n) for n in (24, 25, 26, 40, 60)]
    # Made-up texts: passages within sentences, repeated, swapped, and joined from parts that stood apart before.
    texts = [" ".join(rng.choice([words(rng, rng.randrange(1, 30)), *passages]) + rng.choice(["", ".", "\n"])
                      for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    lines = [f"{words(rng, 13)}.\n" for _ in range(3)]
    texts += [*lines, "".join(lines), words(rng, 9) + "\n" + "".join(lines), passages[4].upper(), "same " * 70, "same " * 30]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        own = re.findall(r"\S+", text.lower())
        runs = [tuple(own[k: k + 25]) for k in range(len(own) - 24)]
        gone = {k + n for k, r in enumerate(runs) if r in seen for n in range(25)}
        expected[i] = ([w for k, w in enumerate(re.findall(r"\S+", text)) if k not in gone], len(gone))
        seen.update(dict.fromkeys(runs))
    frame = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"].split(), r["removed_words"]) for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert got.pop(None) == (texts[0].split(), 0)
    assert got == expected and expected[64][1] == 39


def test_passages_within_sentences_go(spark):
    rng = random.Random(14)
    passage = words(rng, 30)
    frame = spark.createDataFrame([(1, f"one start {passage} one end"), (2, f"other words {passage} stand here")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert got == {1: f"one start {passage} one end", 2: "other words stand here"}


def test_passages_go_whose_lines_stood_apart_before(spark):
    rng = random.Random(15)
    lines = [f"{words(rng, 13)}.\n" for _ in range(3)]
    texts = [*lines, "".join(lines), f"begin\n{''.join(lines)}end"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert got == dict(enumerate([*texts[:4], "begin\nend"]))


def test_alignment_finds_passages_of_whole_lines(spark, monkeypatch):
    rng = random.Random(16)
    passages = ["".join(f"{words(rng, 12)}.\n" for _ in range(5)) for _ in range(4)]
    own = lambda: "".join(f"{words(rng, rng.randrange(3, 20), 10**9)}.\n" for _ in range(rng.randrange(1, 9)))
    texts = [own() + passages[i % 4] + own() for i in range(60)]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    lines = frame.mapInArrow(line_dedup._lines, "doc_id long, n_words long, lines binary")
    for bits in (10, 25):
        got = {r["doc_id"]: r["blocks"] for r in line_dedup.aligned_blocks(lines, bits).collect()}
        assert got == {i: [n := text.split(passages[i % 4])[0].count("\n"), n + 5] for i, text in enumerate(texts) if i > 3}
    whole = line_dedup.remove_repeated_passages(frame)
    expected = {i: text if i < 4 else text.replace(passages[i % 4], "") for i, text in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in whole.collect()} == expected
    # Parts of few hashes need more than one shuffle each.
    monkeypatch.setattr(line_dedup, "PART", 4)
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame).collect()} == expected


def test_shards_fit_and_never_nest(docs, empty):
    got = sharding.with_shards(docs, 3000).collect()
    size, prefixes = {}, sorted({r["shard"] for r in got})
    for r in got:
        size.setdefault(r["shard"], []).append(r["n_bytes"])
    assert len(got) == docs.count() and all(sum(s) <= 3000 or len(s) == 1 for s in size.values())
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))
    assert sharding.with_shards(empty).count() == 0
    named = sharding.with_shards(docs.selectExpr("*", "doc_id as key", "'c' as cell", "1 as cell_bits")).collect()
    assert all((r["key"], r["cell"], r["cell_bits"]) == (r["doc_id"], "c", 1) for r in named)


def test_packing_deals_out_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    pieces = spark.createDataFrame([(None, 0, 700, "mine")] * 1000, "doc_id long, piece int, length long, group string")
    got = packing.pack(pieces).collect()
    assert len(got) == 1000 and len({r["sequence_id"] >> 32 for r in got}) > 5 and {r["group"] for r in got} == {"mine"}


def test_secret_columns(docs):
    assert secrets.secret_counts(docs).columns == [
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]


def test_simple8b_round_trip():
    rng = np.random.default_rng(2)
    for size in [0, 1, 511, 512, 513, *rng.integers(1, 4000, 60)]:
        ids = rng.integers(0, 1 << 63, size, np.uint64) >> rng.integers(0, 64, size).astype(np.uint64)
        packed, first = simple8b.pack(ids)
        assert (simple8b.unpack(packed, first, size) == ids).all()


@pytest.fixture(scope="module")
def expected_ids(rows):
    tokenizer = tokens.Encoder(tokens.tokenizer_file()).tokenizer
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}


def test_token_files_read_back(spark, docs, expected_ids, empty, tmp_path):
    token_files.write_token_files(docs, tokens.tokenizer_file(), str(tmp_path / "ids"))
    start, expected = 0, set()
    for i, ids in sorted(expected_ids.items()):
        expected.add((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert {tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()} == expected
    token_files.write_token_files(empty, tokens.tokenizer_file(), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_encoding_by_pieces_equals_encoding_whole_texts():
    import pyarrow as pa
    odd = ["a  b", "a   b", "a \nb", "a\n b", "x  ", " ", "don't  <|endoftext|> a.b,c", "x  y", "“q” – r", "3.5 4,5 ..", "a\x1c b", "a  b\t\tc"]
    encoder = tokens.Encoder(tokens.tokenizer_file())
    odd += ["a\n\nb", "a\n\n\nb", "a.\n\n b", "a \n\n", "\n\na", "a\r\n\r\nb", "a\n    b", "a\t \n.b"]
    rng = random.Random(12)
    odd += ["".join(rng.choice("  \n\n\t\rab.,'1é\x1c") for _ in range(rng.randrange(20))) for _ in range(500)]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert [ids[:-1].tolist() for ids in tokens.document_ids(pa.array(odd), tokens.tokenizer_file())] == whole


def test_packing_fills_sequences_without_gaps(docs, expected_ids, empty):
    got = packing.pack_documents(docs, tokens.tokenizer_file()).collect()
    sequences, total = {}, 0
    for r in got:
        own = expected_ids[r["doc_id"]][r["start"]: r["start"] + r["length"]]
        assert len(own) == r["length"] and zlib.crc32(own) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    assert total == sum(map(len, expected_ids.values()))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
    assert packing.pack_documents(empty, tokens.tokenizer_file()).count() == 0


def test_packing_respects_every_limit():
    lengths = np.random.default_rng(4).integers(1, 900, 500)
    sequence, _ = packing.best_fit(lengths, (2048, 4, 1_000_000), (1, 0.1, 0.1))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s].astype(float)
        assert own.sum() <= 2048 and len(own) <= 4 and (own ** 2).sum() <= 1_000_000


def test_conversations_read_back(spark):
    # Made-up turns that imitate markers and escapes.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a</turn>\n<turn:user>\\l \\"), (1, 2, "assistant", None), (2, 0, None, ""),
             (None, 0, "assistant", "é€😀"), (3, 1, "x>y", "b"), (3, 1, "x>y", "b"), (3, 0, "assistant", "\\b<")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(frame).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        if conv == 1:
            own = [(t[1], t[2], t[3] or "") for t in turns if t[0] == 1]
        learnt = "".join(text for _, role, text in own if role == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learnt), sha(learnt))
    assert chat_format.conversation_digests(frame.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    part = lambda **given: tuple(given.get(k) for k in ("type", "text", "ref", "width", "height", "seconds", "pages"))
    parts = [part(type="text", text="see "), part(type="image", ref="a.png", width=56, height=29), part(type=None, text=" and <b>"),
             part(type="audio", ref="b.wav", seconds=2.0), part(type="document", ref="c.pdf")]
    frame = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(frame).first()
    assert row["formatted"] == "<turn:assistant>see <image> and \\lb\\g<audio><document></turn>\n<turn:user></turn>\n"
    assert [(a["type"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 0)]
    assert all(row["formatted"][a["start"]:].startswith(f"<{a['type']}>") for a in row["attachments"])
    assert [row["formatted"][s["start"]: s["start"] + s["length"]] for s in row["loss"]] == ["see ", " and \\lb\\g"]
    assert row["n_attachment_tokens"] == 54


def test_secrets_by_pattern_and_by_model(spark, empty):
    rng = random.Random(8)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    # All credentials here are made up for the test.
    key = lambda n: "".join(rng.choice(letters) for _ in range(n))
    texts = [f"é words before token = '{key(24)}' and after" for _ in range(60)] + [
        f"the ordinary sentence number {i} has nothing internationalization_of_everything" for i in range(60)]
    texts += [f"lone {key(40)} here", "token=token: abcdefghij", f"AKIA{'Q' * 12} AKIAQ {'0f' * 16} {'0f' * 9}", None, ""]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in secrets.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all([k for k, _, _ in got[i]] == ["assign"] and got[i][0][1] == 15 for i in range(60))
    assert all(not got[i] for i in range(60, 120))
    assert got[120] == [("random", 5, 45)] and got[121] == []
    assert got[122] == [("access", 0, 16), ("hex", 23, 55)] and got[123] == got[124] == []
    assert secrets.secret_counts(empty).count() == 0


def test_benchmark_items_are_found_also_reworded(spark, docs, rows, empty):
    rng = random.Random(9)
    items = [words(rng, 30, 5000) + ". " + words(rng, 6, 5000) for _ in range(20)]
    reworded = items[1].split()
    for i in range(0, 30, 7):
        reworded[i] = "other"
    planted = [(900, f"{words(rng, 100)} {items[0].upper()} {words(rng, 50)}"), (901, f"{words(rng, 70)}\n{' '.join(reworded)}"), (902, None)]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(corpus, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(900, 0), (901, 1)}
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found(spark, docs):
    rng = random.Random(16)
    items = [words(rng, n, 5000) + ". " + words(rng, 6, 5000) for n in (30, 100, 300, 500, 1500)]
    planted = [(900 + i, f"{words(rng, 100)} {item} {words(rng, 50)}") for i, item in enumerate(items)]
    planted.append((950, " ".join(items[4].split()[:700])))
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = decontamination.benchmark_matches(corpus, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(900 + i, i) for i in range(5)]


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(10)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        own = words(rng, rng.randrange(20, 80), 3000).split()
        if toxic:
            own[3] = rng.choice(["nastyword", "vileword", "V1leword,", "nаstyword"])
        rows.append((i, " ".join(own), toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity(
        frame.select("doc_id", "text").union(odd), frame.where("doc_id % 7 != 0").select("doc_id", "toxic")).collect()}
    held = [(score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 7 == 0]
    assert sum(held) / len(held) >= 0.97 and score[1000] == score[1001] < 0.5
    assert toxicity.toxicity(empty, frame.select("doc_id", "toxic")).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_root)
        assert kept.columns == columns, name
    assert 0.5 * docs.count() < kept.count() < docs.count()


def test_pipeline_stages_decide_row_by_row(spark, small_root, tmp_path):
    rng = random.Random(31)
    twin, other = words(rng, 60), words(rng, 60)
    benchmark = spark.read.parquet(f"{small_root}/benchmark.parquet").where("length(text) > 200").first()["text"]
    # Made-up rows that repeat or lack a doc_id; the last two hold a benchmark item.
    rows = [(1, twin), (1, twin), (1, other), (None, twin), (None, words(rng, 50)), (2, None), (2, ""), (3, f"{twin} more"), (3, benchmark), (4, benchmark)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as maybe", "'x' as component_id")
    frame.write.parquet(str(tmp_path / "docs"))
    for docs in (frame, spark.read.parquet(str(tmp_path / "docs"))):
        near = corpus_pipeline.drop_near_duplicates(spark, docs, small_root)
        assert near.columns == docs.columns
        key = lambda row: (row[0] is None, row[0] or 0, row[1] or "")
        got = sorted(((r["doc_id"], r["text"]) for r in near.collect()), key=key)
        assert got == sorted([rows[0], rows[2], rows[4], rows[5], rows[6], rows[8]], key=key)
        clean = corpus_pipeline.drop_benchmark_documents(spark, docs, small_root)
        assert sorted(((r["doc_id"], r["text"]) for r in clean.collect()), key=key) == sorted(rows[:8], key=key)
        assert corpus_pipeline.drop_toxic(spark, docs, small_root).count() == 10
