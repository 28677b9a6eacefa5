"""Corpus operators on small rows, against brute force, the public tokenizer libraries, or planted cases."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, decontaminate, language, licenses, quality, simhash, syncmers, token_counts
from tidemark.llm.components import connected_components

DOCUMENTS = "doc_id bigint, text string, lang string, bits string, score double"
# Made up to try odd signs, control strings and very long words.
ODD_TEXTS = [None, "", " \n\t ", "a" * 20_000, "<|endoftext|> it's<|startoftext|>", "ΟΔΟΣ İstanbul École", "日本語 🙂👍🏽", "x\n\n  \ty  "]


def documents(spark, texts):
    """Rows with columns whose names the operators use for their own results."""
    return spark.createDataFrame([(i, t, "en", "clash", 9.0) for i, t in enumerate(texts)], DOCUMENTS)


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("aeiorstnlm", k=rnd.randint(2, 9))) for _ in range(words))


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    got = documents(spark, ODD_TEXTS).select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    library = Tokenizer.from_file(path)
    assert [r["n"] for r in sorted(got)] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    coder = byte_bpe.ByteBpe.from_file(path)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    assert all(coder.lookup.get(k) == v for k, v in ranks.items())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents(spark, ODD_TEXTS).select("doc_id", coder.encode(F.col("text")).alias("ids"))
    rows = sorted(rows.select("doc_id", "ids", coder.decode(F.col("ids")).alias("back")).collect())
    assert [r["ids"] for r in rows] == [library.encode_ordinary(t or "") for t in ODD_TEXTS]
    assert [bytes(r["back"]).decode() for r in rows] == [t or "" for t in ODD_TEXTS]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    base = prose(1, 400).split()
    texts = [None, "", "one", "One", *(prose(i, 60) for i in range(2, 30))]
    for i in range(40):
        edited = base.copy()
        edited[i * 7] = "changed"
        texts.append(" ".join(edited))
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    bits = np.array([simhash.simhash(t or "") for t in texts], np.uint64)
    assert [r["bits"] for r in rows] == bits.view(np.int64).tolist()
    component = list(range(len(texts)))
    for _ in texts:
        for i, b in enumerate(bits):
            near = np.flatnonzero(np.bitwise_count(bits ^ b) <= simhash.MAX_BITS)
            component[i] = min(component[j] for j in near)
    assert [r["component_id"] for r in rows] == component


def test_split_anchors_lose_no_link(spark):
    rows = spark.createDataFrame([(7 ^ 1 << i,) for i in range(50)], "bits bigint")
    whole, split = ({(r["node"], r["root"]) for r in connected_components(simhash.links(rows, cell_rows=n)).collect()} for n in (10**6, 4))
    assert whole == split and len(whole) > 40


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).distinct().collect()))
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(50)}}


def test_license_places_equal_a_word_by_word_search(spark):
    texts = [None, "", "Under THE MIT license. under the mit license", "cc-by-nc cc by nc x cc by", "Apache License, Version 2.0",
             "under the mit", "This is licensed under the GNU General Public License, version 3.", "é" * 50 + " nc by cc"]
    found = sorted(licenses.scan_licenses(documents(spark, texts)).collect())
    for row, text in zip(found, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = {(t.label, i) for t in licenses.TEMPLATES[:3] for i in range(len(words)) if words[i:i + len(t.words)] == t.words}
        assert row["n_words"] == len(words)
        assert {(n["label"], n["place"]) for n in row["notices"] or [] if n["reported"]} == want
    assert [n["label"] for n in found[6]["notices"]] == ["gpl-3"]


def test_fingerprints_follow_shared_text():
    a, b = prose(1, 300), prose(2, 300)
    mixed = a[:len(a) * 2 // 3] + b[:len(a) // 3]
    fp = syncmers.fingerprint
    assert syncmers.likeness(fp(a), fp(a)) == 1 and syncmers.likeness(fp(""), fp("")) == 1
    assert syncmers.likeness(fp(a), fp("")) == 0 and syncmers.likeness(fp(a), fp(b)) < 0.05
    assert 0.5 < syncmers.likeness(fp(a), fp(mixed)) < 0.8
    assert syncmers.likeness(fp(a), fp("put in front " + a)) > 0.9


def test_short_texts_have_fingerprints_that_follow_shared_text():
    texts = [prose(i, 40)[:n] for i, n in enumerate(range(1, 120))]
    fps = [syncmers.fingerprint(t) for t in texts]
    assert all(fps) and len(set(fps)) == len(fps)
    assert max(syncmers.likeness(a, b) for a, b in zip(fps, fps[1:])) < 0.1
    near = [syncmers.likeness(fp, syncmers.fingerprint(t[:len(t) * 2 // 3] + prose(len(t) + 500, 40)[:len(t) // 3]))
            for t, fp in zip(texts, fps) if len(t) >= 40]
    assert sum(near) / len(near) > 0.5 and sum(n == 0 for n in near) <= 2


def test_fingerprints_compared_at_once_equal_those_compared_later(spark):
    rows = documents(spark, [*ODD_TEXTS, prose(1, 90), prose(1, 70)]).withColumn("other", F.lit(prose(1, 80)))
    found = syncmers.compared(F.col("text"), F.col("other"))
    one, other = syncmers.fingerprint_of(F.col("text")), syncmers.fingerprint_of(F.col("other"))
    both = rows.select(found.alias("found"), one.alias("one"), other.alias("other")).withColumn(
        "likeness", syncmers.likeness_of(F.col("one"), F.col("other"))).collect()
    assert [[tuple(f) for f in r["found"]] for r in both] == [[(r["one"], 1.0), (r["other"], r["likeness"])] for r in both]


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    items = [(i, prose(100 + i, 30)) for i in range(40)]
    rnd = random.Random(3)
    edited = [" ".join("new" if rnd.random() < 0.1 else w for w in text.split()) for _, text in items]
    texts = [None, "", *(f"{prose(i, 50)} {text} {prose(i + 999, 50)}" for i, text in enumerate(edited)), *(prose(i, 200) for i in range(500, 540))]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found <= {(i + 2, i) for i in range(40)} and len(found) >= 38
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in found}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmarks_of_several_blocks_are_searched_whole(spark, monkeypatch):
    items = [(i, prose(100 + i, 20)) for i in range(5)]
    docs = documents(spark, [text for _, text in items] + ["clean"])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 250)
    assert len(list(decontaminate.item_blocks(benchmark))) > 2
    assert sorted(map(tuple, decontaminate.find_leaks(docs, benchmark).collect())) == [(i, i, 0) for i in range(5)]
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()] == [5]


def test_leaks_with_evenly_spread_edits_equal_a_brute_force_search():
    rnd = random.Random(6)
    items = [prose(i, 30) for i in range(60)]
    finder = decontaminate.LeakFinder(tuple(enumerate(items)), decontaminate.MAX_EDITS)
    for every in (5, 6, 8):
        edited = ["".join(rnd.choice(["", "x", c + "x"]) if i % every == every - 1 else c for i, c in enumerate(t)) for t in items]
        texts = [f"{prose(i + 500, 20)} {t} {prose(i + 700, 20)}" for i, t in enumerate(edited)]
        plain = [" ".join(t.split()) for t in texts]
        want = {(d, i) for d, text in enumerate(plain) for i, item in enumerate(items)
                if decontaminate.edit_distance_within(item, text) <= len(item) * decontaminate.MAX_EDITS}
        found = {(d, i) for d, leaks in enumerate(finder.find(texts)) for i, _ in leaks}
        assert found <= want and len(found) >= 0.9 * len(want) and len(want) > 50


def test_leaks_with_a_fifth_of_their_characters_edited_are_found():
    rnd = random.Random(5)

    def edited(text: str, letters: str) -> str:
        chars = list(text)
        for i in rnd.sample(range(len(chars)), len(chars) // 5):
            chars[i] = rnd.choice(["", rnd.choice(letters), chars[i] + rnd.choice(letters)])
        return "".join(chars)

    # Made-up texts, also in a script without spaces, and very short ones.
    signs = "".join(map(chr, range(0x4E00, 0x4F00)))
    items = [*(prose(i, 30) for i in range(100)), *("".join(rnd.choices(signs, k=90)) for _ in range(100)), *(prose(i, 9)[:20] for i in range(200, 220)), "日本語"]
    finder = decontaminate.LeakFinder(tuple(enumerate(items)), decontaminate.MAX_EDITS)
    for change, least in ((lambda t: t, 1), (lambda t: edited(t, "aeior" if t.isascii() else signs), 0.98)):
        texts = [f"{signs[:40]}{change(t)}{signs[50:90]}" for t in items]
        found = [i in {item for item, _ in leaks} for i, leaks in enumerate(finder.find(texts))]
        assert sum(found) >= least * len(items)
    assert list(finder.find(["", "x", signs])) == [[], [], []]


def test_edit_distance_equals_dynamic_programming():
    rnd = random.Random(4)
    for _ in range(50):
        item, text = "".join(rnd.choices("abc", k=9)), "".join(rnd.choices("abc", k=25))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            last, row[0] = row[:], i
            for j, d in enumerate(text, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d))
        assert decontaminate.edit_distance_within(item, text) == min(row)


def test_classifiers_hold_out(spark, data_dir):
    """Predictions for documents that the fits have not seen agree with their labels."""
    root = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    guesses = language.document_language_job(spark, root).where("held_out AND lang_pred <> 'und'").join(known, "doc_id")
    assert guesses.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = quality.document_quality_job(spark, root).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_classifiers_take_empty_tables_and_odd_texts(spark):
    rows = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = rows.select(quality.fit_quality(rows, labels).score(F.col("text")).alias("score")).collect()
    assert {r["score"] for r in scores} == {0.5}
    unlearnt = language.fit_language(rows.limit(0)).predict(F.col("text"))
    assert {r[0]["lang"] for r in rows.select(unlearnt).collect()} == {"und"}
    learnt = language.fit_language(rows).predict(F.col("text"))
    assert [r[0]["lang"] for r in rows.select(learnt).collect()][:4] == ["und", "und", "und", "en"]


def test_walks_do_not_depend_on_how_many_are_followed_at_once(monkeypatch):
    points = np.random.default_rng(7).integers(97, 123, 1000).astype(np.uint32)
    together = decontaminate.walk_keys(points, 26, 15, 1)
    monkeypatch.setattr(decontaminate, "WALKS_AT_ONCE", 64)
    assert (decontaminate.walk_keys(points, 26, 15, 1) == together).all()
