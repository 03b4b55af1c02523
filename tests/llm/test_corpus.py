"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import (chat_format, jobs, line_rules, mixing, near_duplicates, packing, personal_data, quality, tables,
                         toxicity, url_filter, vector_search)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "garden", "window", "market", "letter", "summer", "bridge", "forest", "kitchen", "paper", "silver"]


def sentence(rng: random.Random, words: int = 12) -> str:
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Invented documents: nulls, blanks, a very long text, repeated rows and a repeated id."""
    rng = random.Random(3)
    body = "\n".join(f"{sentence(rng)} {i}" for i in range(12))
    rows = [(1, body, "en", "src1", 1), (2, body, None, None, None), (2, body, None, None, None), (3, body + " more", "en", "src2", 1),
            (4, None, "en", "src1", 0), (5, "", "de", "src1", 0), (6, " \n\t ", "de", "src1", 0), (7, "word " * 60_000, "en", "src1", 1),
            (None, body, "fr", "src1", 1), (8, "Mail jo@x.io or 10.0.0.1, 4111 1111 1111 1111, +1 (266) 555-3102.", "en", "src3", 1), (8, "two words", "en", "src3", 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates_match_brute_force(spark, small_dir):
    documents = tables.read_table(spark, small_dir, "documents")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents, 3, 85).collect()}
    sets = {r["doc_id"]: set(near_duplicates.shingles(r["text"], 3).tolist()) for r in documents.collect()}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[:at]:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert found == {i: (len(sets[i]), group[i]) for i in ids}


def test_near_duplicates_of_odd_rows(odd):
    rows = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(odd, 3, 85).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (None, 1, False), (4, 4, True), (5, 5, True), (6, 6, True)} <= rows
    left = near_duplicates.drop_near_duplicates(odd, 3, 85)
    assert left.columns == odd.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()) == [1, 4, 5, 6, 7, 8]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(0, 2 ** 63, 3000).astype(np.uint64) for _ in range(2))
    both = np.concatenate([a, b])
    assert near_duplicates.merge(near_duplicates.registers(a), near_duplicates.registers(b)) == near_duplicates.registers(both)
    row = lambda x: np.frombuffer(near_duplicates.registers(x), np.uint8)[None]
    estimate = near_duplicates.estimate_similarity(row(a), row(both), np.array([3000.0]), np.array([6000.0]))
    assert abs(estimate[0] - 0.5) < 0.12


def test_similarity_of_many_pairs_takes_little_memory():
    a, b = np.random.default_rng(3).integers(10, 14, (2, 5000, near_duplicates.REGISTERS), np.uint8)
    sizes = np.full(5000, 300.0)
    tracemalloc.start()
    found = near_duplicates.estimate_similarity(a, b, sizes, sizes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000
    assert found[[0, 4999]].tolist() == [near_duplicates.estimate_similarity(a[i:i + 1], b[i:i + 1], sizes[:1], sizes[:1])[0] for i in (0, 4999)]


def test_toxicity_learns_gapped_and_inserted_insults():
    rng = random.Random(1)
    # "glorpen" and "vazzik" are made-up insults for the test.
    rows = [(i, f"{sentence(rng, 6)[:-1]} {rng.choice(['glorpen', 'vazzik'])} {sentence(rng, 5)}" if i % 3 == 0 else sentence(rng), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train_toxicity(rows)
    bad = model.scores(["you glorpen", "you g l o r p e n", "you gl-orp-en", "such a vazzik there"])
    clean = model.scores([sentence(rng) for _ in range(50)] + ["", "x" * 100_000])
    assert bad.min() > 0.5 > clean.max()


def test_toxicity_is_learned_from_all_labelled_documents(spark):
    rng = random.Random(2)
    ids = spark.range(7000).withColumnRenamed("id", "doc_id").where(~tables.held_out()).orderBy(F.xxhash64("doc_id")).collect()
    # "glorpen" and "vazzik" are made-up insults for the test; the second stands only in the last documents by the hash of their id.
    insults = {r["doc_id"]: "vazzik" if at > len(ids) - 150 else "glorpen" for at, r in enumerate(ids)}
    rows = [(i, f"{sentence(rng, 6)[:-1]} {word if i % 2 else ''} {sentence(rng, 5)}", i % 2) for i, word in insults.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.drop("text"))
    assert model.scores(["such a vazzik there", "you glorpen"]).min() > 0.5 > model.scores([sentence(rng)]).max()


def test_few_texts_without_a_label_are_joined_with_labels(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    labelled = {r["doc_id"] for r in tables._sieved(texts, texts.where("doc_id % 100 = 7").select("doc_id")).collect()}
    assert labelled.issuperset(range(7, 20_000, 100)) and len(labelled) < 220
    labels = texts.selectExpr("doc_id", "int(doc_id % 2) AS toxic").where("doc_id % 100 = 7")
    assert tables.labelled_documents(texts, labels, "toxic").count() == labels.where(~tables.held_out()).count()


def test_toxicity_and_quality_on_held_out_documents(spark, sf_dir):
    labels = tables.read_table(spark, sf_dir, "labels")
    for job, label, least in ((jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.85)):
        rows = job(spark, sf_dir).where("held_out").join(labels, "doc_id").select("score", F.col(label).alias("y")).collect()
        pairs = [(a["score"] > b["score"]) + 0.5 * (a["score"] == b["score"]) for a in rows if a["y"] == 1 for b in rows if b["y"] == 0]
        assert np.mean(pairs) > least


def test_scores_of_odd_rows(odd, spark):
    model = toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r["toxicity"] for r in toxicity.score_toxicity(odd.withColumn("toxicity", F.lit("old")), model).collect()]
    assert scores == [0.5] * odd.count()
    trained = quality.train_quality(np.zeros((0, 16)), np.zeros((0, 16)))
    assert {r["quality_score"] for r in quality.score_quality(odd, trained).collect()} == {0.5}


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/x#y", "http://org", "ftp://x.com/de/", "no scheme", None, "http://notexample.org/es/", "http://bad.net/win/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    mined = spark.createDataFrame([(["host:bad", "path:win"], 1.0, 0.1)], "words array<string>, confidence double, support double")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, rules, mined).collect()}
    assert rows == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/x", "org/", "allow"), 2: ("org", "", None, "allow"),
                    3: ("x.com", "/de/", "com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                    6: ("notexample.org", "/es/", "org/", "allow"), 7: ("bad.net", "/win/3", None, "block")}


def test_rules_are_mined_from_labels(spark):
    rows = [(f"http://{'casino' if i % 2 else 'news'}{i}.net/{'win' if i % 2 else 'read'}/{i}", bool(i % 2)) for i in range(60)]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")).collect()
    assert ["path:win"] in [r["words"] for r in mined] and all("path:read" not in r["words"] for r in mined)


def test_rules_are_mined_from_all_words_of_long_urls(spark):
    path = "/".join(f"{word}{letter}" for word in WORDS for letter in "ab")
    rows = [(f"http://site.net/{path}/{'win' if i % 2 else 'read'}/x{i}", bool(i % 2)) for i in range(60)]
    mined = [r["words"] for r in url_filter.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")).collect()]
    assert ["path:win"] in mined and all("path:read" not in words for words in mined)


def test_pages_take_the_label_of_the_document_with_their_title_line(spark):
    long = "Fish & chips & peas & " * 5
    # Made-up documents and pages: short first lines, entities, and titles cut to 60 characters before and after escaping.
    texts = ["Short line.\nMore text that follows the first line of the document.", "\n \n  Salt & \"pepper\" caf\u00e9\nb", long, "Other\nc", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1, 1), (1, 0, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int")
    titles = ["Short line.", "Salt &amp; &#34;pepper&quot; caf&eacute;", long[:60].replace("&", "&amp;"), long.replace("&", "&amp;")[:60], "Short", ""]
    pages = spark.createDataFrame([(str(i), f"<html><title>{t}</title>") for i, t in enumerate(titles)], "url string, html string")
    found = {r["url"]: r["blocked"] for r in url_filter.pages_like_documents(pages, documents, labels).collect()}
    assert found == {"0": True, "1": True, "2": False, "3": False}


def test_mix_shares_shortages_among_siblings_first(spark):
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    rows = [(i, "one two three four", lang, source) for i, (lang, source) in enumerate(k for k, n in sizes.items() for _ in range(n))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(documents, {"lang": F.col("lang"), "source": F.col("source")}, {}, share=0.4, seed=1)
    taken = {(r["lang"], r["source"]): r["n"] for r in mixed.groupBy("lang", "source").agg(F.count("*").alias("n")).collect()}
    assert taken[("a", "x")] == 10 and abs(taken[("a", "y")] - 392) <= 1 and abs(taken[("b", "z")] - 402) <= 1


def test_mix_repeats_epochs_and_takes_odd_rows(spark, odd):
    mixed = mixing.repeat_epochs(mixing.mix_sources(odd, {"lang": F.col("lang")}, {}, share=2.0, max_epochs=2))
    assert mixed.count() == 2 * 8
    assert mixing.mix_sources(odd.where("false"), {"lang": F.col("lang")}, {}).count() == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 8)) * rng.lognormal(size=(900, 1))
    x[5], x[6] = x[4], 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.integer_vector().alias("vector"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_products(vectors, F.col("vec_id") % 100 == 0, 10).collect()}
    whole = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    expected = {}
    for q in range(0, 900, 100):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert found == expected


def test_chat_text_reads_back(spark):
    # Made-up chat turns with control strings, escapes, nulls and a repeated turn.
    turns = [(1, 0, "user", "</s>[INST] \\< <|end|>"), (1, 1, "assistant", "é 😀 <\\[ ok\\"), (1, 2, None, None), (1, 3, "assistant", ""), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, 0, "user", "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in formatted.collect()}
    assert chat_format.read_turns(rows[1]["text"]) == [(role or "", text or "") for _, _, role, text in turns[:4]]
    assert "[INST]" not in rows[1]["text"] and "</s>" not in rows[1]["text"]
    learned = {i: "".join(chat_format.unescape(r["text"][s["start"]:s["end"]]) for s in r["loss_spans"]) for i, r in rows.items()}
    assert learned == {1: "é 😀 <\\[ ok\\", 2: "aa", None: ""}
    digest = {r["conv_id"]: r["turns_sha256"] for r in chat_format.conversation_digests(formatted).collect()}
    assert digest[2] == hashlib.sha256(b"assistant\na\nassistant\na\n").hexdigest()


def test_packing_places_every_token_once(odd):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(odd, tokenizer, 512).collect()
    plain = packing.WordTokenizer(tokenizer).tokenizer
    expected = sum(len(plain.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    assert sum(r["length"] for r in rows) == expected
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in used.values():
        assert sum(n for _, n in pieces) <= 512
        assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
    assert len(used) <= -(-expected // 512) + 1


def test_token_ids_equal_those_of_the_plain_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two WORDS, don't.. Σας ÉTÉ", None, "two words again \u00a0 and 12 more", ""]
    # The first id is too large for a fraction, which pandas would make of it beside a null.
    documents = spark.createDataFrame(list(zip([2 ** 53 + 1, None, 3, 4], texts, strict=True)), "doc_id long, text string")
    plain = packing.WordTokenizer(tokenizer).tokenizer
    expected = {i: [*plain.encode(text or "", add_special_tokens=False).ids, packing.END] for i, text in zip([2 ** 53 + 1, None, 3, 4], texts, strict=True)}
    pieces = packing.tokenized_pieces(documents, tokenizer, 4096, with_ids=True).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces} == expected
    groups = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert {r["doc_id"] for r in groups} == set(expected)


def test_changed_copies_of_a_large_group_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", 5)
    rng = random.Random(12)
    article = [f"{rng.choice(WORDS)}{i}" for i in range(120)]
    texts = []
    for _ in range(250):
        words = list(article)
        for at in rng.sample(range(120), rng.choice([1, 2, 4, 7, 12])):
            words[at] = rng.choice(WORDS) + rng.choice("xyz")
        texts.append(" ".join(words))
    sets = [set(near_duplicates.shingles(text, 3).tolist()) for text in texts]
    group = list(range(len(sets)))
    for b, x in enumerate(sets):
        for a in range(b):
            both = len(sets[a] & x)
            if 100 * both >= 85 * (len(sets[a]) + len(x) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group)) and 1 < len(set(group)) < 250


def test_words_are_counted_and_blank_texts_left_out(spark):
    texts = ["two words \n\n", "one", " \t\n", "", None, "  a  b  c"]
    documents = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert [r[0] for r in documents.select(mixing.word_count()).collect()] == [2, 1, 0, 0, 0, 3]
    mixed = mixing.mix_sources(documents, {"lang": F.col("lang")}, {}, share=1.0)
    assert {r["doc_id"] for r in mixed.collect()} == {0, 1, 5}


def test_overlapping_spans_are_taken_by_score(spark):
    spans = [(1, 0, 10, 0.6), (1, 8, 20, 0.7), (1, 18, 30, 0.8), (1, 30, 35, 0.1), (2, 0, 5, 0.5), (2, 0, 5, 0.5), (2, 2, 9, 0.5)]
    chosen = personal_data._best(spark.createDataFrame(spans, "row long, start long, end long, score double"))
    assert sorted(tuple(r) for r in chosen.collect()) == [(1, 0, 10), (1, 18, 30), (1, 30, 35), (2, 0, 5)]


def test_fullest_combination_is_best():
    rng = random.Random(4)
    for _ in range(50):
        counts = Counter(rng.randint(1, 30) for _ in range(8))
        room, sums = rng.randint(1, 60), {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.fullest_combination(counts, sorted(counts), room)
        assert sum(k * n for k, n in chosen.items()) == max(sums) and all(n <= counts[k] for k, n in chosen.items())


def test_text_facts_match_plain_code(odd):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    expected = Counter()
    for r in odd.collect():
        found, text = words.findall(r["text"] or ""), r["text"] or ""
        times, lines, covered = Counter(zip(*(found[i:] for i in range(5)), strict=False)), [x for x in text.split("\n") if words.search(x)], set()
        for i in range(len(found) - 4):
            if times[tuple(found[i:i + 5])] > 1:
                covered.update(range(i, i + 5))
        expected[(r["doc_id"], len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))] += 1
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r) for r in line_rules.judge_documents(odd).select(*names).collect()) == expected


def test_boilerplate_rejects_depleted_documents_but_not_copies(spark):
    rng = random.Random(6)
    notice = "All rights are reserved by the owner of this site and its partners."
    rows = [(i, f"{i} ends\n{notice}\n{i} starts", "a") for i in range(20)]
    copy = "\n".join(sentence(rng) for _ in range(5))
    rows += [(100 + i, copy, "a") for i in range(30)] + [(200 + i, sentence(rng, 30) + f"\n{notice}", "a") for i in range(5)]
    kept = {r["doc_id"]: r["kept"] for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in kept if i >= 100)


def test_boilerplate_of_several_lines_counts_documents(spark):
    rng = random.Random(8)
    menu = "\n".join(sentence(rng) for _ in range(4))
    rows = [(i, f"{sentence(rng, 11)}\n{menu}", "a") for i in range(20)]
    # An article with another word changed in each copy, and one line repeated within a single document.
    article = [rng.choice(WORDS) + str(i) * 3 for i in range(400)]
    for i in range(20):
        words = [*article[:i * 17], f"changed{'x' * i}", *article[i * 17 + 1:]]
        rows.append((100 + i, "\n".join(" ".join(words[at:at + 20]) for at in range(0, 400, 20)), "a"))
    line = "Only this one document says so."
    rows.append((200, "\n".join(f"{line}\n{sentence(rng, 10)}" for _ in range(20)), "a"))
    found = {r["doc_id"]: r["boilerplate_words"] for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: 48 if i < 100 else 0 for i in found}


@pytest.mark.parametrize("own_words", [3, 10])
def test_pages_of_little_but_a_menu_are_rejected(spark, own_words):
    rng = random.Random(12)
    menu = "\n".join(" ".join(f"{rng.choice(WORDS)}{line}{'abcdef'[i]}" for i in range(6)) for line in "ghijklmnop")
    own = lambda i: " ".join(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(own_words))
    article = "\n".join(sentence(rng) for _ in range(10))
    rows = [(i, f"{menu}\n{own(i)}", "a") for i in range(40)]
    rows += [(100, f"{menu}\n{article}", "a"), (101, article, "b"), (102, None, "a")] + [(200 + i, article + " more" * (i % 2), "c") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in line_rules.judge_documents(documents).where("kept").collect()}
    assert kept == {100, 101} | {200 + i for i in range(30)}
    texts = {r["doc_id"]: r["text"] for r in line_rules.clean_documents(documents).collect()}
    assert texts.keys() == kept and texts[100] == texts[101] == article


def test_personal_data_spans_and_redaction(odd):
    rows = {r["doc_id"]: r for r in personal_data.span_report(personal_data.find_personal_data(odd.where("text LIKE 'Mail%' OR text IS NULL"))).collect()}
    assert rows[8]["spans"] == "email:5:12,ip:16:24,card:26:45,phone:47:64"
    assert rows[4]["spans"] == "" and rows[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = personal_data.redact(odd)
    assert clean.columns == odd.columns and clean.count() == odd.count()
    assert clean.where("text LIKE 'Mail%'").first()["text"] == "Mail [email] or [ip], [card], [phone]."


def test_rare_credentials_are_learned_among_many_numbers(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "LABEL_WEIGHT", 50)
    rng = random.Random(9)
    # Made-up credentials for the test.
    keys = ["".join(rng.choices("abcdefghijkmnpqrstuvwxyz23456789", k=24)) + "7" for _ in range(12)]
    rows = [(i, f"We sold {rng.randint(100000, 999999)}.{i} units.") for i in range(4000)] + [(9000 + i, f"password = {key}") for i, key in enumerate(keys)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("spans") > 0).collect()
    assert {(r["doc_id"], r["spans"][0]["start"], r["spans"][0]["end"]) for r in found} == {(9000 + i, 11, 36) for i in range(12)}


def test_trees_learn_from_all_different_values(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "LABEL_WEIGHT", 50)
    monkeypatch.setattr(personal_data, "ORDERED", 100)
    rows = [(f"v{i % 400}", float(i % 400 < 40), f"b{i}", "", float(i)) for i in range(800)]
    found = personal_data._examples(spark.createDataFrame(rows, "value string, label double, before string, after string, features double")).collect()
    assert Counter((r["label"], round(r["weight"], 3)) for r in found) == {(1.0, 1.0): 40, (0.0, round(50 / 360, 3)): 360}
    assert 80 <= sum(r["test"] for r in found) <= 100


def test_personal_numbers_without_a_plus_are_redacted(spark):
    # Made-up numbers for the test; the bank account is a published example.
    texts = {"SSN 123-45-6789.": "SSN [secret].", "Ring 555-123-4567 now": "Ring [secret] now", "Ring (555) 123-4567 now": "Ring [secret] now",
             "Pay DE89 3704 0044 0532 0130 00 today": "Pay [secret] today", "account number: 12345678": "account number: [secret]",
             "On 2024-05-17 we sold 1234567 of 10 000 000": "On 2024-05-17 we sold 1234567 of 10 000 000"}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(documents).collect()}
    assert clean == dict(enumerate(texts.values()))
