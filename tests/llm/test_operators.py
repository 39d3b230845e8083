"""Corpus operators against plain restatements, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import language_model
from footfall.llm.components import connected_components
from footfall.llm.decontamination import drop_leaked, find_leaks
from footfall.llm.language_model import score_documents
from footfall.llm.license_scan import scan_licenses
from footfall.llm.main_text import extract_main_text, main_text
from footfall.llm.near_duplicates import drop_near_duplicates, fine_sketch, finely_close, near_duplicate_groups
from footfall.llm.packing import _pieces, pack_documents
from footfall.llm.quality_rules import judge_quality
from footfall.llm.repeated_text import comparison_parts, remove_repeats, without_repeats
from footfall.llm.text_tools import PieceCache, ascii_lower, hold_caches, load_tokenizer, tokenizer_file, words_of
from footfall.llm.token_counts import cached_counts, document_token_counts
from footfall.llm.toxicity import fit_toxicity, score_toxicity

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdeinorst") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


LONG = prose(6000)
ODD_TEXTS = [None, "", " \n\t ", "one", "é ǘ \x1c <|endoftext|> a  b", LONG, LONG, "same same " * 90, prose(80)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with columns whose names the operators use themselves."""

    def build(texts):
        rows = [(i, text, "x", "y", 1) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, words string, group string, n_chars int")

    return build


def rows_by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_every_operator_takes_odd_and_empty_tables(spark, documents, workdir):
    passages = spark.createDataFrame([(1, None), (2, ""), (3, prose(20))], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (3, 0), (8, None)], "doc_id long, toxic int")
    byte_bpe, word_bpe = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    for name, docs in (("odd", documents(ODD_TEXTS)), ("none", documents([]))):
        count = docs.count()
        per_document = [
            judge_quality(docs), near_duplicate_groups(docs), remove_repeats(docs), scan_licenses(docs),
            score_toxicity(docs, fit_toxicity(docs, labels)), score_documents(docs, F.col("doc_id") == 1, word_bpe),
            document_token_counts(docs, word_bpe, str(workdir / name)),
        ]
        assert [frame.count() for frame in per_document] == [count] * len(per_document)
        assert find_leaks(docs, passages).count() == 0
        assert pack_documents(docs, byte_bpe).select("doc_id").distinct().count() == count
        assert drop_leaked(docs, passages).columns == docs.columns


def test_packing_is_an_exact_round_trip(spark, documents):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(documents(ODD_TEXTS), path).collect()
    found, sequences = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start * 4 == len(found.setdefault(piece.doc_id, b""))
        found[piece.doc_id] += bytes(piece.ids)
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = load_tokenizer(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(found[doc_id], "<u4").tolist() == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_token_counts_are_stored_once_and_reused(spark, documents, workdir):
    path, cache = tokenizer_file("word_bpe_49k.json"), str(workdir / "counts")
    got = rows_by_id(document_token_counts(documents(ODD_TEXTS), path, cache))
    for doc_id, text in enumerate(ODD_TEXTS):
        assert got[doc_id].n_tokens == len(load_tokenizer(path).encode(text or "", add_special_tokens=False).ids)
    stored = cached_counts(spark, cache).count()
    assert stored == len({(text or "").strip() for text in ODD_TEXTS})
    document_token_counts(documents(ODD_TEXTS + ["new text"]), path, cache)
    assert cached_counts(spark, cache).count() == stored + 1


def assert_repeats_removed(texts, got):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        assert bytes(got[doc_id].kept) == bytes(b for b, gone in zip(data, covered) if not gone)


def test_repeats_are_removed_as_by_brute_force(spark, documents):
    shared = prose(60)
    texts = [prose(50) + shared, None, shared[20:260] + "é" * 80, prose(30) + shared + prose(30), shared * 2, "é" * 200]
    assert_repeats_removed(texts, rows_by_id(remove_repeats(documents(texts))))
    cleaned = rows_by_id(without_repeats(documents(texts)))
    assert all(len(row.text or "") == row.n_chars for row in cleaned.values())


def test_a_passage_quoted_everywhere_is_compared_in_parts(spark, documents):
    shared = prose(30)
    # Some documents also share a few words before or after the passage.
    texts = [f"{prose(12)} {shared} {prose(12)}" for _ in range(12_000)]
    assert_repeats_removed(texts, rows_by_id(remove_repeats(documents(texts))))
    strings = spark.range(50_000).selectExpr("id AS doc_id", "IF(id < 40000, 7, id) AS anchor", "3L AS start", "45L AS size")
    parts = comparison_parts(strings, 16, 1 << 18).groupBy("group", "part").agg(F.sum(F.col("size") + 99).alias("bytes")).collect()
    assert sum(row.bytes for row in parts) == 50_000 * 144
    assert max(row.bytes for row in parts) < 2 << 18


def test_near_duplicates_link_at_three_quarters(spark, documents):
    words = prose(200).split()
    close, far = words[:], words[:]
    close[100] = "changed"
    for i in range(0, 200, 6):
        far[i] = "changed"
    texts = [" ".join(words), " ".join(close), " ".join(far), None, "", " ".join(words).upper()]
    groups = {doc_id: row.component_id for doc_id, row in rows_by_id(near_duplicate_groups(documents(texts))).items()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 0}
    assert drop_near_duplicates(documents(texts)).count() == 4


@pytest.mark.parametrize("union", [4, 40, 400, 4000, 40000])
def test_fine_sketches_keep_every_pair_at_three_quarters(union):
    def close(share: float) -> np.ndarray:
        random_hashes, pairs = np.random.default_rng(union), []
        for _ in range(200):
            hashes = random_hashes.integers(0, 2**64, union, dtype=np.uint64)
            both, cut = int(union * share), (union + int(union * share)) // 2
            pairs.append((fine_sketch(np.sort(hashes[:cut])), fine_sketch(np.sort(np.r_[hashes[:both], hashes[cut:]]))))
        one, two = (np.frombuffer(b"".join(side), np.uint8).reshape(200, -1) for side in zip(*pairs))
        return finely_close(one, two)

    assert close(0.75).all()
    assert union < 40 or not close(0.6).any()


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(60, 50)], "a long, b long")
    groups = {row.doc_id: row.group for row in connected_components(links).collect()}
    assert groups == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_leaks_are_found_with_words_exchanged(spark, documents):
    passage = prose(30).split()
    changed = passage[:]
    changed[7] = changed[19] = "other"
    texts = [prose(40) + " " + " ".join(changed) + ". " + prose(40), prose(200), " ".join(passage[:7]) + " " + prose(60)]
    benchmark = spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")
    leak, = find_leaks(documents(texts), benchmark).collect()
    assert (leak.doc_id, leak.item_id, leak.start_word, leak.n_words, leak.n_matched) == (0, 9, 40, 30, 28)
    assert set(rows_by_id(drop_leaked(documents(texts), benchmark))) == {1, 2}


def test_licenses_by_phrase_and_by_notice(spark, documents):
    notice = "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    redistribution = (
        "Redistribution and use in source and binary forms, with or without modification, are hereby permitted "
        "provided that the following conditions are met"
    )
    got = rows_by_id(scan_licenses(documents(["a Under the MIT-License, CC BY-NC", notice, redistribution, prose(50)])))
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 5, "cc-by-nc,mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, "", "bsd")
    assert (got[3].labels, got[3].score) == ("", 0.0)


def test_notices_that_differ_in_one_word_have_one_label_each(spark, documents):
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    program = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation"
    )
    notices = {
        "cc-by": work.format(""), "cc-by-nc": work.format("-NonCommercial"), "cc-by-sa": work.format("-ShareAlike"),
        "cc-by-nc-sa": work.format("-NonCommercial-ShareAlike"), "gpl": program.format(""), "lgpl": program.format("Lesser "),
    }
    texts = [f"{prose(30)} {notice} {prose(30)}" for notice in notices.values()] + [" ".join(notices.values())]
    got = rows_by_id(scan_licenses(documents(texts)))
    assert [got[i].labels for i in range(len(texts))] == [*notices, ",".join(sorted(notices))]


def test_toxic_words_are_known_by_their_parts(spark, documents):
    insults = ["grumblor", "grumblix", "grumblan"]
    texts = [prose(60) + (f" {RANDOM.choice(insults)} " if i % 2 else " ") + prose(60) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    model = fit_toxicity(documents(texts), labels)
    unseen = documents([prose(100) + " grumblek", prose(100), "", None])
    assert [row.predicted for _, row in sorted(rows_by_id(score_toxicity(unseen, model)).items())] == [1, 0, 0, 0]


def test_word_scores_match_their_formula(spark, documents):
    texts = ["The cat the", "a cat", None, "a dog"]
    got = rows_by_id(score_documents(documents(texts), F.col("doc_id") == 3, tokenizer_file("word_bpe_49k.json")))
    counts = Counter({"the": 2, "cat": 2, "a": 1, "end": 3})
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().split() + ["end"]
        base = sum(math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1)) for word in words)
        row = got[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), 8)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_rare_words_have_their_own_frequency_in_scores(spark, documents, monkeypatch):
    docs, path = documents([prose(40) for _ in range(12)] + [None]), tokenizer_file("word_bpe_49k.json")
    expected = rows_by_id(score_documents(docs, F.col("doc_id") == 3, path))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    got = rows_by_id(score_documents(docs, F.col("doc_id") == 3, path))
    for doc_id, row in expected.items():
        assert got[doc_id].score == pytest.approx(row.score) and got[doc_id].n_known == row.n_known


def test_frequent_words_are_taken_whole_levels_at_a_time(spark):
    counts = spark.createDataFrame([(f"w{n}-{i}", n) for n in (1, 3, 3, 50, 900) for i in range(4)], "word string, n long")
    for most, expected in ((3, set()), (4, {900}), (9, {900, 50}), (15, {900, 50}), (16, {900, 50, 3}), (20, {900, 50, 3, 1})):
        assert set(language_model._frequent_words(counts, most).values()) == expected
    assert language_model._frequent_words(counts.limit(0), 5) == {}


def test_words_end_at_ascii_white_space_alone():
    every = "".join(f"{chr(code)}A" for code in range(0x3100))
    for text in ["", " \n", " a  b\t", "İÀé Z", every, *filter(None, ODD_TEXTS)]:
        assert words_of(text) == re.findall(r"[^\x20\x09-\x0D]+", text)
        assert ascii_lower(text) == re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def small_model(size: int = 9) -> language_model.AttentionModel:
    model = language_model.new_model(np.arange(size) ** 2.0)
    random = np.random.default_rng(5)
    for name, values in model.parameters.items():
        values += random.normal(0, 0.7, values.shape).astype(np.float32)
    return model


def chances_after(model: language_model.AttentionModel, window: list[int]) -> list[float]:
    """Every subword's chance after ``window``, one place and one turn at a time."""
    p = model.parameters
    last = p["embed"][window[-1]]
    scores = [last @ p["query"] @ (p["embed"][one] @ p["key"]) + p["near"][len(window) - 1 - i] for i, one in enumerate(window)]
    weights = np.exp(scores) / np.exp(scores).sum()
    hidden = last + sum(weight * (p["embed"][one] @ p["value"]) for weight, one in zip(weights, window))
    tree, chances = model.tree, []
    for subword in range(len(tree.depth)):
        chance = 1.0
        for at in range(tree.first[subword], tree.first[subword] + tree.depth[subword]):
            node = tree.nodes[at]
            chance /= 1 + math.exp(-tree.turns[at] * (hidden @ p["node"][node] + p["odds"][node]))
        chances.append(chance)
    return chances


def test_windows_scored_together_match_a_plain_loop():
    model, stride, end = small_model(), language_model.STRIDE, 8
    texts = [[end], [1, 2, end], [*np.random.default_rng(1).integers(0, 8, 3 * stride + 5), end], [*range(8)] * 4 + [end]]
    got = model.log_probabilities(np.concatenate(texts).astype(np.int32), np.array([len(text) for text in texts]))
    expected = []
    for text in texts:
        before = [end, *text]
        for place, subword in enumerate(text):
            chances = chances_after(model, before[max(place // stride * stride - stride, 0) : place + 1])
            assert sum(chances) == pytest.approx(1, abs=1e-5)
            expected.append(math.log10(chances[subword]))
    assert got == pytest.approx(expected, abs=1e-4)


def test_overlapping_windows_share_their_work(monkeypatch):
    """Fitting and scoring work out few places twice, although each window holds the stride before it."""
    model, worked_out, attend = small_model(), [], language_model.AttentionModel._attend
    monkeypatch.setattr(language_model.AttentionModel, "_attend", lambda self, runs: worked_out.append(runs.size) or attend(self, runs))
    text = np.append(np.random.default_rng(3).integers(0, 8, 9_999), 8).astype(np.int32)
    model.log_probabilities(text, np.array([len(text)]))
    model.fit([(text, np.array([len(text)]))], 1)
    assert sum(worked_out) < 1.2 * 2 * len(text)


def test_words_are_coded_alike_together_and_alone():
    texts = ["", " a  b\t", "B\x1c É x b a b", None, "\n", "x\x0bA", *ODD_TEXTS]
    cache, end = language_model._subword_cache(tokenizer_file("word_bpe_49k.json")), 7
    (_, words, counts), = language_model._lower_words(pa.record_batch({"text": pa.array(texts, pa.string())}))
    subwords, n_known, logs, rare = language_model._code_words(words, counts, end, cache, {"a": 3, "x": 9})
    for i, text in enumerate(texts):
        expected = words_of(ascii_lower(text or ""))
        assert counts[i] == len(expected)
        assert subwords[i].as_py() == b"".join(cache[word] for word in expected) + np.int32(end).tobytes()
        assert n_known[i] == expected.count("a") + expected.count("x")
        assert logs[i] == pytest.approx(expected.count("a") * math.log10(4) + expected.count("x"))
        assert dict(rare[i].as_py()) == Counter(word for word in expected if word not in ("a", "x"))


def test_gradients_match_small_changes():
    model = small_model()
    random = np.random.default_rng(2)
    model.parameters = {name: values.astype(np.float64) for name, values in model.parameters.items()}
    windows = random.integers(0, 9, (3, 2 * language_model.STRIDE))
    targets = random.integers(0, 9, (3, language_model.STRIDE))

    def loss() -> float:
        hidden = model._attend(windows)[0].reshape(-1, language_model.DIMENSIONS)
        nodes, turns, depth, _ = model.tree.path(targets.ravel())
        return np.log1p(np.exp(-turns * model._logits(np.repeat(hidden, depth, axis=0), nodes))).sum() / targets.size

    for name, (rows, gradient) in model._gradients(windows, targets).items():
        values = model.parameters[name]
        full = np.zeros_like(values)
        full[rows] = gradient
        place = np.unravel_index(np.abs(full).argmax(), full.shape)
        kept = values[place]
        values[place] = kept + 1e-4
        above = loss()
        values[place] = kept - 1e-4
        below = loss()
        values[place] = kept
        assert full[place] == pytest.approx((above - below) / 2e-4, rel=1e-2), name


def test_scores_use_the_words_before(spark, documents):
    texts = [" ".join(VOCABULARY[(start * 7 + i) % 50] for i in range(60)) for start in range(200)]
    got = score_documents(documents(texts), F.col("doc_id") % 5 == 0, tokenizer_file("word_bpe_49k.json")).filter("held_out")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < 3 * score < 0


def test_fitting_grows_with_the_training_texts(spark, monkeypatch):
    """Every subword of every text is learnt from, by one learner or by several that are averaged."""
    random = np.random.default_rng(4)
    for count, steps in ((30, 500), (300, 500), (300, 1)):
        monkeypatch.setattr(language_model, "STEPS", steps)
        texts = [np.append(random.integers(0, 8, 1 + i % 200), 8).astype(np.int32) for i in range(count)]
        rows = [(i, bytearray(text.tobytes()), i % language_model.ROUNDS) for i, text in enumerate(texts)]
        coded = spark.createDataFrame(rows, "row long, subwords binary, round int").repartition(3)
        model, total = small_model(), sum(map(len, texts))
        before = model.log_probabilities(np.concatenate(texts), np.array([*map(len, texts)])).mean()
        assert language_model.fit_to_texts(coded, model, total) == total
        assert model.log_probabilities(np.concatenate(texts), np.array([*map(len, texts)])).mean() > before


def test_lower_and_upper_turns_give_the_same_chances_and_gradients(monkeypatch):
    expected = small_model()
    monkeypatch.setattr(language_model, "UPPER_NODES", 3)
    model, random = small_model(), np.random.default_rng(6)
    hidden, subwords = random.normal(0, 1, (50, language_model.DIMENSIONS)).astype(np.float32), random.integers(0, 9, 50)
    assert model._surprise(hidden, subwords) == pytest.approx(expected._surprise(hidden, subwords), rel=1e-4)
    (one, nodes), (two, others) = model._turn_gradients(hidden, subwords), expected._turn_gradients(hidden, subwords)
    assert one == pytest.approx(two, abs=1e-5)
    for name, (rows, gradient) in nodes.items():
        full = np.zeros_like(model.parameters[name])
        full[rows] = gradient
        assert full == pytest.approx(others[name][1], abs=1e-5)


def test_main_text_leaves_page_furniture_out(spark):
    html = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie notice'>We use</div>"
        "<article><header><h1>Title &amp; more</h1></header><p>First  line<br>second.<p>Short.<div class=comments>Nice!</div></article>"
        "<aside>Side</aside><form>Search</form><footer>End</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    texts = {row.page_id: (row.text, row.n_chars) for row in extract_main_text(pages).collect()}
    expected = "Title & more First line second. Short."
    assert texts == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}
    paragraph = "A long paragraph of running text that says a good deal about its subject. " * 3
    plain = f"<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><p>{paragraph}<p>Brief.<p>{paragraph}<div><a href=3>Terms</a></div>"
    assert main_text(plain) == f"{paragraph}Brief. {paragraph}".strip()


def test_main_text_is_found_outside_the_marked_article():
    body = "A long paragraph of running text that says a good deal about its subject. " * 3
    html = f"<article><p>A teaser.</p></article><div><p>{body}<p>{body}</div><div class=ad>Buy now</div>"
    assert main_text(html) == f"A teaser. {body}{body}".strip()


def test_main_text_survives_names_of_furniture_and_an_open_head():
    body = "A long paragraph of running text that says a good deal about its subject. " * 3
    title = "<div class='article-header'><h1>Title</h1></div>"
    for wrapper in ("content has-sidebar", "page widget", "content"):
        html = f"<div class='{wrapper}'>{title}<p>{body}<p>{body}</div><div class=sidebar>Side text</div>"
        assert main_text(html) == f"Title {body}{body}".strip()
    assert main_text(f"<html><head><title>T</title><body><p>{body}") == body.strip()


def test_quality_counts_and_verdicts(spark, documents):
    texts = [prose(60), "x", "a b c " * 40, "## %% " * 60 + prose(60), "same line here\n" * 3 + prose(90)]
    got = rows_by_id(judge_quality(documents(texts)))
    assert [got[i].base_failed for i in range(5)] == [False, True, True, True, False]
    assert [got[i].kept for i in range(5)] == [True, False, False, False, True]
    assert (got[4].n_dup_lines, got[4].n_repeat_words, got[2].n_repeat_words) == (2, 9, 120)
    assert hashlib.sha256(b"").hexdigest() == rows_by_id(remove_repeats(documents([None])).withColumn("h", F.sha2("kept", 256)))[0].h


def test_main_text_survives_any_page_and_missing_end_tags():
    body = "A paragraph of the article, long enough to stand out among the lines of this page. " * 3
    for html in (
        f"<![foo[ x ]]><p>{body}", f"<p class=ad>Buy now<p>{body}", f"<ul><li class=share>Share<li>{body}</ul>",
        f"<table><tr><td class=ad>Buy<td>{body}</table>", f"<![if IE]><p>{body}<![endif]>", f"<p>{body}<![foo",
    ):
        assert main_text(html) == body.strip()


def test_main_text_takes_many_unclosed_elements():
    start = time.perf_counter()
    for unclosed in ("<p>word", "<b>word", "<div class=ad>word"):
        main_text(unclosed * 100_000 + "</i>" * 100_000)
    assert time.perf_counter() - start < 60  # a few seconds; hours if each looked at all others


def test_repeated_rows_stay_whole(spark, documents):
    text, other = prose(60), prose(40)
    rows = [(1, text), (1, text), (2, other), (2, other), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id, bytes(row.kept).decode()) for row in remove_repeats(docs).collect())
    assert found == sorted([(1, text), (1, text), (2, other), (2, other), (3, "")])
    assert sorted(row.text for row in without_repeats(docs).collect()) == sorted([text, text, other, other])


def test_word_caches_of_earlier_operators_are_emptied():
    first, second = {"a": 1}, {"b": 2}
    hold_caches(first)
    hold_caches(first, second)
    assert first and second
    hold_caches(second)
    assert second and not first


def test_word_caches_stay_small_and_keep_early_words():
    cache = PieceCache(lambda piece, _: [len(piece)])
    for number in range(300_000):
        cache[f"made{number}up"]
        cache.trim()
    assert len(cache) <= 100_000 and "made0up" in cache


def test_packing_remembers_a_large_vocabulary():
    pieces = _pieces(tokenizer_file("byte_bpe_50k.json"))[1]
    # Made-up words, each of them once.
    words = ["".join(letters) for letters in islice(product("abcdefgh", repeat=6), 150_000)]
    for word in words:
        pieces[word]
        pieces.trim()
    assert all(word in pieces for word in words)
    pieces.clear()


def test_licenses_anywhere_in_a_very_long_text(spark, documents):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    filler, phrase = ["word"] * 80_000, "under the MIT license".split()
    # One notice and one phrase lie across the ends of the parts that a text is cut into.
    for before in (500, 511, 512):
        words = filler[:before] + notice.split() + filler + phrase
        row = scan_licenses(documents([" ".join(words)])).first()
        assert (row.labels, row.n_base, row.first_word) == ("bsd,mit", 1, len(words) - 4)
