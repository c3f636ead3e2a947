"""Repeated passages, similar texts and benchmark leaks."""

from __future__ import annotations

import random

import pytest

from sessionweave.llm import components, decontaminate, line_dedup, similar_texts
from tests.llm.conftest import prose


def _slow_classes(texts):
    """Links and classes by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, names = dict.fromkeys(texts, 0), {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((names[a], names[b]))
                names = {i: low if n == high else n for i, n in names.items()}
    return {i: (names[i], links[i]) for i in texts}


@pytest.mark.parametrize("block_texts", [2_000, 7])
def test_similar_texts_equal_a_comparison_of_all_pairs(spark, block_texts):
    rng, texts = random.Random(5), {}
    for group in range(12):
        words = prose(group, 150).split()
        for copy in range(group % 5 * 4 + 1):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(len(words))] = "changed"
            texts[len(texts)] = " ".join(changed)
    texts |= {900: "", 901: "two words", 902: "Two, words!", 903: "other words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similar_texts.similar_texts(docs, block_texts=block_texts).collect()}
    assert got == _slow_classes(texts)


def test_few_long_texts_in_one_of_several_blocks_are_linked_once(spark):
    texts = {}
    for k in range(16):
        texts[2 * k] = prose(60_000 + k, 200)
        texts[2 * k + 1] = texts[2 * k] + " changed"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similar_texts.similar_texts(docs, block_chars=1_200).collect()}
    assert got == {i: (i - i % 2, 1) for i in texts}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (200, 200)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_a_passage_in_other_surroundings_is_removed_once(spark):
    passage = prose(77, 600)
    texts = [f"{prose(i, 40)}\n{passage}\n{prose(50 + i, 30)}" for i in range(4)]
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["removed_lines"] == 0
    for i in (1, 2, 3):
        kept, own = rows[i]["text"].split("\n"), texts[i].split("\n")
        assert rows[i]["removed_lines"] == 60 and kept == [line for line in own if line not in passage]


def test_repeated_ranges_are_found_once(spark, monkeypatch):
    sized = []
    monkeypatch.setattr(line_dedup, "broadcast_if_small", lambda df, *_: sized.append(df) or df)
    texts = [f"{prose(i, 40)}\n{prose(77, 200)}" for i in range(3)]
    line_dedup.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in sized]
    assert len(plans) == 4 and not [plan for plan in plans if "Window" in plan]


def test_short_passages_between_and_within_lines_are_removed_whole(spark):
    """Made-up passages of eight sentences: on lines of their own, or in the middle of a paragraph."""
    sentences = lambda seed, n: ". ".join(" ".join(prose(seed + i * 100_000, 8).split()) for i in range(n))
    texts, left = {}, {}
    for k in range(40):
        passage = sentences(1000 + k, 8)
        for copy in range(3):
            head, tail = sentences(5000 + 10 * k + copy, 3), sentences(9000 + 10 * k + copy, 3)
            gap = "\n" if k % 2 else ". "
            texts[k * 3 + copy] = f"{head}{gap}{passage}{gap}{tail}"
            left[k * 3 + copy] = texts[k * 3 + copy] if copy == 0 else f"{head}{gap}{tail}"
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    whole = [i for i in texts if got[i] == left[i]]
    assert all(got[i] in (left[i], texts[i]) for i in texts) and len(whole) >= 0.9 * len(texts)


def test_every_copy_of_a_passage_of_fifty_words_is_removed(spark):
    """Made-up passages of 51 to 60 words, in three to five sentences or in the middle of a long one."""
    texts, left = {}, {}
    for k in range(60):
        words = prose(20_000 + k, 51 + k % 10).split()
        sentences = 3 + k % 3
        ends = {len(words) * (i + 1) // sentences - 1 for i in range(sentences)}
        passage = " ".join(w + "." * (i in ends) for i, w in enumerate(words))
        for copy in range(2):
            head, tail = (" ".join(prose(30_000 + 10 * k + 2 * copy + i, 12).split()) + "." for i in range(2))
            texts[2 * k + copy] = f"{head} {passage} {tail}"
            left[2 * k + copy] = f"{head} {tail}" if copy else texts[2 * k]
    inside = {}
    for k in range(60):
        passage = " ".join(prose(40_000 + k, 60).split())
        for copy in range(2):
            head, tail = (" ".join(prose(50_000 + 10 * k + 2 * copy + i, 30).split()) for i in range(2))
            inside[1_000 + 2 * k + copy] = f"{head} {passage} {tail}"
    docs = spark.createDataFrame([*texts.items(), *inside.items()], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert {i: got[i]["text"] for i in texts} == left
    assert all((got[i]["removed_chars"] >= line_dedup.MIN_CHARS) == bool(i % 2) for i in inside)


def test_lines_join_to_the_text_they_were_cut_from(spark):
    texts = ["", ". ", "a. b.\n c. \n\n. . d", "\n", "no stop", "end. ", "word  " * 90 + "\n" + prose(4, 90).replace("\n", " ")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(line_dedup.join_lines(line_dedup.split_lines(rows.t))).collect()] == texts


def test_passages_equal_a_comparison_word_by_word(spark):
    """Made-up documents: prose with passages from a small stock, against all stretches of 45 words or more."""
    letters = "abcdefghijklmnopqrstuvwxyz"  # so many that passages hardly ever meet equal words
    rng, stock = random.Random(8), [prose(900 + i, 60 + 15 * i, letters).split() for i in range(5)]
    texts = {}
    for i in range(60):
        parts = [prose(2_000 + 10 * i + k, rng.randrange(3, 40), letters).split() for k in range(4)]
        for part in rng.sample(stock, k=rng.randrange(3)):
            parts.insert(rng.randrange(5), part)
        texts[i] = [w for part in parts for w in part]
    size, seen, left = line_dedup.WINDOW + line_dedup.CHUNK_LINES, {}, {}
    for i, words in texts.items():
        gone = set()
        for at in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[at : at + size]), i) != i:
                gone |= set(range(at, at + size))
        left[i] = [w for at, w in enumerate(words) if at not in gone]
    docs = spark.createDataFrame([(i, rng.choice(" \n").join(words)) for i, words in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert got == left and got != texts


def test_leaks_are_found_despite_replaced_words(spark):
    items = {1: prose(201, 40), 2: prose(202, 25), 3: "too short to tell", 4: None}
    replaced = items[1].split()
    replaced[7] = replaced[19] = replaced[30] = "other"
    docs = {
        10: f"{prose(1, 50)} {' '.join(replaced).upper()} {prose(2, 50)}",
        11: " ".join(items[2].split()[4:]),
        12: prose(3, 300),
        13: "too short to tell",
        14: None,
    }
    found = decontaminate.find_leaks(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
        block_seeds=40,
    ).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found) == [(10, 1, 50), (11, 2, -4)]


def test_short_items_are_found_with_every_allowed_replacement(spark):
    items = {n: prose(300 + n, n).split() for n in range(4, 14)}
    docs, expected = [], set()
    for n, words in items.items():
        for a in range(n):
            for b in range(a, n):
                changed = [w if i not in (a, b) else "other" for i, w in enumerate(words)]
                agree = n - len({a, b})
                if 5 <= n <= 12 and agree >= 0.8 * n:
                    expected.add((len(docs), n))
                docs.append((len(docs), f"{prose(4, 9)} {' '.join(changed)} {prose(5, 9)}"))
        if n > 4:
            expected.add((len(docs), n))
        docs.append((len(docs), " ".join(words)))
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"),
    ).collect()
    # Longer items may lose a mask to replacements; here that is the one of 13 words.
    assert {(r["doc_id"], r["item_id"]) for r in found if r["item_id"] < 13} == {e for e in expected if e[1] < 13}
    assert (len(docs) - 1, 13) in {(r["doc_id"], r["item_id"]) for r in found}


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    shorter = line_dedup.remove_repeated_chunks(odd_docs).collect()
    assert len(shorter) == len(odd_rows) and [r for r in shorter if r["doc_id"] == 1][0]["text"] is None
    assert {r["text"] for r in shorter if r["doc_id"] == 5} == {odd_rows[4][1]}
    classes = similar_texts.similar_texts(odd_docs).collect()
    assert len(classes) == len(odd_rows)
    assert {(r["class_id"], r["n_links"]) for r in classes if r["doc_id"] in (8, 9)} == {(8, 2)}
    benchmark = spark.createDataFrame([(1, prose(2, 60)), (2, prose(2, 60)), (None, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(odd_docs, benchmark).collect()} == {(8, 1), (9, 1)}
    assert line_dedup.remove_repeated_chunks(no_docs).count() == similar_texts.similar_texts(no_docs).count() == 0
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0
