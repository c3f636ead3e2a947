"""Language, URL and quality filters."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionweave.llm import language_id, quality_rules, url_filter
from tests.llm.conftest import prose


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up languages of 200 words each, over the same letters.
    vocabularies = {lang: prose(k, 200).split() for k, lang in enumerate(("xa", "xb", "xc"))}
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(words, k=60)), lang) for lang, words in vocabularies.items() for _ in range(40)]
    train, test = [r for i, r in enumerate(rows) if i % 4], rows[::4]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(train, "text string, lang string"))
    assert set(dictionaries) == set(vocabularies)
    judged = language_id.identify_language(spark.createDataFrame(test, "text string, lang string"), dictionaries)
    assert all(r["lang"] == r["lang_pred"] and not r["rejected"] and 0 <= r["score"] <= 1 for r in judged.collect())


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    rows = [(prose(i, 60), "xa") for i in range(20)]
    learn = lambda r: language_id.learn_dictionaries(spark.createDataFrame(r, "text string, lang string"), sample_documents=8)
    assert learn(rows + rows[:1] * 20_000) == learn(rows) != {}


def test_every_language_is_learned_and_signs_are_no_letters(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_SAMPLED", 600)
    words = {f"l{i}": prose(i, 300, "abcdefghijklmnopqrstuvwxyz") for i in range(500)}
    rows = [(text, lang) for lang, text in words.items()]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert set(dictionaries) == set(words)
    signs = spark.createDataFrame([("² ½ Ⅷ 12",), ("a²",)], "text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify_language(signs, dictionaries).collect()] == [True, False]


def test_language_of_odd_rows(odd_docs, odd_rows, no_docs):
    dictionaries = language_id.learn_dictionaries(odd_docs)
    got = language_id.identify_language(odd_docs, dictionaries).collect()
    assert len(got) == len(odd_rows)
    assert {r["lang_pred"] for r in got if r["doc_id"] in (1, 2, 3, 7)} == {"und"}
    assert language_id.learn_dictionaries(no_docs) == {}
    assert all(r["rejected"] for r in language_id.identify_language(odd_docs, {}).collect())


def _slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_a_plain_count(spark, odd_rows):
    texts = [r[1] for r in odd_rows] + ["a b c d e a b c d e f", "x x x x x x x", "l 1\n\nl 1\n \nl#1*\vq"]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, n_words string")
    got = [tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.text_counts(df).collect()]
    assert got == [_slow_counts(t) for t in texts]


def test_cutoffs_hold_their_promise(spark):
    # Made-up labels: 3,000 good documents, of which 2 have many symbols.
    rows = [("en", True, 100, 500, 90 if i < 2 else 0, 10, 0, 0) for i in range(3_000)] + [("de", True, 100, 500, 0, 10, 0, 0)] * 20
    df = spark.createDataFrame(rows, "lang string, good boolean, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS))
    cutoffs = quality_rules.fit_cutoffs(df, stratum="lang", good="good")
    found = {(r["stratum"], r["rule"]): r["cutoff"] for r in cutoffs.collect()}
    assert {s for s, _ in found} == {"en"}
    rate, share = quality_rules.FALSE_REJECTION / 4, quality_rules.ERROR / 8
    tail = lambda k: sum(math.comb(3_000, i) * rate**i * (1 - rate) ** (3_000 - i) for i in range(k + 1))
    # The two documents have 0.9 symbols a word. No cutoff may reject them, but one above may stand.
    assert tail(0) <= share < tail(2)
    assert found["en", "symbols_per_word"] == 1.0 and found["en", "repeated_word_share"] == 0.05
    assert quality_rules.apply_cutoffs(df, cutoffs, stratum="lang").count() == len(rows)


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/de/://z", "example.net", "/de/://z", "net/"),
        ("https://badexample.com/de/", "badexample.com", "/de/", None),
        ("http://x.net", "x.net", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ],
)
def test_hosts_paths_and_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string")
    h, p = url_filter.host_and_path(F.col("url"))
    got = df.select(h.alias("h"), p.alias("p")).select("h", "p", url_filter.matching_rule(F.col("h"), F.col("p"))["name"]).first()
    assert tuple(got) == (host, path, rule)


def test_url_models_separate_unseen_urls(spark):
    # Made-up hosts: good ones are built from a-h, junk ones share the word "casino".
    good = [(f"http://{prose(i, 1, 'abcdefgh')}.org/page/{i}", True) for i in range(300)]
    bad = [(f"http://casino-{prose(i, 1, 'wxyz')}.org/page/{i}", False) for i in range(100)]
    new = [("http://casino-new.org/page/7", None), ("http://badge.org/page/7", None), (None, None), ("", None)]
    urls = spark.createDataFrame([*good, *bad, *new, good[0]], "url string, label boolean").withColumn("score", F.lit("clash"))
    judged = url_filter.judge_urls(urls, url="url", label=F.col("label"), ruled=F.lit(None).cast("string"))
    got = {r["url"]: r["verdict"] for r in judged.where("label IS NULL").collect()}
    assert got == {new[0][0]: "block", new[1][0]: "allow", None: "allow", "": "allow"}
    assert judged.count() == urls.count()
    one_kind = url_filter.judge_urls(urls.where("label"), url="url", label=F.col("label"), ruled=F.lit(None).cast("string"))
    assert {r["verdict"] for r in one_kind.collect()} == {"allow"}
