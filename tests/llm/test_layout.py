"""Packing, sharding and the corpus pipeline."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sessionweave.llm import packing, sharding
from tests.llm.conftest import SCHEMA, prose


def _check_places(rows, size):
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    return len(held)


def test_pieces_restore_the_ids_of_every_text(odd_docs, odd_rows):
    rows = packing.pack_documents(odd_docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for piece, length in enumerate(packing.cut_lengths(len(ids), packing.MAX_TOKENS)):
            expected[doc_id, piece, at, length, zlib.crc32(ids[at : at + length].tobytes())] += 1
            at += length
    assert Counter(tuple(r)[:5] for r in rows) == expected
    _check_places(rows, packing.MAX_TOKENS)


def test_token_ids_do_not_depend_on_the_pattern():
    rng = random.Random(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    parts = [" ", "\n", "\t", "a", "B", "é", "12", "'s", "!", "word", "　"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=9))
        assert packing.token_ids(text, path) == packing._encoding(path, packing.RUNS_PATTERN).encode_ordinary(text)


def test_names_of_special_tokens_give_their_ids():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b", "<|endoftext |>"):
        assert packing.token_ids(text, os.path.join(folder, packing.RANK_FILE)) == tokenizer.encode(text, add_special_tokens=False).ids


def test_plans_use_every_piece_and_few_sequences():
    rng = random.Random(9)
    for size, count in ((64, 5_000), (2_048, 20_000), (2_048, 3)):
        histogram = Counter(rng.randint(1, size // rng.choice((1, 2, 4))) for _ in range(count))
        segments = packing.plan_packing(histogram, size)
        placed = Counter()
        for s in segments:
            placed[s.length] += s.count
        assert placed == histogram
        sequences = max(s.sequence + s.count for s in segments)
        tokens = sum(n * c for n, c in histogram.items())
        large = sum(c for n, c in histogram.items() if 2 * n > size)
        assert sequences <= 1.02 * max(tokens / size, large) + 1
    assert packing.plan_packing({}) == []


def test_shards_are_even_and_moves_are_few(spark, scratch):
    weights = {slot: random.Random(slot).randint(1, 1_000) for slot in range(sharding.SLOTS)}
    first = sharding.initial_map(16)
    second = sharding.rebalanced(first, weights, 16)
    loads = Counter()
    for slot, shard in enumerate(second):
        loads[shard] += weights[slot]
    assert max(loads.values()) - min(loads.values()) <= sum(loads.values()) / 16_000 and sum(a != b for a, b in zip(first, second)) < 500
    grown = sharding.rebalanced(second, weights, 17)
    assert all(b == 16 for a, b in zip(second, grown) if a != b and b == 16) and 16 in grown
    path = os.path.join(scratch, "slot-map")
    for version, slot_map in enumerate((first, second), start=1):
        sharding.save_map(spark, path, slot_map, version)
    assert sharding.load_map(spark, path) == (2, second) and sharding.load_map(spark, path, 1) == (1, first)


def test_records_get_gapless_places_in_their_shard(odd_docs, no_docs):
    records = odd_docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 1L AS size", "source AS shard")
    rows = sharding.shard_evenly(records, ["doc_id", "size"], 3).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["slot"])
    assert len(rows) == 12 and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_evenly(no_docs.selectExpr("doc_id", "1L AS size"), ["doc_id"], 3).count() == 0


def test_the_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch, odd_rows):
    item = prose(500, 40)
    clean = [(100 + i, prose(600 + i, 120), "en", "s", 1) for i in range(30)]
    near = clean[0][1].replace("\n", " ").split()
    near[5] = "changed"
    rows = [*odd_rows, *clean, (200, " ".join(near), "en", "s", 1), (201, f"{prose(9, 50)} {item}", "en", "s", 1)]
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tables, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tables, "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, tables).collect()
    kept = {r["doc_id"] for r in packed}
    assert {r[0] for r in clean} <= kept and not kept & {1, 2, 3, 200, 201}
    _check_places(packed, packing.MAX_TOKENS)


def test_documents_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(i, prose(i, 30), None, "s", 1) for i in range(5)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 5
