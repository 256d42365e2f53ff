"""Corpus operators on small documents made up for the tests, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import common, decontaminate, exact_dedup, licences, packing, repeated_passages, simhash, token_edits
from clicktrail.llm.bpe import PieceEncoder, token_ranks

COLUMNS = "doc_id bigint, text string, document string, _id string"  # the last two clash with names inside
WORDS = [f"w{i}" for i in range(60)] + ["é", "Die", "ÄB"]


@pytest.fixture(scope="module")
def texts() -> dict:
    rnd = random.Random(5)
    passage = [rnd.choice(WORDS) for _ in range(40)]
    made = {0: None, 1: "", 2: "one", 3: "ONE", 4: " \n "}
    for i in range(5, 60):
        own = [rnd.choice(WORDS) + str(rnd.randrange(9)) for _ in range(rnd.randrange(1, 200))]
        if i % 3 == 0:
            start = rnd.randrange(20)
            own[len(own) // 2 : len(own) // 2] = passage[start : start + rnd.randrange(8, 20)]
        made[i] = rnd.choice([" ", "\n", "  "]).join(own)
    made[60] = made[10].upper()
    made[61] = made[11] + " more"
    made[62] = "long " + " ".join(str(n) for n in range(30_000))
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_copies(documents, texts, nothing):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower(t)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents).collect()} == want
    assert exact_dedup.exact_duplicates(nothing).isEmpty()
    kept = exact_dedup.without_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)


def test_repeated_ids_and_rows_lose_only_copies(spark):
    long = " ".join(f"n{i}" for i in range(90))
    rows = [(1, "a b c"), (2, "A b c"), (1, long), (1, long), (3, None), (3, ""), (None, "x y"), (9, long + " end")]
    documents = spark.createDataFrame([(i, t, "x", None) for i, t in rows], COLUMNS)
    kept = exact_dedup.without_exact_duplicates(documents)
    want = [(1, long), (2, "A b c"), (3, ""), (9, long + " end"), (None, "x y")]
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=str) == sorted(want, key=str)
    apart = simhash.without_near_duplicates(spark.createDataFrame([(5, long), (7, long), (7, "other words")], "doc_id bigint, text string"))
    assert sorted(map(tuple, apart.collect())) == [(5, long), (7, "other words")]


@pytest.mark.parametrize("large_groups", [1, 4, 1_000])
def test_large_and_small_groups_join_alike(spark, monkeypatch, large_groups):
    monkeypatch.setattr(common, "LARGE_GROUPS", large_groups)
    keys = ["a"] * 30 + ["b"] * 25 + ["c"] * 5 + ["d"]
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    groups = spark.createDataFrame(list(Counter(keys).items()), "key string, size bigint")
    joined = common.join_groups(rows, groups, "key", "size").select("n", "key", "size").collect()
    assert sorted(map(tuple, joined)) == [(n, key, keys.count(key)) for n, key in enumerate(keys)]


def test_chunks_join_to_the_text(documents):
    parts = documents.select("text", exact_dedup.chunks(documents["text"]).alias("parts")).collect()
    assert all("".join(r.parts or []) == (r.text or "") for r in parts)


def test_fingerprints_link_within_the_distance(spark, documents, nothing):
    rnd = random.Random(1)
    values = [rnd.getrandbits(64) for _ in range(200)]
    values += [v ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (rnd.getrandbits(1) * 13) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 4).collect()
    assert all((a ^ b) & (2**64 - 1) for a, b in links)

    def parts(pairs) -> set:
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        found = defaultdict(set)
        for v in signed:
            found[root(v)].add(v)
        return {frozenset(g) for g in found.values()}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert parts(links) == parts(near)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert found[0].fingerprint == "0" * 16 and found[4].component_id == 0
    assert found[60].component_id == 10 and found[3].component_id == 2
    assert simhash.near_duplicates(nothing).isEmpty()


def test_many_variants_are_split():
    values = np.sort(np.array([5, 5 ^ 3, 0xFF << 40, (0xFF << 40) ^ 15, 0xFFF << 52], "u8"))
    whole = simhash.linked(values, np.full(5, 2), 64, 4)
    before, simhash.VARIANTS_AT_ONCE = simhash.VARIANTS_AT_ONCE, 50
    try:
        split = simhash.linked(values, np.full(5, 2), 64, 4)
    finally:
        simhash.VARIANTS_AT_ONCE = before
    labels = [simhash.spanning_links(np.concatenate(x), 5).tolist() for x in (whole, split)]
    assert labels == [[0, 0, 2, 2, 4]] * 2


def test_repeated_passages(documents, texts, nothing):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    removed = 0
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        removed += len(gone)
        assert bytes(got[i].kept) == b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
    assert removed and repeated_passages.remove_repeated_passages(nothing).isEmpty()


def test_benchmark_passages(spark, documents, texts, nothing, monkeypatch):
    items = [("a", " ".join(decontaminate.words(texts[9].encode())[i].decode() for i in range(12))), ("b", "One"),
             ("c", None), (None, "never seen words"), ("a", "w1"), ("d", texts[12])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = decontaminate.words((text or "").encode())
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item or "")
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 20)  # several blocks
    found = {r.document.doc_id: r for r in decontaminate.contaminated_words(documents, benchmark).collect()}
    for i, text in texts.items():
        own, hit, of = decontaminate.words((text or "").encode()), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    of |= names
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(of))
    assert decontaminate.without_contaminated(documents, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.contaminated_words(nothing, benchmark).isEmpty()


def test_packing_keeps_every_id_once(documents, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    covered, sequences = Counter(), defaultdict(list)
    for r in packing.pack_documents(documents, sequence_length=256).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(nothing).isEmpty()


def test_full_pieces_are_not_gathered_with_remainders(documents):
    rows = packing.pack_documents(documents, sequence_length=256).collect()
    full = [r.sequence_id for r in rows if r.length == 256]
    groups = {r.sequence_id >> 32 for r in rows if r.length < 256}
    assert len(set(full)) == len(full) > 100 and groups.isdisjoint(i >> 32 for i in full)


def test_token_trees_under_random_edits():
    encoder, rnd = PieceEncoder(token_ranks()), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "12", "'s", "!", "<|endoftext|>", "word ", "\r\n"]
    for _ in range(300):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(400)))
        tree = token_edits.TokenTree.of_text(encoder, text)
        for turn in range(6):
            if turn == 3:  # kept and read again
                tree = token_edits.TokenTree(encoder, tree.leaves())
            start, new = rnd.randrange(len(text) + 1), "".join(rnd.choice(parts) for _ in range(rnd.randrange(5)))
            end = min(len(text), start + rnd.randrange(30))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.n_tokens == len(encoder.encoding.encode_ordinary(text))


def test_kept_trees_encode_only_what_a_later_round_touches(spark, documents, texts, nothing):
    encoder = PieceEncoder(token_ranks())
    trees = token_edits.token_trees(documents)
    now = {i: t or "" for i, t in texts.items()}
    for start, end, new in ((3, 9, "new words "), (40, 40, " x" * 5_000), (45, 60, "")):
        edits = F.array(F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(new).alias("text")))
        trees = token_edits.edit_token_trees(trees.withColumn("edits", edits))
        now = {i: t[:start] + new + t[end:] for i, t in now.items()}
        for row in trees.collect():
            assert "".join(leaf.text for leaf in row.leaves) == now[row.doc_id]
            assert row.n_tokens == sum(leaf.n_tokens for leaf in row.leaves) == len(encoder.encoding.encode_ordinary(now[row.doc_id]))
    assert all(r.n_chars_encoded < 3_000 for r in trees.collect())  # the inserted 10,000 characters were cut up
    assert token_edits.token_trees(nothing).isEmpty()


def test_token_counts_under_edits(spark, documents, texts, nothing):
    encoder = PieceEncoder(token_ranks())
    edits = "array(struct(2L AS start, 5L AS end, 'new' AS text), NULL, struct(900000L AS start, NULL AS end, ' end' AS text))"
    found = token_edits.count_tokens_under_edits(documents.selectExpr("*", f"{edits} AS edits"))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        edited = text[:2] + "new" + text[5:] + " end"
        counts = [len(encoder.encoding.encode_ordinary(t)) for t in (text, edited)]
        assert [row.n_edits, row.n_tokens_before, row.n_tokens] == [2, *counts]
    assert token_edits.count_tokens_under_edits(nothing.selectExpr("*", "NULL AS edits")).isEmpty()


def test_chunks_are_stored_once_under_verified_identifiers(spark, documents, texts):
    digests = documents.select("doc_id", exact_dedup.chunk_digests(F.coalesce("text", F.lit(""))).alias("digests"))
    distinct = {bytes(d) for row in digests.collect() for d in row.digests}
    table = exact_dedup.distinct_chunks(digests, F.xxhash64).collect()
    assert len(table) == len(distinct) == len({row.identifier for row in table}) and all(row.verified for row in table)

    def few(digest):  # identifiers that many chunks share
        return F.xxhash64(digest) % 3

    assert not all(row.verified for row in exact_dedup.distinct_chunks(digests, few).collect())
    for identifier in (F.xxhash64, few):
        listed = {row.doc_id: str(row.recipe) for row in exact_dedup.recipes(digests, identifier).collect()}
        assert len(set(listed.values())) == len({t or "" for t in texts.values()})


def test_settled_rows_use_all_buckets():
    rows = [(key, 1, " ".join(f"w{i}" for i in range(40)).encode()) for key in range(50)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["key", "rank", "text"])
    sent = pa.Table.from_batches(repeated_passages.anchors(iter([batch, batch.slice(0, 10)]), 50)).to_pydict()
    assert {b for b, hashes in zip(sent["bucket"], sent["hashes"]) if not hashes} == set(range(50))


def test_licence_phrases_and_notices(spark, nothing):
    rows = [(1, "x Licensed under the Apache License, Version 2.0. y"), (2, "MIT license or cc-by"), (3, None), (4, "the")]
    found = {r.doc_id: r for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[1].base_labels, found[1].labels, found[1].first_word, found[1].score) == ("apache", "apache,apache-2.0", 4, 1)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 0, 3, "cc-by,mit")
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[4].n_base) == (0, None, "", 0)
    assert licences.licence_notices(nothing).isEmpty()


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published"
    " by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)


@pytest.mark.parametrize(
    "text, label",
    [
        (GNU.format("General Public License", "2"), "gpl-2.0"), (GNU.format("General Public License", "3"), "gpl-3.0"),
        (GNU.format("Affero General Public License", "3"), "agpl-3.0"),
        (GNU.format("Lesser General Public License", "2.1"), "lgpl-2.1"),
        (GNU.format("Lesser General Public License", "3"), "lgpl-3.0"),
        ("Licensed under CC BY 4.0", "cc-by-4.0"), ("Licensed under CC BY-SA 3.0", "cc-by-sa-3.0"), ("Licensed under CC BY-SA", None),
        ("Licensed under the Apache License, Version 1.1", None), ("Licensed under the MIT License", "mit-notice"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
         " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mpl-2.0"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,"
         " provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ],
)
def test_licences_of_one_family_are_told_apart(text, label):
    scanner = licences.LicenceScanner(licences.PHRASES, licences.NOTICES)
    _, spans = scanner.scan(decontaminate.words(f"Some file. {text} More text follows.".encode()))
    assert {span[0] for span in licences.best_spans(spans)} == ({label} if label else set())
