"""Tokenizing, deduplication, rules, languages, licences and quality scores.

Texts are made up for the tests; references are brute-force versions.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import textwrap
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from sparkdq.llm import (
    byte_bpe, exact_dedup, license_digests, line_quality, ngram_language, queries, simhash,
    subword_classifier,
)
from sparkdq.operators.components import connected_components
from sparkdq.llm.license_texts import LICENSE_TEXTS

from ..plans import plan_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "a  b \n c\t\n", "It's we'll  don't stop now\n",
    "naïve café — 123 456,789!", "日本語のテキスト です。", "😀😀 emoji‍z", "<|endoftext|></s>",
    "x" * 300, "\x1c\x1f control \x85 marks", "one two three four " * 400, "one two three four " * 400,
]


def table(spark, texts, schema=DOCS):
    rows = [(i, t, None, f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def corpus(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


@pytest.fixture(scope="module")
def ranks():
    return queries.vocabulary_ranks()


def test_tokens_equal_the_library_and_decode_to_the_text(spark, corpus, ranks):
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
    sample = [r.text for r in corpus.orderBy("doc_id").limit(60).collect()]
    docs = table(spark, ODD_TEXTS + sample)
    encoded = byte_bpe.encode(docs, ranks, chunk_chars=2000, most_pieces=3000)
    rows = encoded.withColumn("back", byte_bpe.decode(F.col("tokens"), ranks)).collect()
    assert len(rows) == len(ODD_TEXTS) + len(sample)
    for row in rows:
        text = (ODD_TEXTS + sample)[row.doc_id] or ""
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == reference.encode_ordinary(text), text[:50]
        assert row.n_tokens == len(ids) and bytes(row.back) == text.encode()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_tokens_of_a_long_unbroken_run_of_letters(ranks):
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
    letters = np.random.default_rng(1).choice(list("abcdefgh"), 100_000)
    started = time.process_time()
    for run in ("".join(letters), "a" * 50_001):
        assert byte_bpe.encode_piece(run.encode(), ranks) == reference.encode_ordinary(run)
    assert time.process_time() - started < 60  # minutes if the work grew with the square


def test_tokenizing_starts_one_python_step(spark, ranks, monkeypatch):
    plans = []
    monkeypatch.setattr(byte_bpe, "stored", lambda df, label: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or df)
    byte_bpe.encode(table(spark, ["one text"]), ranks)
    assert plans[0].count("MapInArrow") == 1


def test_exact_duplicates_equal_grouping_by_text(spark, corpus):
    docs = table(spark, ODD_TEXTS + ["x" * 300, "same start " * 30 + "a", "same start " * 30 + "b"])
    for frame in (docs, corpus):
        groups = {}
        for row in frame.select("doc_id", "text").collect():
            groups.setdefault(row.text or "", []).append(row.doc_id)
        rows = exact_dedup.exact_duplicates(frame).collect()
        assert len(rows) == sum(map(len, groups.values()))
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for row in rows:
            ids = by_digest[row.text_sha256]
            assert (row.keep_id, row.group_size, row.kept) == (
                max(ids), len(ids), row.doc_id == max(ids))
        kept = exact_dedup.drop_exact_duplicates(frame)
        assert kept.columns == frame.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark, corpus):
    docs = corpus.filter("length(text) < 2500").select("doc_id", "text").limit(400)
    docs = docs.union(table(spark, ODD_TEXTS).selectExpr("-1 - doc_id", "text"))
    rows = docs.collect()
    bits = {r.doc_id: brute_fingerprint(r.text) for r in rows}
    label = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {
        i: (bits[i], label[i]) for i in bits}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(label.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_search_and_shard_links_find_what_a_scan_finds():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20).tolist()
    values = list({c ^ sum(1 << int(b) for b in rng.integers(0, 63, n))
                   for c in centres for n in range(6)})
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for value in values:
        near = {v for v in values if (v ^ value).bit_count() <= 2}
        assert set(tree.within(value, 2)) == near


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(links.limit(0)).count() == 0


def brute_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_rules_count_like_a_loop_and_keep_prose(spark, corpus):
    prose = "\n".join(f"On day{i} our{i} boat{i} left{i} with{i} some{i} birds{i}." for i in range(20))
    menu = "\n".join(f"Home | News {i} | Shop | Contact | Help | About us" for i in range(30))
    shouting = "\n".join(f"BUY!! NOW!! OR!! NEVER!! {i}!! TIMES!! CHEAP!!" for i in range(30))
    frames = table(spark, ODD_TEXTS + [prose, menu, shouting]), corpus
    for frame in frames:
        texts = {r.doc_id: r.text for r in frame.select("doc_id", "text").collect()}
        for row in line_quality.text_quality(frame).collect():
            counts = brute_counts(texts[row.doc_id])
            assert tuple(row[1:6]) == counts
            assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
            assert not (row.base_failed and row.kept)
    n = len(ODD_TEXTS)
    verdicts = {r.doc_id: r.kept for r in line_quality.text_quality(frames[0]).collect()}
    assert (verdicts[n], verdicts[n + 1], verdicts[n + 2]) == (True, False, False)
    cleaned = line_quality.clean_lines(spark.createDataFrame(
        [(0, prose + "\nAll rights reserved. Terms of use\n" + menu[:48])], "doc_id long, text string"))
    assert cleaned.first().clean_text == prose


def test_language_of_held_out_documents(spark, corpus):
    docs = corpus.withColumn("held", ngram_language.hash_fold("doc_id", 4) == 2)
    profiles = ngram_language.learn_profiles(docs.filter("not held"))
    found = docs.withColumn("found", ngram_language.language_of(profiles, F.col("text")))
    rows = found.filter("held and lang is not null and length(text) > 100").collect()
    right = sum(r.found.lang_pred == r.lang for r in rows)
    assert len(rows) > 100 and right / len(rows) > 0.97
    assert all(0 <= r.found.score <= 1 for r in rows)
    odd = table(spark, [None, "", "123 !?", "\n"]).select(
        ngram_language.language_of(profiles, F.col("text")).alias("x")).collect()
    assert {(r.x.lang_pred, r.x.score) for r in odd} == {("und", 0.0)}
    assert ngram_language.learn_profiles(table(spark, ["no label"])) == {}


def test_ngram_counts_equal_a_loop(monkeypatch):
    text = "Ab, cab-ÀB  ab.1c"
    spaced = " " + re.sub(r"[^a-zà]+", " ", text.lower()) + " "
    expected = Counter(spaced[i:i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1))
    del expected[" "]

    def read():
        return {"".join(chr(k >> s & 0x1FFFFF) for s in (42, 21, 0) if k >> s & 0x1FFFFF): int(n)
                for k, n in zip(*ngram_language.ngrams(text))}

    assert read() == expected
    monkeypatch.setattr(ngram_language, "_CHUNK", 4)
    assert read() == expected


def test_classifier_separates_held_out_labels(spark, corpus, sf_dir):
    labels = spark.read.parquet(f"{os.path.dirname(sf_dir)}/sf0.1/labels.parquet").selectExpr(
        "doc_id", "quality as label")
    docs = spark.read.parquet(f"{os.path.dirname(sf_dir)}/sf0.1/documents.parquet").join(labels, "doc_id")
    held = ngram_language.hash_fold("doc_id", 5) == 0
    model = subword_classifier.train(docs.filter(~held), max_rows=1200)
    rows = docs.filter(held).select(
        "label", subword_classifier.chance_of(model, F.col("text")).alias("p")).toPandas()
    good, bad = rows.p[rows.label == 1].to_numpy(), rows.p[rows.label == 0].to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    odd = table(spark, [None, "", " "]).select(
        subword_classifier.chance_of(model, F.col("text")).alias("p")).collect()
    assert [r.p for r in odd] == [0.5] * 3
    assert not subword_classifier.train(docs.limit(0)).any()


def test_scores_equal_the_sum_over_buckets():
    rng = np.random.default_rng(0)
    model = rng.normal(size=(subword_classifier.BUCKETS, 2)).astype(np.float32)
    texts = ["one two two three", "tré s", "x"]
    found = subword_classifier._Scorer(model, 3).chances(pd.Series(texts))
    for text, chances in zip(texts, found):
        score = model[subword_classifier._document_buckets(text, 3)].astype(float).mean(axis=0)
        assert np.allclose(chances, np.exp(score) / np.exp(score).sum())


def test_scores_do_not_depend_on_the_words_seen_before(monkeypatch):
    model = np.random.default_rng(0).normal(size=(subword_classifier.BUCKETS, 3)).astype(np.float32)
    texts = pd.Series(ODD_TEXTS + ["a b A b", "a", "tré s"])
    alone = [subword_classifier._Scorer(model, 3).chances(texts[i:i + 1])[0] for i in range(len(texts))]
    together = subword_classifier._Scorer(model, 3)
    for _ in range(2):
        assert (together.chances(texts) == alone).all()
    assert together.chances(texts[:0]).shape == (0, 3)
    monkeypatch.setattr(subword_classifier, "_WORDS_KEPT", 3)  # forgets all words each time
    monkeypatch.setattr(subword_classifier, "_WORDS_AT_ONCE", 2)
    assert (together.chances(texts) == alone).all() and (together.chances(texts) == alone).all()


def test_ngrams_shared_by_words_are_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(subword_classifier, "crc32", lambda part: hashed.append(part) or zlib.crc32(part))
    words = ["".join(letters) for letters in itertools.product("xyz", repeat=6)]
    model = np.zeros((subword_classifier.BUCKETS, 2), np.float32)
    subword_classifier._Scorer(model, 3).chances(pd.Series([" ".join(words)]))
    assert len(words) <= len(hashed) <= len(words) + 3 ** 3 + 2 * 3 ** 2  # inside, and at both ends


def test_licences_are_found_in_any_layout(spark):
    mit = next(t for i, t in LICENSE_TEXTS if i == "MIT")
    other_layout = "Copyright (c) 2020 Somebody\n" + mit.upper().replace(" ", "\n", 40).replace(",", "")
    footer = "Some words of text.\nlicensed under the APACHE Licence version 2.0"
    docs = table(spark, [mit, other_layout, footer, "MIT", None, "", "..."])
    found = {r.doc_id: (r.license_id, r.notices) for r in license_digests.scan_licenses(docs).collect()}
    nothing = (None, [])
    assert found == {0: ("MIT", ["MIT"]), 1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]),
                     3: nothing, 4: nothing, 5: nothing, 6: nothing}
    assert license_digests.scan_licenses(docs.limit(0)).count() == 0


def test_full_licence_files_are_found(spark):
    files = sorted(Path(license_digests.__file__).parent.joinpath("licenses").glob("*.txt"))
    texts = {f.name.removesuffix(".txt").removesuffix(".regents"): f.read_text() for f in files}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only",
            "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(texts)
    cases = [*texts.items(),
             ("Apache-2.0", texts["Apache-2.0"].partition("   APPENDIX")[0]),
             ("GPL-2.0-only", texts["GPL-2.0-only"].replace(
                 "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                 "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
             ("BSD-3-Clause", texts["BSD-3-Clause"].replace(
                 "the copyright holder nor", "Example Organisation, Inc. nor")),
             (None, texts["MPL-2.0"][:-200])]
    docs = table(spark, [text for _, text in cases])
    found = {r.doc_id: r.license_id for r in license_digests.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_licences_are_found_at_any_line_width(spark):
    names = ["MIT", "ISC", "Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"]
    texts = {name: max((t for i, t in LICENSE_TEXTS if i == name), key=len) for name in names}
    # Made-up holders of the rights.
    heads = ["", "Copyright Example Authors. All rights reserved.\n\n",
             "Copyright (c) 2020 Somebody\n(c) Example Ltd 2021\nAll rights reserved.\n\n"]

    def wrapped(text, width):
        """The text at another width, with its own copyright lines left out."""
        body = re.sub(r"(?mi)^\W*copyright (?:\(c\)|\d|\[).*(?:\nAll rights reserved.)?$", "\n", text)
        return "\n\n".join(textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False)
                           for part in body.split("\n\n"))

    cases = [(name, head + wrapped(text, width)) for name, text in texts.items()
             for width in range(40, 100, 3) for head in heads]
    grant = next(t for i, t in LICENSE_TEXTS if i == "MIT" and t.startswith("Permission"))
    cases += [("MIT", f"{heading}\n\nCopyright (c) 2020 Somebody\n\n{grant}")
              for heading in ("MIT License", "The MIT License", "The MIT License (MIT)", "# MIT Licence")]
    docs = table(spark, [text for _, text in cases])
    found = {r.doc_id: r.license_id for r in license_digests.scan_licenses(docs).collect()}
    assert [(name, text) for i, (name, text) in enumerate(cases) if found[i] != name] == []


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b", "c", "d"))
    rows = [(1, one, "x"), (1, two, "x"), (2, one, "x"), (1, one, "y"),  # an id with two texts
            (3, three, "y"), (3, three, "x"), (3, three, "x"),  # repeated rows
            (None, two, "x"), (None, four, "x"), (None, four, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = drop(docs)
    assert left.columns == docs.columns
    kept = {r.text: (r.doc_id, r.source) for r in left.collect()}
    assert left.count() == len(kept) == 4
    assert kept[one] == ((2 if drop is exact_dedup.drop_exact_duplicates else 1), "x")
    assert (kept[two], kept[three], kept[four]) == ((1, "x"), (3, "x"), (None, "x"))


def test_only_texts_that_may_be_copies_are_moved(spark):
    docs = spark.createDataFrame([(i, f"text {max(i, 10)}") for i in range(3000)],
                                 "doc_id long, text string")
    digests = docs.select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    listed = exact_dedup.with_listed_digest(digests, digests.filter("doc_id < 500")).filter("listed")
    found = {r.doc_id for r in listed.collect()}
    assert set(range(500)) <= found and len(found) < 510

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a corpus with many copies
    try:
        left = exact_dedup.drop_exact_duplicates(docs)
        unlisted = re.split(r"\n   [:+]- ", plan_text(left, "simple"))[1]
        assert "Scan" in unlisted and "hashpartitioning" not in unlisted
        assert {r.doc_id for r in left.collect()} == set(range(10, 3000))
    finally:
        spark.conf.set(threshold, before)
