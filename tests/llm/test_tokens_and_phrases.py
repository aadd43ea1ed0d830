"""Sentence pieces, token alignment and collocations against the libraries and brute force.

Texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import (
    SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2,
)
from tokenizers import Tokenizer

from sparkdq.llm import collocations, queries, sentence_pieces, token_alignment

from ..plans import plan_tree

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, slice string"
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "a  b \n c\t\n", " It's we'll  don't stop\n", "▁ ▁x ▁",
    "naïve café — 123 456,789!", "日本語のテキスト です。", "😀😀 emoji‍z", "<|endoftext|></s><0x41>",
    "x" * 5000, "\x1c\x1f control \x85　marks", "½ ㌔ ﬁ", "  two  spaces  ", "a\0b",
    "one two three four " * 400, "one two three four " * 400,
]


def table(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame(
        [(i, t, lang, f"s{i % 3}", None, "clash", "clash") for i, (t, lang) in
         enumerate(zip(texts, langs))], DOCS)


@pytest.fixture(scope="module")
def texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").limit(60)
    return ODD_TEXTS + [row.text for row in docs.collect()]


@pytest.fixture(scope="module")
def model():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def with_character_map(model, rule, trim):
    """The same pieces behind one of the library's own normalisation rules."""
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    changed.normalizer_spec.remove_extra_whitespaces = trim
    return changed.SerializeToString()


@pytest.mark.parametrize("rule, trim", [(None, False), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)])
def test_pieces_equal_the_library(spark, texts, model, rule, trim):
    model = with_character_map(model, rule, trim) if rule else model
    library = SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode(table(spark, texts), model)
    rows = encoded.withColumn("back", sentence_pieces.decode(encoded["ids"], model)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_eos=True), text[:50]
        assert row.n_tokens == len(row.ids) == len(row.ends)
        assert row.back == library.decode(row.ids)
        assert row.ends == sorted(row.ends) and row.ends[-1] == len(text.encode())
    assert sentence_pieces.encode(table(spark, []), model).count() == 0


def test_pieces_cover_the_source_they_stand_for(model):
    def covered(text, model):
        encoder = sentence_pieces.PieceEncoder(model)
        [ids] = encoder.encode(encoder.split(text)[:1] if not encoder.by_word else [" " + text])
        ends = [0, *encoder.ends(text, sentence_pieces.np.array(ids, "i4")).tolist()]
        return [text.encode()[a:b].decode() for a, b in zip(ends, ends[1:])]

    assert "".join(covered("naïve café", model)) == "naïve café"
    mapped = covered("ﬁne ㌔ x", with_character_map(model, "nmt_nfkc", False))
    assert "".join(mapped) == "ﬁne ㌔ x" and "㌔" in "".join(mapped[1:])


def links_of(text, byte_level, pieces, tokens):
    """Token ids, groups and overlapping tokens by trying all pairs."""
    spaced = (" " + text).encode()
    ids = (byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text))
    spans = []
    for side, known in zip(ids, tokens):
        if not text or b"".join(known[i] for i in side) != spaced:
            return ([], []), [], []
        end, of_side = 0, []
        for i in side:
            of_side.append((end, end := end + len(known[i])))
        spans.append(of_side)
    links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1])
             if max(s, t) < min(e, f)]
    shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(side, of_side)
                                        if start <= s and e <= end)
                               for side, of_side in zip(ids, spans)))
        start = end
    return ids, groups, [(ids[0][i], ids[1][j]) for i, j in links]


def test_alignment_equals_all_overlapping_pairs(spark, texts, model):
    json = queries.tokenizer_file(queries.BYTE_TOKENIZER).decode()
    byte_level = Tokenizer.from_str(json)
    byte_level.encode_special_tokens = True
    tokens = token_alignment.byte_level_tokens(json), token_alignment.piece_tokens(model)
    pieces = SentencePieceProcessor(model_proto=model)
    texts = [t if t is None else t[:700] for t in texts]
    expected = [links_of(t or "", byte_level, pieces, tokens) for t in texts]
    count = Counter(pair for *_, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    aligned, pairs = token_alignment.align_tokens(
        table(spark, texts).repartition(3), json, model, slice_chars=3000)
    rows = aligned.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            len(ids[0]), len(ids[1]), len(groups), len(links)), texts[row.doc_id]
        assert row.n_best == sum(count[p] == most[p[0]] for p in links)
        assert row.count_sum == sum(count[p] for p in links)
        assert row.groups_sha256 == (
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {
        pair: (n, n == most[pair[0]]) for pair, n in count.items()}
    assert token_alignment.align_tokens(table(spark, []), json, model)[0].count() == 0


def test_words_are_encoded_together_and_keep_their_own_tokens(model):
    json = queries.tokenizer_file(queries.BYTE_TOKENIZER).decode()
    words = [f"word{k}" for k in range(300)] + ["", "end\n", " two", "\n\n  x", "\u2581", "it's", "né", "\u3000"]
    pieces = sentence_pieces.PieceEncoder(model)
    for encode, tokens in (
            (token_alignment.byte_level_encoder(json), token_alignment.byte_level_tokens(json)),
            (lambda text: pieces.encode([text])[0], token_alignment.piece_tokens(model))):
        texts = []
        ids, counts, spelled = token_alignment.WordTokens(
            lambda text: texts.append(text) or encode(text), tokens).of(words)
        assert len(texts) < 20
        ends = [0, *token_alignment.np.cumsum(counts).tolist()]
        for word, start, end, same in zip(words, ends, ends[1:], spelled.tolist()):
            assert ids[start:end].tolist() == encode(" " + word)
            assert same == (b"".join(tokens[i] for i in ids[start:end]) == b" " + word.encode())


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 100])
def test_merge_path_pieces_have_equal_work_and_keep_ties(steps):
    a, b = (token_alignment.np.array(x) for x in ([1, 2, 3, 10, 12, 20], [2, 3, 4, 5, 6, 12, 13, 20]))
    cuts = token_alignment.merge_path(a, b, steps)
    assert cuts[0] == (0, 0) and cuts[-1] == (6, 8)
    assert all(k - i + m - j <= steps + 1 for (i, j), (k, m) in zip(cuts, cuts[1:]))
    left, right, shared = token_alignment.overlaps(a, b, steps)
    whole = token_alignment.overlaps(a, b)
    assert [x.tolist() for x in (left, right, shared)] == [x.tolist() for x in whole]


def phrases_by_brute_force(rows, min_count, most_words, per_lang, covered):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            if len(p) < 2 or a < min_count or any(
                    100 * n >= covered * a for q, n in f.items() if len(q) > len(p) and n >= min_count
                    and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            n = totals[lang]
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right, n))
        found += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (
            score, a, p, left, right, n) in enumerate(sorted(scored)[:per_lang], 1)]
    return sorted(found)


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_brute_force(spark, sf_dir, covered):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").limit(150).collect()
    rows = [(r.text, r.lang) for r in docs] + [(t, None) for t in ODD_TEXTS]
    expected = phrases_by_brute_force(rows, 5, 5, 60, covered)
    found = collocations.top_phrases(
        table(spark, *map(list, zip(*rows))).repartition(3), min_count=5, per_lang=60,
        covered_percent=covered, slice_bytes=20_000).collect()
    assert sorted(map(tuple, found)) == expected and len(expected) > 60
    assert collocations.top_phrases(table(spark, [])).count() == 0


def test_words_end_at_blanks_and_breaks_only():
    marks = "".join(map(chr, range(256))) + "\u2003\u3000é"
    for text in [*ODD_TEXTS[1:], "", marks, "".join(f"A{mark}b {mark}" for mark in marks)]:
        expected = re.findall(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]", text.encode().lower())
        expected = [b"." if re.fullmatch(rb"[.,;:!?\n-\r]", word) else word for word in expected]
        assert collocations._words(text.encode()) == expected


def test_rare_words_and_pairs_are_found_by_hash_over_all_slices():
    slices = pa.RecordBatch.from_pylist([
        {"slice": number, "lang": lang, "words": words, "codes": collocations._pack(np.array(codes))}
        for number, lang, words, codes in [(1, "en", ["a", "b", "c"], [1, 2, 3, 0]),
                                           (2, "en", ["b", "a"], [2, 1, 0, 2, 1, 0]),
                                           (3, "de", ["a", "b"], [1, 2, 0])]])
    for parts in (1, 4):
        dealt = pa.Table.from_batches(collocations._deal_hashes([slices], parts))
        assert len(dealt) <= 3 * parts and set(dealt["part"].to_pylist()) <= set(range(parts))
        kept, every = defaultdict(list), defaultdict(list)
        for part in range(parts):
            rows = dealt.filter(pc.equal(dealt["part"], part))
            for found, min_count in ((kept, 3), (every, 1)):
                for row in collocations._frequent_hashes(rows, min_count).to_pylist():
                    found[row["slice"]] += row["kept"]
        assert {k: len(v) for k, v in kept.items()} == {1: 3, 2: 3, 3: 0}  # a, b and "a b"
        assert {k: len(v) for k, v in every.items()} == {1: 5, 2: 3, 3: 3}

        def phrases(hashes):  # of at least 3 occurrences
            rows = [{**row, "kept": hashes[row["slice"]]} for row in slices.to_pylist()]
            counts = Counter()
            for batch in collocations._count_phrases([pa.RecordBatch.from_pylist(rows)], 5):
                for row in batch.to_pylist():
                    counts[row["lang"], row["phrase"]] += row["n"]
            return {phrase: n for phrase, n in counts.items() if n >= 3}
        # A rare hash let through by an equal frequent one changes no count.
        assert phrases(kept) == phrases(every) == {("en", p): 3 for p in ("a", "b", "a b")}


def test_pairs_are_not_moved_one_by_one(spark, monkeypatch):
    plans, stored = [], collocations.stored

    def planned(df, label):
        plans.append(plan_tree(df))
        return stored(df, label)

    monkeypatch.setattr(collocations, "stored", planned)
    collocations.count_phrases(table(spark, ODD_TEXTS), min_count=5)
    assert plans and not any("Generate" in plan or "Window" in plan for plan in plans)
