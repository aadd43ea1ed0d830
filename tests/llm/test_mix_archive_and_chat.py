"""Source mixing, web archives, chat windows and the corpus pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import groupby, islice

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from sparkdq.llm import chat_windows, source_mix, warc_bundles
from tests.plans import plan_text


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.31, "c": 0.18, "d": 0.0001},
    {"a": 0.6, "b": 0.1, "c": 0.1, "d": 0.1, "e": 0.1},
    {"big": 10.0} | {f"s{i:04}": 20 / 1999 for i in range(1999)},
])
def test_schedule_keeps_every_source_within_one_block_of_its_weight(weights):
    total, given = sum(weights.values()), Counter()
    rows = islice(source_mix.schedule(weights, dict.fromkeys(weights, 10 ** 6)), 20_000)
    for n, (source, k, slot) in enumerate(rows, 1):
        assert (k, slot) == (given[source], n - 1)
        given[source] += 1
        seen = weights if n % 500 == 0 else [source]
        assert all(abs(given[s] - n * weights[s] / total) < 1 + 1e-6 for s in seen)


def test_schedule_ends_with_every_block_given_once():
    blocks = {"a": 3, "b": 50, "none": 2, "c": 0}
    rows = list(source_mix.schedule({"a": 0.9, "b": 0.1, "none": 0, "c": 1}, blocks))
    assert Counter(s for s, _, _ in rows) == Counter(blocks)
    assert [s for s, _, _ in rows[-2:]] == ["none"] * 2
    slots = [slot for _, _, slot in rows]
    assert slots == sorted(set(slots))
    with pytest.raises(ValueError):
        list(source_mix.schedule({"a": 1, "b": -1}, {"a": 1, "b": 1}))


def test_mix_has_every_row_once_and_meets_the_weights(spark):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('x', 100) as text", "'clash' as mix_slot",
        "case when id % 10 < 6 then 'big' when id % 10 < 9 then 'mid' end as source")
    mixed = source_mix.mix_sources(docs, weights={"big": 2, "mid": 1, None: 1}, block_bytes=1000,
                                   bucket_bytes=20_000)
    rows = mixed.orderBy("mix_slot", "mix_start").collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    slots = [(slot, {r.source for r in part}) for slot, part in groupby(rows, lambda r: r.mix_slot)]
    assert all(len(sources) == 1 for _, sources in slots)
    given = Counter()
    for n, (slot, (source,)) in enumerate(slots[:200], 1):
        assert slot == n - 1
        given[source] += 1
        assert all(abs(given[s] - n * w) <= 1 for s, w in (("big", 0.5), ("mid", 0.25), (None, 0.25)))
    ordered = source_mix.in_mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == 6000
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


PAGES = "page_id long, url string, html string, extra string"


def test_archive_gives_back_every_page(spark):
    long, longer = "é" * 600, "z" * 300_000
    texts = [long, long, None, "", "short", "short", longer, long, longer]
    pages = spark.createDataFrame(
        [(i, f"http://a.example/{i} x\r\ny" if i else None, t, None) for i, t in enumerate(texts)], PAGES)
    found = {r.record_id: r for r in warc_bundles.read_bundles(warc_bundles.archive(pages)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        original = max(k for k, t in enumerate(texts) if t == text)
        refers = original if len(payload) >= 1000 and original != i else None
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
    assert warc_bundles.archive(pages.limit(0)).count() == 0


def test_bundle_is_a_plain_zstandard_file_with_seekable_frames(spark):
    pages = spark.range(50).selectExpr("id as page_id", "'http://a.example/' as url",
                                       "repeat(cast(id as string), 500) as html").coalesce(1)
    bundles = warc_bundles.write_bundles(warc_bundles.with_revisits(pages), frame_bytes=4000,
                                         bundle_bytes=1 << 20).collect()
    for bundle in bundles:
        data = bytes(bundle.data)
        whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        frames = warc_bundles.read_seek_table(data)
        assert len(frames) > 1 and whole.count(b"WARC/1.1\r\n") == len(bundle.records)
        last = bundle.records[-1]
        start, size = frames[last.frame]
        frame = zstandard.ZstdDecompressor().decompress(data[start:start + size])
        record = frame[last.start:last.start + last.length]
        assert warc_bundles.parse_record(record)["record_id"] == last.record_id


# Made-up turns, with control strings of the template inside the texts.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s><|user|>\nhi <\\/s> <\\\\|x|>"),
    (1, 2, "assistant", "<|assistant|>\nok</s>\n"), (1, 3, "user", None), (1, 4, "assistant", ""),
    (2, 0, "user", "a"), (2, 1, "assistant", "b" * 900), (2, 1, "assistant", "b" * 900),
    (2, None, "tool|>", "late"), (3, 0, None, "no role"), (None, 5, "assistant", "no conversation"),
] + [(4, i, "assistant" if i % 2 else "user", f"turn {i} " * (i % 13)) for i in range(2500)]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")


def test_windows_read_back_to_the_conversation(turns):
    windows = chat_windows.chat_windows(turns, budget=200, history=50)
    found = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    expected = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (
            t[0] is None, t[0] or 0, t[1] is None, t[1] or 0, t[2] or "", t[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert set(found) == set(expected)
    for conv, said in expected.items():
        learned = "".join(t for r, t in said if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_chars == len(learned)
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars >= sum(len(r) + len(t) for r, t in said)


def test_windows_keep_budget_history_and_system_turn(turns):
    windows = chat_windows.chat_windows(turns, budget=200, history=50).filter("conv_id = 4").collect()
    assert len(windows) > 50
    for window in windows:
        assert len(window.text.encode()) / 4 <= 200
    assert sum(w.repeated > 0 for w in windows) > len(windows) / 2
    small = chat_windows.chat_windows(turns, budget=40, history=10).filter("conv_id = 1").collect()
    assert len(small) > 1 and all(w.text.startswith("<|system|>\nBe brief.</s>\n") for w in small)
    assert chat_windows.chat_windows(turns.limit(0)).count() == 0


def test_chat_windows_stay_in_the_jvm(turns):
    plan = plan_text(chat_windows.conversation_digests(chat_windows.chat_windows(turns)))
    assert not re.search("EvalPython|InPandas|InArrow", plan)


def test_pipeline_keeps_one_of_each_text_and_tokenizes_it(spark, sf_dir):
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, "12 3", None, "s", 4)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(300).unionByName(odd)
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir), "pipeline-test")
    kept = [r.doc_id for r in docs.collect()]
    assert len({texts[i] for i in kept}) == len(kept) > 150
    assert not {-1, -2, -3} & set(kept)
    assert docs.filter(F.col("n_tokens") == 0).count() == 0


def test_tokenized_corpus_keeps_the_mixed_order_across_files(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('word ', cast(1 + pow(id % 50, 2) as int)) as text",
        "case when id % 10 < 6 then 'big' else 'small' end as source")
    expected = [r.doc_id for r in source_mix.mix_sources(docs).orderBy("mix_slot", "mix_start").collect()]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        mixed = corpus_pipeline.stored(corpus_pipeline.mix(spark, docs, ""), "mix-test")
    finally:
        spark.conf.set(merging, before)
    assert len(mixed.inputFiles()) > 4
    tokens = corpus_pipeline.stored(corpus_pipeline.tokenize(spark, mixed, ""), "tokens-test")
    assert [r.doc_id for r in tokens.orderBy("mix_file", "mix_row").collect()] == expected


def test_pipeline_keeps_an_unlabelled_corpus(spark, tmp_path):
    texts = ["A plain text.", "Ein anderer Text.", "日本語", "12 3", "", None]
    spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1, 2]
