"""Incremental appends, backfills, upserts, schema alignment and type-2 history."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkdq.operators import incremental

D = dt.datetime


def _sorted(rows):
    """Sort tuples that may hold NULLs (NULL first)."""
    return sorted(rows, key=lambda t: tuple((x is not None, x) for x in t))


def _ts_df(spark, days):
    return spark.createDataFrame([(i, D(2024, 1, d)) for i, d in enumerate(days)],
                                 "id long, ts timestamp_ntz")


def test_incremental_append_is_strictly_newer(spark):
    target = _ts_df(spark, [1, 2])
    source = _ts_df(spark, [1, 2, 3])
    assert [r.ts.day for r in incremental.incremental_append(target, source, "ts").collect()] == [3]
    assert incremental.incremental_append(None, source, "ts").count() == 3
    empty = target.limit(0)
    assert incremental.incremental_append(empty, source, "ts").count() == 3


def test_backfill_range_needs_both_bounds_and_a_target(spark):
    source = _ts_df(spark, [1, 2, 3])
    target = _ts_df(spark, [2])
    rows = incremental.backfill_range(target, source, "ts", D(2024, 1, 1), D(2024, 1, 3))
    assert sorted(r.ts.day for r in rows.collect()) == [1, 2]
    keyed = incremental.backfill_range(target, source, "ts", D(2024, 1, 1), D(2024, 1, 3), ["ts"])
    assert [r.ts.day for r in keyed.collect()] == [1]
    assert incremental.backfill_range(None, source, "ts", D(2024, 1, 1), D(2024, 1, 3)).count() == 0
    assert incremental.backfill_range(target, source, "ts", None, D(2024, 1, 3)).count() == 0


def test_merge_upsert_latest_wins_and_is_idempotent(spark):
    schema = "k long, v string, loaded long"
    batch1 = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "x", 1)], schema)
    batch2 = spark.createDataFrame([(2, "B", 2), (2, "B-old", 1), (3, "c", None), (3, "c2", 0)],
                                   schema)
    state1 = incremental.merge_upsert(None, batch1, ["k"], ["loaded"])
    state2 = incremental.merge_upsert(state1, batch2, ["k"], ["loaded"])
    got = sorted(tuple(r) for r in state2.collect())
    assert got == [(1, "a", 1), (2, "B", 2), (3, "c2", 0)]
    replay = incremental.merge_upsert(state2, batch2, ["k"], ["loaded"])
    assert sorted(tuple(r) for r in replay.collect()) == got
    assert [r.v for r in incremental.null_key_rows(batch1, ["k"]).collect()] == ["x"]


def test_align_schema_fail_and_sync(spark):
    target = spark.createDataFrame([(1, "USD", 2.5)], "id long, currency string, amount double")
    batch = spark.createDataFrame([(2, 3, "web")], "id long, amount int, channel string")
    with pytest.raises(incremental.SchemaDriftError):
        incremental.align_schema(target, batch, "fail")
    merged = incremental.append_with_schema_sync(target, batch)
    assert merged.columns == ["id", "amount", "channel"]
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 2, None), (2, 3, "web")]


def test_scd2_check_worked_case(spark):
    schema = "id long, name string"
    t1, t2, t3 = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)
    h = incremental.scd2_check(None, spark.createDataFrame([(1, "a"), (2, "b")], schema),
                               "id", ["name"], t1)
    h = incremental.scd2_check(h, spark.createDataFrame([(1, None)], schema), "id", ["name"], t2)
    run3 = spark.createDataFrame([(1, None), (2, "b")], schema)
    h = incremental.scd2_check(h, run3, "id", ["name"], t3)
    got = _sorted((r.id, r.name, r.valid_from, r.valid_to) for r in h.collect())
    assert got == _sorted([(1, None, t2, None), (1, "a", t1, t2), (2, "b", t1, t2),
                           (2, "b", t3, None)])
    replay = incremental.scd2_check(h, run3, "id", ["name"], t3)
    assert _sorted((r.id, r.name, r.valid_from, r.valid_to) for r in replay.collect()) == got


def test_scd2_timestamp_versions_deletes_and_returns(spark):
    schema = "id long, v string, upd timestamp_ntz"
    a1, a2, a3 = D(2024, 2, 1), D(2024, 2, 2), D(2024, 2, 3)
    run1 = spark.createDataFrame([(1, "x", D(2024, 1, 5)), (2, "y", None), (3, "z", D(2024, 1, 7))],
                                 schema)
    run2 = spark.createDataFrame([(1, "x2", D(2024, 2, 1, 12)), (2, "y", None)], schema)
    h = incremental.scd2_timestamp(None, run1, "id", "upd", a1)
    h = incremental.scd2_timestamp(h, run2, "id", "upd", a2)
    h = incremental.scd2_timestamp(h, run1, "id", "upd", a3)
    got = _sorted((r.id, r.v, r.valid_from, r.valid_to) for r in h.collect())
    assert got == _sorted([
        (1, "x", D(2024, 1, 5), D(2024, 2, 1, 12)), (1, "x2", D(2024, 2, 1, 12), None),
        (2, "y", a1, None),
        (3, "z", D(2024, 1, 7), a2), (3, "z", a2, None),
    ])
    replay = incremental.scd2_timestamp(h, run1, "id", "upd", a3)
    assert _sorted((r.id, r.v, r.valid_from, r.valid_to) for r in replay.collect()) == got


def test_scd2_update_dated_before_a_return_opens_no_empty_version(spark):
    def extract(*rows):
        return spark.createDataFrame(list(rows), "id long, v string, updated_at timestamp_ntz")

    day = lambda d: dt.datetime(2026, 1, d)
    history = None
    for as_of, rows in [(5, [(1, "a", day(1))]), (10, []), (15, [(1, "a", day(1))]),
                        (16, [(1, "b", day(7))]), (20, [(1, "c", day(18))])]:
        history = incremental.scd2_timestamp(history, extract(*rows), "id", "updated_at", day(as_of))
    found = sorted((r.valid_from, r.valid_to, r.v) for r in history.collect())
    assert found == [(day(1), day(10), "a"), (day(10), day(18), "a"), (day(18), None, "c")]


def test_scd2_rejects_repeated_source_keys(spark):
    src = spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string")
    with pytest.raises(ValueError):
        incremental.scd2_check(None, src, "id", ["name"], D(2024, 1, 1))


def test_scd2_timestamp_null_updated_at_compares_with_valid_from(spark):
    schema = "id long, v string, upd timestamp_ntz"
    run1 = spark.createDataFrame([(1, "x", None)], schema)
    run2 = spark.createDataFrame([(1, "x", D(2024, 2, 1, 12))], schema)
    h = incremental.scd2_timestamp(None, run1, "id", "upd", D(2024, 2, 1))
    h = incremental.scd2_timestamp(h, run2, "id", "upd", D(2024, 2, 2))
    got = _sorted((r.valid_from, r.valid_to) for r in h.collect())
    assert got == _sorted([(D(2024, 2, 1), D(2024, 2, 1, 12)), (D(2024, 2, 1, 12), None)])


def test_merge_upsert_matches_brute_force(spark):
    hypothesis = pytest.importorskip("hypothesis")
    from hypothesis import strategies as st

    row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", None]),
                    st.one_of(st.none(), st.integers(0, 3)))
    schema = "k long, v string, loaded long"

    def brute(batches):
        state = {}
        for batch in batches:
            best = {}
            for k, v, loaded in batch:
                if k is None:
                    continue
                cand = (loaded is not None, loaded or 0, v is not None, v or "")
                if k not in best or cand > best[k][0]:
                    best[k] = (cand, (k, v, loaded))
            state.update({k: r for k, (_, r) in best.items()})
        return sorted(state.values(), key=lambda t: t[0])

    @hypothesis.settings(max_examples=12, deadline=None)
    @hypothesis.given(st.lists(st.lists(row, max_size=6), min_size=1, max_size=3))
    def check(batches):
        state = None
        for batch in batches:
            state = incremental.merge_upsert(state, spark.createDataFrame(batch, schema),
                                             ["k"], ["loaded", "v"])
        got = sorted((tuple(r) for r in state.collect()), key=lambda t: t[0])
        assert got == brute(batches)

    check()


def test_scd2_invariants_over_random_extracts(spark):
    hypothesis = pytest.importorskip("hypothesis")
    from hypothesis import strategies as st

    schema = "id long, name string, upd timestamp_ntz"
    extract = st.dictionaries(
        st.integers(0, 5),
        st.tuples(st.sampled_from(["a", "b", None]),
                  st.one_of(st.none(), st.integers(0, 5).map(lambda d: D(2024, 1, 1 + d)))),
        max_size=5)

    def invariants(h):
        rows = h.collect()
        opens = {}
        for r in rows:
            assert r.valid_to is None or r.valid_to > r.valid_from
            if r.valid_to is None:
                opens[r.id] = opens.get(r.id, 0) + 1
        assert all(n == 1 for n in opens.values())
        by_id = {}
        for r in rows:
            by_id.setdefault(r.id, []).append((r.valid_from, r.valid_to))
        for spans in by_id.values():
            spans.sort()
            for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
                assert a_to is not None and a_to <= b_from

    @hypothesis.settings(max_examples=8, deadline=None)
    @hypothesis.given(st.lists(extract, min_size=1, max_size=3), st.booleans())
    def check(extracts, by_time):
        h = None
        for day, ex in enumerate(extracts):
            df = spark.createDataFrame([(k, n, u) for k, (n, u) in ex.items()], schema)
            as_of = D(2024, 2, 1 + day)
            h = (incremental.scd2_timestamp(h, df, "id", "upd", as_of) if by_time
                 else incremental.scd2_check(h, df, "id", ["name"], as_of))
            h = spark.createDataFrame(h.collect(), h.schema)
            invariants(h)
        replay = (incremental.scd2_timestamp(h, df, "id", "upd", as_of) if by_time
                  else incremental.scd2_check(h, df, "id", ["name"], as_of))
        assert _sorted(tuple(r) for r in replay.collect()) == _sorted(tuple(r) for r in h.collect())

    check()
