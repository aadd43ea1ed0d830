"""Extra columns keep their values whatever their names are; the rows are made up for the test."""

from __future__ import annotations

import pytest

from sparkdq.llm import exact_dedup, simhash, source_mix

NAMES = ["_digest", "digest", "marked_id", "id", "row", "stays", "_size", "_before", "_source", "n", "place"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three four", "one two three four", None, "", "five six seven eight nine"]
    rows = [(i, text, f"s{i % 2}", *[f"{name} {i}" for name in NAMES]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(
        ["doc_id long", "text string", "source string", *[f"`{name}` string" for name in NAMES]]))


@pytest.mark.parametrize("job, kept", [
    (exact_dedup.drop_exact_duplicates, {1, 3, 4}),
    (simhash.drop_near_duplicates, None),
    (source_mix.in_mixed_order, {0, 1, 2, 3, 4}),
    (lambda docs: source_mix.in_mixed_order(docs, weights={}), {0, 1, 2, 3, 4}),
])
def test_rows_come_back_unchanged(docs, job, kept):
    result = job(docs)
    assert result.columns == docs.columns
    before = {row.doc_id: row for row in docs.collect()}
    after = {row.doc_id: row for row in result.collect()}
    assert all(before[i] == row for i, row in after.items()) and len(after) == result.count()
    assert kept is None or set(after) == kept
    assert job(docs.limit(0)).count() == 0
