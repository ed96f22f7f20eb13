"""The whole corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from test_operators import edited, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def run(spark, scratch: str, texts: list[tuple]) -> list:
    rows = [(doc_id, text, "en", source, len(text or "")) for doc_id, text, source in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return corpus_pipeline.run(spark, scratch).collect()


def test_odd_rows_through_all_stages(spark, scratch):
    texts = [(i, prose(i, 120 + i), "ab"[i % 2]) for i in range(40)]
    copies = [(100 + i, texts[3][1] + "\n" * i, "a") for i in range(6)]
    near = [(200 + i, edited(texts[30][1], i, 1), "b") for i in range(6)]
    odd = [(300, None, None), (301, "", "a"), (302, " \t\n", "a"), (303, "$$ ## " * 300, "b"), (None, prose(900, 150), None), (None, prose(901, 150), None)]
    pieces = run(spark, scratch, texts + copies + near + odd)
    kept = {p.doc_id for p in pieces}
    assert len(kept & {3, *range(100, 106)}) <= 1 and len(kept & {30, *range(200, 206)}) <= 1
    assert not kept & {300, 301, 302, 303}
    assert len(kept & set(range(40))) >= 20  # the mix may leave some out
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_empty_table(spark, scratch):
    assert run(spark, scratch, []) == []
