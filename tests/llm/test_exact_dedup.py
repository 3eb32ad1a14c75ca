"""Exact copies, compared with plain SQL and on small made-up rows."""

from __future__ import annotations

import hashlib
import os

import duckdb
import pytest

from tessera.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_copies


def test_documents_agree_with_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = db.execute(DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, document_copies(spark, folder).collect())) == sorted(expected)


@pytest.mark.parametrize("salts", [1, 3, 64])
def test_odd_rows(spark, salts):
    """Nulls are empty; the longest copy stays, then the smallest id; repeated rows are one document."""
    rows = [(k, "same text") for k in range(40, 10, -1)]
    rows += [(41, "same\n text"), (42, "same  text"), (1, "same texts"), (2, None), (3, " \t\n"), (4, "é" * 5000)]
    rows += [(5, "twice"), (5, "twice"), (None, "twice"), (6, "one id"), (6, "two texts")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, salt int, content string")
    found = {(r.doc_id, r.text_sha256): r for r in exact_copies(docs, salts).collect()}

    def row(doc_id, text):
        r = found[doc_id, hashlib.sha256("".join(text.split()).encode()).hexdigest()]
        return r.keep_id, r.group_size, r.kept

    assert len(found) == exact_copies(docs, salts).count() == len(set(rows))
    assert row(41, "same text") == (41, 32, True) and row(42, "same text") == (41, 32, False)
    assert all(row(k, "same text") == (41, 32, False) for k in range(11, 41))
    assert row(1, "same texts") == (1, 1, True)
    assert row(3, "") == (3, 2, True) and row(2, "") == (3, 2, False)
    assert row(5, "twice") == (None, 3, False) and row(None, "twice") == (None, 3, True)
    assert row(6, "one id") == row(6, "two texts") == (6, 1, True)


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
