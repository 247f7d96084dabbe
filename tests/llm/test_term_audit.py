"""The audit equals its SQL, on given texts and on odd rows; the packed sort equals a plain one."""

import duckdb
import numpy as np
import pytest

from compare import assert_same, spark_rows
from tidemark.llm import term_audit
from tidemark.llm.queries import SOURCE_DIVERGENCE_SQL, audit_sources
from tidemark.session import run_folder

COLUMNS = "lang string, source string, text string"

# Made up for the test.
ODD = [("en", "a", "Same same SAME ünter_x straße 1x2 wordsofexactly16 wordofseventeen17z"), ("en", "a", None),
       ("en", "b", "same ünter other other straße\nother"), ("en", "b", "same Other ünter\x00x straße"), ("en", None, "same other"),
       ("en", "empty", ""), (None, None, "same"), ("zh", "a", "漢字かな交じり文の長い語" * 3), ("zh", "b", "漢字かな交じり文の長い語" * 3),
       ("zh", "b", "漢字かな交じり文の長い語" * 3 + " eightlet eightletters"), ("zh", "c", "eightlet eightletters"),
       ("zh", "c", "eightlet eightletters eightlet"), ("zh", "c", "eightlet!eightletters")] + [("en", "hot", "same x y")] * 50


def by_sql(path_or_rows):
    con = duckdb.connect()
    if isinstance(path_or_rows, str):
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path_or_rows}/documents.parquet')")
    else:
        con.execute("CREATE TABLE documents (lang VARCHAR, source VARCHAR, text VARCHAR)")
        con.executemany("INSERT INTO documents VALUES (?, ?, ?)", path_or_rows)
    return con.execute(SOURCE_DIVERGENCE_SQL).fetchall()


def test_equals_sql(spark, sf01):
    assert_same(spark_rows(audit_sources(spark, sf01)), by_sql(sf01))


@pytest.mark.parametrize("slice_bytes", [1, 1 << 20])
def test_odd_texts_in_slices_of_any_size(spark, monkeypatch, slice_bytes):
    want = by_sql(ODD)
    docs = spark.createDataFrame([(*r, "clash") for r in ODD], COLUMNS + ", term string")
    monkeypatch.setattr(term_audit, "SLICE_BYTES", slice_bytes)
    assert_same(spark_rows(term_audit.source_divergence(docs, run_folder(spark, "audit"))), want)


def test_no_documents(spark):
    assert term_audit.source_divergence(spark.createDataFrame([], COLUMNS), run_folder(spark, "audit")).count() == 0


def test_radix_order_is_the_plain_order(rng):
    words = [rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(60), rng.integers(0, 1 << 63, 500).astype(np.uint64) % 50]
    assert term_audit.radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()
