"""Helpers for the operator tests: small document tables built in place."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or longer rows."""

    def build(rows, schema=DOCUMENTS):
        width = len(schema.split(","))
        full = [tuple(r) + (None,) * (width - len(r)) for r in rows]
        return spark.createDataFrame(full, schema)

    return build


@pytest.fixture
def folder_of(tmp_path):
    """Writes tables to a fresh folder, as the jobs read them."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
