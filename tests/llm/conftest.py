import os

import pytest

#: Columns of documents, with a type that allows nulls everywhere.
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from {doc_id: text} or (doc_id, text, lang, source) rows, with columns that clash with results."""
    from pyspark.sql import functions as F

    def build(rows):
        if isinstance(rows, dict):
            rows = [(i, t, None, None) for i, t in rows.items()]
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
        clash = {c: F.lit("other") for c in ("score", "kept", "id", "key", "component", "block", "slot", "label", "_part", "body")}
        return spark.createDataFrame(rows, DOCUMENT).repartition(3).withColumns(clash)

    return build


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """The landed documents of the smallest scale."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def words_of(text):
    """Words of a text, read the plain way."""
    return (text or "").encode().lower().split()
