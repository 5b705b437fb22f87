import pytest
from pyspark.sql import types as T

LONG_ID = 1 << 60


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small documents table from ``{doc_id: text}`` or ``[(doc_id, text)]``."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ])

    def build(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], schema).repartition(3)

    return build


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}
