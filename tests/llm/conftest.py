import pytest

from aquagrade.llm import frames, sanitising
from aquagrade.runtime import session_settings


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that small tables use the same join strategy as large ones."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(sanitising, "BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def supplied_rows(spark, small_dir):
    """Return the sample dataset's documents as (doc_id, text, lang, source) tuples."""
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    return [
        tuple(row)
        for row in docs_df.select("doc_id", "text", "lang", "source").collect()
    ]
