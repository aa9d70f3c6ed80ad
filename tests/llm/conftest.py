import pytest

from pulsefold.operators import tuning


@pytest.fixture(autouse=True)
def few_small_batches(configure, monkeypatch):
    """Use three tasks per stage, and Arrow batches small enough that groups span several."""
    configure({"spark.sql.shuffle.partitions": 3})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    monkeypatch.setattr(tuning, "_cores", lambda df: 3)
