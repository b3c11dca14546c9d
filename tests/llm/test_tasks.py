import pytest

from filmkin.llm.tasks import BATCH_BYTES_SETTING, small_batches


def test_small_batches_restores_config_on_exception(spark):
    with pytest.raises(ZeroDivisionError), small_batches(spark):
        assert spark.conf.get(BATCH_BYTES_SETTING, None) is not None
        raise ZeroDivisionError
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_session_batch_limit_takes_precedence(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "64k")
    with small_batches(session):
        assert session.conf.get(BATCH_BYTES_SETTING) == "64k"
    assert session.conf.get(BATCH_BYTES_SETTING) == "64k"
