import pytest

from freightmart.llm.corpus import corpus_job
from freightmart.session import session_setting

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def test_corpus_job_restores_session_settings_on_failure(spark):
    @corpus_job
    def fail(df):
        raise ValueError(spark.conf.get(VECTORED_READS_KEY))

    with session_setting(spark, MAX_BATCH_BYTES_KEY, "1000"):
        with pytest.raises(ValueError, match="false"):
            fail(spark.range(1))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
    assert spark.conf.get(VECTORED_READS_KEY, None) is None
