from urllib.parse import urlparse

import pyarrow.parquet as pq

from freightmart.plans.assessment import assess_rows
from tests.builders import dimensions, make_feed


def test_assessed_feed_uses_zstd_compression(spark):
    assessed_df = assess_rows(make_feed(spark, {}), *dimensions(spark))
    footers = [
        pq.read_metadata(urlparse(path).path) for path in assessed_df.inputFiles()
    ]
    feed_footers = [
        footer
        for footer in footers
        if footer.num_rows and "remarks" in footer.schema.names
    ]
    assert {footer.row_group(0).column(0).compression for footer in feed_footers} == {
        "ZSTD"
    }
