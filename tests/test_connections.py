"""The connection-log reports against their SQL."""

import pytest

from compare import assert_same
from conftest import data_dir
from logtables.plans import connections


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cookie_ip_churn(spark, tables):
    folder = data_dir(tables)
    assert_same(connections.cookie_ip_churn(spark, folder), connections.COOKIE_IP_CHURN_SQL, folder)
