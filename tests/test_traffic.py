"""Traffic jobs against their SQL."""

import pytest

from lumenlog.plans import traffic as T
from lumenlog.plans import traffic_sql as Q
from tests.oracle import assert_same_rows, duck

JOBS = [
    (T.province_user_activity, Q.PROVINCE_USER_ACTIVITY_SQL),
    (T.province_referer_sessions, Q.PROVINCE_REFERER_SESSIONS_SQL),
    (T.ip_request_peaks, Q.IP_REQUEST_PEAKS_SQL),
    (T.province_traffic_anomalies, Q.PROVINCE_TRAFFIC_ANOMALIES_SQL),
    (T.delivery_delays, Q.DELIVERY_DELAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck(path), sql)
