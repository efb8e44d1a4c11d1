"""Jobs whose result SQL can state, compared with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from framevault.plans import log_positions


def test_start_offsets_none_policy_fails_without_commit(spark, odd):
    df = log_positions.start_offsets(spark, odd, group="no-such-group", policy="none")
    with pytest.raises(Exception, match="no usable committed offset"):
        df.collect()


def test_bounded_scan_takes_at_most_n_distinct_rows(spark, odd):
    from collections import Counter

    from tests.compare import norm

    got = log_positions.bounded_scan(spark, odd, max_records=50).collect()
    assert len(got) == 50
    everything = Counter(tuple(norm(v) for v in r) for r in spark.read.parquet(os.path.join(odd, "messages.parquet")).collect())
    for row, n in Counter(tuple(norm(v) for v in r) for r in got).items():
        assert everything[row] >= n
