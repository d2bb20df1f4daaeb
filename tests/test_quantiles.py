"""Approximate completion-time percentiles stay within 1% of the exact rank."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from formlake import jobs


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    seconds = defaultdict(list)
    submitted = defaultdict(int)
    for r in pq.read_table(os.path.join(d, "stored_responses.parquet")).to_pylist():
        if r["submitted"] is not None:
            submitted[r["form"]] += 1
        if r["submitted"] is not None and r["landed"] is not None:
            delta = r["submitted"] - r["landed"]
            micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
            seconds[r["form"]].append(int(micros / 1_000_000))
    got = {r.form: r for r in jobs.completion_time_quantiles(spark, d).collect()}
    assert set(got) == set(submitted)
    for form, count in submitted.items():
        assert got[form].n == count
        values = sorted(seconds[form])
        n = len(values)
        if n == 0:
            assert got[form].p50 is None
            continue
        for p, v in ((0.5, got[form].p50), (0.9, got[form].p90), (0.99, got[form].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (form, p, v)
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (form, p, v)
