"""Wide raw rows are not shuffled to find the few rows that they are compared with."""

from __future__ import annotations

import pytest

from ledgerspark.operators import cleaning, profiling
from ledgerspark.plans import jobs
from ledgerspark.plans.specs import CASH_BALANCE, REVENUES
from tests.conftest import rows_of_spark


def joins(df) -> tuple[bool, bool]:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "BroadcastHashJoin" in plan, "SortMergeJoin" in plan


@pytest.mark.parametrize("spec", [REVENUES, CASH_BALANCE], ids=lambda s: s.name)
def test_rejected_rows_meet_stored_first_rows_in_place(spark, tiny_dir, spec):
    raw = jobs.read_landed(spark, tiny_dir, spec.name)
    kept = jobs.scratch_table(spark, cleaning.first_rows(raw, spec), "first_rows")
    rejected = cleaning.rejected_rows(raw, spec, raw_columns=True, kept=kept)
    assert joins(rejected) == (True, False)
    assert rows_of_spark(rejected) == rows_of_spark(cleaning.rejected_rows(raw, spec, raw_columns=True))


def test_only_rows_with_a_repeated_hash_are_grouped(spark, tiny_dir):
    raw = jobs.read_landed(spark, tiny_dir, "revenues")
    twice = raw.unionAll(raw.limit(3)).unionAll(raw.limit(3))
    hashes = jobs.scratch_table(spark, profiling.repeated_hashes(twice), "repeated_hashes")
    assert hashes.count() < raw.count()
    found = profiling.repeated_records(twice, REVENUES, hashes)
    assert joins(found) == (True, False)
    assert sorted(r.copies for r in found.collect())[-3:] == [3, 3, 3]
