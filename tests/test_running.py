"""Compare order-dependent operators with brute-force results on data with skew, nulls and ties."""

import random
import statistics

from pyspark.sql import functions as F

from lodgemart.operators.running import (
    as_of_join,
    count_overlaps,
    max_before,
    compute_median_bounds,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tests.support import assert_same_rows, table

SKEWED_KEYS = [*["hot"] * 20, *[None] * 8, *"abcdefghijklmnopqrst"]


def test_running_aggregates_are_computed_per_group(spark, at_any_size):
    rng = random.Random(0)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None, *range(9)]))
        for position in range(300)
    ]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        table(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        sum_before=sum_before(value_col),
        sum_after=sum_after(value_col),
        max_before=max_before(value_col),
        min_after=min_after(value_col),
    )

    def build_expected_row(key, position, current_value):
        group = [
            (pos, value)
            for row_key, pos, value in rows
            if row_key == key and value is not None
        ]
        preceding = [value for pos, value in group if pos < position]
        following = [value for pos, value in group if pos > position]
        extremes = max(preceding, default=None), min(following, default=None)
        return key, position, current_value, sum(preceding), sum(following), *extremes

    assert_same_rows(result_df.collect(), [build_expected_row(*row) for row in rows])


def test_duplicate_rows_get_distinct_positions(spark, as_if_large):
    duplicates_df = table(spark, "key string, value int", [("hot", 1)] * 200)
    numbered_df = with_running_aggregates(
        duplicates_df, ["key"], ["value"], place=sum_before(F.lit(1))
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(200))


def test_median_bounds_are_exact(spark, at_any_size):
    rng = random.Random(1)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(60)) for _ in range(400)]
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert_same_rows(
        compute_median_bounds(
            table(spark, "key string, value int", rows), ["key"], "value"
        ).collect(),
        [
            (
                key,
                len(values),
                statistics.median_low(values),
                statistics.median_high(values),
            )
            for key, values in groups.items()
        ],
    )


def test_as_of_join_matches_latest_effective_version(spark, at_any_size):
    rng = random.Random(2)
    times = [None, *range(30)]
    version_starts = dict.fromkeys(
        (rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(80)
    )
    versions = [(key, start, f"{key} since {start}") for key, start in version_starts]
    events = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(300)]

    def build_expected_row(key, as_of):
        candidates = versions if key is not None and as_of is not None else []
        matches = [
            (start, label)
            for row_key, start, label in candidates
            if row_key == key and (start or 0) <= as_of
        ]
        return (
            key,
            as_of,
            *max(
                matches,
                key=lambda version: times.index(version[0]),
                default=(None, None),
            ),
        )

    joined_df = as_of_join(
        table(spark, "key string, at int", events),
        table(spark, "key string, since int, label string", versions),
        ["key"],
        "at",
        "since",
    )
    assert_same_rows(
        joined_df.collect(), [build_expected_row(*event) for event in events]
    )


def test_overlap_counts_match_pairwise_comparison(spark, at_any_size):
    rng = random.Random(3)
    starts = [rng.randrange(40) for _ in range(200)]
    rows = [
        (n, rng.choice(SKEWED_KEYS), start, start + rng.randint(1, 5))
        for n, start in enumerate(starts)
    ]

    def build_expected_row(interval_id, key, start, end):
        overlaps = sum(
            row_key == key and row_start < end and start < row_end
            for _, row_key, row_start, row_end in rows
        )
        return interval_id, key, start, end, overlaps - 1

    intervals_df = table(spark, "number int, key string, start int, end int", rows)
    result_df = count_overlaps(intervals_df, ["key"], "start", "end", "others")
    assert_same_rows(result_df.collect(), [build_expected_row(*row) for row in rows])
