import pytest

from quarry.plans import prizes
from tests.oracle import assert_matches

UNORDERED = [
    (prizes.prizes_per_category, prizes.PRIZES_PER_CATEGORY_SQL),
    (prizes.repeat_laureates, prizes.REPEAT_LAUREATES_SQL),
    (prizes.prize_gap_years, prizes.PRIZE_GAP_YEARS_SQL),
    (prizes.laureates_per_category, prizes.LAUREATES_PER_CATEGORY_SQL),
    (prizes.laureate_firstnames_prune, prizes.LAUREATE_FIRSTNAMES_PRUNE_SQL),
    (prizes.laureate_firstnames_udf, prizes.LAUREATE_FIRSTNAMES_PRUNE_SQL),
    (prizes.laureate_firstnames_regroup_rowid, prizes.LAUREATE_FIRSTNAMES_REGROUP_ROWID_SQL),
    (prizes.laureates_flat, prizes.LAUREATES_FLAT_SQL),
    (prizes.prize_key_collisions, prizes.PRIZE_KEY_COLLISIONS_SQL),
    (prizes.ingest_prizes, prizes.INGEST_PRIZES_SQL),
]

ORDERED = [
    (prizes.prize_sharing_by_category, prizes.PRIZE_SHARING_BY_CATEGORY_SQL),
    (prizes.most_shared_category, prizes.MOST_SHARED_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_matches_sql_in_order(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir, ordered=True)
