import pytest

from playtrace.llm.tables import hashed_sample, sample_bound


@pytest.mark.parametrize("of", [20_000, 10**6, 5 * 10**10, 10**13])
def test_share_of_hashes_below_the_bound(of):
    assert (sample_bound(20_000, of) + 2**63) / 2**64 * of == pytest.approx(20_000)


def test_samples(spark):
    rows = spark.range(20_000)
    assert hashed_sample(rows, "id", 50_000).count() == hashed_sample(rows, "id", 20_000).count() == 20_000
    assert hashed_sample(rows, "id", 2000).count() == pytest.approx(2000, rel=0.1)
    assert hashed_sample(rows.where("false"), "id", 5).count() == 0
