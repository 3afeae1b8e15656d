"""Key differences from summaries, against plain set differences."""

import random

import pytest

from reckon.operators.summaries import summary_key_difference


@pytest.mark.parametrize("differences", [1, 20_000])
def test_differences_are_whole(spark, differences):
    draw = random.Random(5)
    common = draw.sample(range(-(10**12), 10**12), 3000)
    alone = draw.sample(range(-50_000, 50_000), 9000)
    source = common + alone[:6000] + common[:50] + [None, 0, -(2**63)]
    target = common + alone[6000:] + alone[-20:] + [None, None, 2**63 - 1]
    sides = [spark.createDataFrame([(k, "x") for k in keys], "id long, side string") for keys in (source, target)]
    expected = {(k, "source") for k in set(source) - set(target)} | {(k, "target") for k in set(target) - set(source)}
    for pair, names in ((sides, ("source", "target")), (sides[::-1], ("target", "source"))):
        rows = [(r.id, names[r.side == "target"]) for r in summary_key_difference(*pair, "id", differences).collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_equal_and_empty_sides(spark):
    keys = spark.range(5000)
    assert summary_key_difference(keys, keys, "id").count() == 0
    assert summary_key_difference(keys.limit(0), keys.limit(0), "id").count() == 0
    assert summary_key_difference(keys, keys.limit(0), "id", 10).where("side = 'source'").count() == 5000
