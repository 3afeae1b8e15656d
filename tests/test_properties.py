"""Randomised pairs checked against brute-force Python versions of each result."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reckon.operators import cells, checks, evidence

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", " a", None])),
    max_size=12,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def expected_verdicts(src, tgt):
    s_keys, t_keys = Counter(k for k, _ in src), Counter(k for k, _ in tgt)
    s_bag, t_bag = Counter(src), Counter(tgt)
    return {
        "count_check": abs(len(src) - len(tgt)),
        "duplicate_check": sum(1 for n in t_keys.values() if n > 1),
        "uniqueness_check": sum(1 for n in Counter(v for _, v in tgt).values() if n > 1),
        "null_value_check": sum(1 for _, v in tgt if v is None or v == ""),
        "records_present_only_in_source": sum(1 for k in s_keys if k is None or k not in t_keys),
        "records_present_only_in_target": sum(1 for k in t_keys if k is None or k not in s_keys),
        "data_compare": sum(abs(s_bag[r] - t_bag[r]) for r in set(s_bag) | set(t_bag)),
    }


def expected_pairs(src, tgt):
    """Brute-force keyed pairs: (source value, target value, side) per joined row."""
    out = []
    for sk, sv in src:
        partners = [tv for tk, tv in tgt if sk is not None and tk == sk]
        out += [(sv, tv, "both") for tv in partners] or [(sv, None, "source")]
    for tk, tv in tgt:
        if tk is None or not any(sk == tk for sk, _ in src):
            out.append((None, tv, "target"))
    return out


@SETTINGS
@given(src=ROWS, tgt=ROWS)
def test_checks_match_brute_force(spark, src, tgt):
    got = checks.validate_pair(frame(spark, src), frame(spark, tgt), checks.CHECK_NAMES, "k", "v", "v")
    assert {r.check_type: r.failed_count for r in got.collect()} == expected_verdicts(src, tgt)


@SETTINGS
@given(src=ROWS, tgt=ROWS)
def test_cells_and_statistics_match_brute_force(spark, src, tgt):
    pairs = expected_pairs(src, tgt)
    changed = sum(1 for s, t, side in pairs if side == "both" and s != t)
    one_sided = sum(1 for _, _, side in pairs if side != "both")
    diff = cells.cell_diff(frame(spark, src), frame(spark, tgt), "k").collect()
    assert len(diff) == changed + one_sided
    stats = cells.match_statistics(frame(spark, src), frame(spark, tgt), "k").collect()[0]
    trimmed_matches = sum(
        1 for s, t, side in pairs
        if side == "both" and (s.strip(" ") if s else s) == (t.strip(" ") if t else t)
    )
    assert (stats.total, stats.match_count) == (len(pairs), trimmed_matches)


@SETTINGS
@given(src=ROWS, tgt=ROWS)
def test_row_diff_matches_bag_difference(spark, src, tgt):
    got = Counter((r.side, r.k, r.v) for r in evidence.row_diff(frame(spark, src), frame(spark, tgt)).collect())
    s_bag, t_bag = Counter(src), Counter(tgt)
    want = Counter()
    for row in set(s_bag) | set(t_bag):
        if s_bag[row] > t_bag[row]:
            want[("source", *row)] = s_bag[row] - t_bag[row]
        elif t_bag[row] > s_bag[row]:
            want[("target", *row)] = t_bag[row] - s_bag[row]
    assert got == want


@SETTINGS
@given(src=ROWS, tgt=ROWS, null_safe=st.booleans())
def test_splitting_every_key_keeps_the_pairs(spark, src, tgt, null_safe):
    pairs = cells.keyed_pairs(frame(spark, src), frame(spark, tgt), "k", null_safe=null_safe, skew_rows=1)
    got = Counter()
    for r in pairs.frame.select("_sv0", "_tv0", "_sp", "_tp", "_w").collect():
        side = "both" if r._sp and r._tp else ("source" if r._sp else "target")
        got[(r._sv0 if r._sp else None, r._tv0 if r._tp else None, side)] += r._w
    if null_safe:
        want = Counter()
        for sk, sv in src:
            partners = [tv for tk, tv in tgt if tk == sk]
            for tv in partners:
                want[(sv, tv, "both")] += 1
            if not partners:
                want[(sv, None, "source")] += 1
        for tk, tv in tgt:
            if not any(sk == tk for sk, _ in src):
                want[(None, tv, "target")] += 1
    else:
        want = Counter(expected_pairs(src, tgt))
    assert got == want
