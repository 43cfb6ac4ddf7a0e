"""Set-operation identities on generated bags of names, with NULLs and
repeats, checked against Python sets and counters."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

names = st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "ab", "b e", "be", "Alone", "alone", ""])), max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=names, b=names)
def test_set_operations_follow_set_algebra(spark, a, b):
    da = spark.createDataFrame([(x,) for x in a], "name string")
    db = spark.createDataFrame([(x,) for x in b], "name string")
    union = {r.name for r in da.union(db).distinct().collect()}
    inter = [r.name for r in da.intersect(db).collect()]
    minus = [r.name for r in da.subtract(db).collect()]
    both = Counter(r.name for r in da.unionAll(db).collect())
    assert union == set(a) | set(b)
    assert sorted(inter, key=repr) == sorted(set(a) & set(b), key=repr)
    assert sorted(minus, key=repr) == sorted(set(a) - set(b), key=repr)
    assert set(inter).isdisjoint(minus) and set(inter) | set(minus) == set(a)
    assert both == Counter(a + b)
