from pyspark.sql import functions as F

from quarry.sources.healthcare import APP_TABLES, load
from quarry.sources.merge import loaded, merge_batch, merge_deliveries, merged_counts
from quarry.sources.readers import read_table


def test_merge_equals_single_load_whatever_the_split(spark, sf001, tmp_path):
    tables = ["members", "attendance", "income"]
    deliveries = {}
    for t in tables:
        df = read_table(spark, sf001, t)
        part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3))
        deliveries[t] = [(f"{t}-{i}", df.filter(part == i)) for i in (1, 2, 0)]
    folder = str(tmp_path / "m")
    counts = {r.table_name: r for r in merge_deliveries(spark, deliveries, folder).collect()}
    # Re-running a batch changes nothing.
    assert not merge_batch(spark, "members", deliveries["members"][0][1], deliveries["members"][0][0], folder)
    again = {r.table_name: r for r in merged_counts(spark, folder, tables).collect()}
    assert again == counts
    for t in tables:
        raw = read_table(spark, sf001, t)
        plan = load(t, raw)
        n_read = raw.count()
        n_distinct = raw.dropDuplicates().count()
        r = counts[t]
        assert (r.n_read, r.n_repeats, r.n_loaded) == (n_read, n_read - n_distinct, plan.loaded.count())
        assert r.n_read == r.n_loaded + r.n_repeats + r.n_quarantined
        got = sorted(map(tuple, loaded(spark, folder, t).select(*raw.columns).collect()), key=str)
        want = sorted(map(tuple, plan.loaded.collect()), key=str)
        assert got == want


def test_clash_in_later_batch_quarantines_earlier_rows(spark, tmp_path):
    # Made-up attendance rows for the test: key a1 is re-sent with different content later.
    cols = "id string, employee_id string, in_time int, out_time int, no_of_leaves_taken int, no_of_overtime int, no_of_breaks int"
    b1 = spark.createDataFrame([("a1", "e1", 1, 2, 3, 4, 5), ("a2", "e2", 1, 2, 3, 4, 5)], cols)
    b2 = spark.createDataFrame([("a1", "e1", 1, 2, 3, 4, 6), ("a2", "e2", 1, 2, 3, 4, 5)], cols)
    folder = str(tmp_path / "m")
    merge_batch(spark, "attendance", b1, "1", folder)
    assert {r.id for r in loaded(spark, folder, "attendance").collect()} == {"a1", "a2"}
    merge_batch(spark, "attendance", b2, "2", folder)
    assert {r.id for r in loaded(spark, folder, "attendance").collect()} == {"a2"}
    c = merged_counts(spark, folder, ["attendance"]).collect()[0]
    assert (c.n_read, c.n_repeats, c.n_quarantined, c.n_loaded) == (4, 1, 2, 1)


def test_a_batch_writes_each_bucket_once(spark, sf001, tmp_path):
    folder = tmp_path / "m"
    income = read_table(spark, sf001, "income").repartition(8)
    merge_batch(spark, "income", income, "1", str(folder))
    buckets = list((folder / "store" / "income").glob("_bucket=*"))
    assert len(buckets) > 8
    assert all(len(list(b.glob("part-*"))) == 1 for b in buckets)
