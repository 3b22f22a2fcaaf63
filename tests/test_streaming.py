import os

from pyspark.sql import functions as F

from quarry.plans.retail import ENRICHED_SALES_CTE
from quarry.sources import common, retail
from quarry.sources.readers import read_table
from quarry.streaming import jobs
from tests.oracle import assert_matches_sql


def _write_parts(df, folder, parts):
    for i, p in enumerate(parts):
        df.filter(p).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i}"))


def test_income_stream_restart_equals_batch(spark, sf001, tmp_path):
    income = read_table(spark, sf001, "income")
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    os.makedirs(src)
    h = F.pmod(F.xxhash64("income_id", "transactionID"), F.lit(4))
    # First delivery: half the rows; then a restart with the rest plus a resent file.
    income.filter(h < 2).write.parquet(os.path.join(src, "a"))
    first = jobs.income_daily_totals(spark, src + "/*", out)
    assert first.count() > 0
    income.filter(h >= 2).write.parquet(os.path.join(src, "b"))
    income.filter(h == 0).write.parquet(os.path.join(src, "c"))
    final = jobs.income_daily_totals(spark, src + "/*", out)
    sql = """WITH d AS (SELECT DISTINCT ON (income_id) * FROM income)
    SELECT transaction_date, transaction_type, count(*) AS n_transactions, CAST(sum(transaction_amount) AS BIGINT) AS amount_paid,
           CAST(sum(actual_amount) AS BIGINT) AS amount_due,
           CAST(sum(CASE WHEN actual_amount > transaction_amount THEN actual_amount - transaction_amount ELSE 0 END) AS BIGINT) AS receivable
    FROM d WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""
    assert_matches_sql(final, sql, sf001)


def test_retail_stream_equals_batch(spark, sf001, tmp_path):
    sales = read_table(spark, sf001, "retail_sales")
    src = str(tmp_path / "src")
    os.makedirs(src)
    h = F.pmod(F.xxhash64(*sales.columns), F.lit(3))
    for i in range(3):
        sales.filter(h == i).write.parquet(os.path.join(src, f"p{i}"))
    sales.filter(h == 1).write.parquet(os.path.join(src, "resent"))
    got = jobs.retail_weekly_revenue(spark, src + "/*", read_table(spark, sf001, "retail_calendar"), read_table(spark, sf001, "weekly_prices"), str(tmp_path / "out"))
    sql = ENRICHED_SALES_CTE + """SELECT outlet, week_id, count(*) AS n_rows, CAST(sum(sales) AS BIGINT) AS units, sum(revenue) AS revenue
    FROM enriched WHERE week_id IS NOT NULL GROUP BY 1, 2"""
    assert_matches_sql(got, sql, sf001)
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert q.count() > 0 and set(r.reason for r in q.select("reason").distinct().collect()) == {"unparsable_date"}


def test_price_join_of_a_batch_follows_its_rows(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    sales, prices = read_table(spark, sf001, "retail_sales"), read_table(spark, sf001, "weekly_prices")
    src = str(tmp_path / "src")
    sales.repartition(4).write.parquet(src)
    assert jobs.batch_rows(spark, src, 1) == -(-sales.count() // 4)
    assert jobs.batch_rows(spark, src, 9) == sales.count()
    dealt, join = [], retail.with_week_price

    def seen(left, right, n_rows):
        dealt.append((left._jdf.queryExecution().analyzed().numPartitions(), n_rows))
        return join(left, right, n_rows)

    monkeypatch.setattr(retail, "with_week_price", seen)
    jobs.retail_weekly_revenue(spark, src, read_table(spark, sf001, "retail_calendar"), prices, str(tmp_path / "out"), 4)
    n_rows = max(sales.count(), prices.count())
    assert dealt == [(-(-n_rows // 100), n_rows)]
