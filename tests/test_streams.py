from pyspark.sql import functions as F

from lakeloom.plans import payments as PP
from lakeloom.plans import streams as SP
from lakeloom.streaming import payments as spay
from lakeloom.streaming.sources import file_stream
from tests.comparison import spark_rows


def test_payment_stream_with_restart_equals_batch(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/payment_records.parquet")
    land = f"{scratch}/landing"
    objects = sorted(r[0] for r in raw.select("source_object").distinct().collect())
    half = objects[: len(objects) // 2]
    raw.where(F.col("source_object").isin(half)).write.parquet(f"{land}/b1")
    kwargs = dict(totals_path=f"{scratch}/totals", rejects_path=f"{scratch}/rejects", checkpoint=f"{scratch}/cp")
    spay.totals_stream(spark, file_stream(spark, f"{land}/*", raw.schema, "*.parquet", 1), **kwargs)
    raw.where(~F.col("source_object").isin(half)).write.parquet(f"{land}/b2")
    spay.totals_stream(spark, file_stream(spark, f"{land}/*", raw.schema, "*.parquet", 1), **kwargs)
    spay.totals_stream(spark, file_stream(spark, f"{land}/*", raw.schema, "*.parquet", 1), **kwargs)
    assert spark_rows(spay.read_totals(spark, f"{scratch}/totals")) == spark_rows(PP.daily_totals_query(spark, sf001))
    assert spark.read.parquet(f"{scratch}/rejects").count() == PP.rejects_query(spark, sf001).count()


def test_station_stream_equals_batch(spark, odd):
    from lakeloom.plans import stations as S
    assert spark_rows(SP.station_feed_stream_query(spark, odd)) == spark_rows(S.station_history_query(spark, odd))


def test_state_merge_stream_equals_batch(spark, odd):
    from lakeloom.plans import lakehouse as L
    assert spark_rows(SP.orders_state_stream_query(spark, odd)) == spark_rows(L.orders_current_state_query(spark, odd))
