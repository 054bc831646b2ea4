import datetime as dt
import json

from pyspark.sql import functions as F
from pagetally.streaming import windows


def test_event_time_and_windows(spark, scratch):
    df = spark.createDataFrame([(1556019560000, "home"), (1556019565000, "home"), (None, "x")], "request_time long, page string")
    stamped = windows.with_event_time(df)
    assert stamped.filter("event_time IS NULL").count() == 1
    counts = windows.tumbling_event_window(stamped.filter("event_time IS NOT NULL"), "5 seconds", ["page"], [F.count(F.lit(1)).alias("n")])
    assert counts.columns == ["page", "window_start", "window_end", "n"]
    assert sorted(r.n for r in counts.collect()) == [1, 1]
    by_arrival = windows.tumbling_arrival_window(
        stamped.withColumn("arrival_time", F.lit(dt.datetime(2026, 3, 2))), "10 seconds", [], [F.count(F.lit(1)).alias("n")]
    )
    assert by_arrival.first().n == 3
    windows.write_results(counts, "parquet", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_stream_sink_memory(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(1556019560000,), (1556019561000,)], "request_time long").write.parquet(src)
    stream = spark.readStream.schema("request_time long").parquet(src)
    q = windows.write_results(windows.with_event_time(stream, delay=None), "memory", checkpoint=f"{scratch}/chk", query_name="stamped_rows",
                              trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM stamped_rows").first().n == 2
