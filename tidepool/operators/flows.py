"""Patterns in the flow of money: bursts of payments, and money that is passed on.

Both split an account's transfers by time, so a very busy account is spread over
many tasks, and neither pairs transfers with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import spread


def payment_bursts(transfers: DataFrame, at_least: int, seconds: int = 3) -> DataFrame:
    """Times in which a payer makes ``at_least`` transfers within ``seconds``.

    ``transfers`` has payer, ts and amount. Windows start at every whole second;
    those that reach the limit and overlap form one alert. Returns payer,
    alert_start, alert_end, transfers, amount_sum and peak, the fullest window.
    """
    second = F.floor(F.unix_millis("ts") / 1000)
    by_second = transfers.groupBy("payer", second.alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    # Each window knows its own seconds, so an alert adds up those that its next window does not start with.
    held = F.array_sort(F.collect_list(F.struct("place", "n", "amount"))).alias("held")
    windows = (by_second.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(seconds - 1))))
               .groupBy("payer", (F.col("second") - F.col("place")).alias("start"))
               .agg(F.sum("n").alias("size"), held).filter(F.col("size") >= at_least))
    in_order = Window.partitionBy("payer").orderBy("start")
    before, after = F.lag("start").over(in_order), F.lead("start").over(in_order)
    first = F.when(before.isNull() | (F.col("start") - before >= seconds), F.col("start"))
    own = F.filter("held", lambda h: F.col("next").isNull() | (F.col("start") + h["place"] < F.col("next")))

    def total(name: str):
        return F.aggregate(F.transform("own", lambda h: h[name]), F.lit(0).cast("long"), lambda a, b: a + b)

    return (windows.withColumn("first", first).withColumn("next", after)
            .withColumn("first", F.last("first", ignorenulls=True).over(in_order)).withColumn("own", own)
            .groupBy("payer", "first").agg((F.max("start") + seconds).alias("last"), F.sum(total("n")).alias("transfers"),
                                           F.sum(total("amount")).alias("amount_sum"), F.max("size").alias("peak"))
            .select("payer", F.timestamp_seconds("first").alias("alert_start"), F.timestamp_seconds("last").alias("alert_end"),
                    "transfers", "amount_sum", "peak"))


def forwarded_payments(transfers: DataFrame, minutes: int = 10, count: int | None = None) -> DataFrame:
    """Received transfers whose payee pays within ``minutes`` afterwards, with what it paid.

    ``transfers`` has seq, payer, payee, ts and amount. Time is cut into slots of
    ``minutes``: what follows a transfer is the rest of its own slot and the
    beginning of the next one, and both are running sums within a slot. With
    ``count``, the number of transfers, no task sorts many of them at a time.
    """
    span = minutes * 60_000
    ms, none = F.unix_millis("ts"), F.lit(None).cast("long")
    paid = transfers.select(F.col("payer").alias("account"), ms.alias("ms"), none.alias("seq"), none.alias("received"),
                            none.alias("received_ms"), F.lit(False).alias("is_end"), F.col("amount").alias("paid"), ms.alias("paid_ms"))
    ends = F.array(F.struct(ms.alias("ms"), F.lit(False).alias("is_end")), F.struct((ms + span).alias("ms"), F.lit(True).alias("is_end")))
    received = transfers.filter("payee IS NOT NULL").select(
        F.col("payee").alias("account"), "seq", F.col("amount").alias("received"), ms.alias("received_ms"), F.inline(ends)
    ).withColumns({"paid": none, "paid_ms": none})
    rows = paid.unionByName(received).withColumn("slot", F.floor(F.col("ms") / span))
    rows = spread(rows, count and 3 * count, "account", "slot")  # a payment, a receipt and the end of its time
    slot = Window.partitionBy("account", "slot")
    later = slot.orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, -1)
    until = slot.orderBy("ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def reached(value):
        return F.when(F.col("is_end"), value.over(until)).otherwise(value.over(later))

    return (rows.withColumns({"sum": reached(F.sum("paid")), "n": reached(F.count("paid_ms")), "first": reached(F.min("paid_ms"))})
            .filter("seq IS NOT NULL AND n > 0").groupBy("seq", "account", "received_ms", "received")
            .agg(F.coalesce(F.sum("sum"), F.lit(0)).alias("forwarded"), F.sum("n").alias("payments"), F.min("first").alias("first"))
            .select("seq", "account", F.timestamp_millis("received_ms").alias("received_ts"), "received", "forwarded", "payments",
                    F.timestamp_millis("first").alias("first_payment_ts")))
