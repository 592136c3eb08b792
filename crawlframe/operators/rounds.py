"""Crawling in rounds: plan, fetch, and feed unanswered requests back into planning.

Each round plans fetches assuming they succeed (so repeats within their
freshness window are left out), hands the plan to the fetcher, records
what came back, and upserts the store. Requests whose planned serving fetch
went unanswered, or answered with a failure they may not reuse, go back
into the next round. When a round brings no new response, or after
``max_rounds``, the requests that are left are routed in one pass against the
answers that exist, so every request gets its final outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.status import is_success
from crawlframe.operators.cache import ASSUMED_STATUS
from crawlframe.operators.freshness import dedupe_fresh

PASS = ("rid", "instance", "gid", "ts", "max_age_s", "serve_failures", "cache_enabled", "has_response", "response_status")


def crawl_in_rounds(requests: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Route requests round by round; ``requests`` are distinct, non-intercepted and carry their response status."""
    remaining = requests.select(*PASS).checkpoint()
    store = None
    done: list[DataFrame] = []
    for round_no in range(1, max_rounds + 1):
        cached = remaining.where("cache_enabled").withColumns(
            {"has_response": F.lit(True), "status_code": F.lit(ASSUMED_STATUS)}
        )
        planned = dedupe_fresh(
            cached, seeds=store,
            passthrough=["rid", "instance", "gid", "ts", "serve_failures", "response_status"],
        )
        truth = remaining.select("rid", F.col("has_response").alias("got"), F.col("response_status").alias("real"))
        planned = planned.join(truth, "rid")
        attempted = planned.where(F.col("decision") == "fetched").select(
            "rid", "instance", "gid", "ts", "got", "real"
        ).unionByName(
            remaining.where(~F.col("cache_enabled")).select(
                "rid", "instance", "gid", "ts", F.col("has_response").alias("got"), F.col("response_status").alias("real")
            )
        ).checkpoint()
        anchors = attempted.select(
            F.col("rid").alias("anchor_rid"), F.col("got").alias("a_got"), F.col("real").alias("a_status")
        )
        if store is not None:
            anchors = anchors.unionByName(
                store.select(F.col("stored_rid").alias("anchor_rid"), F.lit(True).alias("a_got"),
                             F.col("status_code").alias("a_status"))
            )
        hits = planned.where(F.col("decision") == "hit").join(anchors, "anchor_rid", "left")
        good_hit = F.col("a_got") & (F.coalesce(is_success(F.col("a_status")), F.lit(False)) | F.col("serve_failures"))
        final_hits = hits.where(good_hit)
        round_rows = attempted.select(
            "rid", "instance", "gid", F.lit(round_no).alias("round"),
            F.when(F.col("got"), "fetched").otherwise("no_response").alias("outcome"),
            F.when(F.col("got"), F.col("rid")).alias("served_by_rid"),
            F.col("real").alias("status_code"),
        ).unionByName(final_hits.select(
            "rid", "instance", "gid", F.lit(round_no).alias("round"), F.lit("hit").alias("outcome"),
            F.col("anchor_rid").alias("served_by_rid"), F.col("a_status").alias("status_code"),
        )).checkpoint()
        done.append(round_rows)
        fetched = attempted.where("got")
        new_entries = fetched.select(
            "instance", "gid", F.col("rid").alias("stored_rid"), F.col("ts").alias("stored_at"),
            F.col("real").alias("status_code"),
        )
        merged = new_entries if store is None else store.unionByName(new_entries)
        store = merged.groupBy("instance", "gid").agg(
            F.max_by(F.struct("stored_rid", "stored_at", "status_code"), F.struct("stored_at", "stored_rid")).alias("e")
        ).select("instance", "gid", "e.*").checkpoint()
        remaining = remaining.join(round_rows.select("rid"), "rid", "left_anti").checkpoint()
        if remaining.isEmpty() or fetched.isEmpty():
            break
    known = remaining.withColumn("status_code", F.col("response_status"))
    served = F.when(F.col("decision") == "hit", F.col("anchor_rid")).when(F.col("decision") == "fetched", F.col("rid"))
    out = dedupe_fresh(known, seeds=store, passthrough=["rid", "instance", "gid"]).select(
        "rid", "instance", "gid", F.lit(round_no + 1).alias("round"), F.col("decision").alias("outcome"),
        served.alias("served_by_rid"), F.col("served_status").alias("status_code"),
    )
    for part in done:
        out = out.unionByName(part)
    return out
