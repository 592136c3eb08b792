"""Sticky sessions: proxy and user-agent picks, session creation, cookie jars.

Picks are reproducible (see ``crawlframe.functions.picks``), so every fetch
of a session gets the same proxy and agent without any shuffle by session.
Cookie jars are folded per (instance, session, host) by a sorted scan that
keeps only the current jar as state. A busy session is cut into pieces by time,
and each piece starts with the cookies that the earlier ones left.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.formatting import utc_date
from crawlframe.functions.picks import pick_slot
from crawlframe.session import ensure_checkpoint_dir
from crawlframe.shipping import ship_by_value
from crawlframe.sizing import broadcast_if_small

ship_by_value(__name__)

UA_TYPES = ("desktop", "mobile")

# A longer Max-Age (about 3,000 years) says no more than this one.
MAX_AGE_LIMIT = 100_000_000_000

# Sorts before every time in microseconds.
BEFORE_ALL = -(1 << 63)


def _session_key(col_session: Column, enabled: Column) -> Column:
    return F.when(col_session.isNotNull() & enabled, col_session).otherwise(F.col("rid"))


def assign_proxy(fetches: DataFrame, known_sessions: DataFrame, pool: DataFrame, pool_size: int | None = None) -> DataFrame:
    """Add ``proxy_url``: the known session's proxy, else a reproducible pick from the pool.

    ``fetches`` needs ``rid, instance, session_id, sessions_enabled, use_proxy``.
    The pool (``slot, proxy_url``) is broadcast if it is small.
    """
    known = broadcast_if_small(
        known_sessions.select("instance", "session_id", F.col("proxy_url").alias("_session_proxy")).dropDuplicates(
            ["instance", "session_id"]
        )
    )
    sized = broadcast_if_small(pool.select("slot", F.col("proxy_url").alias("_pool_proxy")))
    n = pool.count() if pool_size is None else pool_size
    key = _session_key(F.col("session_id"), F.col("sessions_enabled"))
    df = fetches.join(known, ["instance", "session_id"], "left")
    if n == 0:
        return df.withColumn("proxy_url", F.col("_session_proxy")).drop("_session_proxy")
    df = df.withColumn("_slot", pick_slot("proxy", F.col("instance"), key, F.lit(n)))
    df = df.join(sized, df["_slot"] == sized["slot"], "left").drop("slot")
    proxy = F.when(F.col("_session_proxy").isNotNull(), F.col("_session_proxy")).when(
        F.col("use_proxy"), F.col("_pool_proxy")
    )
    return df.withColumn("proxy_url", proxy).drop("_session_proxy", "_pool_proxy", "_slot")


def caller_user_agent(headers: Column) -> Column:
    """First User-Agent value of the request (names compared without case)."""
    matching = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit("user-agent"))
    first = F.try_element_at(F.array_sort(F.map_entries(matching)), F.lit(1))
    return F.try_element_at(first["value"], F.lit(1))


def assign_user_agent(fetches: DataFrame, known_sessions: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``user_agent`` and ``error``.

    Not forced: the caller's own User-Agent (``caller_ua``). Forced: the known session's
    agent when sticky, else a reproducible pick of the requested type; an
    unknown type gives a null agent and ``error = 'unknown ua_type'``.
    ``agents`` is the pool with ``pool_size`` per type.
    """
    known = broadcast_if_small(
        known_sessions.select("instance", "session_id", F.col("user_agent").alias("_session_ua")).dropDuplicates(
            ["instance", "session_id"]
        )
    )
    df = fetches.join(known, ["instance", "session_id"], "left")
    sticky = F.coalesce(F.col("sticky_ua"), F.lit(False))
    key = F.when(sticky & F.col("session_id").isNotNull(), F.col("session_id")).otherwise(F.col("rid"))
    # One row for each of the known types.
    sizes = F.broadcast(
        agents.where(F.col("ua_type").isin(*UA_TYPES)).groupBy(F.col("ua_type").alias("_t")).agg(F.max("pool_size").alias("_n"))
    )
    df = df.join(sizes, df["ua_type"] == sizes["_t"], "left")
    df = df.withColumn("_slot", F.when(F.col("_n").isNotNull(), pick_slot("ua", F.col("instance"), key, F.col("_n"))))
    pool = agents.select(F.col("ua_type").alias("_pt"), F.col("slot").alias("_ps"), F.col("user_agent").alias("_pool_ua"))
    df = df.join(pool, (df["ua_type"] == pool["_pt"]) & (df["_slot"] == pool["_ps"]), "left")
    forced = F.coalesce(F.col("force_ua"), F.lit(False))
    use_session = forced & sticky & F.col("_session_ua").isNotNull()
    known_type = F.col("ua_type").isin(*UA_TYPES)
    ua = (
        F.when(~forced, F.col("caller_ua"))
        .when(use_session, F.col("_session_ua"))
        .when(known_type, F.col("_pool_ua"))
    )
    err = F.when(forced & ~use_session & ~known_type, F.lit("unknown ua_type"))
    return df.withColumns({"user_agent": ua, "error": err}).drop(
        "_session_ua", "_t", "_n", "_slot", "_pt", "_ps", "_pool_ua"
    )


def proxy_drift(assigned_rows: DataFrame) -> DataFrame:
    """Per session and UTC day: fetches, and how many used a proxy other than the session's first one.

    Sticky sessions should never drift; drift shows a pool or session table
    that changed under running sessions.
    """
    rows = assigned_rows.where(
        F.col("sessions_enabled") & F.col("session_id").isNotNull() & F.col("proxy_url").isNotNull()
    )
    first = rows.groupBy("instance", "session_id").agg(
        F.min_by("proxy_url", F.struct("ts", "rid")).alias("first_proxy")
    )
    daily = rows.join(first, ["instance", "session_id"]).groupBy(
        "instance", "session_id", utc_date(F.col("ts")).alias("date")
    ).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("proxy_url") != F.col("first_proxy")).alias("drifted"),
    )
    return daily.withColumn("drift_share", (F.col("drifted") / F.col("fetches")).cast("double"))


def build_sessions(assigned: DataFrame, known_sessions: DataFrame) -> DataFrame:
    """Existing sessions unchanged, plus one new row per session first seen on a cache miss.

    ``assigned`` holds fetched and no_response rows with ``proxy_url`` and
    ``user_agent``; the first row by (ts, rid) of a new session fixes it.
    """
    existing = known_sessions.dropDuplicates(["instance", "session_id"]).select(
        "instance", "session_id", "created_at", "user_agent", "proxy_url", F.lit(False).alias("is_new")
    )
    candidates = assigned.where(F.col("sessions_enabled") & F.col("session_id").isNotNull())
    first = candidates.groupBy("instance", "session_id").agg(
        F.min_by(F.struct(F.col("ts").alias("created_at"), "user_agent", "proxy_url"), F.struct("ts", "rid")).alias("f")
    ).select("instance", "session_id", "f.*")
    new = first.join(existing.select("instance", "session_id"), ["instance", "session_id"], "left_anti")
    return existing.unionByName(new.withColumn("is_new", F.lit(True)))


# --- cookies ---------------------------------------------------------------

def set_cookie_values(headers: Column) -> Column:
    """All Set-Cookie values (any name case), names in byte order, then by position."""
    matching = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit("set-cookie"))
    return F.flatten(F.transform(F.array_sort(F.map_entries(matching)), lambda e: F.coalesce(e["value"], F.array().cast("array<string>"))))


def _attribute(cookie: Column, name: str) -> Column:
    """Value of a ``; Name=value`` cookie attribute (name without case), else null."""
    return F.regexp_extract(cookie, r"(?i);\s*" + name + r"\s*=\s*([^;]*)", 1)


def http_date(text: Column) -> Column:
    """An HTTP cookie date (``Wed, 21 Oct 2026 07:28:00 GMT`` or with dashes) as a timestamp.

    Two-digit years from 70 on belong to the 1900s, earlier ones to the 2000s.
    """
    core = F.regexp_replace(F.regexp_replace(F.trim(text), r"^[A-Za-z]+,\s*", ""), r"\s*(GMT|UTC)$", "")
    core = F.regexp_replace(core, "-", " ")
    core = F.regexp_replace(core, r"^(\d{1,2} [A-Za-z]{3}) ([7-9]\d) ", "$1 19$2 ")
    core = F.regexp_replace(core, r"^(\d{1,2} [A-Za-z]{3}) ([0-6]\d) ", "$1 20$2 ")
    return F.try_to_timestamp(core, F.lit("d MMM yyyy HH:mm:ss"))


def max_age_seconds(text: Column) -> Column:
    """Max-Age as whole seconds within the limit on either side; null when it is no number."""
    bound = F.when(text.startswith("-"), F.lit(-MAX_AGE_LIMIT)).otherwise(F.lit(MAX_AGE_LIMIT))
    number = F.coalesce(text.try_cast("long"), bound)
    clamped = F.greatest(F.least(number, F.lit(MAX_AGE_LIMIT)), F.lit(-MAX_AGE_LIMIT))
    return F.when(text.rlike(r"^-?[0-9]+$"), clamped)


def parsed_cookies(headers: Column, set_at: Column) -> Column:
    """Set-Cookie values as structs: position, name, value, Max-Age and expiry."""
    def parse(cookie, i):
        pair = F.substring_index(cookie, ";", 1)
        eq = F.instr(pair, "=")
        name = F.trim(F.when(eq > 0, F.substring(pair, 1, eq - 1)).otherwise(pair))
        value = F.when(eq > 0, F.substring(pair, eq + 1, 1 << 30)).otherwise(F.lit(""))
        max_age_text = _attribute(cookie, "Max-Age")
        max_age = max_age_seconds(F.trim(max_age_text))
        expires = F.when(
            max_age.isNotNull(), F.timestamp_micros(F.unix_micros(set_at) + max_age * F.lit(1_000_000))
        ).otherwise(http_date(F.nullif(_attribute(cookie, "Expires"), F.lit(""))))
        return F.struct(
            i.cast("int").alias("pos"), name.alias("name"), value.alias("value"),
            max_age.alias("max_age"), expires.alias("expires_at"),
        )

    return F.transform(set_cookie_values(headers), parse)


def cookie_writes(fetched: DataFrame) -> DataFrame:
    """One row per cookie written by a fetched response of a sticky-cookie session.

    ``fetched`` needs ``rid, instance, session_id, ts, url_host, response_headers``
    plus the session flags.
    """
    writers = fetched.where(
        F.col("session_id").isNotNull() & F.col("sessions_enabled") & F.col("sticky_cookies")
    )
    return writers.select(
        "instance", "session_id", F.col("url_host").alias("host"), "rid", "ts",
        F.explode(parsed_cookies(F.col("response_headers"), F.col("ts"))).alias("c"),
    ).select("instance", "session_id", "host", "rid", "ts", "c.*")


def cookie_jars(writes: DataFrame, now) -> DataFrame:
    """Current cookies per (instance, session, host, name): the last write wins; deleted or expired ones drop.

    ``now`` is the instant expiry is judged at (a timestamp or column); when it is null, nothing has expired.
    """
    last = writes.groupBy("instance", "session_id", "host", "name").agg(
        F.max_by(F.struct("value", "max_age", "expires_at", F.col("ts").alias("set_at")), F.struct("ts", "rid", "pos")).alias("w")
    ).select("instance", "session_id", "host", "name", "w.*")
    now_col = now if isinstance(now, Column) else F.lit(now)
    alive = ~F.coalesce(F.col("max_age") <= 0, F.lit(False)) & F.coalesce(F.col("expires_at") > now_col, F.lit(True))
    return last.where(alive).select("instance", "session_id", "host", "name", "value", "set_at", "expires_at")


def writes_of_jars(jars: DataFrame) -> DataFrame:
    """Cookies kept from an earlier crawl, as the writes that set them."""
    return jars.select(
        "instance", "session_id", "host", F.lit(None).cast("string").alias("rid"), F.col("set_at").alias("ts"),
        F.lit(0).alias("pos"), "name", "value", F.lit(None).cast("long").alias("max_age"), "expires_at",
    )


def _jar_scan(batches):
    """Per piece of a jar, in (ts, rid) order: emit the jar each reader sees, then apply its writes."""
    cur = None
    jar: dict[str, tuple] = {}
    for batch in batches:
        d = batch.to_pydict()
        out_rid, out_header = [], []
        for i in range(batch.num_rows):
            key = (d["jar"][i], d["part"][i])
            if key != cur:
                cur, jar = key, {}
            ts = d["ts_us"][i]
            if d["is_reader"][i]:
                live = sorted(
                    (name, value) for name, (value, deleted, expires) in jar.items()
                    if not deleted and (expires is None or expires > ts)
                )
                out_rid.append(d["rid"][i])
                out_header.append("; ".join(f"{n}={v}" for n, v in live) if live else None)
            for c in sorted(d["cookies"][i] or [], key=lambda c: c["pos"]):
                deleted = c["max_age"] is not None and c["max_age"] <= 0
                jar[c["name"]] = (c["value"], deleted, c["expires_us"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_rid, pa.string()), pa.array(out_header, pa.string())], names=["rid", "cookie_header"]
        )


def _cookies_at_start(events: DataFrame) -> DataFrame:
    """The last write of each cookie before every later piece of its jar, as events of those pieces."""
    pieces = events.groupBy("jar").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    writes = events.select("jar", "part", "ts_us", "rid", F.explode("cookies").alias("cookie"))
    kept = writes.groupBy("jar", "part", F.col("cookie.name").alias("name")).agg(
        F.max_by("cookie", F.struct("ts_us", "rid", "cookie.pos")).alias("cookie")
    )
    following = F.lead("part").over(Window.partitionBy("jar", "name").orderBy("part"))
    return (
        kept.join(pieces.select("jar", "last"), "jar")
        .withColumn("until", F.coalesce(following, "last"))
        .where("part < until")
        .select(
            F.lit(None).cast("string").alias("rid"), "jar", F.lit(BEFORE_ALL).alias("ts_us"), F.lit(False).alias("is_reader"),
            F.array("cookie").alias("cookies"), F.explode(F.sequence(F.col("part") + 1, "until")).alias("part"),
        )
    )


def attach_cookies(attempts: DataFrame, jars: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """The Cookie header each fetch attempt's session held for its host just before it.

    ``attempts`` holds fetched and no_response rows of sticky-cookie
    sessions with ``rid, instance, session_id, url_host, ts, outcome,
    response_headers``. Fetched rows also write their Set-Cookie values,
    which only strictly later rows see. ``jars`` holds the cookies that sessions
    kept from earlier crawls, as ``cookie_jars`` returns them. ``ranges`` fixes how many
    ranges the attempts are cut into; by default Spark chooses.
    """
    jar = F.struct("instance", "session_id", "host").alias("jar")
    cookies = F.transform(
        parsed_cookies(F.col("response_headers"), F.col("ts")),
        lambda c: F.struct(c["pos"].alias("pos"), c["name"].alias("name"), c["value"].alias("value"),
                           c["max_age"].alias("max_age"), F.unix_micros(c["expires_at"]).alias("expires_us")),
    )
    events = attempts.select(
        "rid", "instance", "session_id", F.col("url_host").alias("host"),
        F.unix_micros("ts").alias("ts_us"),
        F.lit(True).alias("is_reader"),
        F.when(F.col("outcome") == "fetched", cookies).alias("cookies"),
    )
    if jars is not None:
        kept = F.struct("pos", "name", "value", "max_age", F.unix_micros("expires_at").alias("expires_us"))
        events = events.unionByName(
            writes_of_jars(jars).select(
                "rid", "instance", "session_id", "host", F.unix_micros("ts").alias("ts_us"),
                F.lit(False).alias("is_reader"), F.array(kept).alias("cookies"),
            )
        )
    ensure_checkpoint_dir(attempts.sparkSession)
    cut = (
        events.select("rid", jar, "ts_us", "is_reader", "cookies")
        .repartitionByRange(*([ranges] if ranges else []), "jar", "ts_us", "rid")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    ordered = (
        cut.unionByName(_cookies_at_start(cut)).repartition("jar", "part").sortWithinPartitions("jar", "part", "ts_us", "rid")
    )
    return ordered.mapInArrow(_jar_scan, "rid string, cookie_header string")


def now_of(ts_table: DataFrame, column: str = "ts") -> Column:
    """Greatest value of a timestamp column (one aggregate), as a literal that no time zone touches."""
    micros = ts_table.agg(F.unix_micros(F.max(column))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))

