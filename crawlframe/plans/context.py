"""Shared inputs of the crawl jobs: tables, validated rules, pools and the routed crawl."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.pools import agent_pool, proxy_pool, usable_lines
from crawlframe.operators.routing import attach_status, prepare_requests, route_prepared
from crawlframe.operators.rules import Rule, load_rules
from crawlframe.session import configure, ensure_checkpoint_dir
from crawlframe.sources.tables import read_table


class Crawl:
    """Lazily loaded inputs of one crawl folder.

    Rules are validated when first needed, before any request is read, and
    a routing job refuses to start if any rule is invalid.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        ensure_checkpoint_dir(self.spark)
        self.data_dir = data_dir
        self._joined: DataFrame | None = None
        self._routed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def known_sessions(self) -> DataFrame:
        """Sessions that exist before the crawl; a run that goes on from an earlier one sets them."""
        return self.table("known_sessions")

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.table("intercept_rules"))

    @cached_property
    def proxies(self) -> DataFrame:
        return proxy_pool(self.table("proxy_lines"), require_non_empty=False)

    @cached_property
    def pool_size(self) -> int:
        return self.proxies.count()

    @cached_property
    def use_proxy(self) -> bool:
        return not usable_lines(self.table("proxy_lines")).isEmpty()

    @cached_property
    def agents(self) -> DataFrame:
        return agent_pool(self.table("agent_pool"))

    def prepared(self, requests: DataFrame | None = None) -> DataFrame:
        """Requests with URL, settings, GID and matched rule (not yet de-duplicated)."""
        rules = self.rules
        reqs = self.table("crawl_requests") if requests is None else requests
        return prepare_requests(reqs, self.table("instance_settings"), self.use_proxy, rules)

    def joined(self, requests: DataFrame | None = None) -> DataFrame:
        """Distinct requests with settings, GID, matched rule and response status, materialized once.

        Routing reads this narrow frame several times (outcome branches, range
        bounds); checkpointing it keeps the per-request work from
        being recomputed and cuts the lineage.
        """
        if requests is None and self._joined is not None:
            return self._joined
        out = attach_status(self.prepared(requests), self.table("crawl_responses")).checkpoint()
        if requests is None:
            self._joined = out
        return out

    def routed(self, requests: DataFrame | None = None, seeds: DataFrame | None = None) -> DataFrame:
        """The routed crawl: one row per distinct request with its outcome."""
        if requests is None and seeds is None:
            if self._routed is None:
                self._routed = route_prepared(self.joined(), self.rules).checkpoint()
            return self._routed
        return route_prepared(self.joined(requests), self.rules, seeds)

    def requests_before(self, cut: str) -> DataFrame:
        return self.table("crawl_requests").where(F.col("ts") < F.lit(cut).cast("timestamp"))

    def requests_from(self, cut: str) -> DataFrame:
        return self.table("crawl_requests").where(F.col("ts") >= F.lit(cut).cast("timestamp"))
