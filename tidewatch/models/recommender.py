"""Item recommendations based on page view history.

A user's next view is modelled by drawing a category according to their category affinity, then an
item according to its popularity within that category. Affinity is quadratic in the number of items
viewed in a category, which downweights one-off views, and is smoothed with a global prior.
Popularity is the geometric mean of new viewers per hour, which favours steady demand over spikes
from past promotions.

The top unseen items are computed exactly, without a user-item cross join. Items are ranked within
scopes (the ``shelf`` column): one per category and one global. The only candidates are the
top-ranked unseen items in each category the user has viewed and in the global scope.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expm1,
    lit,
    log1p,
    mode,
    row_number,
    when,
)

from tidewatch.analytics.shop import HOURLY_WINDOWS, page_views
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.skew import SkewedKeys, explode_range, salted_join
from tidewatch.operators.timeline import Timeline
from tidewatch.sources.storage import store

NUM_RECOMMENDATIONS = 3
# Weight of the global prior relative to a user's own category affinity.
SMOOTHING = 30.0

_GLOBAL_SCOPE = "all"


class Recommender:
    """A recommender trained on views before a cutoff, which are read once at construction."""

    def __init__(self, actions: DataFrame, cutoff_ms: int) -> None:
        views = page_views(actions, "user_id", "item_id")
        is_history = col("ts_ms") < cutoff_ms
        first_view = F.min("ts_ms").alias("ts_ms"), F.min("category_id").alias(
            "category_id"
        )
        self._viewed = store(
            views.filter(is_history).groupBy("user_id", "item_id").agg(*first_view)
        )
        self._held_out = views.filter(~is_history).select("user_id", "item_id")
        self._items = store(_compute_item_stats(self._viewed))
        self._busy_items = SkewedKeys.of(self._viewed, ["item_id"])

    def personal_offers(self, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return each user's top unseen items: ``user_id``, ``rnk``, ``item_id`` and ``score``."""
        scopes = array(lit(_GLOBAL_SCOPE), col("category_id").cast("string"))
        scoped_items = filter_not_null(
            self._items.withColumn("shelf", explode(scopes)), "shelf"
        )
        scope_totals = scoped_items.groupBy("shelf").agg(
            F.sum("popularity").alias("shelf_total")
        )
        global_total = self._items.agg(F.sum("popularity")).scalar()
        catalog = salted_join(scoped_items, scope_totals, ["shelf"]).select(
            "shelf",
            "item_id",
            (col("popularity") / col("shelf_total")).alias("shelf_share"),
            (col("popularity") / global_total).alias("merit"),
        )
        affinity = when(col("shelf") != _GLOBAL_SCOPE, F.pow("seen", 2)).otherwise(0.0)
        score = affinity * col("shelf_share") + SMOOTHING * col("merit")
        return self._best_unseen(store(catalog), score, top_k)

    def common_offers(self, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return a popularity baseline: each user's unseen items with the most distinct viewers."""
        base_score = col("viewers").cast("double").alias("merit")
        catalog = self._items.select(
            lit(_GLOBAL_SCOPE).alias("shelf"), "item_id", base_score
        )
        return self._best_unseen(catalog, col("merit"), top_k)

    def hit_counts(self, personalized: DataFrame, baseline: DataFrame) -> DataFrame:
        """Count users with a holdout view of a recommended item (``users_hit``), by ``offers``."""
        recommendations = personalized.withColumn("offers", lit("personal")).union(
            baseline.withColumn("offers", lit("common"))
        )
        holdout = self._held_out.distinct().withColumn("hit_user", col("user_id"))
        joined = recommendations.join(holdout, ["user_id", "item_id"], "left")
        return joined.groupBy("offers").agg(
            count_distinct("hit_user").alias("users_hit")
        )

    def _best_unseen(self, catalog: DataFrame, score: Column, top_k: int) -> DataFrame:
        """Return the top unseen items by ``score``, which must increase with ``merit`` per scope.

        If a user has viewed ``seen`` items in a scope, only its first ``seen + top_k`` ranks are
        needed. The candidate set therefore scales with views rather than with users times items.
        """
        rank_keys = ["shelf", "place"]
        ordered = Timeline.of(
            catalog.withColumn("demerit", -col("merit")),
            ["shelf"],
            ["demerit", "item_id"],
        )
        ranked = store(ordered.running_sum(place=lit(1)).rows)
        seen = salted_join(
            self._viewed.select("user_id", "item_id"),
            ranked,
            ["item_id"],
            busy=self._busy_items,
        )
        seen_counts = seen.groupBy("user_id", "shelf").agg(count("*").alias("seen"))
        candidates = explode_range(seen_counts, "place", lit(1), col("seen") + top_k)
        unseen = store(candidates.join(seen, ["user_id", *rank_keys], "left_anti"))
        rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item_id")
        return (
            salted_join(unseen, ranked, rank_keys)
            .groupBy("user_id", "item_id")
            .agg(F.max(score).alias("score"))
            .withColumn("rnk", row_number().over(rank_window))
            .filter(col("rnk") <= top_k)
            .select("user_id", col("rnk").cast("bigint"), "item_id", "score")
        )


def _compute_item_stats(first_views: DataFrame) -> DataFrame:
    """Compute each item's ``viewers``, ``popularity`` and most frequent category."""
    hour_count = HOURLY_WINDOWS.count(first_views).count()
    popularity = expm1(F.sum(log1p("cnt")) / hour_count).alias("popularity")
    hourly = HOURLY_WINDOWS.count(first_views, ["item_id"])
    item_stats = hourly.groupBy("item_id").agg(
        F.sum("cnt").alias("viewers"), popularity
    )
    category = mode("category_id", deterministic=True).alias("category_id")
    return item_stats.join(first_views.groupBy("item_id").agg(category), "item_id")
