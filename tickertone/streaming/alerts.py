"""Change feeds built by comparing incoming rows with the latest stored state.

Input must arrive in chronological order. Rows older than their key's state are counted and quarantined. State is kept
in a table instead of a state store so that each batch is aggregated before it is compared with the state, which avoids
sending all rows of a hot key through one task. State is committed last and writes are idempotent per batch ID, so each
change is emitted exactly once after a restart at any point.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.scores import mean_score, tone
from tickertone.operators.groups import max_row_per_group, top_n_per_group, with_lag
from tickertone.operators.joins import salted_join
from tickertone.operators.posts import is_pinned
from tickertone.session import (
    materialize,
    materialize_and_measure,
    release_materialized,
)
from tickertone.sources.sinks import merge_into
from tickertone.sources.table import PartitionSpec, Table
from tickertone.sources.warehouse import Warehouse, partition_by_month
from tickertone.streaming.runner import process_available, read_inbox

log = logging.getLogger(__name__)

# Placeholders the forum substitutes for a removed or deleted post body.
REMOVAL_MARKERS = ("[removed]", "[deleted]")

_RUN_KEYS = ["stock", "saved_dt_utc"]
_BY_POST_BUCKET = PartitionSpec("bucket", "pmod(hash(id), 16)")


def track_sentiment_flips(inbox: str, warehouse: Warehouse) -> Table:
    """Emit an alert whenever a run's tone for a stock is the opposite of the previous non-neutral tone.

    A stock's latest run stays open: if more rows arrive for it, its alert is updated or retracted. The state holds
    the posts of that run and of the most recent non-neutral run before it.
    """
    feed = warehouse.table("sentiment_flips", partition_by_month("saved_dt_utc"))
    state_table = warehouse.table("state/sentiment_flips")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in state_table.batches():
            return
        state_df = state_table.read() if state_table.exists() else batch_df.limit(0)
        flagged_df = _quarantine_late_rows(
            _get_max_post_scores(batch_df),
            state_df,
            *_RUN_KEYS,
            warehouse.quarantine("late_scores"),
            batch_id,
        )
        on_time_df = flagged_df.filter("NOT late").drop("late")
        posts_df = _get_max_post_scores(state_df.unionByName(on_time_df))
        runs_df = materialize(_aggregate_run_sentiment(posts_df))
        updated_keys_df = on_time_df.select(_RUN_KEYS).distinct()
        merge_into(
            feed,
            _detect_sentiment_flips(runs_df.filter("tone != 'neutral'")).join(
                updated_keys_df, _RUN_KEYS, "left_semi"
            ),
            merge=lambda existing, new: existing.join(
                updated_keys_df, _RUN_KEYS, "left_anti"
            ).unionByName(new),
            displaced=lambda existing: existing.join(
                updated_keys_df, _RUN_KEYS, "left_semi"
            ),
        )
        is_latest_run = F.col("saved_dt_utc") == F.max("saved_dt_utc").over(
            Window.partitionBy("stock")
        )
        candidate_runs_df = runs_df.withColumn("open", is_latest_run).filter(
            "open OR tone != 'neutral'"
        )
        retained_keys_df = top_n_per_group(
            candidate_runs_df, ["stock"], [F.desc("saved_dt_utc")], 2
        ).select(_RUN_KEYS)
        state_table.replace(
            posts_df.join(retained_keys_df, _RUN_KEYS, "left_semi"), batches=[batch_id]
        )
        release_materialized(flagged_df, runs_df)

    scored_df = read_inbox(warehouse.spark, inbox, schemas.SCORED_POSTS)
    return process_available(
        scored_df.select(*_RUN_KEYS, "post_id", "compound"), feed, process_batch
    )


def track_post_changes(inbox: str, warehouse: Warehouse) -> Table:
    """Append a change record whenever a post's body, author or pinned status differs from its previous fetch.

    The state has one row per post and is hash-partitioned, so each batch reads and rewrites only the affected buckets.
    """
    feed = warehouse.table("post_changes")
    state_table = warehouse.table("state/post_changes", _BY_POST_BUCKET)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in state_table.batches():
            return
        fetches_df = materialize(batch_df.distinct())
        buckets = state_table.partitions_of(fetches_df)
        state_df = (
            state_table.read(buckets) if state_table.exists() else fetches_df.limit(0)
        )
        previous_df = state_df.join(
            fetches_df.select("id").distinct(), "id", "left_semi"
        )
        flagged_df = _quarantine_late_rows(
            fetches_df,
            previous_df,
            "id",
            "fetched_at",
            warehouse.quarantine("late_fetches"),
            batch_id,
        )
        on_time_df = flagged_df.filter("NOT late").drop("late")
        feed.append(
            _detect_post_changes(previous_df.unionByName(on_time_df).distinct()),
            [batch_id],
        )
        state_table.replace(
            max_row_per_group(state_df.unionByName(on_time_df), ["id"], ["fetched_at"]),
            buckets,
            [batch_id],
        )
        release_materialized(fetches_df, flagged_df)

    # Hash the body to avoid shuffling or storing the text.
    state_col = F.struct(
        "fetched_at",
        F.unhex(F.sha2("selftext", 256)).alias("body"),
        F.col("selftext").isin(*REMOVAL_MARKERS).alias("removed"),
        F.col("author.name").isNotNull().alias("has_author"),
        is_pinned().alias("pinned"),
    )
    stream_df = read_inbox(warehouse.spark, inbox, schemas.RAW_POSTS).select(
        "id", "fetched_at", state_col.alias("state")
    )
    return process_available(stream_df, feed, process_batch)


def _quarantine_late_rows(
    batch_df: DataFrame,
    state_df: DataFrame,
    key_col: str,
    time_col: str,
    quarantine: Table,
    batch_id: str,
) -> DataFrame:
    """Quarantine rows older than their key's latest state, and return the materialized batch with a ``late`` flag."""
    latest_times_df = state_df.groupBy(key_col).agg(F.max(time_col).alias("late"))
    joined_df = salted_join(
        batch_df, latest_times_df, [key_col], spread_by=time_col, how="left"
    )
    flagged_df = joined_df.withColumn(
        "late", F.coalesce(F.col(time_col) < F.col("late"), F.lit(False))
    )
    materialized_df, metrics = materialize_and_measure(
        flagged_df, late=F.count_if("late")
    )
    if metrics["late"]:
        quarantine.append(materialized_df.filter("late").drop("late"), [batch_id])
        log.warning(
            "%d rows came out of time order and were set aside in %s",
            metrics["late"],
            quarantine.path,
        )
    return materialized_df


def _get_max_post_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy(*_RUN_KEYS, "post_id").agg(
        F.max("compound").alias("compound")
    )


def _aggregate_run_sentiment(posts_df: DataFrame) -> DataFrame:
    runs_df = posts_df.groupBy(_RUN_KEYS).agg(
        F.count("*").alias("posts"), mean_score("compound").alias("compound")
    )
    return runs_df.withColumn("tone", tone(F.round("compound", 7)))


def _detect_sentiment_flips(runs_df: DataFrame) -> DataFrame:
    previous_run = F.lag(F.struct("tone", "saved_dt_utc")).over(
        Window.partitionBy("stock").orderBy("saved_dt_utc")
    )
    flips_df = runs_df.withColumn("before", previous_run).filter(
        F.col("tone") != F.col("before.tone")
    )
    return flips_df.selectExpr(
        "stock",
        "saved_dt_utc",
        "tone",
        "posts",
        "compound",
        "before.saved_dt_utc AS previous_run",
    )


def _detect_post_changes(fetches_df: DataFrame) -> DataFrame:
    lagged_df = with_lag(
        fetches_df, "id", "fetched_at", F.col("state"), "before"
    ).filter(F.col("before").isNotNull())
    changes_expr = """array_compact(array(
        CASE WHEN state.body IS DISTINCT FROM before.body THEN IF(state.removed, 'removed', 'edited') END,
        CASE WHEN before.has_author AND NOT state.has_author THEN 'author_deleted' END,
        CASE WHEN state.pinned <> before.pinned THEN IF(state.pinned, 'pinned', 'unpinned') END))"""
    return lagged_df.selectExpr(
        "id AS post_id",
        "fetched_at",
        f"explode({changes_expr}) AS change",
        "before.fetched_at AS previous_fetched_at",
    )
