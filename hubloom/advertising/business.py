"""Business vault: satellites computed from business rules on each run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.feeds import ACTIONS, SHOWS, USERS
from hubloom.functions.campaigns import cpc, cpm, ctr, null_to_false
from hubloom.functions.times import instant
from hubloom.operators.rows import union_all
from hubloom.operators.skew import lookup_join
from hubloom.operators.versions import get_latest_versions
from hubloom.sources.increments import EVENT_DAY
from hubloom.vault import Run
from hubloom.vault.deltas import KEY_EXISTS_COL
from hubloom.vault.expressions import key_hash

_CAMPAIGN_DAY_KEY = ["hub_campaign_hk", EVENT_DAY]


def effectivity(run: Run) -> DataFrame:
    """Compute whether each banner-campaign link is effective on the run date.

    A link is effective when the campaign's current version is ``active`` and its date range
    includes the run date. Status is fixed when a version is loaded, so a campaign loaded as a
    draft does not become effective until a new version arrives.
    """
    run_ts = instant(run.load_dts)
    is_effective = (F.col("status") == "active") & run_ts.cast("date").between(
        F.col("start_date"), F.col("end_date")
    )
    campaigns = (
        run.so_far("sat_campaign")
        .groupBy("hub_campaign_hk")
        .agg(F.max_by(is_effective, "load_dts").alias("in_force"))
    )
    links = run.so_far("lnk_banner_campaign").withColumn(
        KEY_EXISTS_COL, F.col("load_dts") < run_ts
    )
    return lookup_join(
        links,
        campaigns,
        ["hub_campaign_hk"],
        how="left",
        lookup_rows=run.row_count("sat_campaign"),
        spread_by="lnk_banner_campaign_hk",
    ).withColumn("is_effective", null_to_false(F.col("in_force")))


def delivery_tally(run: Run, latest_detail: bool = False) -> DataFrame:
    """Compute this run's impression and click deltas per campaign and day.

    Summing the deltas gives any day's totals, which avoids scanning the full impression history.
    Every stored detail row is counted. With ``latest_detail``, each row also retracts the
    impression's previous version, so a redelivered impression counts once.
    """
    details = run.added("sat_show_detail").withColumn("weight", F.lit(1))
    if latest_detail:
        stored = run.comparable(
            "sat_show_detail", details.select("lnk_show_hk", EVENT_DAY)
        )
        redelivered = stored.join(details, "lnk_show_hk", "left_semi")
        superseded = get_latest_versions(redelivered, ["lnk_show_hk"], "load_dts")
        details = details.unionByName(superseded.withColumn("weight", F.lit(-1)))
    deltas = details.groupBy("campaign_id", EVENT_DAY).agg(
        F.expr("sum(weight) AS impressions"),
        F.expr("sum(if(is_clicked, weight, 0)) AS clicks"),
    )
    return deltas.withColumns(
        {
            "hub_campaign_hk": key_hash(deltas, ("campaign_id",)),
            "event_date": F.date_from_unix_date(EVENT_DAY),
        }
    )


def show_metrics(run: Run) -> DataFrame:
    """Attach the daily campaign CPM, CPC and CTR to each impression that has no metrics yet.

    Metrics are computed once, in the first run where both the impression and its campaign's budget
    are available. This covers the run's new impressions and earlier ones whose campaign arrived
    late, in this run, so the stored metrics never need to be read.
    """
    budgets = (
        run.so_far("sat_campaign")
        .groupBy("hub_campaign_hk")
        .agg(
            F.max_by("daily_budget", "load_dts").alias("budget"),
            (F.min("load_dts") == instant(run.load_dts)).alias("just_listed"),
        )
    )
    new_campaigns = budgets.filter("just_listed").select("hub_campaign_hk")
    pending = run.earlier("bsat_campaign_tally").join(
        new_campaigns, "hub_campaign_hk", "left_semi"
    )
    pending_days = pending.agg(F.collect_set(EVENT_DAY)).first()[0]
    new_days = run.event_days(SHOWS.table)
    affected_days = None if new_days is None else {*new_days, *pending_days}

    budget = F.col("budget")
    impressions = F.col("impressions")
    clicks = F.col("clicks")
    daily_metrics = (
        run.so_far("bsat_campaign_tally", affected_days)
        .groupBy(*_CAMPAIGN_DAY_KEY)
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .join(budgets, "hub_campaign_hk")
        .select(
            *_CAMPAIGN_DAY_KEY,
            cpm(budget, impressions).alias("cpm_calculated"),
            cpc(budget, clicks).alias("cpc_calculated"),
            ctr(clicks, impressions).alias("ctr"),
        )
    )
    pending_shows = lookup_join(
        run.earlier("lnk_show", pending_days),
        new_campaigns,
        ["hub_campaign_hk"],
        how="left_semi",
        lookup_rows=run.receipt("sat_campaign").rows,
        spread_by="lnk_show_hk",
    )
    return lookup_join(
        run.added_by_bucket("lnk_show").union(pending_shows),
        daily_metrics,
        _CAMPAIGN_DAY_KEY,
        lookup_rows=run.row_count("bsat_campaign_tally", affected_days),
        spread_by="lnk_show_hk",
    )


def user_presence(run: Run) -> DataFrame:
    """Detect the users created, deleted or restored in this run's full snapshot.

    A run without a user snapshot produces no changes.
    """
    snapshot = run.sources[USERS.table].selectExpr("user_id", "true AS listed")
    history = run.earlier("sat_user_presence").selectExpr(
        "user_id", "load_dts", "change_type != 'deleted' AS was_listed"
    )
    changed_users = (
        union_all([snapshot, history])
        .groupBy("user_id")
        .agg(
            F.expr("count(listed) > 0 AS listed"),
            F.expr("max_by(was_listed, load_dts) AS was"),
        )
        .filter(F.expr("NOT listed <=> was") & F.lit(run.delivers(USERS.table)))
    )
    change_type = F.when(F.isnull("was"), "created").when(F.col("listed"), "restored")
    return changed_users.withColumns(
        {
            "hub_user_hk": key_hash(changed_users, ("user_id",)),
            "change_type": change_type.otherwise("deleted"),
            KEY_EXISTS_COL: F.isnotnull("was"),
        }
    )


def session_actions(run: Run) -> DataFrame:
    """Return the ordered, distinct actions of each session whose action set is new or changed.

    Actions are deduplicated before the window shuffles them by session. Action sets are compared
    using an order-independent hash.
    """
    session_window = Window.partitionBy(*ACTIONS.business_key).orderBy("first_load_id")
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    incoming = (
        run.sources[ACTIONS.table]
        .groupBy(
            *ACTIONS.business_key, EVENT_DAY, F.col("actions").alias("action_type")
        )
        .agg(F.min("load_id").alias("first_load_id"))
        .withColumns(
            {
                "action_no": F.row_number().over(session_window),
                "set_hash": F.bit_xor(F.xxhash64("action_type")).over(full_window),
            }
        )
    )
    stored = (
        run.earlier("sat_session_actions", run.event_days(ACTIONS.table))
        .groupBy(*ACTIONS.business_key)
        .agg(F.max_by("set_hash", "load_dts").alias("stored_hash"))
    )
    changed = incoming.join(stored, list(ACTIONS.business_key), "left").filter(
        "NOT set_hash <=> stored_hash"
    )
    return changed.withColumn(
        "hub_session_hk", key_hash(changed, ("user_id", "session_start"))
    )
