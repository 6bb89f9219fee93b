"""Churn metrics: monthly, rolling, by plan and tier, revenue, first versus re-churn.

Monthly churn in one pass: every clean row emits ``(kind, first, last, account)`` spans
-- the window months it is live at the start of (``A``), the month of a
true cancellation (``C``) and a marker (``E``) that only records that the input is
not empty. An account's distinct months are combined map-side, counted per ``(kind, month)``, and
the at most ``2 * months + 1`` counts are laid onto the month calendar in a
single small row. There is no join against a month table, no nested loop and
no second scan of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions import rates
from churnscope.operators import activity
from churnscope.operators.staging import FLAG

MONTHLY_COLUMNS = ["cohort_month", "active_start", "churned", "churn_rate_pct"]


def _activity_spans(
    rows: DataFrame,
    win: mo.MonthWindow,
    key: str,
    include_paused: bool,
    keyed_marker: bool = False,
) -> DataFrame:
    """``(kind, first, last, k)`` spans of months: live months (A), the churn month (C), and an input marker (E).

    Three branches over the same lazy input. The live branch needs no plan-change
    flag, so its join is pruned away, and its time filter reaches the scan; the
    churn branch filters to cancellations
    ending inside the window first, so Catalyst pushes that filter below the
    plan-change join into the scan and infers the matching range of start times
    on the lookup side -- only the window's cancellations are ever probed.

    The marker records that the input is not empty. With ``keyed_marker`` it
    carries the key, so that it survives a later restriction to customer keys
    only when a customer row exists.
    """
    k = F.col(key).cast("bigint")
    span = lambda kind, first, last, of=k: [F.lit(kind).alias("kind"), first.alias("first"), last.alias("last"), of.alias("k")]
    first, last, live = activity.live_month_range(win, include_paused)
    live_spans = rows.filter(win.may_be_live()).filter(live).select(*span("A", first, last))
    marker_key = k if keyed_marker else F.lit(None).cast("bigint")
    marker = rows.select(*span("E", F.lit(win.first), F.lit(win.first), marker_key))
    marker = marker if keyed_marker else marker.limit(1)
    churn_month = mo.month_index(F.col("ended_at"))
    churn_spans = rows.filter(
        (F.col("status") == F.lit("cancelled")) & F.col("ended_at").isNotNull() & win.contains(F.col("ended_at"))
    ).filter(~F.col(FLAG)).select(*span("C", churn_month, churn_month))
    return live_spans.unionByName(churn_spans).unionByName(marker)


def distinct_count(col: str, sketch_lg_k: int | None = None) -> Column:
    """Exact distinct count, or an HLL sketch estimate when ``sketch_lg_k`` is given.

    The sketch (Apache DataSketches HLL with ``2**sketch_lg_k`` buckets, relative
    standard error about ``0.83 / sqrt(2**lg_k)``) is built per task and merged.
    A task that sees few keys ships a short list of hashes rather than a full
    register array, so partial results stay small however many tasks there are.
    """
    if sketch_lg_k is None:
        return F.countDistinct(col)
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, sketch_lg_k))


def monthly_counts(
    clean: DataFrame,
    win: mo.MonthWindow,
    key: str = "account_id",
    include_paused: bool = False,
    sketch_lg_k: int | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """``(kind, m, n)``: distinct ``key`` values live at month start (A) or churned (C), plus the marker E.

    With ``customers`` (a frame of customer ``account_id`` values), ``clean`` may
    hold the flagged rows of all accounts: months are made distinct first, which
    collapses even a very large account to a few rows per task, and only then
    restricted to customers. The full rows are never shuffled by account.
    A sketch needs no distinct months, so nothing is shuffled by account for it.
    """
    spans = _activity_spans(clean, win, key, include_paused, keyed_marker=customers is not None)
    if sketch_lg_k is None:
        cells = activity.month_sets(spans, ["kind", "k"], since=win.first)
        counted = F.count("k")
    else:
        cells = spans.select("kind", "k", F.explode(F.sequence("first", "last")).alias("_m"))
        counted = F.coalesce(distinct_count("k", sketch_lg_k), F.lit(0))
    if customers is not None:
        cells = cells.join(customers.select(F.col("account_id").cast("bigint").alias("k")), "k", "left_semi")
    if sketch_lg_k is None:
        cells = activity.listed_months(cells, since=win.first)
    month = F.when(F.col("kind") == F.lit("E"), F.lit(-1)).otherwise(F.col("_m"))
    return cells.groupBy("kind", month.alias("m")).agg(F.when(F.col("kind") == F.lit("E"), F.lit(0)).otherwise(counted).cast("bigint").alias("n"))


def _count_of(cells: Column, kind: str) -> Column:
    picked = F.filter(cells, lambda c: (c["kind"] == F.lit(kind)) & (c["m"] == F.col("_m")))
    return F.aggregate(picked, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])


def month_grid(counts: DataFrame, win: mo.MonthWindow) -> DataFrame:
    """``(_m, active, churned)`` for every window month; no rows when the input was empty.

    The counts hold at most ``2 * months + 1`` rows, so they are gathered into one
    small row and exploded over the calendar: the work here is bounded by the
    number of months, not by the data.
    """
    packed = counts.agg(F.collect_list(F.struct("kind", "m", "n")).alias("_cells"))
    nonempty = F.exists(F.col("_cells"), lambda c: c["kind"] == F.lit("E"))
    calendar = F.when(nonempty, F.sequence(F.lit(win.first), F.lit(win.last))).otherwise(F.array().cast("array<int>"))
    return packed.select(F.explode(calendar).alias("_m"), "_cells").select(
        "_m",
        _count_of(F.col("_cells"), "A").alias("active"),
        _count_of(F.col("_cells"), "C").alias("churned"),
    )


def monthly_churn(
    clean: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    *,
    key: str = "account_id",
    include_paused: bool = False,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Accounts live at each month start, accounts truly churned in the month, and the rate.

    ``clean`` needs ``status``, ``started_at``, ``ended_at``, the plan-change flag
    and ``key``. Exact copies of rows cannot change distinct counts, so it need
    not be de-duplicated. With ``customers``, ``clean`` may be the flagged rows of
    all accounts and is restricted to those customers after de-duplication (see
    :func:`monthly_counts`).
    """
    win = mo.window(as_of, months)
    grid = month_grid(monthly_counts(clean, win, key, include_paused, customers=customers), win)
    return grid.select(
        mo.month_start(F.col("_m")).alias("cohort_month"),
        F.col("active").alias("active_start"),
        "churned",
        rates.percent(F.col("churned"), F.col("active")).alias("churn_rate_pct"),
    ).orderBy("cohort_month")


def monthly_churn_rolling(
    clean: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    window_months: int = 3,
    *,
    key: str = "account_id",
    include_paused: bool = False,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Monthly churn plus the trailing mean of the unrounded rate over ``window_months``.

    NULL rates (no live accounts) are skipped; the first months use shorter
    frames and nothing before the window is read. The mean is exact rational
    arithmetic, rounded half away from zero.
    """
    win = mo.window(as_of, months)
    return rolling_churn_of_counts(monthly_counts(clean, win, key, include_paused, customers=customers), win, window_months)


def rolling_churn_of_counts(counts: DataFrame, win: mo.MonthWindow, window_months: int = 3) -> DataFrame:
    """The table of :func:`monthly_churn_rolling` from counts such as those of :func:`monthly_counts`."""
    grid = month_grid(counts, win)
    w = Window.orderBy("_m")
    terms = [(F.col("churned"), F.col("active"))]
    for back in range(1, window_months):
        terms.append((F.lag("churned", back).over(w), F.lag("active", back).over(w)))
    return grid.select(
        mo.month_start(F.col("_m")).alias("cohort_month"),
        F.col("active").alias("active_start"),
        "churned",
        rates.percent(F.col("churned"), F.col("active")).alias("churn_rate_pct"),
        rates.mean_of_ratios(terms).alias("churn_rate_3mo_avg"),
    ).orderBy("cohort_month")


APPROX_LG_K = 16


def approx_monthly_churn(
    clean: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    lg_k: int = APPROX_LG_K,
) -> DataFrame:
    """Monthly churn with sketched distinct counts: no distinct shuffle of accounts.

    Each month's accounts are summarised in an HLL sketch built map-side;
    ``lg_k`` 16 gives a relative standard error near 0.33%, keeping every month
    well inside 2%. Small counts come out exact.
    """
    win = mo.window(as_of, months)
    grid = month_grid(monthly_counts(clean, win, sketch_lg_k=lg_k), win)
    active = F.col("active").cast("double")
    churned = F.col("churned").cast("double")
    return grid.select(
        mo.month_start(F.col("_m")).alias("cohort_month"),
        active.alias("active_start"),
        churned.alias("churned"),
        F.when(active != 0, churned * F.lit(100.0) / active).alias("churn_rate_pct"),
    ).orderBy("cohort_month")


def restrict(df: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Rows of customer accounts only (identity when ``customers`` is None)."""
    if customers is None:
        return df
    return df.join(customers.select("account_id"), "account_id", "left_semi")


def _segment_churn(
    with_plan: DataFrame,
    win: mo.MonthWindow,
    segment: list[str],
    sketch_lg_k: int | None = None,
    customers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Opening accounts and churn per ``(month, segment)``.

    Opening side: the plan snapshot (one row per month and account) counted per
    segment, with its summed price. Churn side: true cancellations in the window,
    attributed to the cancelled row's own plan, with distinct accounts and the
    summed price of every cancelled row (exact copies once). With ``customers``
    the snapshot is restricted after it is aggregated to one row per month and
    account, so full rows are never shuffled by account.
    """
    snap = restrict(activity.plan_snapshot(with_plan, win), customers)
    opening = snap.groupBy(F.col("_m"), *[F.col(f"top.{c}").alias(c) for c in segment]).agg(
        F.count(F.lit(1)).alias("active_start"),
        F.sum("top.price_usd").alias("mrr_at_start"),
    )
    churn_m = mo.month_index(F.col("ended_at"))
    events = (
        with_plan.filter(
            (F.col("status") == F.lit("cancelled")) & F.col("ended_at").isNotNull() & win.contains(F.col("ended_at"))
        )
        .filter(activity.is_true_churn())
        .select("subscription_id", "account_id", "plan_id", "ended_at", churn_m.alias("_m"), *segment, "price_usd")
        .distinct()
    )
    events = restrict(events, customers)
    churn = events.groupBy("_m", *segment).agg(
        F.coalesce(distinct_count("account_id", sketch_lg_k), F.lit(0)).cast("bigint").alias("churned"),
        F.sum("price_usd").alias("churned_mrr"),
    )
    return opening, churn


def _join_segments(opening: DataFrame, churn: DataFrame, segment: list[str]) -> DataFrame:
    cond = opening["_m"] == churn["_m"]
    for c in segment:
        cond = cond & opening[c].eqNullSafe(churn[c])
    return opening.join(churn, cond, "left").select(
        opening["_m"],
        *[opening[c] for c in segment],
        "active_start",
        "mrr_at_start",
        F.coalesce(churn["churned"], F.lit(0).cast("bigint")).alias("churned"),
        churn["churned_mrr"],
    )


def churn_by_plan(
    with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 6, customers: DataFrame | None = None
) -> DataFrame:
    """Account churn per month and (plan name, billing cycle), driven by the plan at month start.

    Churn in a segment without opening accounts is not reported, so segments
    need not add up to monthly churn.
    """
    win = mo.window(as_of, months)
    seg = ["plan_name", "billing_cycle"]
    opening, churn = _segment_churn(with_plan, win, seg, customers=customers)
    return _join_segments(opening, churn, seg).select(
        mo.month_start(F.col("_m")).alias("month"),
        *seg,
        "active_start",
        "churned",
        rates.percent(F.col("churned"), F.col("active_start")).alias("churn_rate_pct"),
    ).orderBy("month", *seg)


def mrr_churn_by_plan(
    with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 6, customers: DataFrame | None = None
) -> DataFrame:
    """By-plan logo churn plus opening MRR, churned MRR and the MRR churn rate.

    Opening MRR sums one snapshot row per account; churned MRR sums every
    cancelled row, so two cancelled seats of one account count twice and the
    rate can exceed 100. Money is summed in exact decimals.
    """
    win = mo.window(as_of, months)
    seg = ["plan_name", "billing_cycle"]
    opening, churn = _segment_churn(with_plan, win, seg, customers=customers)
    joined = _join_segments(opening, churn, seg)
    mrr_start = F.col("mrr_at_start").cast("decimal(20,2)")
    churned_mrr = F.coalesce(F.col("churned_mrr"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        mo.month_start(F.col("_m")).alias("month"),
        *seg,
        "active_start",
        mrr_start.alias("mrr_at_start"),
        "churned",
        churned_mrr.alias("churned_mrr"),
        rates.percent(F.col("churned"), F.col("active_start")).alias("logo_churn_rate_pct"),
        rates.percent(rates.to_units(churned_mrr, 2), rates.to_units(mrr_start, 2)).alias("mrr_churn_rate_pct"),
    ).orderBy("month", *seg)


def churn_by_tier(
    with_plan: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 6,
    label_pattern: str = "MMM yyyy",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Churn per month and plan name across billing cycles, recounted rather than summed."""
    win = mo.window(as_of, months)
    seg = ["plan_name"]
    opening, churn = _segment_churn(with_plan, win, seg, customers=customers)
    return _join_segments(opening, churn, seg).select(
        mo.month_start(F.col("_m")).alias("month_start"),
        mo.month_label(F.col("_m"), label_pattern).alias("month_label"),
        F.col("plan_name").alias("plan"),
        "active_start",
        "churned",
        rates.percent(F.col("churned"), F.col("active_start")).alias("churn_rate"),
    ).orderBy("month_start", "plan")


def approx_churn_by_plan(
    with_plan: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 6,
    lg_k: int = APPROX_LG_K,
    customers: DataFrame | None = None,
) -> DataFrame:
    """By-plan churn with a sketched estimate of churned accounts.

    The opening count comes from the per-account plan snapshot, which is
    already one row per account, so it is exact at no extra cost.
    """
    win = mo.window(as_of, months)
    seg = ["plan_name", "billing_cycle"]
    opening, churn = _segment_churn(with_plan, win, seg, sketch_lg_k=lg_k, customers=customers)
    active = F.col("active_start").cast("double")
    churned = F.col("churned").cast("double")
    return _join_segments(opening, churn, seg).select(
        mo.month_start(F.col("_m")).alias("month"),
        *seg,
        active.alias("active_start"),
        churned.alias("churned"),
        F.when(active != 0, churned * F.lit(100.0) / active).alias("churn_rate_pct"),
    ).orderBy("month", *seg)


def _churn_groups(clean: DataFrame, win: mo.MonthWindow, customers: DataFrame | None) -> DataFrame:
    """``(churn_type, account_id, first_end, last_end)`` of the window's numbered churn events.

    Events are typed over all history, then kept inside the window and reduced
    to one row per type and account before any restriction to customers.
    """
    typed = activity.typed_churn_events(activity.churn_events(clean)).filter(win.contains(F.col("ended_at")))
    per_account = typed.groupBy("churn_type", "account_id").agg(
        F.min("ended_at").alias("first_end"), F.max("ended_at").alias("last_end")
    )
    return restrict(per_account, customers)


def first_vs_rechurn_dates(
    clean: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12, customers: DataFrame | None = None
) -> DataFrame:
    """Accounts churning for the first time versus again in the window, with first and last end.

    Events are numbered over all history first; only then is the window applied.
    One account can be in both groups; an empty group has no row.
    """
    win = mo.window(as_of, months)
    return (
        _churn_groups(clean, win, customers)
        .groupBy("churn_type")
        .agg(
            F.count(F.lit(1)).alias("total_accounts"),
            F.min("first_end").alias("earliest_churn_date"),
            F.max("last_end").alias("latest_churn_date"),
        )
        .orderBy("churn_type")
    )


def first_vs_rechurn_share(
    clean: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12, customers: DataFrame | None = None
) -> DataFrame:
    """Accounts per churn type and each type's share of the summed totals, to one place."""
    win = mo.window(as_of, months)
    groups = _churn_groups(clean, win, customers).groupBy("churn_type").agg(
        F.count(F.lit(1)).alias("total_accounts")
    )
    everything = Window.partitionBy()
    return groups.select(
        "churn_type",
        "total_accounts",
        rates.percent(F.col("total_accounts"), F.sum("total_accounts").over(everything), 1)
        .cast("decimal(20,1)")
        .alias("pct_of_total_churns"),
    ).orderBy("churn_type")


def cancellation_breakdown(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """All-time row counts of clean rows: total, cancelled, plan change, true churn.

    Rows, not accounts, are counted, so exact copies are removed first. True
    churn includes cancelled rows without an end. With ``customers`` the rows of
    all accounts are counted per account and only those sums are restricted.
    """
    cancelled = F.col("status") == F.lit("cancelled")
    counts = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(cancelled).alias("cancelled_rows"),
        F.count_if(cancelled & F.col(FLAG)).alias("plan_change_rows"),
        F.count_if(cancelled & ~F.col(FLAG)).alias("true_churn_rows"),
    ]
    rows = clean.distinct()
    if customers is None:
        return rows.agg(*counts)
    per_account = restrict(rows.groupBy("account_id").agg(*counts), customers)
    return per_account.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["total_rows", "cancelled_rows", "plan_change_rows", "true_churn_rows"]]
    )
