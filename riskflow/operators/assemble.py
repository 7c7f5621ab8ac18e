"""Client table assembly: transaction aggregates, product mix and the joined client row.

Design
------
The product catalogue is a small dimension whose key may repeat (a repriced product is
listed twice).  Pairing every transaction with every catalogue row of its product would
multiply the largest table.  Instead the catalogue is first folded to one row per
``product_id`` carrying, for that id, the number of catalogue rows per category, the sum
and count of interest rates and the longest tenor.  Each transaction then meets exactly
one summary row, and every pair-level measure is recovered exactly:

* spend of category c over the pairs  = amount x (rows of category c),
* mean rate over the pairs            = sum(rate sums) / sum(rate counts),
* longest tenor over the pairs        = max(longest tenor per product).

So the transaction count, spend, recency and the whole product mix come out of a single
``groupBy('client_id')`` over one pass of the transaction log.  Spend stays in exact
decimal arithmetic until the final cast, which makes it independent of summation order.
Partial (map-side) aggregation collapses a hot client before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.sizing import broadcast_if_small
from riskflow.session import cut_lineage

ACTIVITY_DEFAULTS = {"n_transactions": 0, "total_spent": 0.0, "avg_ticket": 0.0,
                     "days_since_last": 999}

TXN_SUMMARY_COLUMNS = ["n_transactions", "total_spent", "avg_ticket", "days_since_last"]


def enrich_transactions(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Attach category, interest rate and tenor to every transaction.

    A left join: transactions of unknown products (or a null product id) keep null
    product columns; a product listed twice yields two rows.  The catalogue side is
    broadcast after its size is checked.
    """
    dim = products.select("product_id", "category", "interest_rate", "tenor_months")
    return txns.join(broadcast_if_small(dim), "product_id", "left").select(
        *txns.columns, "category", "interest_rate", "tenor_months")


def product_categories(products: DataFrame) -> list[str]:
    """Distinct non-null categories of the catalogue, in name order.

    The catalogue is a bounded dimension table; only its distinct category names (a
    handful) reach the driver, where they become the pivot columns.
    """
    rows = products.where(F.col("category").isNotNull()).select("category").distinct().collect()
    return sorted(r["category"] for r in rows)


def fold_products(products: DataFrame, categories: list[str]) -> DataFrame:
    """One row per product id with per-category row counts, rate sums and longest tenor."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col("category") == F.lit(c)).alias(f"_n_{i}")
             for i, c in enumerate(categories)]
    aggs += [F.count("category").alias("_n_cat"),
             F.sum("interest_rate").alias("_rate_sum"),
             F.count("interest_rate").alias("_rate_n"),
             F.max("tenor_months").alias("_tenor_max")]
    return products.groupBy("product_id").agg(*aggs)


def client_activity(txns: DataFrame, products: DataFrame,
                    categories: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Per-client transaction summary and product mix from one pass over the log.

    Returns ``(activity, present)``: ``activity`` has one row per non-null client id
    with the raw summary (``n_transactions``, ``total_spent``, ``avg_ticket``,
    ``days_since_last``; no defaults), the product mix (``spent_<category>`` for each
    catalogue category, ``avg_interest_rate``, ``max_tenor``), ``_cat_pairs`` (pairs
    with a category) and ``_pairs_<i>`` counts.  ``present`` lists the categories that
    occur in at least one pair with a client.  ``activity`` is checkpointed: it is read
    once for the category check and again by the caller.
    """
    if categories is None:
        categories = product_categories(products)
    folded = broadcast_if_small(fold_products(products, categories))
    tx = txns.where(F.col("client_id").isNotNull()).select(
        "client_id", "product_id", "amount", "days_since")
    paired = tx.join(folded, "product_id", "left")
    aggs = [
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("amount").alias("_spent_dec"),
        F.count("amount").alias("_amount_n"),
        F.min("days_since").alias("days_since_last"),
    ]
    for i, _ in enumerate(categories):
        aggs.append(F.sum(F.col("amount") * F.col(f"_n_{i}")).alias(f"_spent_{i}"))
        aggs.append(F.sum(F.col(f"_n_{i}")).alias(f"_pairs_{i}"))
    aggs += [F.sum("_n_cat").alias("_cat_pairs"),
             F.sum("_rate_sum").alias("_rate_sum"),
             F.sum("_rate_n").alias("_rate_n"),
             F.max("_tenor_max").alias("max_tenor")]
    grouped = paired.groupBy("client_id").agg(*aggs)
    has_cat = F.coalesce(F.col("_cat_pairs"), F.lit(0)) > 0
    cols = [
        "client_id", "n_transactions",
        F.coalesce(F.col("_spent_dec").cast("double"), F.lit(0.0)).alias("total_spent"),
        F.try_divide(F.col("_spent_dec").cast("double"), F.col("_amount_n")).alias("avg_ticket"),
        "days_since_last",
    ]
    for i, c in enumerate(categories):
        cols.append(F.when(has_cat, F.coalesce(F.col(f"_spent_{i}").cast("double"), F.lit(0.0)))
                    .alias(f"spent_{c}"))
        cols.append(F.coalesce(F.col(f"_pairs_{i}"), F.lit(0)).alias(f"_pairs_{i}"))
    cols += [
        F.try_divide(F.col("_rate_sum"), F.col("_rate_n")).alias("avg_interest_rate"),
        "max_tenor",
        F.coalesce(F.col("_cat_pairs"), F.lit(0)).alias("_cat_pairs"),
    ]
    activity = cut_lineage(grouped.select(*cols))
    if categories:
        flags = activity.agg(*[F.max(F.col(f"_pairs_{i}") > 0).alias(f"p{i}")
                               for i in range(len(categories))]).first()
        present = [c for i, c in enumerate(categories) if flags[f"p{i}"]]
    else:
        present = []
    return activity, present


def aggregate_transactions(txns: DataFrame) -> DataFrame:
    """Per-client count, spend, mean ticket and recency; no defaults filled.

    One row per non-null client id (clients absent from borrowers included).
    ``total_spent`` is 0 when every amount is null; ``avg_ticket`` and
    ``days_since_last`` stay null then.
    """
    return (txns.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.sum("amount").alias("_spent"),
                 F.count("amount").alias("_n"),
                 F.min("days_since").alias("days_since_last"))
            .select("client_id", "n_transactions",
                    F.coalesce(F.col("_spent").cast("double"), F.lit(0.0)).alias("total_spent"),
                    F.try_divide(F.col("_spent").cast("double"), F.col("_n")).alias("avg_ticket"),
                    "days_since_last"))


def spend_columns(present: list[str]) -> list[str]:
    return [f"spent_{c}" for c in present]


def product_mix(activity: DataFrame, present: list[str]) -> DataFrame:
    """Clients with categorised spend: spend per category, mean rate, longest tenor."""
    return (activity.where(F.col("_cat_pairs") > 0)
            .select("client_id", *spend_columns(present), "avg_interest_rate", "max_tenor"))


def spend_pivot(activity: DataFrame, present: list[str]) -> DataFrame:
    """Spend per client and category, for clients with at least one categorised pair."""
    return activity.where(F.col("_cat_pairs") > 0).select("client_id", *spend_columns(present))


def fill_activity_defaults(df: DataFrame) -> DataFrame:
    """Borrowers without transactions get zero activity and a 999-day recency."""
    return df.na.fill(ACTIVITY_DEFAULTS)


def assemble_client_table(borrowers: DataFrame, activity: DataFrame,
                          present: list[str]) -> DataFrame:
    """One row per distinct borrower: its columns, activity summary and product mix.

    ``borrowers`` must already be free of repeated rows.  Both sides are partitioned on
    ``client_id`` by their own aggregations, so the join adds no further exchange.
    """
    # rate and tenor describe the product mix: null for clients without categorised spend
    has_cat = F.col("_cat_pairs") > 0
    act = activity.select("client_id", *TXN_SUMMARY_COLUMNS, *spend_columns(present),
                          F.when(has_cat, F.col("avg_interest_rate")).alias("avg_interest_rate"),
                          F.when(has_cat, F.col("max_tenor")).alias("max_tenor"))
    joined = borrowers.join(act, "client_id", "left")
    return fill_activity_defaults(joined).select(
        *borrowers.columns, *TXN_SUMMARY_COLUMNS, *spend_columns(present),
        "avg_interest_rate", "max_tenor")
