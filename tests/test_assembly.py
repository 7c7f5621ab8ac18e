import pytest
from pyspark.sql import functions as F

from conftest import tables
from riskflow.plans import assembly

CASES = [
    (assembly.assemble_dataset, "client_table"),
    (assembly.aggregate_transactions, "transaction_summary"),
    (assembly.enrich_transactions, "enriched_transactions"),
    (assembly.spend_pivot, "category_spend"),
    (assembly.avg_interest_rate, "mean_interest_rate"),
    (assembly.max_tenor, "longest_tenor"),
    (assembly.product_mix, "product_mix"),
    (assembly.fill_defaults, "activity_defaults"),
    (assembly.table_shapes, "table_shapes"),
    (assembly.dataset_checks, "client_table_checks"),
]


def test_checks_pass_and_stop(spark):
    checks = assembly.dataset_checks(spark, tables("0.01"))
    rows = {r["check_name"]: (r["passed"], r["failures"]) for r in checks.collect()}
    assert rows == {"has_client_id": (True, 0), "has_gender": (True, 0),
                    "has_n_transactions": (True, 0), "target_not_null": (True, 0)}
    broken = assembly.build_client_table(spark, tables("0.01")).drop("gender")
    with pytest.raises(ValueError):
        assembly.require_checks(assembly.dataset_checks_of(broken))


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        assembly.assemble_dataset(spark, str(tmp_path))


def test_hand_worked_case(spark):
    # small made-up tables: one client with a repriced product, one with an unknown product
    from riskflow.operators import assemble as asm
    borrowers = spark.createDataFrame(
        [(1, "F", 0), (2, "M", 1), (3, None, 0), (4, "F", 0), (4, "F", 0)],
        "client_id long, gender string, target int").dropDuplicates(["client_id"])
    products = spark.createDataFrame(
        [(10, "card", 0.20, 12), (11, "loan", 0.05, 60), (12, "card", 0.10, 24),
         (12, "loan", 0.30, 36), (13, None, 0.5, 6)],
        "product_id long, category string, interest_rate double, tenor_months int")
    txns = spark.createDataFrame(
        [(100, 1, 10, 100.0, 5), (101, 1, 11, 300.0, 20), (102, 1, 10, None, 2),
         (103, 2, 11, 50.0, 7), (104, 3, 99, 80.0, 1), (105, 5, 12, 10.0, 3),
         (106, None, 10, 1.0, 0), (107, 6, 13, 4.0, 9)],
        "transaction_id long, client_id long, product_id long, amount double, days_since int"
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    activity, present = asm.client_activity(txns, products)
    assert present == ["card", "loan"]
    table = {r["client_id"]: r.asDict() for r in
             asm.assemble_client_table(borrowers, activity, present).collect()}
    assert table[1]["n_transactions"] == 3 and table[1]["total_spent"] == 400.0
    assert table[1]["avg_ticket"] == 200.0 and table[1]["days_since_last"] == 2
    assert table[1]["spent_card"] == 100.0 and table[1]["spent_loan"] == 300.0
    assert abs(table[1]["avg_interest_rate"] - 0.15) < 1e-12 and table[1]["max_tenor"] == 60
    assert table[3]["spent_card"] is None and table[3]["max_tenor"] is None
    assert table[4]["n_transactions"] == 0 and table[4]["days_since_last"] == 999
    mix = {r["client_id"]: r.asDict() for r in asm.product_mix(activity, present).collect()}
    # client 5 bought the product listed twice: its spend counts once per category row
    assert mix[5]["spent_card"] == 10.0 and mix[5]["spent_loan"] == 10.0
    assert abs(mix[5]["avg_interest_rate"] - 0.2) < 1e-12 and mix[5]["max_tenor"] == 36
    # client 6 only has an uncategorised product: no product mix row
    assert 6 not in mix
