"""Small books built inside the tests. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reservekit.schemas import CLAIM_TRANSACTIONS, CLAIMS_TRUTH

GL = "General Liability"
CREATED = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Six claims valued at 2023-12-31: (claim, line, accident date, visible events, true ultimate).
# Events are (date, type, paid, reserve change); claim 6 is not reported yet.
SIX_CLAIMS = [
    (1, "Auto", date(2021, 2, 1), [
        (date(2021, 3, 10), "OPEN", 0, 1000),
        (date(2021, 9, 1), "PAYMENT", 400, -300),
        (date(2022, 4, 1), "CLOSE", 800, -700),
    ], 1200),
    (2, "Auto", date(2022, 1, 20), [
        (date(2022, 2, 15), "OPEN", 0, 2000),
        (date(2022, 8, 1), "PAYMENT", 500, -400),
        (date(2022, 11, 1), "CLOSE", 1500, -1600),
        (date(2023, 5, 1), "REOPEN", 0, 300),
    ], 2400),
    (3, "Auto", date(2023, 5, 5), [
        (date(2023, 6, 1), "OPEN", 0, 900),
        (date(2023, 10, 1), "PAYMENT", 300, -200),
    ], 1000),
    (4, GL, date(2021, 4, 1), [
        (date(2021, 7, 1), "OPEN", 0, 4000),
        (date(2021, 12, 1), "PAYMENT", 500, -300),
        (date(2022, 6, 1), "PAYMENT", 1500, -900),
        (date(2023, 6, 1), "PAYMENT", 2000, -1800),
    ], 5100),
    (5, GL, date(2022, 8, 1), [
        (date(2022, 10, 1), "OPEN", 0, 3000),
        (date(2023, 7, 1), "PAYMENT", 1000, -500),
    ], 3800),
    (6, GL, date(2023, 11, 20), [], 2500),
]


def six_claim_ledger(spark: SparkSession) -> DataFrame:
    rows = []
    txn = 0
    for claim_id, line, accident, events, _ in SIX_CLAIMS:
        for day, kind, paid, reserve in events:
            txn += 1
            rows.append((txn, claim_id, day, day.year, kind, float(paid), float(reserve), accident.year, line, CREATED))
    return spark.createDataFrame(rows, CLAIM_TRANSACTIONS)


def six_claim_truth(spark: SparkSession) -> DataFrame:
    rows = [
        (claim_id, 100 + claim_id, accident, accident, accident.year, line, bool(events), float(ultimate), CREATED)
        for claim_id, line, accident, events, ultimate in SIX_CLAIMS
    ]
    return spark.createDataFrame(rows, CLAIMS_TRUTH)
