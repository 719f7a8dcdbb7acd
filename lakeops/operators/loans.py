"""The loan book: users, their loan requests, loans, disbursals and paybacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.sources.files import write_layer

# Table, its column, and the table that holds the key of the same name.
REFERENCES = [
    ("loan_request", "user_id", "user_state"),
    ("loan", "user_id", "user_state"),
    ("loan", "loan_request_id", "loan_request"),
    ("disbursal", "loan_id", "loan"),
    ("payback", "loan_id", "loan"),
]


def write_loan_book(book: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the five tables below ``folder`` and return them read back; a reference that does not
    resolve is an error."""
    for name, table in book.items():
        write_layer(table, f"{folder}/{name}")
    stored = {name: table.sparkSession.read.parquet(f"{folder}/{name}") for name, table in book.items()}
    for table, column, target in REFERENCES:
        if not stored[table].join(stored[target], column, "left_anti").isEmpty():
            raise ValueError(f"{table}.{column} has values that {target} lacks")
    return stored


def loan_portfolio_report(book: dict[str, DataFrame]) -> DataFrame:
    """Lending and repayment per country of the users; paybacks stay apart by currency. Each table is
    summed per loan or user before it is joined."""
    currencies = ("GTQ", "HNL", "USD")
    paid = book["payback"].groupBy("loan_id").agg(*[F.sum(F.when(F.col("currency") == c, F.col("amount"))).alias(c) for c in currencies])
    lent = book["disbursal"].groupBy("loan_id").agg(F.sum("amount").alias("lent"))
    loans = book["loan"].select("loan_id", "user_id").join(lent, "loan_id", "left").join(paid, "loan_id", "left")
    sums = ("lent", *currencies)
    by_user = loans.groupBy("user_id").agg(F.count(F.lit(1)).alias("loans"), *[F.sum(c).alias(c) for c in sums])
    requests = book["loan_request"].groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    users = book["user_state"].select("user_id", "country").join(requests, "user_id", "left").join(by_user, "user_id", "left")

    def total(column: str, kind: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(name)

    return users.groupBy(F.col("country").alias("pais")).agg(
        F.count(F.lit(1)).alias("usuarios"),
        total("requests", "bigint", "solicitudes"),
        total("loans", "bigint", "prestamos"),
        total("lent", "decimal(18,2)", "desembolsado"),
        *[total(c, "decimal(18,2)", f"pagado_{c.lower()}") for c in currencies],
    )
