"""The loan book: totals worked out by hand, and references that must resolve."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lakeops.operators import loans
from tests.conftest import rows


@pytest.fixture
def book(spark):
    return {
        "user_state": spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "user_id long, country string"),
        "loan_request": spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "loan_request_id long, user_id long"),
        "loan": spark.createDataFrame([(1, 1, 1), (2, 3, 2)], "loan_id long, loan_request_id long, user_id long"),
        "disbursal": spark.createDataFrame([(1, Decimal(100)), (2, Decimal(50))], "loan_id long, amount decimal(18,2)"),
        "payback": spark.createDataFrame(
            [(1, Decimal(10), "GTQ"), (1, Decimal(5), "GTQ"), (2, Decimal(7), "USD")], "loan_id long, amount decimal(18,2), currency string"
        ),
    }


def test_portfolio_per_country(book, tmp_path):
    report = loans.loan_portfolio_report(loans.write_loan_book(book, str(tmp_path)))
    assert rows(report, "pais") == [
        ("A", 2, 3, 2, Decimal(150), Decimal(15), Decimal(0), Decimal(7)), ("B", 1, 0, 0, Decimal(0), Decimal(0), Decimal(0), Decimal(0)),
    ]


def test_unknown_loan_is_an_error(spark, book, tmp_path):
    book["payback"] = spark.createDataFrame([(9, Decimal(1), "GTQ")], "loan_id long, amount decimal(18,2), currency string")
    with pytest.raises(ValueError, match="payback.loan_id"):
        loans.write_loan_book(book, str(tmp_path))
