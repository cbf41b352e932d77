"""Reading delivered CSV files: cells bind by position under the fixed text schema."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake.functions.instants import to_micros, ts_lit
from loanlake.operators.clean import silver_customers, typed_loans
from loanlake.sources.feeds import CUSTOMERS, LOANS, in_window, read_csv_landing


def _write(path: str, text: str, mtime_us: int) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, ns=(mtime_us * 1000, mtime_us * 1000))


def test_loans_bind_by_position(spark, scratch):
    # Made-up deliveries: other header names, a short row and a long row.
    landing = os.path.join(scratch, "transactions")
    os.makedirs(landing)
    _write(os.path.join(landing, "loans_a.csv"),
           "d,c,p,a,cur,ch,rate\n02/01/2024,C1,12,1000.0,USD,WEB,5.0\n03/01/2024,C2,24\n"
           "04/01/2024,C3,36,900,EUR,BRANCH,9.5,extra\n",
           to_micros("2024-01-05 10:00:00"))
    _write(os.path.join(landing, "loans_b.csv"),
           "date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate\n"
           "05/01/2024,C4,12,100.0,USD,WEB,3.0\n",
           to_micros("2024-01-06 10:00:00"))
    lines = read_csv_landing(spark, landing, LOANS)
    rows = {r["customer_id"]: r for r in typed_loans(lines).collect()}
    assert rows["C1"]["loan_amount"] == 1000.0 and rows["C1"]["interest_rate"] == 5.0
    assert rows["C2"]["payment_period"] == 24 and rows["C2"]["loan_amount"] is None
    assert rows["C3"]["interest_rate"] == 9.5 and rows["C3"]["currency_type"] == "EUR"
    assert rows["C4"]["file_name"].endswith("loans_b.csv")
    newer = in_window(lines, ts_lit("2024-01-05 12:00:00"), None)
    assert [r["customerId"] for r in newer.collect()] == ["C4"]


def test_customer_address_with_line_break(spark, scratch):
    # A made-up customer file whose quoted address spans two lines.
    landing = os.path.join(scratch, "customers")
    os.makedirs(landing)
    _write(os.path.join(landing, "customers_a.csv"),
           'customerId,firstName,lastName,phone,email,gender,address,is_active\n'
           'C1,Ana,Lee,555-1,ana@example.com,F,"1 Main St\nSpringfield",true\n'
           'C1,Ana,Lee,555-1,ana@example.com,F,"1 Main St\nSpringfield",true\n',
           to_micros("2024-01-05 10:00:00"))
    lines = read_csv_landing(spark, landing, CUSTOMERS)
    out = silver_customers(lines, F.current_timestamp()).collect()
    assert len(out) == 1 and out[0]["customer_address"] == "1 Main St\nSpringfield"
