"""Payments still due on current loans, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import parsing
from creditlens.plans import clean, sqltext

TERMS = {"36 months": 36, "60 months": 60}


def cashflow_forecast(book: DataFrame) -> DataFrame:
    """Principal and interest due on current loans in every month after the book's last load.

    Loans repay in equal monthly payments from the month after issue on. Payments are in proportion to the amount
    funded, so loans of one issue month, term and rate share a schedule: they are summed first, and only these
    sums are spread over their months, however many loans there are.
    """
    last_month = book.agg(F.max(parsing.utc_month_start("loaded_at"))).scalar()
    term = F.create_map(*(F.lit(x) for pair in TERMS.items() for x in pair))[F.trim("term")]
    current = clean.parsed_loans(book).select("issue_month", "funded_amnt", "int_rate_clean", "loan_status", term.alias("payments"))
    current = current.where("loan_status = 'Current' and funded_amnt > 0 and int_rate_clean >= 0 and issue_month is not null and payments is not null")
    alike = current.groupBy("issue_month", "payments", "int_rate_clean").agg(F.count("*").alias("loans"), F.sum("funded_amnt").cast("double").alias("funded"))
    due = alike.withColumn("nth", F.explode(F.sequence(F.lit(1), "payments"))).withColumn("due_month", F.expr("add_months(issue_month, nth)"))
    rate = F.col("int_rate_clean").cast("double") / 1200
    growth = F.log1p(rate)  # of the balance in a month, as a logarithm: stays exact for very small rates
    principal = F.when(rate == 0, F.col("funded") / F.col("payments")).otherwise(
        F.col("funded") * rate * F.exp(growth * (F.col("nth") - 1)) / F.expm1(growth * F.col("payments"))
    )
    left = F.when(rate == 0, 0.0).otherwise(  # the balance before the payment
        F.col("funded") * F.expm1(growth * (F.col("payments") - F.col("nth") + 1)) / F.expm1(growth * F.col("payments")) * F.exp(growth * (F.col("nth") - 1))
    )
    later = due.where(F.col("due_month") > last_month).withColumn("principal", principal).withColumn("interest", left * rate)
    return (
        later.groupBy("due_month")
        .agg(F.sum("loans").alias("loans_due"), F.sum("principal").alias("principal_due"), F.sum("interest").alias("interest_due"))
        .orderBy("due_month")
    )


# Reference SQL (DuckDB): every loan's balance followed payment by payment.
CASHFLOW_FORECAST_SQL = f"""
WITH RECURSIVE due AS (
  SELECT issue_month, 0 AS nth, CASE trim(term, ' ') WHEN '36 months' THEN 36 ELSE 60 END AS n, int_rate_clean::DOUBLE / 1200 AS r,
         funded_amnt::DOUBLE AS funded, funded_amnt::DOUBLE AS balance, 0::DOUBLE AS principal, 0::DOUBLE AS interest
  FROM ({sqltext.parsed()})
  WHERE loan_status = 'Current' AND funded_amnt > 0 AND int_rate_clean >= 0 AND issue_month IS NOT NULL AND trim(term, ' ') IN ('36 months', '60 months')
  UNION ALL
  SELECT issue_month, nth + 1, n, r, funded, balance - p, p, balance * r
  FROM (SELECT *, CASE WHEN r = 0 THEN funded / n ELSE funded * r / (1 - pow(1 + r, -n)) - balance * r END AS p FROM due WHERE nth < n))
SELECT (issue_month + to_months(nth::INTEGER))::DATE AS due_month, count(*) AS loans_due, sum(principal) AS principal_due, sum(interest) AS interest_due
FROM due WHERE nth > 0 AND issue_month + to_months(nth::INTEGER) > (SELECT date_trunc('month', max({sqltext.utc('loaded_at')})) FROM loan_book)
GROUP BY ALL"""
