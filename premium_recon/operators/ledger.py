"""Control totals, balance messages, bill-audit footers and journal roll-ups.

All of these are aggregations over audited bill lines per invoice
(``employer_id``, ``period``). Journals are built in one pass: every line
emits its EE leg, its ER leg and its share of the offset credit through one
generator, and a single grouped sum (with map-side partial aggregation, which
also absorbs the one hot EE account) books them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_recon.functions.rules import debit_credit
from premium_recon.functions.text import MONEY, money_sum, money_text, posting_date_text

INVOICE = ("employer_id", "period")

JOURNAL_COLUMNS = (
    "employer_id",
    "period",
    "account",
    "date",
    "type",
    "amount",
    "journal",
    "reference",
)


def occurrences(lines: DataFrame) -> Column:
    """How often each line occurs: its ``copies`` if lines are counted, else once."""
    return F.col("copies") if "copies" in lines.columns else F.lit(1)


def share_totals(lines: DataFrame, by: Sequence[str] = INVOICE) -> DataFrame:
    """Per invoice: the billed total and the EE plus ER shares."""
    total = lambda c: money_sum(F.col(c) * occurrences(lines))
    return lines.groupBy(*by).agg(
        total("cost").alias("bill_total"), (total("ee_cost") + total("er_cost")).cast(MONEY).alias("share_total")
    )


def balance_message(bill_total: Column, share_total: Column) -> Column:
    """``In Balance, Bill = $T`` or ``Out of balance by $D`` (D = bill - shares)."""
    return F.when(
        bill_total == share_total, F.concat(F.lit("In Balance, Bill = $"), money_text(bill_total))
    ).otherwise(F.concat(F.lit("Out of balance by $"), money_text(bill_total - share_total)))


def balance_check(lines: DataFrame, by: Sequence[str] = INVOICE) -> DataFrame:
    """Per invoice: totals and the balance message. An imbalance is only reported."""
    totals = share_totals(lines, by)
    return totals.select(
        *by, "bill_total", "share_total", balance_message(F.col("bill_total"), F.col("share_total")).alias("balance")
    )


def audit_footers(lines: DataFrame, columns: Sequence[str], by: Sequence[str] = INVOICE) -> DataFrame:
    """One footer row per invoice carrying its control totals in audit/comments.

    The footer has every column of ``columns``; those other than the invoice
    keys, ``audit`` and ``comments`` are null.
    """
    totals = share_totals(lines, by)
    values = {
        "audit": F.concat(F.lit("Cost(Bill) Total = $"), money_text(F.col("bill_total"))),
        "comments": F.concat(F.lit("GL Total = $"), money_text(F.col("share_total"))),
    }
    types = dict(lines.select(*[c for c in columns if c not in values and c not in by]).dtypes)
    cols = []
    for c in columns:
        if c in by:
            cols.append(F.col(c))
        elif c in values:
            cols.append(values[c].alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return totals.select(*cols)


def posting_text(period: Column, posting_date: dt.date | None) -> Column:
    """The posting date of a journal row: the given one, or the last day of its month."""
    if posting_date is None:
        return posting_date_text(F.last_day(period))
    return posting_date_text(F.lit(posting_date))


def journal_legs(lines: DataFrame, ee_account: Column, er_account: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The EE and ER leg of every line: account, type and absolute amount.

    A missing share counts as 0; a leg's type is ``D`` above 0, else ``C``.
    """
    ee = F.coalesce(F.col("ee_cost"), F.lit(0).cast(MONEY))
    er = F.coalesce(F.col("er_cost"), F.lit(0).cast(MONEY))
    legs = F.array(
        F.struct(F.lit("EE").alias("leg"), ee_account.alias("account"), ee.alias("signed")),
        F.struct(F.lit("ER").alias("leg"), er_account.alias("account"), er.alias("signed")),
    )
    out = lines.select(*INVOICE, *keep, F.inline(legs))
    return out.select(
        *INVOICE,
        *keep,
        "leg",
        "account",
        debit_credit(F.col("signed")).alias("type"),
        F.abs(F.col("signed")).cast(MONEY).alias("amount"),
    )


def journal(
    lines: DataFrame,
    ee_account: Column,
    er_account: Column,
    offset_account: str,
    label: str,
    keep_zero_rows: bool = True,
    posting_date: dt.date | None = None,
) -> DataFrame:
    """Balanced journal per invoice: summed legs plus the offset credit.

    Legs are summed by account and type, debits and credits not netted. The
    offset credit carries the signed bill total, even when negative, and sorts
    after the accounts. ``keep_zero_rows=False`` drops rows summing to 0.00,
    the offset included.
    """
    ee = F.coalesce(F.col("ee_cost"), F.lit(0).cast(MONEY))
    er = F.coalesce(F.col("er_cost"), F.lit(0).cast(MONEY))
    cost = F.coalesce(F.col("cost"), F.lit(0).cast(MONEY))
    legs = F.array(
        F.struct(F.lit(0).alias("offset"), ee_account.alias("account"), debit_credit(ee).alias("type"), F.abs(ee).alias("amount")),
        F.struct(F.lit(0).alias("offset"), er_account.alias("account"), debit_credit(er).alias("type"), F.abs(er).alias("amount")),
        F.struct(F.lit(1).alias("offset"), F.lit(offset_account).alias("account"), F.lit("C").alias("type"), cost.alias("amount")),
    )
    booked = (
        lines.select(*INVOICE, occurrences(lines).alias("copies"), F.inline(legs))
        .groupBy(*INVOICE, "offset", "account", "type")
        .agg(F.sum(F.col("amount") * F.col("copies")).cast(MONEY).alias("amount"))
    )
    if not keep_zero_rows:
        booked = booked.where(F.col("amount") != 0)
    return booked.select(
        *INVOICE,
        "account",
        posting_text(F.col("period"), posting_date).alias("date"),
        "type",
        "amount",
        F.lit("JE").alias("journal"),
        F.concat(F.lit(label + " "), F.date_format(F.col("period"), "MM-yyyy")).alias("reference"),
        "offset",
    )


def order_journal(journal_rows: DataFrame) -> DataFrame:
    """Accounts in order, the offset row last, per invoice."""
    return journal_rows.orderBy(*INVOICE, "offset", "account", "type").select(*JOURNAL_COLUMNS)
