"""Employee benefit bill reconciliation on Spark.

The library loads carrier invoices, payroll deductions, enrollment census and
employee master extracts, matches them by name, SSN or employee number,
judges every bill line against payroll and the census, splits each premium
into employee and employer shares and books balanced general-ledger journals.

Layout:

* ``functions`` -- Column-to-Column helpers: text cleaning, money parsing and
  formatting, and the business rules (verdicts, GL routing, debit/credit).
* ``operators`` -- DataFrame-to-DataFrame building blocks: the extract merge,
  skew-safe joins, statement sectioning, journal legs and roll-ups.
* ``sources`` -- table and workbook readers.
* ``plans`` -- the end-to-end reports, one function per report.
* ``sinks`` -- CSV journals and partitioned report tables.
* ``streaming`` -- incremental invoice audit and payroll landing.
"""

from premium_recon.profiles import LIFE, MEDICAL, VISION, Profile

__all__ = ["LIFE", "MEDICAL", "VISION", "Profile"]
