"""Reading the landing tables.

Each landing table is a Parquet dataset named ``{name}.parquet`` under one
root folder (a file or a folder of files). Reads are lazy, so Catalyst pushes
filters and column pruning into the scan of every report that uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing tables of the reconciliation.
TABLES = (
    "employers",
    "hr_employees",
    "enrollments",
    "deductions",
    "paychecks",
    "member_bills",
    "member_adjustments",
    "name_crosswalk",
    "account_bills",
    "coverage_sheets",
)

# Landing tables whose rows belong to one month.
MONTHLY_TABLES = ("deductions", "member_bills", "member_adjustments", "account_bills", "coverage_sheets")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landing tables under one root folder.

    Each table is listed and read once per instance; a report that combines
    carriers shares one instance, so every table is scanned from one listing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.root, name)
            return self._read[name]
        raise AttributeError(name)

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables with some of them replaced."""
        out = Tables(self.spark, self.root)
        out._read = self._read | tables
        return out

    def for_period(self, period: dt.date) -> Tables:
        """The tables of one month: scans of monthly tables read only its rows."""
        return self.replaced(**{name: getattr(self, name).where(F.col("period") == F.lit(period)) for name in MONTHLY_TABLES})


def tables_for(spark: SparkSession, root: str | Tables) -> Tables:
    """``root`` as a :class:`Tables`, reusing it when it already is one."""
    return root if isinstance(root, Tables) else Tables(spark, root)
