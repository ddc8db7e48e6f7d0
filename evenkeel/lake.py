"""Storage locations of the data lake's tables and logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.materialize import new_scratch_path
from evenkeel.sources import storage
from evenkeel.sources.data_folder import table_path
from evenkeel.sources.schemas import CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_validated_table

# Sales table paths, relative to the lake root.
RAW_CUSTOMERS = "raw/customers"
RAW_TRANSACTIONS = "raw/transactions"
BRONZE_SALES = "bronze/transactions_baseline"
SILVER_SALES = "silver/transactions_optimized"
GOLD_REVENUE = "gold/daily_revenue"


@dataclass(frozen=True)
class RawZone:
    """Paths of the two sales input tables. Transactions may be unpartitioned or partitioned by `day`."""

    transactions: str
    customers: str

    @classmethod
    def of_data_folder(cls, data_dir: str) -> "RawZone":
        """Create a `RawZone` pointing to the raw tables in `data_dir`."""
        return cls(
            table_path(data_dir, "raw_transactions"),
            table_path(data_dir, "raw_customers"),
        )

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read transactions and customers, validating each against its declared schema."""
        return read_validated_table(
            spark, self.transactions, TRANSACTIONS_SCHEMA
        ), read_validated_table(spark, self.customers, CUSTOMERS_SCHEMA)


@dataclass(frozen=True)
class Lake:
    """A storage root with `raw`, `bronze`, `silver` and `gold` zones, plus `ops` for logs and reports."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the cluster's shared directory, deleted when the application exits."""
        root = new_scratch_path(spark, "lake")
        filesystem, hadoop_path = storage.resolve_hadoop_path(spark, root)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return cls(root)

    def path(self, relative_path: str) -> str:
        """Return the full path of a table under the lake root."""
        return storage.join(self.root, relative_path)

    def relative(self, full_path: str) -> str:
        """Return `full_path` relative to the lake root. Paths outside the lake are returned unchanged."""
        return full_path.removeprefix(self.path(""))

    @property
    def raw(self) -> RawZone:
        """Paths of the raw input tables."""
        return RawZone(self.path(RAW_TRANSACTIONS), self.path(RAW_CUSTOMERS))

    @property
    def bronze_sales(self) -> str:
        """Path of the baseline job's unpartitioned rollup."""
        return self.path(BRONZE_SALES)

    @property
    def silver_sales(self) -> str:
        """Path of the optimized job's rollup, partitioned by event date."""
        return self.path(SILVER_SALES)

    @property
    def run_log(self) -> str:
        """Path of the CSV log with one row per job run."""
        return self.path("ops/job_runs.csv")

    @property
    def lineage_log(self) -> str:
        """Path of the CSV log with one row per tracked read or write."""
        return self.path("ops/model_lineage.csv")

    @property
    def quality_log(self) -> str:
        """Path of the CSV log of row counts, nulls and key uniqueness for each job's output."""
        return self.path("ops/job_quality.csv")

    @property
    def stale_dates(self) -> str:
        """Path of the list of event dates that were changed by redelivered data and need reprocessing."""
        return self.path("ops/stale_dates.txt")

    @property
    def report(self) -> str:
        """Directory of the runtime report."""
        return self.path("ops/report")

    @property
    def diagnostics(self) -> str:
        """Directory of saved skew diagnostics."""
        return self.path("ops/diagnostics")
