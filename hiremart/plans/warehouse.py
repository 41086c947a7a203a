"""Storage layout and partitioning of the warehouse tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import trunc

from hiremart.functions.times import utc_date
from hiremart.plans.history import HISTORY_SCHEMA
from hiremart.scratch import new_folder
from hiremart.sources.inputs import SCHEMAS
from hiremart.sources.landing import BundleFolder, ingest_date_partitioning
from hiremart.sources.tables import Partitioning, Table

RULE_TABLES = ("skill_lookup", "skill_exclusions")
MARTS = ("dim_employer", "dim_location", "dim_skills", "skill_bridge", "snapshot_fact")


class Warehouse:
    """Access to the tables under `root`, which defaults to a new folder in the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "warehouse")

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        schema: str | None = None,
    ) -> Table:
        """Return the table at the given path relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", partitioning, schema)

    @property
    def landing(self) -> BundleFolder:
        """Landing folder for repaired responses with ingest metadata."""
        return BundleFolder(self.spark, f"{self.root}/landing")

    @property
    def landed_keys(self) -> Table:
        """Log of landed object keys and the runs that wrote them."""
        return self.table("raw/landed_keys", ingest_date_partitioning("object_key"))

    @property
    def raw(self) -> Table:
        """Append-only table of all loaded documents."""
        return self.table(
            "raw/raw_jobs", ingest_date_partitioning("filename"), SCHEMAS["raw_jobs"]
        )

    @property
    def unreadable_files(self) -> Table:
        """Quarantine table for landed files that contain neither a JSON object nor an array."""
        return self.table("set_aside/files", ingest_date_partitioning("filename"))

    @property
    def incomplete_sightings(self) -> Table:
        """Sightings from merged files that are missing a required field. They are still included in the history."""
        return self.table(
            "quality/incomplete_sightings", ingest_date_partitioning("file_name")
        )

    @property
    def merged_files(self) -> Table:
        """Log of the raw table's source files whose jobs have been merged into the history."""
        return self.table("intermediate/merged_files")

    @property
    def history(self) -> Table:
        """Scrape history table. The key includes the scrape timestamp, so rows never move between partitions."""
        by_scrape_date = Partitioning("scrape_date", utc_date("scraped_at"))
        return self.table(
            "intermediate/posting_history", by_scrape_date, HISTORY_SCHEMA
        )

    @property
    def quality_report(self) -> Table:
        """Data quality check results from the latest build."""
        return self.table("quality/report")

    def mart(self, name: str) -> Table:
        """Return one of the tables in `MARTS`.

        The fact table is partitioned by each posting's last-seen month to avoid rewriting closed postings.
        """
        by_last_seen = Partitioning(
            "last_seen_month", trunc("last_seen_date", "month"), few=True
        )
        return self.table(
            f"marts/{name}", by_last_seen if name == "snapshot_fact" else None
        )

    def report(self, name: str) -> Table:
        """Return the table for a published report."""
        return self.table(f"reports/{name}")

    def opened_files(self, target: str) -> Table:
        """Return the log of landing files already ingested into `target`, which its later loads can skip."""
        return self.table(f"opened_files/{target}", ingest_date_partitioning("file"))

    def rules(self, name: str) -> Table:
        """Return one of the tables in `RULE_TABLES`."""
        return self.table(f"rules/{name}")

    def set_aside(self, name: str) -> Table:
        """Return a quarantine table, which stores a step's rejected input with the rejection reason."""
        return self.table(f"set_aside/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside its tables because they must stay in sync."""
        return f"{self.root}/checkpoints/{stream_name}"

    def register_views(self) -> None:
        """Register the history and the marts as temporary views for `spark.sql`."""
        self.history.read().createOrReplaceTempView("posting_history")
        for name in MARTS:
            self.mart(name).read().createOrReplaceTempView(name)
