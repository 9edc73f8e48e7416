"""Payment fact table: one row per paid charge event, with buyer, course, billing and card data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.joins import bloom_prefilter
from coursepulse.plans.payments import extract_payments, with_course_and_category
from coursepulse.plans.warehouse.staging import staged
from coursepulse.sources.dated import (
    DATE_KEY,
    DatePartitionedTable,
    collect_distinct_dates,
    later_than,
)
from coursepulse.sources.folders import (
    Folder,
    checkpoint_to_shared_storage,
    create_scratch_folder,
)
from coursepulse.sources.tables import Tables

SCHEMA = """
    payment_id string, date_key date, user_id bigint, course_id bigint, category_id bigint,
    amount bigint, amount_captured bigint, amount_refunded bigint, currency string,
    billing_country string, billing_email string, billing_name string, billing_phone string,
    card_brand string, card_last4 string, card_country string, card_funding string,
    receipt_url string, created_at timestamp, enrol_id bigint, arrived_at timestamp,
    first_run int, last_run int
"""

_PASSTHROUGH_COLUMNS = (
    DATE_KEY,
    "amount_captured",
    "amount_refunded",
    "currency",
    "billing_country",
    "billing_email",
    "billing_name",
    "billing_phone",
    "card_brand",
    "card_last4",
    "card_country",
    "card_funding",
    "receipt_url",
)


def payment_table(folder: Folder) -> DatePartitionedTable:
    return DatePartitionedTable(folder, SCHEMA, ("user_id", "course_id"))


def with_stored_versions(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add each payment's existing version as `stored`, without shuffling the full fact table."""
    version = F.struct(DATE_KEY, "arrived_at", "amount", "first_run", "last_run").alias(
        "stored"
    )
    versions_df = bloom_prefilter(target_df, source_df, ["payment_id"]).select(
        "payment_id", version
    )
    return source_df.join(versions_df, "payment_id", "left")


class PaymentFact:
    """Loads the fact table from staged charges. Rows track the first and last run to write them."""

    def __init__(self, folder: Folder, enrol_methods: DataFrame, courses: DataFrame):
        self.table = payment_table(folder)
        self._lookups = (enrol_methods, courses)

    def rebuild(self, charges: DataFrame, run: int = 1) -> None:
        self.table.overwrite(self._fact_rows(charges, run))

    def merge_newer(self, charges: DataFrame, run: int) -> None:
        """Merge charges created after the high-water mark. Late-arriving charges are skipped."""
        high_water_mark = self.table.high_water_mark("created_at")
        new_charges = (
            charges
            if high_water_mark is None
            else charges.where(later_than("created", high_water_mark))
        )
        self._merge(new_charges, run, supersedes=F.col("stored.last_run") < run)

    def upsert(self, charges: DataFrame, run: int) -> None:
        """Upsert charges regardless of event time, keeping the latest delivery like a full load."""
        is_later = F.struct("arrived_at", "amount") > F.struct(
            "stored.arrived_at", "stored.amount"
        )
        self._merge(charges, run, supersedes=is_later)

    def restate(self) -> None:
        """Recompute course and category keys and overwrite the date partitions that changed."""
        target_df = self.table.read_for_update()
        keys = ("course_id", "category_id")
        previous_df = target_df.withColumn("old_keys", F.struct(*keys)).drop(*keys)
        restated_df = with_course_and_category(previous_df, *self._lookups)
        changed_dates = collect_distinct_dates(
            restated_df.where(F.col("old_keys") != F.struct(*keys))
        )
        self.table.replace_dates(restated_df.select(target_df.columns), changed_dates)

    def _fact_rows(self, charges: DataFrame, run: int) -> DataFrame:
        payments = with_course_and_category(
            extract_payments(charges, *_PASSTHROUGH_COLUMNS), *self._lookups
        )
        return payments.withColumns({"first_run": F.lit(run), "last_run": F.lit(run)})

    def _merge(self, charges: DataFrame, run: int, supersedes: Column) -> None:
        """Atomically overwrite only the date partitions with added, removed or updated payments."""
        if not self.table.folder.exists():
            self.rebuild(charges, run)
            return
        source_df = checkpoint_to_shared_storage(self._fact_rows(charges, run))
        target_df = self.table.read_for_update()
        changes_df = checkpoint_to_shared_storage(
            with_stored_versions(source_df, target_df)
            .where(F.col("stored").isNull() | supersedes)
            .withColumn("first_run", F.coalesce("stored.first_run", "first_run"))
        )
        superseded_df = changes_df.where("stored is not null").select(
            f"stored.{DATE_KEY}", "payment_id"
        )
        changed_dates = collect_distinct_dates(
            changes_df.select(superseded_df.columns).union(superseded_df)
        )
        unchanged_df = target_df.join(
            superseded_df.select("payment_id"), "payment_id", "anti"
        )
        self.table.replace_dates(
            unchanged_df.unionByName(changes_df.drop("stored")), changed_dates
        )


def create_scratch_payment_fact(tables: Tables) -> PaymentFact:
    folder = create_scratch_folder(tables.spark, "fact_payments")
    return PaymentFact(folder, tables.read("enrol_methods"), tables.read("courses"))


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payment fact table from the latest delivery of each paid charge event."""
    tables = Tables(spark, data_dir)
    fact = create_scratch_payment_fact(tables)
    fact.rebuild(staged(tables, "charge_events"))
    return fact.table.read().drop("enrol_id", "arrived_at", "first_run", "last_run")
