"""The star schema stored as Parquet under one folder.

Parquet tables cannot be merged in place, and Spark refuses to overwrite a
table it is reading. Each dimension is therefore written as a new version
folder and then committed in a small log; readers take the latest committed
version, so a job that dies mid-write leaves the previous version in force.

Each fact write has a folder of its own, sorted by invoice time inside each
file, and only committed folders are read, so a job that dies before its commit
leaves no facts behind. A load without a batch id appends; of the loads with
one batch id only the latest counts, which makes retried and restarted loads
idempotent, also when a batch has become empty. Facts stored before the warehouse was opened (the
seed) form the batch with a null id.

Each fact write logs totals of its own facts, and what it adds to each month is
stored beside it. Validation and the monthly rollup merge these, so a load never
reads the facts of earlier ones.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.operators.quality import merge_totals, total_measures, with_dimension_counts
from tillroll.operators.rollup import MONTH, PARTS_DDL, merge_monthly_parts, monthly_parts
from tillroll.schemas import FACT_COLUMNS
from tillroll.sources.tables import Star

DIMENSIONS = ("dim_customers", "dim_products", "dim_dates")
FACTS = "fact_transactions"
ROLLUP = "mv_monthly_metrics"

PARTS = "monthly_parts"
SEED = "seed_facts"

_TOTALS_DDL = "transaction_count bigint, negative_amounts bigint, total_revenue decimal(22,2), first_invoice timestamp_ntz, last_invoice timestamp_ntz"
_LOG_DDL = f"table_name string, version bigint, committed_at timestamp_ntz, batch_id string, max_id bigint, covers bigint, {_TOTALS_DDL}"


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


@dataclass(frozen=True)
class FactWrite:
    """One write of facts: its version (0 for the seed), batch, largest transaction id and totals."""

    version: int
    batch_id: str | None
    max_id: int | None
    transaction_count: int
    negative_amounts: int
    total_revenue: Decimal | None
    first_invoice: datetime | None
    last_invoice: datetime | None


def _measure(facts: DataFrame, version: int, batch_id: str | None) -> FactWrite:
    row = facts.agg(F.max("transaction_id").alias("max_id"), *total_measures()).first()
    return FactWrite(version, batch_id, **row.asDict())


class Warehouse:
    """Tables of one star schema under `root`, opened on top of seed tables."""

    def __init__(self, spark: SparkSession, root: str, seed: Star, new: bool = False):
        """Open the warehouse under root; new=True for a folder nothing was written to yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self._fact_writes: list[FactWrite] = []
        self._pending: list[dict] = []  # log entries that wait for the next commit
        self._seed: FactWrite | None = None
        self._rolled_up: int | None = None  # fact version that the stored rollup covers
        self._versions = {} if new else self._read_log()

    # -- commit log -------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _read_log(self) -> dict[str, int]:
        try:
            log = self.spark.read.schema(_LOG_DDL).json(self._log_path())
            rows = log.groupBy("table_name").agg(F.max("version").alias("v")).collect()
            writes = log.filter(F.col("table_name").isin(FACTS, SEED)).select(*FactWrite.__dataclass_fields__).collect()
            covered = log.filter(F.col("table_name") == ROLLUP).agg(F.max_by("covers", "version")).first()[0]
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return {}
        self._fact_writes = sorted((FactWrite(**r.asDict()) for r in writes if r["version"]), key=lambda w: w.version)
        self._seed = next((FactWrite(**r.asDict()) for r in writes if not r["version"]), None)
        self._rolled_up = covered
        return {r["table_name"]: int(r["v"]) for r in rows}

    def _commit(self, table: str, version: int, **entry: object) -> None:
        """Log the new version, together with any staged ones, in one log file."""
        entries = [*self._pending, {"table_name": table, "version": version, **entry}]
        now = datetime.now()
        rows = [tuple((e | {"committed_at": now}).get(name) for name in _names(_LOG_DDL)) for e in entries]
        self.spark.createDataFrame(rows, _LOG_DDL).coalesce(1).write.mode("append").json(self._log_path())
        self._pending = []
        self._versions[table] = version

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    # -- tables -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == FACTS:
            return self.facts()
        if name in self._versions:
            return self.spark.read.parquet(self._version_path(name, self._versions[name]))
        seeds = {"dim_customers": self.seed.customers, "dim_products": self.seed.products, "dim_dates": self.seed.dates}
        if name in seeds:
            return seeds[name]
        raise KeyError(f"table {name} has not been written")

    def replace(self, name: str, df: DataFrame, staged: bool = False, covers: int | None = None) -> DataFrame:
        """Write df as the next version of a table and make it current.

        With staged=True the version is current for this warehouse object at
        once but is logged only with the next commit (the next fact write), so
        a batch's dimensions become visible to other readers together; if the
        job dies first, the previous versions stay in force.
        """
        version = self._versions.get(name, 0) + 1
        path = self._version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        if staged:
            self._versions[name] = version
            self._pending.append({"table_name": name, "version": version})
        else:
            self._commit(name, version, covers=covers)
        return self.spark.read.parquet(path)

    def facts(self) -> DataFrame:
        """All facts with their batch_id (null for seed facts and plain appends)."""
        seed = self.seed.facts.select(*FACT_COLUMNS, "created_at", F.lit(None).cast("string").alias("batch_id"))
        if FACTS not in self._versions:
            return seed
        loaded = self.spark.read.schema(seed.schema).parquet(*[self._version_path(FACTS, w.version) for w in self._current_writes()])
        return seed.unionByName(loaded.select(*FACT_COLUMNS, "created_at", "batch_id"))

    def _current_writes(self) -> list[FactWrite]:
        """Writes whose facts count: all plain appends, and the latest of each batch."""
        latest = {w.batch_id: w.version for w in self._fact_writes}
        return [w for w in self._fact_writes if w.batch_id is None or latest[w.batch_id] == w.version]

    def _seed_write(self) -> FactWrite:
        """Totals of the seed facts, measured once and logged with the next commit."""
        if self._seed is None:
            self._seed = _measure(self.seed.facts, 0, None)
            self._pending.append({"table_name": SEED, **asdict(self._seed)})
        return self._seed

    def next_transaction_start(self, batch_id: str | None = None) -> int:
        """Largest transaction id outside the given batch (all facts for a plain append), from the log."""
        others = [w.max_id for w in self._fact_writes if batch_id is None or w.batch_id != batch_id]
        return max([0, *(m for m in [self._seed_write().max_id, *others] if m is not None)])

    def write_facts(self, new_facts: DataFrame, batch_id: str | None = None) -> int:
        """Append facts, or replace the batch's facts when batch_id is given; returns the rows written."""
        version = self._versions.get(FACTS, 0) + 1
        path = self._version_path(FACTS, version)
        out = new_facts.select(*FACT_COLUMNS, "created_at", F.lit(batch_id).cast("string").alias("batch_id"))
        out.sortWithinPartitions("invoice_date").write.mode("overwrite").parquet(path)
        write = _measure(self.spark.read.schema(out.schema).parquet(path), version, batch_id)
        self._commit(FACTS, **asdict(write))
        self._fact_writes.append(write)
        return write.transaction_count

    def validate(self) -> DataFrame:
        """Six measures of the warehouse, from the totals that its writes logged."""
        rows = [tuple(getattr(w, name) for name in _names(_TOTALS_DDL)) for w in [self._seed_write(), *self._current_writes()]]
        return with_dimension_counts(merge_totals(self.spark.createDataFrame(rows, _TOTALS_DDL)), self.table("dim_customers"), self.table("dim_products"))

    def _monthly_parts(self, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(PARTS_DDL).parquet(*[self._version_path(PARTS, v) for v in versions])

    def refresh_monthly(self) -> DataFrame:
        """Bring the stored monthly rollup up to date with all facts.

        The log says which fact version the stored rollup covers. Only writes
        after it are read, also those of a load that died before its refresh:
        what they add to each month is stored, and months that they touch, or
        that lost facts to a repeated batch, are merged anew from the stored
        parts of all writes. The other months stay as they are.
        """
        dates = self.table("dim_dates")
        now, covered = self._versions.get(FACTS, 0), self._rolled_up if ROLLUP in self._versions else None
        current = [0, *(w.version for w in self._current_writes())]
        new = [v for v in current if covered is None or v > covered]
        for version in new:
            facts = self.spark.read.parquet(self._version_path(FACTS, version)) if version else self.seed.facts
            monthly_parts(facts, dates).write.mode("overwrite").parquet(self._version_path(PARTS, version))
        parts = self._monthly_parts(current)
        if covered is None:
            rollup = merge_monthly_parts(parts)
        else:
            repeated = {w.batch_id for w in self._fact_writes if w.version > covered} - {None}
            changed = new + [w.version for w in self._fact_writes if w.version <= covered and w.batch_id in repeated]
            if not changed:
                return self.table(ROLLUP)
            touched = self._monthly_parts(changed).select(F.struct(*MONTH).alias("touched")).distinct()
            is_touched = F.struct(*MONTH) == F.col("touched")  # nulls inside structs compare equal
            fresh = merge_monthly_parts(parts.join(touched, is_touched, "left_semi"))
            rollup = self.table(ROLLUP).join(touched, is_touched, "left_anti").unionByName(fresh)
        stored = self.replace(ROLLUP, rollup, covers=now)
        self._rolled_up = now
        return stored

    def star(self) -> Star:
        return Star(
            customers=self.table("dim_customers"),
            products=self.table("dim_products"),
            dates=self.table("dim_dates"),
            facts=self.facts(),
            product_categories=self.seed.product_categories,
            categories=self.seed.categories,
        )


#: Bits of the day that are interleaved with as many of the key: 1,024 days, after which the pattern repeats.
_LAYOUT_BITS = 10


def _layout_order(time: Column, key: Column) -> Column:
    """A number whose ranges are narrow in time and in the key's hash (Z-order)."""
    day, part = F.unix_date(F.to_date(time)), F.pmod(F.xxhash64(key), F.lit(1 << _LAYOUT_BITS))
    order = F.shiftleft(F.shiftright(day, _LAYOUT_BITS).cast("bigint"), 2 * _LAYOUT_BITS)
    for bit in range(_LAYOUT_BITS):
        order = order.bitwiseOR(F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), 2 * bit + 1))
        order = order.bitwiseOR(F.shiftleft(F.shiftright(day, bit).bitwiseAND(1).cast("bigint"), 2 * bit))
    return order


def write_clustered(facts: DataFrame, path: str, year_column: str = "invoice_year", key: str = "product_id", slices: int | None = None) -> DataFrame:
    """Store facts so that filters on time and on one key skip data.

    Rows are dealt to files in Z-order of invoice day and a hash of the key, so a
    file covers a stretch of time and a share of the keys; even a key with a
    large part of the rows is spread over time. Year folders prune whole years.
    Rows are sorted by invoice time inside each file, so the statistics of row
    groups skip other times, and Bloom filters on the key skip files and row
    groups without it.
    """
    n = slices or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = facts.withColumn(year_column, F.year("invoice_date"))
    laid_out = keyed.repartitionByRange(n, _layout_order(F.col("invoice_date"), F.col(key))).sortWithinPartitions(year_column, "invoice_date")
    laid_out.write.mode("overwrite").partitionBy(year_column).option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)
    return facts.sparkSession.read.parquet(path)


# Column types of the four warehouse tables.
CUSTOMERS_DDL = (
    "customer_id bigint, country string, first_purchase_date date, last_purchase_date date, "
    "total_orders int, lifetime_value decimal(12,2), created_at timestamp_ntz, updated_at timestamp_ntz"
)
PRODUCTS_DDL = "product_id bigint, stock_code string, description string, unit_price decimal(10,2), created_at timestamp_ntz"
DATES_DDL = (
    "date_id bigint, full_date date, year int, quarter int, month int, month_name string, week int, "
    "day_of_month int, day_of_week int, day_name string, is_weekend boolean, created_at timestamp_ntz"
)
FACTS_DDL = (
    "transaction_id bigint, invoice_no string, customer_id bigint, product_id bigint, date_id bigint, "
    "invoice_date timestamp_ntz, quantity int, unit_price decimal(10,2), total_amount decimal(12,2), created_at timestamp_ntz"
)


def empty_star(spark: SparkSession, categories: DataFrame | None = None, product_categories: DataFrame | None = None) -> Star:
    """A warehouse with no rows, to start loading from nothing."""
    def empty(ddl: str) -> DataFrame:
        return spark.createDataFrame([], ddl)

    return Star(
        customers=empty(CUSTOMERS_DDL),
        products=empty(PRODUCTS_DDL),
        dates=empty(DATES_DDL),
        facts=empty(FACTS_DDL),
        product_categories=product_categories,
        categories=categories,
    )
