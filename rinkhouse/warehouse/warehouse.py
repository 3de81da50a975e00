"""A warehouse of tables stored under one root location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from rinkhouse.functions.documents import encode
from rinkhouse.schema import FACT_QUARANTINES, TABLES, Field, TableSpec
from rinkhouse.session import configure
from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.scratch import new_scratch_location
from rinkhouse.warehouse import catalog
from rinkhouse.warehouse.table import BASE, Table, TableVersion

QUARANTINE = TableSpec(
    "quarantine", (Field("reason", "string"), Field("record", "string"))
)

_NAMESPACE_MARKER_PREFIX = "_namespace-"


class Warehouse:
    """Provides access to the nine core tables, their quarantine tables and derived datasets."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self._folder = SharedFolder(spark, location)
        self.location = self._folder.absolute()

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_location(spark, "warehouse"))

    @classmethod
    def branch(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Shallow-clone the named tables into a new warehouse, without copying or modifying `data_dir`."""
        source_warehouse = cls(spark, data_dir)
        warehouse = cls.empty(spark)
        for name in table_names:
            source_table = source_warehouse.table(name)
            external_version = TableVersion(
                folders={BASE: f"{source_table.location}.parquet"}
            )
            warehouse.table(name).create(
                source_table.version() if source_table.exists() else external_version
            )
        return warehouse

    def publish(self, namespace: str) -> None:
        """Register the nine core tables in the SQL catalog, parents first. Later commits are visible immediately."""
        for table in map(self.table, TABLES):
            # Catalog locations must be folders, so copy an attached single file into the table first.
            base_path = table.version().folders.get(BASE)
            if base_path and SharedFolder(self.spark, base_path).is_file():
                table.write(table.read(only=[BASE]), lit(BASE))
            catalog.publish(table, namespace)
        if not self._folder.has(_NAMESPACE_MARKER_PREFIX + namespace):
            self._folder.create_text(_NAMESPACE_MARKER_PREFIX + namespace, "")

    def _republish(self, table: Table) -> None:
        for marker in self._folder.names(f"{_NAMESPACE_MARKER_PREFIX}*"):
            catalog.publish(table, marker.removeprefix(_NAMESPACE_MARKER_PREFIX))

    def table(self, spec: str | TableSpec) -> Table:
        """Return a schema-defined table by name, or any table by its spec."""
        spec = (TABLES | FACT_QUARANTINES)[spec] if isinstance(spec, str) else spec
        return Table(
            self.spark,
            spec,
            f"{self.location}/{spec.name}",
            self._republish if spec.name in TABLES else None,
        )

    def read(self, spec: str | TableSpec, *lineage_cols: str) -> DataFrame:
        """Read a table's declared columns, followed by the requested lineage columns."""
        table = self.table(spec)
        return table.read().select(*table.spec.columns, *lineage_cols)

    def quarantine(self, table_name: str) -> Table:
        """Return the quarantine table for `table_name`, which stores rejected rows as JSON with a reason."""
        return Table(self.spark, QUARANTINE, f"{self.location}/quarantine/{table_name}")

    def refuse(self, table_name: str, df: DataFrame, batch: str) -> None:
        """Deduplicate and quarantine the batch's rows that have a non-null `reason`."""
        record = struct(*(column for column in df.columns if column != "reason"))
        rejected_df = df.filter("reason IS NOT NULL").select(
            "reason", encode(record).alias("record")
        )
        self.quarantine(table_name).write(rejected_df.distinct(), batch)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a derived dataset, overwriting its previous contents, and read it back."""
        spec = TableSpec.derived(name, **dict(df.dtypes))
        self.table(spec).replace(df)
        return self.read(spec)


def save_dataset(name: str, df: DataFrame) -> DataFrame:
    """Save a derived dataset as a table in a new warehouse and read it back."""
    return Warehouse.empty(df.sparkSession).save(name, df)
