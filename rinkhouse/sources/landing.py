"""Landing zones that stage fetched rows, so that a load can be rerun without refetching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkhouse.session import configure

# Preserve microsecond precision, and fail on malformed lines instead of parsing them as nulls.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class LandingZone:
    """An append-only folder of Parquet or JSON Lines files with an explicit schema."""

    spark: SparkSession
    location: str
    schema: StructType | str
    format: str = "parquet"

    @property
    def _options(self) -> dict[str, str]:
        return _JSON_OPTIONS if self.format == "json" else {}

    def deliver(self, rows: DataFrame) -> None:
        """Append the rows as new files."""
        rows.write.options(**self._options).save(self.location, self.format, "append")

    def read(self) -> DataFrame:
        """Read all files currently in the landing zone."""
        return configure(self.spark).read.load(
            self.location, self.format, self.schema, **self._options
        )

    def stream(self, max_bytes_per_batch: int = 8 * 2**30) -> DataFrame:
        """Stream files as they arrive, processing any backlog in size-limited micro-batches."""
        reader = configure(self.spark).readStream.options(
            maxBytesPerTrigger=max_bytes_per_batch, recursiveFileLookup=True
        )
        return reader.load(self.location, self.format, self.schema, **self._options)
