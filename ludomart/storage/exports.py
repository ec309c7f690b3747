"""Day-partitioned Parquet exports for external consumers, with support for overwriting any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomart.functions.keys import day_key
from ludomart.operators.skew import rebalance_for_partitioned_write
from ludomart.storage.files import HadoopFileSystem
from ludomart.storage.versions import VersionStore

_DAY_PARTITION_PREFIX = "day_key="


class DailyExport:
    """An export partitioned as `<path>/day_key=YYYY-MM-DD`, where each partition holds only current rows.

    A run stages all its partitions in `<path>.runs`, so a failed write leaves the export unchanged. It then
    swaps them in one at a time and backs up the partitions they replace. Unlike dynamic partition overwrite,
    this also clears a partition that no longer has any rows. If a run is interrupted, rerun the same range.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)
        self._runs = VersionStore(spark, f"{self.path}.runs")

    def exists(self) -> bool:
        return any(self._runs.published())

    def replace_days(
        self, df: DataFrame, day_column: str, start_date: date, end_date: date
    ) -> None:
        """Overwrite the partitions from `start_date` to `end_date` inclusive, leaving all others unchanged."""
        if start_date > end_date:
            raise ValueError(
                f"the range {start_date} to {end_date} ends before it starts"
            )
        day = F.col(day_column)
        in_range_df = df.where(day.between(start_date, end_date)).withColumn(
            "day_key", day_key(day)
        )
        run = self._runs.reserve(f"{start_date}_{end_date}")
        staging_path = f"{run.path}/written"
        backup_path = f"{run.path}/earlier"
        rebalance_for_partitioned_write(in_range_df, ["day_key"]).write.partitionBy(
            "day_key"
        ).parquet(staging_path)

        for folder in (self.path, backup_path):
            self._files.make_folder(folder)
        old_partitions, new_partitions = (
            self._day_folders(folder, start_date, end_date)
            for folder in (self.path, staging_path)
        )
        for partition in sorted(old_partitions | new_partitions):
            if partition in old_partitions:
                self._files.rename(
                    f"{self.path}/{partition}", f"{backup_path}/{partition}"
                )
            if partition in new_partitions:
                self._files.rename(
                    f"{staging_path}/{partition}", f"{self.path}/{partition}"
                )
        self._runs.publish(run, schema=in_range_df.schema.jsonValue())

    def read(self) -> DataFrame:
        """Read the full export. Filter on `day_key` for partition pruning."""
        schema = StructType.fromJson(self._runs.notes(self._runs.newest())["schema"])
        return self.spark.read.schema(schema).parquet(self.path)

    def obsolete_folders(self) -> list[str]:
        """List the folders of earlier runs, including their partition backups, for a retention policy to delete."""
        latest_run = self._runs.newest()
        return [run.path for run in self._runs.all() if run.number < latest_run.number]

    def _day_folders(self, folder: str, start_date: date, end_date: date) -> set[str]:
        return {
            name
            for name in self._files.names(folder)
            if f"{_DAY_PARTITION_PREFIX}{start_date}"
            <= name
            <= f"{_DAY_PARTITION_PREFIX}{end_date}"
        }
