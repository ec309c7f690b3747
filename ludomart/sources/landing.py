"""Landing zone for API responses, stored as JSON Lines and partitioned by quality, entity and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES
from ludomart.operators.skew import rebalance_for_partitioned_write
from ludomart.sources.inputs import SCHEMAS
from ludomart.sources.pages import PAGE_KEY, parse_pages
from ludomart.storage.files import HadoopFileSystem

GOOD, BAD = "good", "bad"

_PARTITION_COLUMNS = ["quality", "entity", "folder_day"]
_SCHEMA = SCHEMAS["game_pages"] + ", quality string, entity string, folder_day date"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_pages(pages: DataFrame, path: str) -> None:
    """Append pages that are not yet in the landing zone, leaving response bodies unchanged.

    Game pages are partitioned by release date and lookup pages by fetch date.
    Invalid responses are quarantined in `quality=bad`, where they can be inspected without a full scan.
    """
    spark = pages.sparkSession
    if HadoopFileSystem(spark, path).exists(path):
        pages = pages.join(
            scan_pages(spark, path).select(*PAGE_KEY).distinct(),
            list(PAGE_KEY),
            "left_anti",
        )
    dated_pages = pages.withColumn(
        "folder_day", F.coalesce("release_day", F.col("fetched_at").cast("date"))
    )
    classified_pages = parse_pages(
        rebalance_for_partitioned_write(dated_pages, ["entity", "folder_day"])
    ).select(
        *dated_pages.columns,
        F.when(F.col("is_good"), GOOD).otherwise(BAD).alias("quality"),
    )
    classified_pages.write.mode("append").partitionBy(*_PARTITION_COLUMNS).option(
        "timestampNTZFormat", _TIME_FORMAT
    ).json(path)


def scan_pages(
    spark: SparkSession,
    path: str,
    entity: str | None = None,
    day: date | None = None,
    quality: str | None = None,
) -> DataFrame:
    """Read landed pages, pruning partitions by `entity`, `day` and `quality` when given.

    A corrupt file fails the scan; a malformed response inside a valid file is just a bad page.
    """
    fs = HadoopFileSystem(spark, path)
    day_suffix = f"/folder_day={day}" if day else ""
    candidate_paths = [
        f"{path}/quality={quality_value}/entity={entity_name}{day_suffix}"
        for quality_value in ([quality] if quality else [GOOD, BAD])
        for entity_name in (
            [entity] if entity else [known_entity.name for known_entity in ENTITIES]
        )
    ]
    # Explicit paths avoid listing the other partitions. If none exists, the filters below yield no rows.
    read_paths = list(filter(fs.exists, candidate_paths)) or [path]
    reader = spark.read.schema(_SCHEMA).options(
        basePath=path, mode="FAILFAST", timestampNTZFormat=_TIME_FORMAT
    )
    pages = reader.json(read_paths)
    for column, filter_value in zip(_PARTITION_COLUMNS, (quality, entity, day)):
        if filter_value is not None:
            pages = pages.where(F.col(column) == filter_value)
    return pages
