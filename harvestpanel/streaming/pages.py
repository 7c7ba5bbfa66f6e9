"""Weather pages as a stream: keyed readings and an incrementally kept panel.

Pages land as Parquet files in a folder, in the order they were fetched.
Structured Streaming picks up new files, and ``foreachBatch`` merges each
micro-batch into the run's tables:

- ``readings``: the latest reading per key, split by location and decade.
  Nothing is dropped for arriving late: a re-fetch days later simply has a
  later ``fetched_at`` and wins.
- ``quarantine``: pages whose body is not a complete JSON object.
- ``location_year``: per location and year, sums and counts of TAVG and
  PRCP, recomputed only for the (location, year) pairs a batch touched,
  from the partitions of ``readings`` that hold them.
- ``weather_panel``: a new version after every batch.

Progress lives in the query's checkpoint. Parts are written under the
micro-batch id and a committed part is never written again, so a batch
that is replayed after a stop changes nothing and no page is lost or
counted twice. Small parts are merged as they add up, so a batch costs the
same however many came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.operators import weather as W
from harvestpanel.sources.schemas import READING_PAGES_SCHEMA, WEATHER_PANEL_SCHEMA
from harvestpanel.sources.merged import MergedTable
from harvestpanel.sources.storage import TableStore

READINGS_COLUMNS = [
    "location_code",
    "station",
    "date",
    "datatype",
    "attributes",
    "value",
    "page_id",
    "fetched_at",
]
SUM_COLUMNS = ["tavg_sum", "tavg_n", "prcp_sum", "prcp_n"]

#: Readings lie in folders by decade and by a hash of their location.
LOCATION_SLOTS = 16
#: In place of a decade: the folders of pages whose body is not a complete JSON object.
REJECTED = -2
_PAGE = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in READING_PAGES_SCHEMA)
_READINGS = (
    "location_code string, station string, date timestamp_ntz, datatype string, attributes string, value double, "
    f"page_id long, fetched_at timestamp, page struct<{_PAGE}>, decade int, slot int"
)
_SUMS = "location_code string, year int, tavg_sum double, tavg_n long, prcp_sum double, prcp_n long, batch long"


def page_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of the page files landing in ``landing``.

    ``landing`` may be a glob such as ``.../*/*.parquet``; files are taken
    oldest first, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(READING_PAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _with_slot(readings: DataFrame) -> DataFrame:
    """Add the folder of each reading; all readings of a key share one."""
    return readings.withColumns(
        {
            "decade": F.coalesce(F.floor(F.year("date") / 10), F.lit(-1)).cast("int"),
            "slot": F.pmod(F.xxhash64("location_code"), F.lit(LOCATION_SLOTS)).cast("int"),
        }
    )


def readings_table(store: TableStore) -> MergedTable:
    newest = lambda rows: _with_slot(W.latest_readings(rows.where(F.col("decade") != REJECTED)))
    return MergedTable(store, "readings", _READINGS, newest, ["decade", "slot"])


def _newest_sums(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("location_code", "year").agg(F.max(F.struct("batch", *SUM_COLUMNS)).alias("__n"))
    return newest.select("location_code", "year", *[F.col(f"__n.{c}").alias(c) for c in (*SUM_COLUMNS, "batch")])


def sums_table(store: TableStore) -> MergedTable:
    return MergedTable(store, "location_year", _SUMS, _newest_sums)


def current_readings(store: TableStore) -> DataFrame:
    """Latest reading per key over all batches."""
    return readings_table(store).read().select(*READINGS_COLUMNS)


def _merge_readings(store: TableStore, pages: DataFrame, batch_id: int) -> None:
    """Store the readings of a batch and set its invalid pages aside; each page is parsed once."""
    columns = READING_PAGES_SCHEMA.names
    parsed = W.parsed_pages(pages.select("page_id", "location_code", "fetched_at", "body", F.struct(*columns).alias("page")))
    kept = _with_slot(parsed.where(~F.col("valid") | F.col("position").isNotNull())).withColumns(
        {
            "page": F.when(~F.col("valid"), F.col("page")),
            "decade": F.when(F.col("valid"), F.col("decade")).otherwise(F.lit(REJECTED)),
        }
    )
    # Repeats are stored too: whoever reads the table gets the latest reading of each key.
    readings = readings_table(store)
    readings.add(batch_id, kept.select(*READINGS_COLUMNS, "page", "decade", "slot"))
    # Only a part that is not merged yet has the pages, so merging comes last.
    rejected = readings.batch(batch_id).where(F.col("decade") == REJECTED)
    store.append_batch("quarantine", batch_id, rejected.select("page.*"))
    readings.merge()


def touched_readings(store: TableStore, pages: DataFrame) -> DataFrame:
    """All current readings of the locations and years that ``pages`` have readings for.

    Only the folders that can hold them are read.
    """
    return _readings_like(store, _with_slot(W.flatten_pages(pages)))


def _readings_like(store: TableStore, new: DataFrame) -> DataFrame:
    """All current readings of the locations and years of ``new`` readings."""
    new = W.filter_readings(new).withColumn("year", F.year("date"))
    touched = new.select("location_code", "year").distinct()
    # Other locations and years are dropped before the latest reading of each key is looked for.
    only = lambda rows: W.filter_readings(rows).withColumn("year", F.year("date")).join(touched, ["location_code", "year"], "left_semi")
    return readings_table(store).read(new.select("decade", "slot"), only).withColumn("year", F.year("date"))


def _refresh_panel(store: TableStore, batch_id: int, area_codes: DataFrame) -> None:
    readings = _readings_like(store, readings_table(store).batch(batch_id))
    sums = W.location_year_sums(readings).withColumn("batch", F.lit(batch_id).cast("long"))
    sums_table(store).append(batch_id, sums)
    panel = W.panel_from_location_sums(sums_table(store).read(), area_codes)
    store.replace("weather_panel", panel, WEATHER_PANEL_SCHEMA)


def _run(spark, landing, checkpoint, handler, files_per_batch):
    query = (
        page_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"page stream failed: {failure}")


def stream_readings(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every page file available in ``landing``; return the readings table.

    Calling it again with the same ``checkpoint`` continues with the files
    that arrived since, as a restarted stream would.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_readings(store, batch, batch_id)

    _run(spark, landing, checkpoint, handle, files_per_batch)
    return current_readings(store)


def stream_weather_panel(
    spark: SparkSession,
    landing: str,
    area_codes: DataFrame,
    store_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the yearly weather panel current while page files arrive.

    Late re-fetches revise the sums of the years they touch, and those
    years' means change in the next panel version.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_readings(store, batch, batch_id)
        if not sums_table(store).has(batch_id):
            _refresh_panel(store, batch_id, area_codes)

    _run(spark, landing, checkpoint, handle, files_per_batch)
    # Built from the committed sums rather than the last stored version, so
    # the answer is current even if the last version write was interrupted.
    return W.panel_from_location_sums(sums_table(store).read(), area_codes)
