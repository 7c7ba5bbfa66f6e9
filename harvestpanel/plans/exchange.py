"""Exchange of the yearly panels as CSV files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestpanel.operators.weather import weather_panel
from harvestpanel.plans import production, weather
from harvestpanel.plans.study import Study, documented_results
from harvestpanel.sources import inputs
from harvestpanel.sources.csv import read_exact_csv, write_exact_csv
from harvestpanel.sources.schemas import AREA_CODES_SCHEMA, INCOME_PANEL_SCHEMA, PRODUCTION_PANEL_SCHEMA, WEATHER_PANEL_SCHEMA
from harvestpanel.sources.storage import new_run_folder

#: Marks a missing income in the files.
MISSING_AMOUNT = ".."
#: Header of each file; the columns after the names and the year hold numbers.
FILES = {
    "crops": "country string, year int, item string, production double",
    "livestock": "country string, year int, item string, production double",
    "global_weather": "country string, year int, TAVG double, PRCP double",
    "gdp": "country string, year int, amount string",
}


def write_panels(panels: dict[str, DataFrame], folder: str) -> None:
    """Write each panel to ``folder`` under its name; a missing income becomes ``..``."""
    for name, panel in panels.items():
        if "amount" in panel.columns:
            panel = panel.withColumn("amount", F.coalesce(F.col("amount").cast("string"), F.lit(MISSING_AMOUNT)))
        write_exact_csv(panel, f"{folder}/{name}")


def read_panels(spark: SparkSession, folder: str) -> DataFrame:
    """All files as ``file, country, year, item, measure, value``, one row per line and number column."""
    rows = None
    for name, schema in FILES.items():
        lines = read_exact_csv(spark, f"{folder}/{name}", schema)
        measures = [c for c in lines.columns if c not in ("country", "year", "item")]
        values = [
            F.struct(
                F.lit(m).alias("measure"),
                F.when(F.col(m).cast("string") != MISSING_AMOUNT, F.col(m)).cast("double").alias("value"),
            )
            for m in measures
        ]
        item = F.col("item") if "item" in lines.columns else F.lit(None).cast("string")
        part = lines.select(F.lit(name).alias("file"), "country", "year", item.alias("item"), F.inline(F.array(*values)))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def yearly_panels(spark: SparkSession, data_dir: str, climate: DataFrame) -> dict[str, DataFrame]:
    """The four panels under the names of their files; ``climate`` is the weather panel."""
    return {
        "crops": production.crops_panel_frame(spark, data_dir),
        "livestock": production.livestock_panel_frame(spark, data_dir),
        "global_weather": climate.withColumnsRenamed({"tavg": "TAVG", "prcp": "PRCP"}),
        "gdp": production.income_panel_frame(spark, data_dir),
    }


def panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four panels written as CSV files with a header, and read back."""
    folder = new_run_folder(spark, "panel_files")
    write_panels(yearly_panels(spark, data_dir, weather.weather_panel_frame(spark, data_dir)), folder)
    return read_panels(spark, folder)


class FileStudy(Study):
    """A study of the four panel files in ``panels``, and of nothing else."""

    def __init__(self, spark: SparkSession, panels: str, job: str = "file_study"):
        super().__init__(spark, panels, job)

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        lines = read_exact_csv(self.spark, f"{self.data_dir}/{name}", FILES[name])
        lines = lines.withColumnsRenamed({"TAVG": "tavg", "PRCP": "prcp"})
        if "amount" in lines.columns:
            lines = lines.withColumn("amount", F.when(F.col("amount") != MISSING_AMOUNT, F.col("amount")))
        return self.store.replace(name, lines, schema)

    @cached_property
    def crops(self) -> DataFrame:
        return self._stored("crops", PRODUCTION_PANEL_SCHEMA)

    @cached_property
    def livestock(self) -> DataFrame:
        return self._stored("livestock", PRODUCTION_PANEL_SCHEMA)

    @cached_property
    def income(self) -> DataFrame:
        return self._stored("gdp", INCOME_PANEL_SCHEMA)

    @cached_property
    def weather(self) -> DataFrame:
        return self._stored("global_weather", WEATHER_PANEL_SCHEMA)


def write_locations(area_codes: DataFrame, path: str) -> None:
    """Write the location list as CSV with all fields quoted."""
    names = {"country": "Country", "location_code": "FIPS CODE"}
    write_exact_csv(area_codes.select(*names).withColumnsRenamed(names), path, quote_all=True)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Country and location code of each line, by position, whatever the header says."""
    return read_exact_csv(spark, path, AREA_CODES_SCHEMA)


def run_from_files(spark: SparkSession, panels: str, results: str) -> DataFrame:
    """Run the study on the panel files in ``panels`` and write its results to ``results`` as CSV.

    Fails if ``results`` exists. The items with too few facts are stored
    beside the study's other tables, as ``insufficient``.
    """
    study = FileStudy(spark, panels)
    found = documented_results(study)
    write_exact_csv(found, results)
    study.store.replace("insufficient", study.insufficient())
    return read_exact_csv(spark, results, found.schema)


def study_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study from CSV files: a location list and four panels in, results per item out."""
    folder = new_run_folder(spark, "study_from_files")
    write_locations(inputs.area_codes(spark, data_dir), f"{folder}/locations")
    climate = weather_panel(inputs.reading_pages(spark, data_dir), read_locations(spark, f"{folder}/locations"))
    write_panels(yearly_panels(spark, data_dir, climate), f"{folder}/panels")
    return run_from_files(spark, f"{folder}/panels", f"{folder}/results")
