"""Readers for the raw study inputs, each with a declared schema.

The inputs are Parquet tables named after their content (``crops_wide``,
``livestock_wide``, ``income_wide``, ``area_codes``, ``name_aliases``,
``reading_pages``) inside one folder. Before reading, the file's own column
list is checked against the declared schema, so a missing year column is
reported by name instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestpanel import defaults
from harvestpanel.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession, path: str, schema, partitions: int | None = None
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail naming missing columns.

    ``partitions`` deals the rows out to that many tasks first. It helps where
    one large row group holds rows that each cost real work, and shuffles the
    whole table, so it is off unless asked for.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks declared columns: {', '.join(missing)}")
    df = spark.read.schema(schema).parquet(path)
    return df.repartition(partitions) if partitions else df


def crops_wide(spark, data_dir, years=defaults.PRODUCTION_YEARS) -> DataFrame:
    return read_declared(
        spark,
        table_path(data_dir, "crops_wide"),
        schemas.production_wide_schema(years),
    )


def livestock_wide(spark, data_dir, years=defaults.PRODUCTION_YEARS) -> DataFrame:
    return read_declared(
        spark,
        table_path(data_dir, "livestock_wide"),
        schemas.production_wide_schema(years),
    )


def income_wide(spark, data_dir, years=defaults.INCOME_YEARS) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "income_wide"), schemas.income_wide_schema(years)
    )


def area_codes(spark, data_dir) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "area_codes"), schemas.AREA_CODES_SCHEMA)


def name_aliases(spark, data_dir) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "name_aliases"), schemas.NAME_ALIASES_SCHEMA
    )


def reading_pages(spark, data_dir) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "reading_pages"), schemas.READING_PAGES_SCHEMA
    )


READERS = {
    "crops_wide": crops_wide,
    "livestock_wide": livestock_wide,
    "income_wide": income_wide,
    "area_codes": area_codes,
    "name_aliases": name_aliases,
    "reading_pages": reading_pages,
}


def register_views(spark: SparkSession, data_dir: str, **tables: DataFrame) -> list[str]:
    """Name the input tables (and any extra DataFrames given by keyword) as
    temporary views, so analysts can query them with ``spark.sql``.

    Views are read with the declared schemas; returns the view names.
    """
    for name, reader in READERS.items():
        reader(spark, data_dir).createOrReplaceTempView(name)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(READERS) + list(tables)
