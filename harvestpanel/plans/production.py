"""Jobs over the production and income sources: long panels and audits.

Every job takes the Spark session and the folder holding the input tables
and returns a DataFrame. Jobs that store a table write it to a fresh folder
under the session's shared folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestpanel import defaults
from harvestpanel.operators import names, reshape
from harvestpanel.operators.facts import enrich_production, income_classes as classes_of
from harvestpanel.operators.ranking import approx_cuts
from harvestpanel.operators.series import with_change, with_group_stats, with_zscore
from harvestpanel.functions.columns import is_plain_decimal, parse_number
from harvestpanel.sources import inputs
from harvestpanel.sources.schemas import (
    INCOME_PANEL_SCHEMA,
    PRODUCTION_PANEL_SCHEMA,
    year_columns,
)
from harvestpanel.sources.storage import TableStore, open_store

# Lazy panels ---------------------------------------------------------------


def crops_panel_frame(spark: SparkSession, data_dir: str, keep_change: bool = False) -> DataFrame:
    return reshape.production_panel(
        inputs.crops_wide(spark, data_dir), inputs.name_aliases(spark, data_dir), keep_change=keep_change
    )


def livestock_panel_frame(spark: SparkSession, data_dir: str, keep_change: bool = False) -> DataFrame:
    return reshape.production_panel(
        inputs.livestock_wide(spark, data_dir), inputs.name_aliases(spark, data_dir), keep_change=keep_change
    )


def income_panel_frame(
    spark: SparkSession, data_dir: str, keep_source_row: bool = False
) -> DataFrame:
    return reshape.income_panel(
        inputs.income_wide(spark, data_dir),
        inputs.name_aliases(spark, data_dir),
        keep_source_row=keep_source_row,
    )


# Stored panels -------------------------------------------------------------


def crops_panel(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Long crop production panel, stored as the typed ``crops`` table."""
    store = open_store(spark, "crops_panel", store_root)
    return store.replace("crops", crops_panel_frame(spark, data_dir), PRODUCTION_PANEL_SCHEMA)


def livestock_panel(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Long livestock production panel, stored as the typed ``livestock`` table."""
    store = open_store(spark, "livestock_panel", store_root)
    return store.replace(
        "livestock", livestock_panel_frame(spark, data_dir), PRODUCTION_PANEL_SCHEMA
    )


def income_panel(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Long income-per-head panel, stored as the typed ``income`` table."""
    store = open_store(spark, "income_panel", store_root)
    return store.replace("income", income_panel_frame(spark, data_dir), INCOME_PANEL_SCHEMA)


# Crop features -------------------------------------------------------------


def change_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop panel with the year-over-year change flag."""
    panel = crops_panel_frame(spark, data_dir)
    return with_change(panel, "production", ["country", "item"]).select(
        "country", "year", "item", "production", "change"
    )


def production_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop panel with each series' whole-history mean and population stddev."""
    panel = crops_panel_frame(spark, data_dir)
    return with_group_stats(panel, "production", ["country", "item"]).select(
        "country", "year", "item", "production", "mean", "stddev"
    )


def production_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop production standardized against its own series."""
    stats = with_group_stats(crops_panel_frame(spark, data_dir), "production", ["country", "item"])
    return with_zscore(stats, "production").select(
        "country", "year", "item", "production", "zscore"
    )


def exclude_countries(
    spark: SparkSession,
    data_dir: str,
    excluded=defaults.TERRITORY_CHANGED + ("Grand Meridia",),
) -> DataFrame:
    """Crop panel without the rows of the listed countries (exact names)."""
    return reshape.exclude(crops_panel_frame(spark, data_dir), "country", excluded)


def crops_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop panel with change, statistics and z-score, excluded countries dropped."""
    return enrich_production(crops_panel_frame(spark, data_dir), defaults.TERRITORY_CHANGED)


def livestock_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Livestock panel with change, statistics and z-score; nothing excluded."""
    return enrich_production(livestock_panel_frame(spark, data_dir))


# Income classes ------------------------------------------------------------


def income_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class 1..5 per country and year, NULL incomes ranked first."""
    return classes_of(income_panel_frame(spark, data_dir, keep_source_row=True))


def income_classes_known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income classes computed over known incomes only."""
    return classes_of(income_panel_frame(spark, data_dir, keep_source_row=True), known_only=True)


def income_quintile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate yearly quintile cut points of income per head."""
    return approx_cuts(
        income_panel_frame(spark, data_dir), "year", "amount", defaults.INCOME_CLASSES
    )


# Names ---------------------------------------------------------------------


def _spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row as ``source, spelling``."""
    crops = inputs.crops_wide(spark, data_dir).select(
        F.lit("crops").alias("source"), F.col("area").alias("spelling")
    )
    livestock = inputs.livestock_wide(spark, data_dir).select(
        F.lit("livestock").alias("source"), F.col("area").alias("spelling")
    )
    income = inputs.income_wide(spark, data_dir).select(
        F.lit("income").alias("source"), F.col("country").alias("spelling")
    )
    return crops.unionByName(livestock).unionByName(income)


def harmonize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling used by a source, with its reference spelling."""
    distinct = _spellings(spark, data_dir).distinct()
    return reshape.harmonize(
        distinct, "spelling", inputs.name_aliases(spark, data_dir), out="country"
    ).select("source", "spelling", "country")


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings whose reference spelling has no weather location, with row counts.

    Rows are counted per spelling before any lookup, so the joins see one
    row per spelling however many lines carry it.
    """
    counted = _spellings(spark, data_dir).groupBy("source", "spelling").agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = reshape.harmonize(
        counted, "spelling", inputs.name_aliases(spark, data_dir), out="country"
    )
    known = inputs.area_codes(spark, data_dir).select("country").distinct()
    return named.join(known, "country", "left_anti").select(
        "source", "spelling", "country", "rows"
    )


def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference names that an unmatched spelling may stand for, to review and add as aliases."""
    unmatched = unmatched_names(spark, data_dir).select("source", "spelling", "rows").distinct()
    return names.suggest(unmatched, inputs.area_codes(spark, data_dir)).select(
        "source", "spelling", "suggestion", "rows"
    )


def name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference names that an unmatched spelling misses by a letter or two, to review and add as aliases."""
    unmatched = unmatched_names(spark, data_dir).select("source", "spelling", "rows").distinct()
    countries = inputs.area_codes(spark, data_dir).select("country").distinct()
    aliases = inputs.name_aliases(spark, data_dir).join(countries, "country").select(F.col("alias").alias("name"), "country")
    known = countries.select(F.col("country").alias("name"), "country").union(aliases)
    return names.correct(unmatched, known).select("source", "spelling", "suggestion", "edits", "rows")


# Audits --------------------------------------------------------------------


def dirty_element_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose element is 'Production' up to case and surrounding spaces."""
    target = defaults.PRODUCTION_ELEMENT

    def dirty(df, tbl):
        el = F.col("element")
        return df.where((el != F.lit(target)) & (F.lower(F.trim(el)) == F.lit(target.lower()))).select(
            F.lit(tbl).alias("tbl"), "source_row", "area", "item", "element"
        )

    return dirty(inputs.crops_wide(spark, data_dir), "crops").unionByName(
        dirty(inputs.livestock_wide(spark, data_dir), "livestock")
    )


def income_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income cells that are not a plain number, '..' or NULL, and their reading."""
    cells = reshape.year_cells(
        inputs.income_wide(spark, data_dir), ["source_row", "country"], defaults.INCOME_YEARS
    )
    odd = cells.where(
        F.col("cell").isNotNull() & (F.col("cell") != F.lit("..")) & ~is_plain_decimal(F.col("cell"))
    )
    return odd.select(
        "source_row", "country", "year", "cell", parse_number(F.col("cell")).alias("amount")
    )


def production_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production lines that lose to an earlier line of the same country and item.

    Lines are counted per key first. Only the lines of repeated keys, a small
    part of the sources, are then joined with the line that is kept.
    """
    aliases = inputs.name_aliases(spark, data_dir)
    cols = year_columns(defaults.PRODUCTION_YEARS)

    def lines(df, tbl):
        prod = reshape.select_element(df).select(
            F.lit(tbl).alias("tbl"), F.col("area").alias("country"), "item", "source_row", *cols
        )
        return reshape.harmonize(prod, "country", aliases)

    all_lines = lines(inputs.crops_wide(spark, data_dir), "crops").unionByName(
        lines(inputs.livestock_wide(spark, data_dir), "livestock")
    )
    keys = ["tbl", "country", "item"]
    first = F.min("source_row").alias("kept_source_row")
    repeated = all_lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), first).where("lines > 1")
    copies = all_lines.join(repeated.drop("lines"), keys)
    kept = copies.where("source_row = kept_source_row").select(
        *keys, *[F.col(c).alias(f"kept_{c}") for c in cols]
    )
    joined = copies.where("source_row > kept_source_row").join(kept, keys)
    changed = reshape.differing_cells(
        [F.col(c) for c in cols], [F.col(f"kept_{c}") for c in cols]
    )
    return joined.select(
        "tbl", "source_row", "country", "item", "kept_source_row", changed.alias("changed_years")
    )


# Batch loading -------------------------------------------------------------


def source_row_batches(wide: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the source-row range into ``batches`` consecutive half-open ranges.

    Only the minimum and maximum source row reach the driver.
    """
    row = wide.agg(F.min("source_row").alias("lo"), F.max("source_row").alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, -(-(hi - lo) // batches))
    return [(start, min(start + step, hi)) for start in range(lo, hi, step)]


def insert_or_ignore_batches(
    spark: SparkSession,
    wide: DataFrame,
    aliases: DataFrame,
    store: TableStore,
    batches: int = 4,
    table: str = "crops",
) -> DataFrame:
    """Load production lines batch by batch into a table keyed by
    ``(country, year, item)``, never overwriting a key already present.

    A batch is a range of source rows, and its part is named for the row
    after its last one. So the table itself says how far a load has come: the
    next one goes on with the row after that, also when the file has grown
    since. Within a batch the earliest line wins; rows whose key is already
    stored are dropped with an anti-join, so each part only adds new keys.
    """
    keys = ["country", "year", "item"]
    done = store.applied_batches(table)
    rest = wide.where(F.col("source_row") >= done[-1]) if done else wide
    for low, high in source_row_batches(rest, batches):
        lines = rest.where((F.col("source_row") >= low) & (F.col("source_row") < high))
        batch = reshape.production_panel(lines, aliases)
        present = store.read_batches(table, PRODUCTION_PANEL_SCHEMA).select(*keys)
        new_rows = batch.join(present, keys, "left_anti")
        store.append_batch(table, high, new_rows.select(*[f.name for f in PRODUCTION_PANEL_SCHEMA]))
    return store.read_batches(table, PRODUCTION_PANEL_SCHEMA)


def production_insert_or_ignore(
    spark: SparkSession, data_dir: str, batches: int = 4, store_root: str | None = None
) -> DataFrame:
    """Crop production loaded in source-row batches with insert-or-ignore."""
    store = open_store(spark, "production_insert_or_ignore", store_root)
    wide, aliases = inputs.crops_wide(spark, data_dir), inputs.name_aliases(spark, data_dir)
    return insert_or_ignore_batches(spark, wide, aliases, store, batches)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production series: first and last reported year and the gaps between.

    A series is one (tbl, country, item) of the crop or livestock panel; a
    year is reported when its production is not NULL. The change flag
    compares a year with the one before it and is 0 after a gap, so gaps tell
    how many flags of a series say nothing. Series without any
    reported year are listed with NULL years and 0 counts.
    """
    crops = crops_panel_frame(spark, data_dir).withColumn("tbl", F.lit("crops"))
    livestock = livestock_panel_frame(spark, data_dir).withColumn("tbl", F.lit("livestock"))
    reported = F.col("production").isNotNull()
    year = F.when(reported, F.col("year"))
    spans = crops.unionByName(livestock).groupBy("tbl", "country", "item").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count(year).alias("reported_years"),
    )
    missing = F.coalesce(
        F.col("last_year") - F.col("first_year") + 1 - F.col("reported_years"), F.lit(0)
    )
    return spans.select(
        "tbl", "country", "item", "first_year", "last_year",
        F.col("reported_years").cast("long").alias("reported_years"),
        missing.cast("long").alias("missing_years"),
    )


def territory_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and years in which most production series break, a sign of changed territory.

    A series breaks in a year when it begins there, has just ended, or
    shifts: all of the five years from then on are more than 1.5 times all of
    the five before, or the other way round. Series with a value in the year
    or the one before are counted. ``listed`` marks countries that the study
    already leaves out.
    """
    crops = crops_panel_frame(spark, data_dir).withColumn("tbl", F.lit("crops"))
    livestock = livestock_panel_frame(spark, data_dir).withColumn("tbl", F.lit("livestock"))
    value, year = F.col("value"), F.col("year")
    panel = crops.unionByName(livestock).withColumn("value", F.when(~F.isnan("production"), F.col("production")))
    series = Window.partitionBy("tbl", "country", "item")
    by_year = series.orderBy("year")
    before, after = by_year.rangeBetween(-5, -1), by_year.rangeBetween(0, 4)
    reported = F.when(value.isNotNull(), year)
    full = (F.count(value).over(before) == 5) & (F.count(value).over(after) == 5)
    rise = F.min(value).over(after) > 1.5 * F.max(value).over(before)
    drop = F.min(value).over(before) > 1.5 * F.max(value).over(after)
    marked = panel.select(
        "country",
        "year",
        F.count(value).over(by_year.rangeBetween(-1, 0)).alias("recent"),
        (F.min(reported).over(series) == year).alias("begins"),
        (F.max(reported).over(series) == year - 1).alias("ends"),
        (full & (rise | drop)).alias("shifts"),
    )
    counts = marked.where((F.col("recent") > 0) & (year > defaults.PRODUCTION_YEARS[0])).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if("begins").alias("began"),
        F.count_if("ends").alias("ended"),
        F.count_if("shifts").alias("shifted"),
    )
    listed = F.coalesce(F.col("country").isin(*defaults.TERRITORY_CHANGED), F.lit(False))
    return counts.where("2 * (began + ended + shifted) > series").withColumn("listed", listed)
