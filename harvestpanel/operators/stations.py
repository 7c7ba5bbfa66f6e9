"""What single weather stations do to a country's yearly means.

A country's mean rests on the stations that reported that year. Wrong readings
distort it, and so does a wet or dry station that opens or closes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suspects(readings: DataFrame, least: int = 10, times: float = 10.0) -> DataFrame:
    """Readings far outside their own station's history, and what they do to the yearly mean.

    ``readings`` has ``country, station, date, datatype, value`` with all values
    known. A reading is suspect when it is more than ``times`` the usual
    distance (the median one) away from its station's median. Stations with
    fewer than ``least`` values are not judged. Adds ``median``, ``year_mean``
    and ``clean_mean``, the mean without suspect readings.
    """
    station = Window.partitionBy("country", "station", "datatype")
    away = F.abs(F.col("value") - F.col("median"))
    judged = readings.withColumns({"median": F.median("value").over(station), "__n": F.count("value").over(station)})
    judged = judged.withColumn("__spread", F.median(away).over(station))
    far = (F.col("__n") >= least) & (F.round(away, 6) > F.round(times * F.col("__spread"), 6))
    judged = judged.withColumns({"__suspect": far, "__year": F.year("date")}).drop("__n", "__spread")
    year = ["country", "datatype", "__year"]
    means = judged.groupBy(*year).agg(
        F.avg("value").alias("year_mean"), F.avg(F.when(~F.col("__suspect"), F.col("value"))).alias("clean_mean")
    )
    return judged.where("__suspect").join(means, year).drop("__suspect", "__year")


_TIES = "country string, years array<int>, tied array<double>, linked array<boolean>, level array<double>, n array<double>, total array<double>"
#: Yearly values of stations that one task sums up at a time.
PORTION = 50_000


def _tied_years(stations: pa.Table) -> pa.Table:
    """How some stations of one country tie the years together in which they reported."""
    years, column = np.unique(stations["year"].to_numpy(), return_inverse=True)
    row = pc.dictionary_encode(stations["station"].combine_chunks()).indices.to_numpy()
    n, total = np.zeros((2, row.max() + 1, len(years)))
    np.add.at(n, (row, column), stations["n"].to_numpy())
    np.add.at(total, (row, column), stations["total"].to_numpy())
    share, reported = n / n.sum(1, keepdims=True), (n > 0).astype(float)
    sums = {
        "years": years,
        "tied": np.diag(n.sum(0)) - n.T @ share,
        "linked": reported.T @ reported > 0,
        "level": total.sum(0) - share.T @ total.sum(1),
        "n": n.sum(0),
        "total": total.sum(0),
    }
    return pa.table({"country": stations["country"][:1], **{k: pa.array([v.ravel()]) for k, v in sums.items()}})


def _solved(portions: pa.Table) -> pa.Table:
    """The part of each year of one country, whose stations come in one or more portions."""
    years = np.unique(portions["years"].combine_chunks().flatten().to_numpy())
    tied, linked = np.zeros((len(years), len(years))), np.zeros((len(years), len(years)), bool)
    level, n, total = np.zeros((3, len(years)))
    for p in portions.to_pylist():
        at = np.searchsorted(years, p["years"])
        both = np.ix_(at, at)
        tied[both] += np.reshape(p["tied"], (len(at), len(at)))
        linked[both] |= np.reshape(p["linked"], (len(at), len(at)))
        for sums, name in ((level, "level"), (n, "n"), (total, "total")):
            sums[at] += p[name]
    block = np.arange(len(years))
    while (least := np.where(linked, block, len(years)).min(1)).tolist() != block.tolist():
        block = least
    adjusted = np.zeros(len(years))
    for b in np.unique(block):
        of = block == b
        part = np.linalg.lstsq(tied[np.ix_(of, of)], level[of])[0]
        adjusted[of] = part + (total[of].sum() - n[of] @ part) / n[of].sum()
    country = pa.array([portions["country"][0].as_py()] * len(years), pa.string())
    return pa.table({"country": country, "year": years, "block": years[block], "adjusted": adjusted})


def adjusted_years(readings: DataFrame, portion: int = PORTION) -> DataFrame:
    """``country, year, block, adjusted``: yearly means corrected for which stations reported.

    Each value is taken as a station's part plus a year's part, by least
    squares over all readings. Years that no chain of stations links have a
    ``block`` of their own, named for its first year, and each block keeps its
    mean. A country's stations are summed up in portions of about ``portion``
    yearly values, each into one small table of years by years, so a country
    may have any number of them, and no task holds more than one portion.
    ``readings`` has ``country, station, year, value`` with all values known.
    """
    yearly = readings.groupBy("country", "station", "year").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    sizes = yearly.groupBy("country").agg(F.ceil(F.count("n") / portion).alias("portions"))
    dealt = yearly.join(sizes, "country").withColumn("portion", F.pmod(F.xxhash64("station"), F.col("portions")))
    ties = dealt.groupBy("country", "portion").applyInArrow(_tied_years, _TIES)
    return ties.groupBy("country").applyInArrow(_solved, "country string, year int, block int, adjusted double")
