"""Operators that question the data and the results, against plain computations.

All names, stations, countries and values are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestpanel.operators import naive_bayes as NB
from harvestpanel.operators.names import _shortened, correct, fold
from harvestpanel.operators.stations import adjusted_years, suspects
from harvestpanel.operators.thresholds import ranges
from harvestpanel.plans.study import Study


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_typos_are_found_as_by_comparing_all_names(spark):
    draw = random.Random(3)
    names = [("".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))), f"C{i % 30}") for i in range(60)]
    asked = ["".join(draw.choice("ABCe -") for _ in range(draw.randint(1, 8))) for _ in range(80)] + ["", "--", "abcabcabcabc"]
    want = set()
    for spelling in asked:
        near = {}
        for name, country in names:
            edits = edit_distance(fold(spelling), fold(name))
            if fold(spelling) and edits <= 2:
                near[country] = min(edits, near.get(country, 9))
        want |= {(spelling, c, e) for c, e in near.items() if e == min(near.values())}
    frame = spark.createDataFrame([(s,) for s in asked], "spelling string")
    got = correct(frame, spark.createDataFrame(names, "name string, country string"))
    assert {(r.spelling, r.suggestion, r.edits) for r in got.collect()} == want and want


def test_many_names_are_shortened_by_many_tasks(spark):
    names = spark.createDataFrame([(f"name{i}",) for i in range(500)], "__folded string").coalesce(1)
    short = _shortened(names, 2).withColumn("task", F.spark_partition_id())
    assert short.select("task").distinct().count() > 8
    assert short.where("__folded = 'name7'").count() == 1 + 5 + 10


def test_suspect_readings_of_a_station(spark):
    rows = [("N", "S1", f"{1990 + i}-01-01", "TAVG", 10.0 + i % 3) for i in range(11)] + [("N", "S1", "2005-01-01", "TAVG", 1500.0)]
    rows += [("N", "S2", "2005-01-01", "TAVG", 20.0)] + [("N", "S3", f"{1990 + i}-01-01", "TAVG", 900.0 * (i == 3)) for i in range(9)]
    readings = spark.createDataFrame(rows, "country string, station string, date string, datatype string, value double")
    got = suspects(readings.withColumn("date", F.col("date").cast("timestamp_ntz"))).collect()
    assert [(r.station, r.value, r.median, r.year_mean, r.clean_mean) for r in got] == [("S1", 1500.0, 11.0, 760.0, 20.0)]


def plain_adjusted(rows: list[tuple]) -> dict:
    """Station and year parts by least squares over all readings at once, block by block."""
    years, block = sorted({y for _, y, _ in rows}), {}
    for year in years:
        linked, more = {year}, True
        while more:
            stations = {s for s, y, _ in rows if y in linked}
            more = {y for s, y, _ in rows if s in stations} - linked
            linked |= more
        block[year] = min(linked)
    out = {}
    for b in set(block.values()):
        mine = [r for r in rows if block[r[1]] == b]
        stations, own = sorted({s for s, *_ in mine}), sorted({y for _, y, _ in mine})
        design = np.zeros((len(mine), len(stations) + len(own)))
        for i, (s, y, _) in enumerate(mine):
            design[i, [stations.index(s), len(stations) + own.index(y)]] = 1
        values = np.array([v for *_, v in mine])
        part = np.linalg.lstsq(design, values)[0][len(stations) :]
        shift = values.mean() - np.mean([part[own.index(y)] for _, y, _ in mine])
        out |= {y: (b, part[i] + shift) for i, y in enumerate(own)}
    return out


def test_adjusted_rainfall_equals_least_squares(spark):
    draw, rows = random.Random(2), []
    for country in "ABC":
        rows += [(country, f"S{draw.randint(0, 6)}", draw.randint(1990, 2004), float(draw.randint(0, 900))) for _ in range(45)]
        rows += [(country, "lone", 1970, 5.0), (country, "pair", 1980, 5.0), (country, "pair", 1982, 7.0)]
    got = adjusted_years(spark.createDataFrame(rows, "country string, station string, year int, value double").repartition(5)).collect()
    want = {(c, y): v for c in "ABC" for y, v in plain_adjusted([r[1:] for r in rows if r[0] == c]).items()}
    assert len(got) == len(want)
    for r in got:
        block, adjusted = want[r.country, r.year]
        assert r.block == block and r.adjusted == pytest.approx(adjusted, abs=1e-6)


def test_stations_may_come_in_portions(spark):
    draw = random.Random(4)
    rows = [("A", f"S{s}", y, float(draw.randint(0, 900))) for s in range(40) for y in range(1990, 1999) if draw.random() < 0.6]
    readings = spark.createDataFrame(rows, "country string, station string, year int, value double")
    got = {r.year: (r.block, r.adjusted) for r in adjusted_years(readings, portion=30).collect()}
    want = plain_adjusted([r[1:] for r in rows])
    assert got.keys() == want.keys() and all(got[y] == (want[y][0], pytest.approx(want[y][1], abs=1e-6)) for y in want)


def test_a_wet_station_that_closes_is_no_drought(spark):
    rows = [("N", s, y, v) for y in range(2000, 2010) for s, v in (("dry", 100.0), ("mild", 200.0), ("wet", 900.0)) if s != "wet" or y < 2005]
    got = adjusted_years(spark.createDataFrame(rows, "country string, station string, year int, value double"))
    assert np.ptp([r.adjusted for r in got.collect()]) < 1e-6


def plain_ranges(rows: list[tuple]) -> list[tuple]:
    """Lower limit, rows and hits of each range; ``rows`` has value, rows and hits by value."""

    def entropy(part):
        n, h = sum(r[1] for r in part), sum(r[2] for r in part)
        return n, -sum(p / n * math.log2(p / n) for p in (h, n - h) if p)

    def cut(part, lower):
        n, e = entropy(part)
        options = []
        for i in range(1, len(part)):
            (n1, e1), (n2, e2) = entropy(part[:i]), entropy(part[i:])
            options.append((round((n1 * e1 + n2 * e2) / n, 9), i, e1, e2))
        if options:
            r, i, e1, e2 = min(options)
            if n * (e - r) > math.log2(n - 1) + math.log2(7) - 2 * (e - e1 - e2):
                return cut(part[:i], lower) + cut(part[i:], part[i][0])
        return [(lower, n, sum(r[2] for r in part))]

    return cut(sorted(rows), None)


def test_ranges_equal_recursive_cuts(spark):
    draw, rows = random.Random(9), []
    for key, chance in {"step": lambda z: 0.9 if z < -1 else 0.2, "noise": lambda z: 0.5, "two": lambda z: 0.1 + 0.8 * (abs(z) > 1), "all": lambda z: 1}.items():
        for z in {round(draw.gauss(0, 1.3), 2) for _ in range(300)}:
            n = draw.randint(1, 4)
            rows.append((key, z, n, sum(draw.random() < chance(z) for _ in range(n))))
    rows.append(("single", 0.5, 1, 1))
    got = ranges(spark.createDataFrame(rows, "item string, z double, facts long, falls long"), "item", "z", "facts", "falls").collect()
    want = {k: plain_ranges([r[1:] for r in rows if r[0] == k]) for k in ("step", "noise", "two", "all", "single")}
    assert {k: [(r.lower, r.facts, r.falls) for r in sorted(got, key=lambda r: r.bin) if r.item == k] for k in want} == want
    assert len(want["noise"]) == 1 and len(want["step"]) == 2 and abs(want["step"][1][0] + 1) < 0.1


def test_ranges_of_nothing(spark):
    assert ranges(spark.createDataFrame([], "item string, z double, facts long, falls long"), "item", "z", "facts", "falls").isEmpty()


def test_rows_taken_away_leave_the_model_of_the_rest(spark):
    draw = random.Random(8)
    rows = [(f"I{draw.randint(1, 3)}", draw.randint(1, 4), [float(draw.randint(0, 1)) for _ in range(2)], i % 3) for i in range(60)]
    rows += [("I1", 5, [1.0, 0.0], 0), ("I9", 2, [0.0, 1.0], 0)]  # a class and an item that only the part taken away has
    facts = spark.createDataFrame(rows, "item string, label int, features array<double>, part int")
    minus = facts.where("part = 0").withColumn("times", F.lit(-1))
    left = NB.fit(facts.withColumn("times", F.lit(1)).union(minus), 2, weight="times")
    want = NB.fit(facts.where("part > 0"), 2)
    assert want.count() > 0 and left.exceptAll(want).isEmpty() and want.exceptAll(left).isEmpty()
