"""Expected results of the jobs, stated as SQL for DuckDB over the raw input tables.

Each ``*_SQL`` constant states in plain SQL what one job returns, with the
input tables registered as views under their own names (``crops_wide``,
``reading_pages``, ...). They are written for clarity, not speed: windows
over whole years, row numbers for "first" and "latest", exact counts. The
tests run them in DuckDB and compare with the Spark jobs. Jobs whose answer
is approximate or random have no SQL here; their tests check bounds.
"""

from __future__ import annotations

from harvestpanel import defaults

_P_YEARS = list(defaults.PRODUCTION_YEARS)
_I_YEARS = list(defaults.INCOME_YEARS)
_P_COLS = ", ".join(f"y{y}" for y in _P_YEARS)
_I_COLS = ", ".join(f"y{y}" for y in _I_YEARS)
_EXCLUDED = ", ".join(f"'{c}'" for c in defaults.TERRITORY_CHANGED)
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN = r"^-?[0-9]+(\.[0-9]+)?$"
_RESPONSE = (
    '{"results":[{"date":"VARCHAR","datatype":"VARCHAR","station":"VARCHAR",'
    '"attributes":"VARCHAR","value":"DOUBLE"}]}'
)


def _production_panel(name: str, table: str) -> str:
    cols = ", ".join(f"w.y{y}" for y in _P_YEARS)
    return f"""
{name}_lines AS (
  SELECT COALESCE(a.country, w.area) AS country, w.item, w.source_row, {cols}
  FROM {table} w LEFT JOIN name_aliases a ON a.alias = w.area
  WHERE w.element = 'Production'
),
{name}_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country, item ORDER BY source_row) AS rn
    FROM {name}_lines) WHERE rn = 1
),
{name}_cells AS (
  SELECT country, item, unnest(range({_P_YEARS[0]}, {_P_YEARS[-1] + 1})) AS year,
         unnest([{_P_COLS}]) AS production
  FROM {name}_first
),
{name} AS (
  SELECT country, CAST(year AS INTEGER) AS year, item, CAST(production AS DOUBLE) AS production
  FROM {name}_cells
)"""


_INCOME = f"""
income_named AS (
  SELECT COALESCE(a.country, w.country) AS country, w.source_row, {", ".join(f"w.y{y}" for y in _I_YEARS)}
  FROM income_wide w LEFT JOIN name_aliases a ON a.alias = w.country
),
income_cells AS (
  SELECT country, source_row, unnest(range({_I_YEARS[0]}, {_I_YEARS[-1] + 1})) AS year,
         unnest([{_I_COLS}]) AS cell
  FROM income_named
),
income AS (
  SELECT country, CAST(year AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(cell), '{_NUMBER}') THEN CAST(trim(cell) AS DOUBLE) END AS amount,
         source_row
  FROM income_cells
)"""


def _classes(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT country, year, amount,
         CAST(ntile({defaults.INCOME_CLASSES}) OVER (PARTITION BY year ORDER BY amount ASC NULLS FIRST, country, source_row) AS INTEGER) AS class
  FROM {source}
)"""


def _enriched(name: str, panel: str, where: str = "") -> str:
    return f"""
{name}_stats AS (
  SELECT year, country, item, production,
         CAST(CASE WHEN production >= lag(production) OVER (PARTITION BY country, item ORDER BY year)
              THEN 1 ELSE 0 END AS INTEGER) AS change,
         avg(production) OVER (PARTITION BY country, item) AS mean,
         stddev_pop(production) OVER (PARTITION BY country, item) AS stddev
  FROM {panel} {where}
),
{name} AS (
  SELECT *, (production - mean) / NULLIF(stddev, 0) AS zscore FROM {name}_stats
)"""


_PAGES = f"""
pages_checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
  FROM reading_pages
),
obs_raw AS (
  SELECT page_id, location_code, fetched_at,
         unnest(from_json(CASE WHEN valid THEN body ELSE '{{}}' END, '{_RESPONSE}').results) AS r
  FROM pages_checked WHERE valid
),
obs AS (
  SELECT page_id, location_code, fetched_at, r.station AS station,
         CAST(strptime(r.date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS date,
         r.datatype AS datatype, r.attributes AS attributes, r.value AS value
  FROM obs_raw
),
latest AS (
  SELECT location_code, station, date, datatype, attributes, value, page_id, fetched_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY location_code, station, date, datatype
          ORDER BY fetched_at DESC, page_id DESC) AS rn FROM obs)
  WHERE rn = 1
),
located AS (
  SELECT a.country, l.* FROM latest l JOIN area_codes a ON a.location_code = l.location_code
),
located_in_range AS (
  SELECT * FROM located
  WHERE datatype IN ('TAVG', 'PRCP')
    AND date BETWEEN TIMESTAMP '1961-01-01 00:00:00' AND TIMESTAMP '2017-01-01 00:00:00'
),
yearly AS (
  SELECT country, CAST(year(date) AS INTEGER) AS year,
         avg(CASE WHEN datatype = 'TAVG' THEN value END) AS tavg,
         avg(CASE WHEN datatype = 'PRCP' THEN value END) AS prcp
  FROM located_in_range GROUP BY 1, 2
),
weather AS (
  SELECT * FROM yearly WHERE country IN (
    SELECT country FROM yearly GROUP BY country HAVING count(tavg) > 0 AND count(prcp) > 0)
),
weather_enriched AS (
  SELECT year, country, prcp, mean, stddev, (prcp - mean) / NULLIF(stddev, 0) AS zscore
  FROM (SELECT *, avg(prcp) OVER (PARTITION BY country) AS mean,
               stddev_pop(prcp) OVER (PARTITION BY country) AS stddev FROM weather)
)"""


def _facts(known_only: bool = False) -> str:
    known = "\nincome_known AS (SELECT * FROM income WHERE amount IS NOT NULL)," if known_only else ""
    return f"""{_production_panel("crops", "crops_wide")},
{_production_panel("livestock", "livestock_wide")},
{_INCOME},{known}
{_classes("income_classes", "income_known" if known_only else "income")},
{_PAGES},
{_enriched("crops_enriched", "crops", f"WHERE country NOT IN ({_EXCLUDED})")},
{_enriched("livestock_enriched", "livestock")},
facts AS (
  SELECT p.country, p.year, p.item, p.change, w.zscore, g.class
  FROM livestock_enriched p
  JOIN weather_enriched w ON w.country = p.country AND w.year = p.year
  JOIN income_classes g ON g.country = p.country AND g.year = p.year
  UNION
  SELECT p.country, p.year, p.item, p.change, w.zscore, g.class
  FROM crops_enriched p
  JOIN weather_enriched w ON w.country = p.country AND w.year = p.year
  JOIN income_classes g ON g.country = p.country AND g.year = p.year
),
catalog AS (
  SELECT DISTINCT item FROM crops WHERE country NOT IN ({_EXCLUDED})
  UNION SELECT DISTINCT item FROM livestock
),
coverage AS (
  SELECT item, count(*) AS transactions, count(DISTINCT country) AS countries
  FROM facts GROUP BY item
),
catalog_coverage AS (
  SELECT c.item, CAST(COALESCE(v.transactions, 0) AS BIGINT) AS transactions,
         CAST(COALESCE(v.countries, 0) AS BIGINT) AS countries
  FROM catalog c LEFT JOIN coverage v ON v.item = c.item
)"""


def _gate(min_countries: int, min_facts: int) -> str:
    return f"countries >= {min_countries} AND transactions >= {min_facts}"


def _split_bucket(seed_sql: str) -> str:
    """MD5 bucket of seed|country|year|item, as the split defines it."""
    text = f"{seed_sql} || '|' || f.country || '|' || CAST(f.year AS VARCHAR) || '|' || f.item"
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT % 10000)"


def _model_ctes(
    p: str = "",
    seeds=(defaults.SPLIT_SEED,),
    weather_features: bool = False,
    min_countries: int = defaults.MIN_COUNTRIES,
    min_facts: int = defaults.MIN_FACTS,
) -> str:
    """Model CTEs, each name prefixed by ``p``, keyed by (seed, item)."""
    if weather_features:
        z = "round(zscore, 6)"
        feats = (
            "CAST([CASE WHEN change = 0 THEN 1 ELSE 0 END, CASE WHEN change = 1 THEN 1 ELSE 0 END, "
            f"CASE WHEN {z} < -1 THEN 1 ELSE 0 END, "
            f"CASE WHEN {z} >= -1 AND {z} < 0 THEN 1 ELSE 0 END, "
            f"CASE WHEN {z} >= 0 AND {z} < 1 THEN 1 ELSE 0 END, "
            f"CASE WHEN {z} >= 1 THEN 1 ELSE 0 END] AS DOUBLE[])"
        )
        dims = 6
    else:
        feats = "[CAST(change AS DOUBLE)]"
        dims = 1
    sums = ", ".join(f"sum(features[{j + 1}]) AS s{j + 1}" for j in range(dims))
    total = " + ".join(f"s{j + 1}" for j in range(dims))
    theta = ", ".join(f"ln(s{j + 1} + 1) - ln({total} + {dims})" for j in range(dims))
    dot = " + ".join(f"t.features[{j + 1}] * m.log_theta[{j + 1}]" for j in range(dims))
    seed_rows = ", ".join(f"({int(x)})" for x in seeds)
    return f"""
{p}seeds AS (SELECT CAST(s AS INTEGER) AS seed FROM (VALUES {seed_rows}) t(s)),
{p}eligible AS (SELECT * FROM catalog_coverage WHERE {_gate(min_countries, min_facts)}),
{p}split AS (
  SELECT f.*, s.seed, {_split_bucket("CAST(s.seed AS VARCHAR)")} < 7000 AS is_train
  FROM facts f, {p}seeds s WHERE f.item IN (SELECT item FROM {p}eligible)
),
{p}examples AS (
  SELECT row_number() OVER () AS rid, *, {feats} AS features FROM {p}split
),
{p}sums AS (
  SELECT seed, item, class, count(*) AS n_c, {sums}
  FROM {p}examples WHERE is_train GROUP BY seed, item, class
),
{p}model AS (
  SELECT seed, item, CAST(class AS INTEGER) AS class, n_c AS train_rows,
         ln(n_c + 1) - ln(sum(n_c) OVER (PARTITION BY seed, item) + count(*) OVER (PARTITION BY seed, item)) AS log_prior,
         [{theta}] AS log_theta
  FROM {p}sums
),
{p}scores AS (
  SELECT t.rid, m.class AS cls, round(m.log_prior + {dot}, 9) AS score
  FROM {p}examples t JOIN {p}model m ON m.item = t.item AND m.seed = t.seed
  WHERE NOT t.is_train
),
{p}best AS (
  SELECT rid, cls FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls ASC) AS rn FROM {p}scores)
  WHERE rn = 1
),
{p}predicted AS (
  SELECT t.seed, t.country, t.year, t.item, t.change, t.zscore, t.class,
         CAST(b.cls AS INTEGER) AS prediction
  FROM {p}examples t LEFT JOIN {p}best b ON b.rid = t.rid WHERE NOT t.is_train
),
{p}trained AS (SELECT DISTINCT seed, item FROM {p}model),
{p}accuracy AS (
  SELECT e.item, s.seed,
         CAST(count(pr.item) AS BIGINT) AS test_rows,
         CAST(count(CASE WHEN pr.prediction = pr.class THEN 1 END) AS BIGINT) AS correct,
         CASE WHEN count(pr.item) > 0 AND max(tr.item) IS NOT NULL
              THEN count(CASE WHEN pr.prediction = pr.class THEN 1 END) / count(pr.item) END AS accuracy
  FROM {p}eligible e CROSS JOIN {p}seeds s
  LEFT JOIN {p}predicted pr ON pr.item = e.item AND pr.seed = s.seed
  LEFT JOIN {p}trained tr ON tr.item = e.item AND tr.seed = s.seed
  GROUP BY e.item, s.seed
),
{p}results AS (
  SELECT e.item, a.accuracy, e.transactions, e.countries
  FROM {p}eligible e JOIN {p}accuracy a ON a.item = e.item
)"""


def _model(known_only: bool = False, **kw) -> str:
    return f"{_facts(known_only)},{_model_ctes(**kw)}"


def _together(known: str, asked: str) -> str:
    """``predicted``: one class per country and year of ``asked``, from the facts in ``known``."""
    z = "round(zscore, 6)"
    features = (
        f"unnest([change + 1, CASE WHEN {z} < -1 THEN 3 WHEN {z} < 0 THEN 4 WHEN {z} < 1 THEN 5 WHEN {z} >= 1 THEN 6 END])"
    )
    return f"""
eligible AS (SELECT item FROM catalog_coverage WHERE {_gate(defaults.MIN_COUNTRIES, defaults.MIN_FACTS)}),
told AS (SELECT item, class, {features} AS feature FROM ({known})),
thetas AS (
  SELECT e.item, c.class, f.feature,
         ln(count(t.item) + 1) - ln(sum(count(t.item)) OVER (PARTITION BY e.item, c.class) + 6) AS theta
  FROM eligible e CROSS JOIN range(1, 6) c(class) CROSS JOIN range(1, 7) f(feature)
  LEFT JOIN told t ON t.item = e.item AND t.class = c.class AND t.feature = f.feature
  GROUP BY e.item, c.class, f.feature
),
asked AS (SELECT DISTINCT country, year, item, change, zscore FROM ({asked})),
scores AS (
  SELECT country, year, class, round(sum(theta), 9) AS score
  FROM (SELECT country, year, item, {features} AS feature FROM asked) JOIN thetas USING (item, feature)
  GROUP BY country, year, class
),
best AS (
  SELECT country, year, class FROM scores
  QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY score DESC, class) = 1
),
predicted AS (
  SELECT a.country, a.year, count(e.item) AS facts, CAST(max(b.class) AS INTEGER) AS prediction
  FROM asked a LEFT JOIN eligible e ON e.item = a.item
  LEFT JOIN best b ON b.country = a.country AND b.year = a.year
  GROUP BY a.country, a.year
)"""


# Panels --------------------------------------------------------------------

CROPS_PANEL_SQL = f"WITH {_production_panel('crops', 'crops_wide')} SELECT * FROM crops"
LIVESTOCK_PANEL_SQL = f"WITH {_production_panel('livestock', 'livestock_wide')} SELECT * FROM livestock"
INCOME_PANEL_SQL = f"WITH {_INCOME} SELECT country, year, amount FROM income"

CHANGE_FLAG_SQL = f"""WITH {_production_panel('crops', 'crops_wide')}
SELECT country, year, item, production,
       CAST(CASE WHEN production >= lag(production) OVER (PARTITION BY country, item ORDER BY year)
            THEN 1 ELSE 0 END AS INTEGER) AS change
FROM crops"""

PRODUCTION_STATS_SQL = f"""WITH {_production_panel('crops', 'crops_wide')}
SELECT country, year, item, production,
       avg(production) OVER (PARTITION BY country, item) AS mean,
       stddev_pop(production) OVER (PARTITION BY country, item) AS stddev
FROM crops"""

PRODUCTION_ZSCORE_SQL = f"""WITH {_production_panel('crops', 'crops_wide')},
{_enriched('e', 'crops')}
SELECT country, year, item, production, zscore FROM e"""

EXCLUDE_COUNTRIES_SQL = f"""WITH {_production_panel('crops', 'crops_wide')}
SELECT * FROM crops
WHERE country IS NOT NULL AND country NOT IN ({_EXCLUDED}, 'Grand Meridia')"""

CROPS_ENRICHED_SQL = f"""WITH {_production_panel('crops', 'crops_wide')},
{_enriched('e', 'crops', f"WHERE country NOT IN ({_EXCLUDED})")}
SELECT year, country, item, production, change, mean, stddev, zscore FROM e"""

LIVESTOCK_ENRICHED_SQL = f"""WITH {_production_panel('livestock', 'livestock_wide')},
{_enriched('e', 'livestock')}
SELECT year, country, item, production, change, mean, stddev, zscore FROM e"""

INCOME_CLASSES_SQL = f"""WITH {_INCOME}, {_classes('c', 'income')} SELECT * FROM c"""

INCOME_CLASSES_KNOWN_ONLY_SQL = f"""WITH {_INCOME},
known AS (SELECT * FROM income WHERE amount IS NOT NULL),
{_classes('c', 'known')} SELECT * FROM c"""

SERIES_GAPS_SQL = f"""WITH {_production_panel('crops', 'crops_wide')},
{_production_panel('livestock', 'livestock_wide')},
series AS (
  SELECT 'crops' AS tbl, * FROM crops UNION ALL SELECT 'livestock', * FROM livestock
)
SELECT tbl, country, item,
       CAST(min(CASE WHEN production IS NOT NULL THEN year END) AS INTEGER) AS first_year,
       CAST(max(CASE WHEN production IS NOT NULL THEN year END) AS INTEGER) AS last_year,
       CAST(count(production) AS BIGINT) AS reported_years,
       CAST(COALESCE(max(CASE WHEN production IS NOT NULL THEN year END)
                     - min(CASE WHEN production IS NOT NULL THEN year END) + 1 - count(production), 0) AS BIGINT) AS missing_years
FROM series GROUP BY tbl, country, item"""

TERRITORY_BREAKS_SQL = f"""WITH {_production_panel('crops', 'crops_wide')},
{_production_panel('livestock', 'livestock_wide')},
known AS (
  SELECT 'crops' AS tbl, * FROM crops WHERE production IS NOT NULL AND NOT isnan(production)
  UNION ALL SELECT 'livestock', * FROM livestock WHERE production IS NOT NULL AND NOT isnan(production)
),
series AS (
  SELECT tbl, country, item, min(year) AS first_year, max(year) AS last_year, map(list(year), list(production)) AS v
  FROM known GROUP BY tbl, country, item
),
told AS (
  SELECT s.*, y.year,
         list_filter([v[y.year + k] for k in range(-5, 0)], lambda x: x IS NOT NULL) AS old,
         list_filter([v[y.year + k] for k in range(0, 5)], lambda x: x IS NOT NULL) AS new
  FROM series s, (SELECT CAST(unnest(range({_P_YEARS[0] + 1}, {_P_YEARS[-1] + 1})) AS INTEGER) AS year) y
  WHERE v[y.year] IS NOT NULL OR v[y.year - 1] IS NOT NULL
)
SELECT country, year, count(*) AS series,
       count(*) FILTER (year = first_year) AS began, count(*) FILTER (year - 1 = last_year) AS ended,
       count(*) FILTER (len(old) = 5 AND len(new) = 5 AND (
         list_min(new) > 1.5 * list_max(old) OR list_min(old) > 1.5 * list_max(new))) AS shifted,
       COALESCE(country IN ({_EXCLUDED}), false) AS listed
FROM told GROUP BY country, year HAVING 2 * (began + ended + shifted) > series"""

# Names and audits ------------------------------------------------------------

_SPELLINGS = """
spellings AS (
  SELECT 'crops' AS source, area AS spelling FROM crops_wide
  UNION ALL SELECT 'livestock', area FROM livestock_wide
  UNION ALL SELECT 'income', country FROM income_wide
)"""

HARMONIZE_NAMES_SQL = f"""WITH {_SPELLINGS}
SELECT DISTINCT s.source, s.spelling, COALESCE(a.country, s.spelling) AS country
FROM spellings s LEFT JOIN name_aliases a ON a.alias = s.spelling"""

UNMATCHED_NAMES_SQL = f"""WITH {_SPELLINGS},
named AS (
  SELECT s.source, s.spelling, COALESCE(a.country, s.spelling) AS country
  FROM spellings s LEFT JOIN name_aliases a ON a.alias = s.spelling
)
SELECT source, spelling, country, CAST(count(*) AS BIGINT) AS rows
FROM named WHERE country NOT IN (SELECT country FROM area_codes)
GROUP BY source, spelling, country"""

DIRTY_ELEMENT_LABELS_SQL = """
SELECT 'crops' AS tbl, source_row, area, item, element FROM crops_wide
WHERE element <> 'Production' AND lower(trim(element)) = 'production'
UNION ALL
SELECT 'livestock', source_row, area, item, element FROM livestock_wide
WHERE element <> 'Production' AND lower(trim(element)) = 'production'"""

INCOME_CELL_AUDIT_SQL = f"""WITH cells AS (
  SELECT source_row, country, unnest(range({_I_YEARS[0]}, {_I_YEARS[-1] + 1})) AS year,
         unnest([{_I_COLS}]) AS cell
  FROM income_wide
)
SELECT source_row, country, CAST(year AS INTEGER) AS year, cell,
       CASE WHEN regexp_full_match(trim(cell), '{_NUMBER}') THEN CAST(trim(cell) AS DOUBLE) END AS amount
FROM cells
WHERE cell IS NOT NULL AND cell <> '..' AND NOT regexp_full_match(cell, '{_PLAIN}')"""

_DIFF = " + ".join(
    f"CASE WHEN l.y{y} IS DISTINCT FROM k.y{y} THEN 1 ELSE 0 END" for y in _P_YEARS
)
PRODUCTION_DUPLICATES_SQL = f"""WITH lines AS (
  SELECT 'crops' AS tbl, COALESCE(a.country, w.area) AS country, w.item, w.source_row, {", ".join(f"w.y{y}" for y in _P_YEARS)}
  FROM crops_wide w LEFT JOIN name_aliases a ON a.alias = w.area WHERE w.element = 'Production'
  UNION ALL
  SELECT 'livestock', COALESCE(a.country, w.area), w.item, w.source_row, {", ".join(f"w.y{y}" for y in _P_YEARS)}
  FROM livestock_wide w LEFT JOIN name_aliases a ON a.alias = w.area WHERE w.element = 'Production'
),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tbl, country, item ORDER BY source_row) AS rn FROM lines)
  WHERE rn = 1
)
SELECT l.tbl, l.source_row, l.country, l.item, k.source_row AS kept_source_row,
       CAST({_DIFF} AS INTEGER) AS changed_years
FROM lines l JOIN kept k ON k.tbl = l.tbl AND k.country = l.country AND k.item = l.item
WHERE l.source_row > k.source_row"""

# Weather -------------------------------------------------------------------

OBSERVATION_PAGES_SQL = f"WITH {_PAGES} SELECT * FROM obs"
READING_FILTER_SQL = f"""WITH {_PAGES}
SELECT * FROM obs WHERE datatype IN ('TAVG', 'PRCP')
  AND date BETWEEN TIMESTAMP '1961-01-01 00:00:00' AND TIMESTAMP '2017-01-01 00:00:00'"""
READINGS_UPSERT_SQL = f"WITH {_PAGES} SELECT * FROM latest"
LOCATE_READINGS_SQL = f"""WITH {_PAGES}
SELECT country, location_code, station, date, datatype, value FROM located"""
PIVOT_READINGS_SQL = f"""WITH {_PAGES}
SELECT location_code, station, date,
       max(CASE WHEN datatype = 'TAVG' THEN value END) AS tavg,
       max(CASE WHEN datatype = 'PRCP' THEN value END) AS prcp
FROM latest WHERE datatype IN ('TAVG', 'PRCP')
GROUP BY location_code, station, date"""
YEARLY_WEATHER_SQL = f"WITH {_PAGES} SELECT * FROM yearly"
COMPLETE_COUNTRIES_SQL = f"""WITH {_PAGES}
SELECT country,
       CAST(count(CASE WHEN datatype = 'TAVG' THEN 1 END) AS BIGINT) AS tavg_readings,
       CAST(count(CASE WHEN datatype = 'PRCP' THEN 1 END) AS BIGINT) AS prcp_readings,
       count(CASE WHEN datatype = 'TAVG' THEN 1 END) > 0 AND count(CASE WHEN datatype = 'PRCP' THEN 1 END) > 0 AS kept
FROM located_in_range WHERE value IS NOT NULL GROUP BY country"""
WEATHER_PANEL_SQL = f"WITH {_PAGES} SELECT country, year, tavg, prcp FROM weather"
WEATHER_ENRICHED_SQL = f"WITH {_PAGES} SELECT * FROM weather_enriched"
DISTINCT_COUNTRIES_SQL = f"WITH {_PAGES} SELECT DISTINCT country FROM weather"
STATION_COVERAGE_SQL = f"""WITH {_PAGES}
SELECT country, CAST(year(date) AS INTEGER) AS year,
       CAST(count(DISTINCT CASE WHEN datatype = 'TAVG' THEN station END) AS BIGINT) AS tavg_stations,
       CAST(count(DISTINCT CASE WHEN datatype = 'PRCP' THEN station END) AS BIGINT) AS prcp_stations
FROM located_in_range WHERE value IS NOT NULL GROUP BY 1, 2"""
PAGE_VALIDATION_SQL = f"""WITH {_PAGES}
SELECT b.page_id, b.location_code, b.start_date, b.page_offset, b.fetched_at,
       EXISTS (SELECT 1 FROM pages_checked g
               WHERE g.valid AND g.location_code = b.location_code AND g.start_date = b.start_date
                 AND g.end_date = b.end_date AND g.page_offset = b.page_offset
                 AND g.fetched_at > b.fetched_at) AS recovered
FROM pages_checked b WHERE NOT b.valid"""

SUSPECT_READINGS_SQL = f"""WITH {_PAGES},
valued AS (SELECT country, station, date, datatype, value FROM located_in_range WHERE value IS NOT NULL),
middle AS (
  SELECT *, median(value) OVER s AS median, count(*) OVER s AS n FROM valued
  WINDOW s AS (PARTITION BY country, station, datatype)
),
spread AS (
  SELECT *, median(abs(value - median)) OVER (PARTITION BY country, station, datatype) AS spread FROM middle
),
judged AS (SELECT *, n >= 10 AND round(abs(value - median), 6) > round(10 * spread, 6) AS suspect FROM spread),
means AS (
  SELECT country, datatype, year(date) AS y, avg(value) AS year_mean, avg(value) FILTER (NOT suspect) AS clean_mean
  FROM judged GROUP BY ALL
)
SELECT j.country, j.station, j.date, j.datatype, j.value, j.median, m.year_mean, m.clean_mean
FROM judged j JOIN means m ON m.country = j.country AND m.datatype = j.datatype AND m.y = year(j.date)
WHERE j.suspect"""
WEATHER_PANEL_HISTORY_SQL = f"""WITH {_PAGES},
fetched AS (SELECT *, CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS day FROM obs),
days AS (SELECT DISTINCT day FROM fetched),
as_of AS (
  SELECT d.day, f.* EXCLUDE (day) FROM days d JOIN fetched f ON f.day <= d.day
  QUALIFY row_number() OVER (
    PARTITION BY d.day, f.location_code, f.station, f.date, f.datatype ORDER BY f.fetched_at DESC, f.page_id DESC) = 1
),
means AS (
  SELECT day, a.country, CAST(year(date) AS INTEGER) AS year,
         avg(value) FILTER (datatype = 'TAVG') AS tavg, avg(value) FILTER (datatype = 'PRCP') AS prcp
  FROM as_of JOIN area_codes a ON a.location_code = as_of.location_code
  WHERE datatype IN ('TAVG', 'PRCP') AND date BETWEEN TIMESTAMP '1961-01-01 00:00:00' AND TIMESTAMP '2017-01-01 00:00:00'
  GROUP BY ALL
),
panels AS (
  SELECT *, true AS here FROM means
  QUALIFY count(tavg) OVER (PARTITION BY day, country) > 0 AND count(prcp) OVER (PARTITION BY day, country) > 0
),
states AS (
  SELECT k.country, k.year, d.day, p.tavg, p.prcp, p.here IS NOT NULL AS here, round(p.tavg, 6) AS t, round(p.prcp, 6) AS r
  FROM (SELECT DISTINCT country, year FROM panels) k CROSS JOIN days d
  LEFT JOIN panels p ON p.country = k.country AND p.year = k.year AND p.day = d.day
),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY country, year ORDER BY day)
  QUALIFY here <> lag(here, 1, false) OVER w OR t IS DISTINCT FROM lag(t) OVER w OR r IS DISTINCT FROM lag(r) OVER w
),
spans AS (SELECT *, lead(day) OVER (PARTITION BY country, year ORDER BY day) AS next FROM changes)
SELECT country, year, DATE '1970-01-01' + day AS valid_from, DATE '1970-01-01' + (next - 1) AS valid_to, tavg, prcp
FROM spans WHERE here"""

# Facts and coverage ------------------------------------------------------------

FACT_TABLE_SQL = f"WITH {_facts()} SELECT * FROM facts"
ITEM_CATALOG_SQL = f"WITH {_facts()} SELECT item FROM catalog"
ITEM_COVERAGE_SQL = f"""WITH {_facts()}
SELECT item, CAST(transactions AS BIGINT) AS transactions, CAST(countries AS BIGINT) AS countries FROM coverage"""
CATALOG_COVERAGE_SQL = f"WITH {_facts()} SELECT * FROM catalog_coverage"
ELIGIBLE_ITEMS_SQL = f"""WITH {_facts()}
SELECT * FROM catalog_coverage WHERE {_gate(defaults.MIN_COUNTRIES, defaults.MIN_FACTS)}"""
INSUFFICIENT_ITEMS_SQL = f"""WITH {_facts()}
SELECT * FROM catalog_coverage WHERE NOT ({_gate(defaults.MIN_COUNTRIES, defaults.MIN_FACTS)})"""
ITEM_SLICE_SQL = f"WITH {_facts()} SELECT * FROM facts WHERE item = 'Wheat, hard red'"
JOIN_COVERAGE_SQL = f"""WITH {_facts()},
src AS (
  SELECT country, year, 'p' AS s FROM crops WHERE country NOT IN ({_EXCLUDED})
  UNION ALL SELECT country, year, 'p' FROM livestock
  UNION ALL SELECT country, year, 'w' FROM weather
  UNION ALL SELECT country, year, 'i' FROM income
  UNION ALL SELECT country, year, 'f' FROM facts
)
SELECT country,
       CAST(count(DISTINCT CASE WHEN s = 'p' THEN year END) AS BIGINT) AS production_years,
       CAST(count(DISTINCT CASE WHEN s = 'w' THEN year END) AS BIGINT) AS weather_years,
       CAST(count(DISTINCT CASE WHEN s = 'i' THEN year END) AS BIGINT) AS income_years,
       CAST(count(DISTINCT CASE WHEN s = 'f' THEN year END) AS BIGINT) AS fact_years
FROM src GROUP BY country"""

# Model ---------------------------------------------------------------------------

TRAIN_TEST_SPLIT_SQL = f"""WITH {_facts()}
SELECT f.*, {_split_bucket(f"'{defaults.SPLIT_SEED}'")} < 7000 AS is_train
FROM facts f"""
LABELED_EXAMPLES_SQL = f"""WITH {_model()}
SELECT country, year, item, CAST(class AS INTEGER) AS label, features FROM examples"""
LABELED_EXAMPLES_WEATHER_SQL = f"""WITH {_model(weather_features=True)}
SELECT country, year, item, CAST(class AS INTEGER) AS label, features FROM examples"""
NB_FIT_SQL = f"WITH {_model()} SELECT * EXCLUDE (seed) FROM model"
NB_FIT_WEATHER_SQL = f"WITH {_model(weather_features=True)} SELECT * EXCLUDE (seed) FROM model"
NB_PREDICT_SQL = f"WITH {_model()} SELECT * EXCLUDE (seed) FROM predicted"
NB_PREDICT_WEATHER_SQL = f"WITH {_model(weather_features=True)} SELECT * EXCLUDE (seed) FROM predicted"
NB_ACCURACY_SQL = f"WITH {_model()} SELECT * EXCLUDE (seed) FROM accuracy"
ITEM_ACCURACY_SQL = f"WITH {_model()} SELECT * FROM results"
ITEM_ACCURACY_KNOWN_INCOME_SQL = f"WITH {_model(known_only=True)} SELECT * FROM results"
ANOMALY_BIN_BALANCE_SQL = f"""WITH {_model()},
binned AS (SELECT item,
       CASE WHEN round(zscore, 6) IS NULL THEN 'none'
            WHEN round(zscore, 6) < -1 THEN '< -1'
            WHEN round(zscore, 6) < 0 THEN '[-1, 0)'
            WHEN round(zscore, 6) < 1 THEN '[0, 1)'
            ELSE '>= 1' END AS zscore_bin,
       class FROM split WHERE NOT is_train)
SELECT e.item, b.zscore_bin, c.class, CAST(count(t.item) AS BIGINT) AS test_facts
FROM eligible e
CROSS JOIN (VALUES ('none'), ('< -1'), ('[-1, 0)'), ('[0, 1)'), ('>= 1')) b(zscore_bin)
CROSS JOIN (VALUES (1), (2), (3), (4), (5)) c(class)
LEFT JOIN binned t ON t.item = e.item AND t.zscore_bin = b.zscore_bin AND t.class = c.class
GROUP BY 1, 2, 3"""
CLASS_CONFUSION_SQL = f"""WITH {_model(weather_features=True)}
SELECT item, class, prediction, CAST(count(*) AS BIGINT) AS facts,
       count(*) / sum(count(*)) OVER (PARTITION BY item, class) AS share
FROM predicted GROUP BY item, class, prediction"""
INDICATOR_GOODS_STABILITY_SQL = f"""WITH {_model(seeds=range(1, 11), weather_features=True)},
ranked AS (
  SELECT item, seed, CAST(row_number() OVER (PARTITION BY seed ORDER BY accuracy DESC, item) AS INTEGER) AS rank
  FROM accuracy WHERE accuracy > {defaults.CHANCE_ACCURACY}
)
SELECT a.item, a.seed, r.rank, a.accuracy
FROM accuracy a LEFT JOIN ranked r ON r.item = a.item AND r.seed = a.seed
WHERE a.item IN (SELECT item FROM ranked)"""
RAINFALL_SENSITIVITY_SQL = f"""WITH {_facts(known_only=True)},
reported AS (
  SELECT country, year, item, change FROM livestock_enriched e
  WHERE production IS NOT NULL AND EXISTS (
    SELECT 1 FROM livestock b WHERE b.country = e.country AND b.item = e.item AND b.year = e.year - 1 AND b.production IS NOT NULL)
  UNION ALL
  SELECT country, year, item, change FROM crops_enriched e
  WHERE production IS NOT NULL AND EXISTS (
    SELECT 1 FROM crops b WHERE b.country = e.country AND b.item = e.item AND b.year = e.year - 1 AND b.production IS NOT NULL)
),
told AS (
  SELECT DISTINCT r.*, w.zscore, g.class, round(w.zscore, 6) < -1 OR round(w.zscore, 6) >= 1 AS abnormal
  FROM reported r
  JOIN weather_enriched w ON w.country = r.country AND w.year = r.year
  JOIN income_classes g ON g.country = r.country AND g.year = r.year
  WHERE w.zscore IS NOT NULL
),
counted AS (
  SELECT item, class,
         count(*) FILTER (NOT abnormal) AS normal_facts, count(*) FILTER (NOT abnormal AND change = 0) AS normal_falls,
         count(*) FILTER (abnormal) AS abnormal_facts, count(*) FILTER (abnormal AND change = 0) AS abnormal_falls
  FROM told GROUP BY item, class
)
SELECT *, abnormal_falls / NULLIF(abnormal_facts, 0) - normal_falls / NULLIF(normal_facts, 0) AS extra_risk
FROM counted"""
STUDY_ENTRY_SQL = f"""WITH {_model(min_countries=defaults.SMALL_MIN_COUNTRIES, min_facts=defaults.SMALL_MIN_FACTS)}
SELECT * FROM results"""

ITEM_ACCURACY_WEATHER_SQL = f"""WITH {_facts()},{_model_ctes("w_", weather_features=True)},{_model_ctes("c_")}
SELECT d.item, d.accuracy, c.accuracy AS majority_accuracy, d.transactions, d.countries
FROM w_results d JOIN c_accuracy c ON c.item = d.item"""

_UNKNOWN = """SELECT p.country, p.year, p.item, p.change, w.zscore
  FROM (SELECT country, year, item, change FROM crops_enriched
        UNION ALL SELECT country, year, item, change FROM livestock_enriched) p
  JOIN weather_enriched w ON w.country = p.country AND w.year = p.year
  WHERE NOT EXISTS (SELECT 1 FROM income_classes g WHERE g.country = p.country AND g.year = p.year)"""
INCOME_CLASS_FORECAST_SQL = f"""WITH {_facts(known_only=True)},{_together("SELECT * FROM facts", _UNKNOWN)}
SELECT * FROM predicted"""
_TRAINING_COUNTRY = f"('0x' || substr(md5('{defaults.SPLIT_SEED}|' || country), 1, 8))::BIGINT % 10000 < 7000"
UNSEEN_COUNTRY_ACCURACY_SQL = f"""WITH {_facts(known_only=True)},{_together(
    f"SELECT * FROM facts WHERE {_TRAINING_COUNTRY}", f"SELECT * FROM facts WHERE NOT ({_TRAINING_COUNTRY})"
)},
cases AS (SELECT DISTINCT country, year, class FROM facts WHERE NOT ({_TRAINING_COUNTRY}))
SELECT CAST(class AS INTEGER) AS class, count(*) AS cases,
       count(*) FILTER (prediction = class) AS correct,
       count(*) FILTER (abs(prediction - class) = 1) AS near,
       count(*) FILTER (prediction = class) / count(*) AS accuracy
FROM cases JOIN predicted USING (country, year) GROUP BY class"""
INCOME_GAP_FILL_SQL = f"""WITH forecast AS ({INCOME_CLASS_FORECAST_SQL}),
known AS (SELECT country, year, min(class) AS class FROM ({INCOME_CLASSES_KNOWN_ONLY_SQL}) GROUP BY country, year)
SELECT f.country, f.year, CAST(COALESCE(k.class, f.prediction) AS INTEGER) AS class, k.year AS income_year
FROM forecast f LEFT JOIN known k ON k.country = f.country AND k.year BETWEEN f.year - 5 AND f.year - 1
QUALIFY row_number() OVER (PARTITION BY f.country, f.year ORDER BY k.year DESC NULLS LAST) = 1"""
_EARLIER_PAGES = "(SELECT * FROM reading_pages WHERE fetched_at < TIMESTAMPTZ '2017-11-30 00:00:00+00') reading_pages"
STUDY_REFRESH_SQL = f"""WITH before AS ({ITEM_ACCURACY_WEATHER_SQL.replace("FROM reading_pages", f"FROM {_EARLIER_PAGES}")}),
after AS ({ITEM_ACCURACY_WEATHER_SQL})
SELECT item, b.accuracy AS accuracy_before, a.accuracy AS accuracy_after,
       b.transactions AS transactions_before, a.transactions AS transactions_after
FROM before b FULL JOIN after a USING (item)"""

INDICATOR_GOODS_SQL = f"""WITH w AS ({ITEM_ACCURACY_WEATHER_SQL})
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, item ASC) AS INTEGER) AS rank,
       item, accuracy, majority_accuracy, transactions, countries
FROM w WHERE accuracy > {defaults.CHANCE_ACCURACY}"""

TOP_ITEMS_SQL = f"""WITH {_model()}
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, item ASC) AS INTEGER) AS rank,
       item, accuracy, transactions, countries
FROM results ORDER BY rank LIMIT 100"""

RESULTS_PREVIEW_SQL = f"WITH {_model()} SELECT * FROM results ORDER BY item LIMIT 100"

RESULT_EXTENTS_SQL = f"""WITH {_model()}
SELECT CAST(min(transactions) AS BIGINT) AS min_transactions, CAST(max(transactions) AS BIGINT) AS max_transactions,
       CAST(min(countries) AS BIGINT) AS min_countries, CAST(max(countries) AS BIGINT) AS max_countries,
       min(transactions / (SELECT max(transactions) FROM results)) AS min_scaled,
       max(transactions / (SELECT max(transactions) FROM results)) AS max_scaled
FROM results"""

SCALE_BY_MAX_SQL = f"""WITH {_facts()}
SELECT item, transactions,
       transactions / NULLIF((SELECT max(transactions) FROM catalog_coverage), 0) AS scaled
FROM catalog_coverage"""

RESCALE_RANGE_SQL = f"""WITH {_facts()},
b AS (SELECT min(countries) AS lo, max(countries) AS hi FROM catalog_coverage)
SELECT item, countries, 0.3 + 0.6 * (countries - b.lo) / NULLIF(b.hi - b.lo, 0) AS width
FROM catalog_coverage, b"""

RESULTS_REPORT_SQL = f"""WITH {_model()},
s AS (SELECT *, transactions / (SELECT max(transactions) FROM results) AS transactions_scaled FROM results),
b AS (SELECT min(countries) AS clo, max(countries) AS chi,
             min(transactions_scaled) AS tlo, max(transactions_scaled) AS thi FROM s)
SELECT item, accuracy, transactions_scaled,
       0.3 + 0.6 * (countries - b.clo) / NULLIF(b.chi - b.clo, 0) AS countries_width,
       (transactions_scaled - b.tlo) / NULLIF(b.thi - b.tlo, 0) AS transactions_shade
FROM s, b"""

SPLIT_STABILITY_SQL = f"""WITH {_model(seeds=range(1, 11))}
SELECT item, CAST(count(accuracy) AS BIGINT) AS seeds, avg(accuracy) AS mean_accuracy,
       min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
FROM accuracy GROUP BY item"""


def statements() -> dict[str, str]:
    """Expected-result SQL per job name."""
    return {
        "crops_panel": CROPS_PANEL_SQL,
        "livestock_panel": LIVESTOCK_PANEL_SQL,
        "income_panel": INCOME_PANEL_SQL,
        "production_insert_or_ignore": CROPS_PANEL_SQL,
        "change_flag": CHANGE_FLAG_SQL,
        "series_gaps": SERIES_GAPS_SQL,
        "territory_breaks": TERRITORY_BREAKS_SQL,
        "production_stats": PRODUCTION_STATS_SQL,
        "production_zscore": PRODUCTION_ZSCORE_SQL,
        "exclude_countries": EXCLUDE_COUNTRIES_SQL,
        "crops_enriched": CROPS_ENRICHED_SQL,
        "livestock_enriched": LIVESTOCK_ENRICHED_SQL,
        "income_classes": INCOME_CLASSES_SQL,
        "income_classes_known_only": INCOME_CLASSES_KNOWN_ONLY_SQL,
        "harmonize_names": HARMONIZE_NAMES_SQL,
        "unmatched_names": UNMATCHED_NAMES_SQL,
        "dirty_element_labels": DIRTY_ELEMENT_LABELS_SQL,
        "income_cell_audit": INCOME_CELL_AUDIT_SQL,
        "production_duplicates": PRODUCTION_DUPLICATES_SQL,
        "observation_pages": OBSERVATION_PAGES_SQL,
        "reading_filter": READING_FILTER_SQL,
        "readings_upsert": READINGS_UPSERT_SQL,
        "readings_stream": READINGS_UPSERT_SQL,
        "locate_readings": LOCATE_READINGS_SQL,
        "pivot_readings": PIVOT_READINGS_SQL,
        "yearly_weather": YEARLY_WEATHER_SQL,
        "complete_countries": COMPLETE_COUNTRIES_SQL,
        "weather_panel": WEATHER_PANEL_SQL,
        "weather_panel_stream": WEATHER_PANEL_SQL,
        "weather_csv_sink": WEATHER_PANEL_SQL,
        "weather_enriched": WEATHER_ENRICHED_SQL,
        "distinct_countries": DISTINCT_COUNTRIES_SQL,
        "page_validation": PAGE_VALIDATION_SQL,
        "station_coverage": STATION_COVERAGE_SQL,
        "fact_table": FACT_TABLE_SQL,
        "item_catalog": ITEM_CATALOG_SQL,
        "item_coverage": ITEM_COVERAGE_SQL,
        "catalog_coverage": CATALOG_COVERAGE_SQL,
        "eligible_items": ELIGIBLE_ITEMS_SQL,
        "insufficient_items": INSUFFICIENT_ITEMS_SQL,
        "item_slice": ITEM_SLICE_SQL,
        "join_coverage": JOIN_COVERAGE_SQL,
        "train_test_split": TRAIN_TEST_SPLIT_SQL,
        "labeled_examples": LABELED_EXAMPLES_SQL,
        "labeled_examples_weather": LABELED_EXAMPLES_WEATHER_SQL,
        "nb_fit": NB_FIT_SQL,
        "nb_fit_weather": NB_FIT_WEATHER_SQL,
        "nb_predict": NB_PREDICT_SQL,
        "nb_predict_weather": NB_PREDICT_WEATHER_SQL,
        "nb_accuracy": NB_ACCURACY_SQL,
        "item_accuracy": ITEM_ACCURACY_SQL,
        "results_csv_sink": ITEM_ACCURACY_SQL,
        "item_accuracy_known_income": ITEM_ACCURACY_KNOWN_INCOME_SQL,
        "study_entry": STUDY_ENTRY_SQL,
        "anomaly_bin_balance": ANOMALY_BIN_BALANCE_SQL,
        "item_accuracy_weather": ITEM_ACCURACY_WEATHER_SQL,
        "indicator_goods": INDICATOR_GOODS_SQL,
        "top_items": TOP_ITEMS_SQL,
        "results_preview": RESULTS_PREVIEW_SQL,
        "result_extents": RESULT_EXTENTS_SQL,
        "scale_by_max": SCALE_BY_MAX_SQL,
        "rescale_range": RESCALE_RANGE_SQL,
        "results_report": RESULTS_REPORT_SQL,
        "split_stability": SPLIT_STABILITY_SQL,
        "class_confusion": CLASS_CONFUSION_SQL,
        "indicator_goods_stability": INDICATOR_GOODS_STABILITY_SQL,
        "rainfall_sensitivity": RAINFALL_SENSITIVITY_SQL,
        "income_class_forecast": INCOME_CLASS_FORECAST_SQL,
        "unseen_country_accuracy": UNSEEN_COUNTRY_ACCURACY_SQL,
        "study_refresh": STUDY_REFRESH_SQL,
        "study_from_files": ITEM_ACCURACY_WEATHER_SQL,
        "income_gap_fill": INCOME_GAP_FILL_SQL,
        "suspect_readings": SUSPECT_READINGS_SQL,
        "weather_panel_history": WEATHER_PANEL_HISTORY_SQL,
    }
