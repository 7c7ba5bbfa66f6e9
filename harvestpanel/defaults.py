"""Study parameters: year ranges, exclusions, thresholds and column names.

Every operator takes these as arguments; the values here are the study's
own settings and serve only as defaults of the ready-made jobs.
"""

from __future__ import annotations

# Years covered by each wide source file (inclusive ranges).
PRODUCTION_YEARS = tuple(range(1961, 2015))
INCOME_YEARS = tuple(range(1968, 2017))

# Prefix of the year columns in the wide files (`y1961`, `y1962`, ...).
YEAR_PREFIX = "y"

# Element label that marks production lines in the wide production files.
PRODUCTION_ELEMENT = "Production"

# Countries whose territory changed over the study period; their crop
# series are dropped before modelling.
TERRITORY_CHANGED = (
    "China",
    "Russia",
    "Yemen",
    "Serbia",
    "Vietnam",
    "United Kingdom",
    "France",
)

# Weather request: yearly summaries of mean temperature and rainfall over
# this inclusive date range.
WEATHER_DATATYPES = ("TAVG", "PRCP")
WEATHER_START = "1961-01-01 00:00:00"
WEATHER_END = "2017-01-01 00:00:00"

# Size gate of the study: an item is modelled only with at least this many
# distinct countries and facts.
MIN_COUNTRIES = 50
MIN_FACTS = 1000

# Small-sample gate for quick end-to-end runs on little data.
SMALL_MIN_COUNTRIES = 10
SMALL_MIN_FACTS = 50

# Hash split: share of facts used for training, and the default seed.
TRAIN_SHARE = 0.7
SPLIT_SEED = 42

# Naive Bayes additive smoothing (MLlib's default).
SMOOTHING = 1.0

# Number of income classes (quintiles) and the matching chance level.
INCOME_CLASSES = 5
CHANCE_ACCURACY = 0.2

# Rainfall z-score bins of the documented model: < -1, [-1, 0), [0, 1), >= 1.
ZSCORE_BIN_EDGES = (-1.0, 0.0, 1.0)

# Chart scaling: bar widths span this range of country counts.
WIDTH_RANGE = (0.3, 0.9)
