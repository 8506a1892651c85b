"""Domain constants of the listing lake: keys, null profiles, rates and limits.

Every operator takes these as parameters, so the defaults here only describe
the house-listing domain.
"""

from __future__ import annotations

# The eight fields of a listing record, in record order.
LISTING_FIELDS = ("id", "price", "sqft", "bedrooms", "bathrooms", "location", "year_built", "condition")

# Fields stored as 32-bit integers in the batch tables.
INT_FIELDS = ("id", "price", "sqft", "bedrooms", "year_built")

# A log position identifies one message of the topic.
LOG_POSITION = ("topic", "partition", "offset")

# A listing version: a repriced house is a second key.
BUSINESS_KEY = ("id", "price", "sqft", "location", "year_built")

# Order that picks the latest delivery of a business key: offset, then partition, then topic.
LATEST_ORDER = ("offset", "partition", "topic")

# Year that house_age is measured against, and the sqft smoothing term of price_per_sqft.
AS_OF_YEAR = 2026
SQFT_EPSILON = 0.1

# Batch cleaning profile: rows missing a required field are dropped, then defaults fill the rest.
BATCH_REQUIRED = ("price", "location", "year_built")
BATCH_DEFAULTS = {"sqft": 0, "bedrooms": 0, "bathrooms": 0.0, "condition": "Unknown"}

# Speed-layer profile: nothing is dropped; these defaults fill missing values.
SPEED_DEFAULTS = {"price": 0.0, "sqft": 0, "location": "Unknown", "condition": "Good"}

# Condition score used as a model feature; any other label scores 0.
CONDITION_SCORES = {"Excellent": 3, "Good": 2, "Fair": 1}

# Labels the valuation form accepts.
KNOWN_LOCATIONS = ("Downtown", "Suburb", "Rural", "Waterfront", "Mountain", "City Center", "Countryside")
KNOWN_CONDITIONS = ("Excellent", "Good", "Fair", "Poor")

# Inclusive limits of the valuation form's numeric inputs.
FORM_LIMITS = {"sqft": (100, 10000), "bedrooms": (0, 10), "bathrooms": (0, 10), "year_built": (1800, 2026)}

# Rule-based valuation: price per square foot by location, and a factor by condition.
LOCATION_RATES = {
    "Waterfront": 500.0,
    "City Center": 450.0,
    "Downtown": 400.0,
    "Mountain": 300.0,
    "Suburb": 250.0,
    "Countryside": 180.0,
    "Rural": 150.0,
}
DEFAULT_RATE = 250.0
CONDITION_ADJUSTMENTS = {"Excellent": 1.3, "Good": 1.1, "Fair": 0.9, "Poor": 0.7}
DEFAULT_ADJUSTMENT = 1.0
BEDROOM_PREMIUM = 5000.0
BATHROOM_PREMIUM = 3000.0
MIN_AGE_FACTOR = 0.5
AGE_DEPRECIATION_YEARS = 200.0

# Fixed shares the valuation page splits a price into: (factor, share, impact).
VALUATION_BREAKDOWN = (
    ("Base (Location)", 0.40, "High"),
    ("Sqft Factor", 0.30, "High"),
    ("Condition Adj.", 0.15, "Medium"),
    ("Age Factor", 0.10, "Medium"),
    ("Room Premium", 0.05, "Low"),
)

# Default topic of the listing stream.
LISTINGS_TOPIC = "listings.v1"

# Rank accuracy of the median sketch: the returned rank is within n / accuracy of the median.
MEDIAN_ACCURACY = 10000
