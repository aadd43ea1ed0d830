"""Declared checks of the rentals and shop sources: which column must satisfy what.

These declarations drive both the individual check jobs (``sparkdq.plans.shop``) and
the whole suite (``sparkdq.plans.suite``).
"""

from __future__ import annotations

import datetime as _dt

from sparkdq.functions.text import BIRTHDAY_PLACEHOLDERS

# Columns that must never be NULL, as (table, column).
NOT_NULL_USES = (
    ("shop_orders", "order_id"), ("shop_orders", "customer_id"), ("shop_orders", "status"),
    ("shop_orders", "amount"), ("shop_orders", "loaded_at"), ("shop_orders", "created_at"),
    ("shop_customers", "customer_id"), ("shop_customers", "email"),
    ("shop_customers", "birthday"), ("raw_listings", "id"), ("raw_listings", "host_id"),
    ("raw_hosts", "id"), ("raw_hosts", "name"), ("raw_reviews", "listing_id"),
)

# Columns whose non-NULL values must be unique, as (table, column).
UNIQUE_USES = (
    ("shop_orders", "order_id"), ("shop_customers", "customer_id"),
    ("shop_customers", "email"), ("raw_listings", "id"), ("raw_hosts", "id"),
)

# Accepted values per (table, column); comparison is exact.
ACCEPTED_VALUES = (
    ("raw_listings", "room_type", ("Entire home/apt", "Private room", "Shared room",
                                   "Hotel room")),
    ("raw_hosts", "is_superhost", ("t", "f")),
    ("raw_reviews", "sentiment", ("positive", "neutral", "negative")),
    ("shop_orders", "status", ("PLACED", "SHIPPED", "CANCELLED", "DELIVERED", "REFUNDED")),
    ("shop_orders", "currency", ("SEK", "CAD", "AUD", "GBP", "JPY", "CHF", "NOK", "DKK",
                                 "USD", "EUR", "NZD")),
)

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("raw_listings", "host_id", "raw_hosts", "id"),
    ("raw_reviews", "listing_id", "raw_listings", "id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
)

# Text formats, matched against the whole value, per (table, column).
REGEX_FORMATS = (
    ("raw_listings", "price", r"^\$[0-9][0-9.]+$"),
    ("shop_customers", "email", r"^.+@.+[.].+$"),
    ("shop_customers", "birthday", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
)

# International phone form: a plus sign and 5 to 15 digits.
PHONE_FORMATS = (r"^[+][0-9]{5,15}$",)

# Birthday placeholders and the failure fractions that warn and fail.
BIRTHDAY_PLACEHOLDER_VALUES = BIRTHDAY_PLACEHOLDERS
BIRTHDAY_PLACEHOLDER_WARN = 0.02
BIRTHDAY_PLACEHOLDER_ERROR = 0.05

# Oldest accepted birthday, and the minimum customer age in years.
OLDEST_BIRTHDAY = _dt.date(1910, 1, 1)
MINIMUM_AGE_YEARS = 18

# Smallest accepted order amount.
MIN_ORDER_AMOUNT = "0.01"

# Orders may stay PLACED at most this many days after their order date.
PLACED_MAX_DAYS = 7

# Freshness rules: (table, time column, warn after seconds, error after seconds).
FRESHNESS_RULES = (
    ("raw_reviews", "date", 3600, 24 * 3600),
    ("shop_orders", "loaded_at", 10 * 86400, 20 * 86400),
    ("shop_customers", "loaded_at", 10 * 86400, 20 * 86400),
)
