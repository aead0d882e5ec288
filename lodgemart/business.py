"""The hotel group's business constants: code sets, exchange rates and default dimension members."""

from datetime import date

from lodgemart.functions.dates import Period

# Date range of the date dimension. Reports exclude activity outside this range.
CALENDAR = Period(date(2020, 1, 1), date(2024, 12, 31))

# Placeholders for a missing customer and for any other missing value.
GUEST = "GUEST"
UNKNOWN = "Unknown"

DEFAULT_TIER = "Bronze"
DEFAULT_CATEGORY = "Other"

# Canonical labels mapped to the lowercase variants used by the source systems.
BOOKING_STATUSES = {
    "Confirmed": ("confirmed", "confirm"),
    "Checked In": ("checkedin", "checked_in", "checked in", "checked-in"),
    "Checked Out": ("checkedout", "checked_out", "checked out", "completed"),
    "Cancelled": ("canceled", "cancelled", "cancel", "cnx"),
    "No Show": ("no_show", "no show", "noshow", "no-show"),
}
MENU_ITEMS = {
    "Nasi Goreng": ("nasi goreng spesial", "nasi_goreng", "nasi goreng"),
    "Cocktail": ("coctail", "cocktail"),
    "Coffee": ("coffee", "coffee (hot)", "kopi"),
}
PAYMENT_METHODS = {
    "Cash": ("cash",),
    "Credit Card": ("credit card", "cc"),
    "Dana": ("dana",),
    "GoPay": ("gopay",),
    "OVO": ("ovo",),
}

CANCELLED = "Cancelled"
NO_SHOW = "No Show"
# Booking statuses that indicate the guest arrived.
STAYED = ("Checked In", "Checked Out")

HOME_CURRENCY = "IDR"
# Fixed exchange rates in IDR per unit. Amounts in any other currency are treated as IDR.
FIXED_RATES = {"USD": 15800.0, "SGD": 11700.0, "AUD": 10200.0}
