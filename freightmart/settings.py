"""Business parameters for the jobs, defaulting to the freight network's standard values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

SHIPMENT_FILE_PREFIX = "shipments_"
ISO_DATE = "yyyy-MM-dd"

# A file that lacks any of these columns cannot be loaded.
REQUIRED_COLUMNS = (
    "shipment_id",
    "shipment_date",
    "warehouse",
    "carrier",
    "customer_id",
    "destination_city",
    "vehicle_type",
    "weight_kg",
    "shipping_cost",
    "status",
)

# Columns required when a file is only validated, not loaded.
CORE_COLUMNS = (
    "shipment_id",
    "customer_id",
    "shipment_date",
    "warehouse",
    "carrier",
    "weight_kg",
    "shipping_cost",
)

# Fixed exchange rates. Divide a cost by its currency's rate to convert it to USD.
FIXED_RATES = {"INR": Decimal(85), "USD": Decimal(1), "EUR": Decimal(98)}


@dataclass(frozen=True)
class Pricing:
    """Settings for converting a billed cost to USD.

    Rows with no currency use ``default_currency``. Currencies with no exchange rate use the rate
    of ``fallback_currency``.
    """

    rates: Mapping[str, Decimal] = field(default_factory=FIXED_RATES.copy)
    default_currency: str = "INR"
    fallback_currency: str = "INR"
    fuel_surcharge: Decimal = Decimal("0.08")

    def __post_init__(self) -> None:
        if self.fallback_currency not in self.rates:
            raise ValueError(
                f"the fallback currency {self.fallback_currency} has no rate"
            )
        if any(rate <= 0 for rate in self.rates.values()):
            raise ValueError("exchange rates must be above zero")


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Dates within any of the ``gaps`` are treated as out of range."""

    first_day: date = date(2025, 1, 1)
    last_day: date = date(2026, 12, 31)
    gaps: tuple["Calendar", ...] = ()

    @property
    def days(self) -> int:
        return max((self.last_day - self.first_day).days + 1, 0)


@dataclass(frozen=True)
class Tariff:
    """A list price: a base fee plus prices per kilogram and kilometre, in the default currency."""

    base_fee: Decimal = Decimal(80)
    per_kg: Decimal = Decimal(12)
    per_km: Decimal = Decimal("1.8")


@dataclass(frozen=True)
class LoadSettings:
    """File selection, date validation and pricing settings for a shipment load.

    Each file uses one of the ``date_formats``. A star schema load validates dates against
    ``dim_date``, falling back to ``calendar`` if that table is empty.
    """

    file_prefix: str = SHIPMENT_FILE_PREFIX
    required_columns: tuple[str, ...] = REQUIRED_COLUMNS
    calendar: Calendar = Calendar()
    pricing: Pricing = field(default_factory=Pricing)
    date_formats: tuple[str, ...] = (ISO_DATE,)


DEFAULT_PRICING = Pricing()
DEFAULT_CALENDAR = Calendar()
DEFAULT_TARIFF = Tariff()
DEFAULT_LOAD_SETTINGS = LoadSettings()

# Fixed timestamp recorded by jobs that run against a working copy, so that dry runs are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 10, 2)
