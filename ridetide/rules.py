"""Business rules that define demand and supply and convert their ratio to a surge multiplier."""

from dataclasses import dataclass
from datetime import timedelta

# Event types that producers send. Requests are demand and availability pings are supply.
REQUEST = "ride_request"
PING = "driver_available"
ACCEPTED = "ride_accepted"
STARTED = "ride_started"
COMPLETED = "ride_completed"
EVENT_TYPES = (REQUEST, PING, ACCEPTED, STARTED, COMPLETED)
DRIVER_EVENT_TYPES = (PING, ACCEPTED, STARTED, COMPLETED)

# Price tiers. The values match the names in the dashboard's stylesheet.
TIER_NORMAL = "surge-normal"
TIER_ELEVATED = "surge-elevated"
TIER_ACTIVE = "surge-active"

LOG_RETENTION = timedelta(days=30)


@dataclass(frozen=True)
class PricingRule:
    """Pricing settings shared by the stream, the backfill and every report.

    Attributes:
        window: Duration of the epoch-aligned pricing windows.
        lateness: Watermark delay: how long a window stays open after it ends, in event time.
        floor: Minimum multiplier.
        cap: Maximum multiplier.
        hotspot_above: A multiplier strictly above this is a hotspot.
        elevated_above: A multiplier strictly above this is at least in the elevated tier.
        active_from: A multiplier at or above this is in the active tier.
    """

    window: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=5)
    floor: float = 1.0
    cap: float = 5.0
    hotspot_above: float = 2.0
    elevated_above: float = 1.2
    active_from: float = 2.0

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError("window must be positive")
        if self.lateness < timedelta(0):
            raise ValueError("lateness must not be negative")
        if not 1.0 <= self.floor <= self.cap:
            raise ValueError("floor and cap must satisfy 1 <= floor <= cap")


STANDARD_RULE = PricingRule()
