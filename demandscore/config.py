"""Model constants and run parameters.

Every number the demand model depends on lives here, in one frozen object, so
a run can be reproduced from its config and a team can change a weight or a
band without touching any job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Weights of the expected-demand model, in the order the terms are added.
# The order matters: the sum is evaluated left to right in double precision.
DEMAND_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("city_score", 0.20),
    ("transport_score", 0.20),
    ("poi_score", 0.15),
    ("revenue_score", 0.15),
    ("weather_score", 0.10),
    ("safety_score", 0.10),
    ("time_score", 0.10),
)

# Temperature marks, in degrees Celsius; the first matching rule wins.
#   20 to 30 inclusive -> 50, below 20 -> 25, anything else (above 30) -> 10
TEMPERATURE_BANDS: tuple[tuple, ...] = (
    ("between", 20.0, 30.0, 50),
    ("below", 20.0, 25),
)
TEMPERATURE_DEFAULT_MARKS = 10

# Rain marks, in mm over one hour; the first matching rule wins.
#   exactly 0 -> 50, up to 2 (negatives too) -> 40, up to 5 -> 25,
#   up to 10 -> 10, anything more -> 0
RAIN_BANDS: tuple[tuple, ...] = (
    ("equal", 0.0, 50),
    ("at_most", 2.0, 40),
    ("at_most", 5.0, 25),
    ("at_most", 10.0, 10),
)
RAIN_DEFAULT_MARKS = 0

# Relative scooter demand by hour of day: (first hour, last hour, value).
# Hours 0-5 night, 9 and 18 office peaks, 12-14 food delivery, 19-21 dinner.
HOUR_VALUES: tuple[tuple[int, int, int], ...] = (
    (0, 5, 0),
    (6, 6, 2),
    (7, 7, 4),
    (8, 8, 6),
    (9, 9, 10),
    (10, 11, 6),
    (12, 14, 10),
    (15, 16, 4),
    (17, 17, 6),
    (18, 18, 8),
    (19, 21, 10),
    (22, 23, 2),
)
# The hour profile is scaled by this factor before taking shares; it cancels.
TIME_VALUE_FACTOR = 10

# Passengers per daily flight and per daily train.
PASSENGERS_PER_FLIGHT = 200
PASSENGERS_PER_TRAIN = 1500

# Public current-weather endpoint with metric units; {city} is filled in,
# percent-encoded. An access key is added only inside the fetcher.
DEFAULT_WEATHER_URL_TEMPLATE = (
    "https://api.openweathermap.org/data/2.5/weather?q={city}&units=metric"
)

# Default moment for time-of-day scoring: 09:00 in India.
DEFAULT_TZ = "Asia/Kolkata"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 3, 30, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class DemandConfig:
    """Parameters of one scoring run.

    places is the number of decimals every score, demand and contribution is
    rounded to (half away from zero); None keeps full precision, which matters
    once tens of thousands of cities share 100 percent.
    """

    weights: tuple[tuple[str, float], ...] = DEMAND_WEIGHTS
    places: int | None = 2
    top_tourism: int = 5
    shortlist_size: int = 10
    population_rows_per_page: int = 15
    default_population_l: int = 15
    default_tourists_cr: float = 1.0
    as_of: dt.datetime | None = DEFAULT_AS_OF
    tz: str = DEFAULT_TZ
    table_class: str = "wikitable"
    population_cell: int = 3
    city_cell: int = 1
    min_cells: int = 5
    url_template: str = DEFAULT_WEATHER_URL_TEMPLATE
    lateness: dt.timedelta = field(default_factory=lambda: dt.timedelta(hours=1))


DEFAULT_CONFIG = DemandConfig()
