"""demandscore: rank cities by expected scooter demand on Apache Spark.

Signals from files, scraped list pages and stored weather responses become
shares of their totals, are joined per city, weighted into an expected demand
and allocated as each city's share of the total.
"""

from demandscore.config import DEFAULT_CONFIG, DemandConfig

__all__ = ["DEFAULT_CONFIG", "DemandConfig"]
