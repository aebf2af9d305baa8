"""Regional statistics on Spark: census, school register and employment records to
normalised tables, reports, chart datasets and map datasets."""

from .config import DEFAULTS, Settings
from .tables import RegionalTables

__all__ = ["DEFAULTS", "Settings", "RegionalTables"]
