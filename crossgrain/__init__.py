"""Movie-rating analytics on Spark: find the favourites of users who dislike top-rated movies."""

from crossgrain.settings import LEGACY_RULES, STANDARD_RULES, ReportSettings, Rules

__all__ = ["LEGACY_RULES", "STANDARD_RULES", "ReportSettings", "Rules"]
