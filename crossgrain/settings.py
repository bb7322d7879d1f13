"""Configuration for the contrarian report."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Flags for legacy counting and tie-breaking behaviour, all disabled by default.

    Attributes:
        support_counts_rows: require R rating rows per movie instead of R distinct raters.
        movie_ties_ignore_year: break mean rating ties by title, ignoring the release year.
        coverage_counts_rows: check that a user rated all top movies by row count instead of
            distinct movies, so a duplicate rating can make up for a missing one.
        user_ids_sort_as_text: sort tied user IDs lexicographically, so 10 comes before 9.
        title_ties_span_years: when a user has several favourites in the latest year, break the
            tie by title across favourites from all years instead of only the latest.
    """

    support_counts_rows: bool = False
    movie_ties_ignore_year: bool = False
    coverage_counts_rows: bool = False
    user_ids_sort_as_text: bool = False
    title_ties_span_years: bool = False


STANDARD_RULES = Rules()
LEGACY_RULES = Rules(
    support_counts_rows=True,
    movie_ties_ignore_year=True,
    coverage_counts_rows=True,
    user_ids_sort_as_text=True,
    title_ties_span_years=True,
)


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters (R, M and U) and the counting and tie-breaking rules.

    Attributes:
        min_raters: R, the minimum number of raters for a movie to be ranked.
        movie_count: M, the number of top movies.
        user_count: U, the number of contrarian users.
    """

    min_raters: int = 50
    movie_count: int = 5
    user_count: int = 25
    rules: Rules = STANDARD_RULES

    def __post_init__(self) -> None:
        if self.movie_count < 1:
            raise ValueError(
                f"movie_count (M) must be at least 1, not {self.movie_count}"
            )
        if self.user_count < 1:
            raise ValueError(
                f"user_count (U) must be at least 1, not {self.user_count}"
            )


DEFAULT_SETTINGS = ReportSettings()
