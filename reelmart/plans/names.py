"""Single source of truth for warehouse object names."""

from dataclasses import asdict, dataclass

DATABASE = "movie_analytics"


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the staged tables, dimension views, fact table and season UDF."""

    purchases_typed: str = "purchases_typed"
    purchases_export: str = "purchases_export"
    reviews: str = "movies_reviews"
    logs: str = "logs_reviews"
    dim_date: str = "dim_date"
    dim_devices: str = "dim_devices"
    dim_location: str = "dim_location"
    dim_os: str = "dim_os"
    facts: str = "facts_movie_analytics"
    season_function: str = "get_season"

    def in_database(self, database: str) -> "TableNames":
        """Return a copy with every name qualified by `database`."""
        return TableNames(
            **{field: f"{database}.{name}" for field, name in asdict(self).items()}
        )
