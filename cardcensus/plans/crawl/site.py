"""URL structure of the crawled site and helpers for querying stored fetches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from cardcensus.functions import urls
from cardcensus.functions.values import has_text
from cardcensus.operators.latest import latest

FETCH_ORDER = ("requested_at", "fetch_id")


@dataclass(frozen=True)
class Site:
    """A site whose report URLs are ``origin/section`` followed by sport, year and set, without URL encoding."""

    origin: str = "https://slabs.example"
    section: str = "pop-report"

    @property
    def root(self) -> str:
        return f"{self.origin}/{self.section}"

    @property
    def link_marker(self) -> str:
        """The href substring that identifies a report link."""
        return f"/{self.section}/"

    def url_of(self, *path_columns: str) -> Column:
        """Build a listing page URL by appending the values of ``path_columns`` to the root."""
        return concat_ws("/", lit(self.root), *path_columns)

    def absolute(self, href: Column | str) -> Column:
        """Resolve an href to an absolute URL, or null if it is missing or empty."""
        return when(has_text(href), urls.resolve_url(href, self.origin))


SITE = Site()


def loaded(fetches: DataFrame) -> DataFrame:
    """Return the fetches with a non-empty response body."""
    return fetches.filter(col("html") != "")


def get_latest_pages(
    fetches: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return ``columns`` from the latest loaded page for each key. Pass a hash of the HTML where that is enough."""
    return latest(
        loaded(fetches).select(*keys, *FETCH_ORDER, *columns), keys, FETCH_ORDER
    )


def last_request_time(fetches: DataFrame) -> Column:
    """Return the latest request timestamp, used instead of the current time to keep results reproducible."""
    return fetches.agg(F.max("requested_at")).scalar()
