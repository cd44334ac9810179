"""Names and fixed vocabularies of the hit data model."""

from __future__ import annotations

# The twelve columns every delivered hit file must carry, in the usual file order.
HIT_COLUMNS: tuple[str, ...] = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)

# Column naming the delivered file a hit row came from.
SOURCE_FILE = "source_file"

# Default search-engine registry: base domain -> query parameter holding the keyword.
DEFAULT_ENGINES: dict[str, str] = {
    "google.com": "q",
    "yahoo.com": "p",
    "bing.com": "q",
    "msn.com": "q",
}

# Shop event codes as written in event_list, with their names.
EVENT_NAMES: dict[str, str] = {
    "1": "purchase",
    "2": "product view",
    "10": "cart open",
    "11": "checkout",
    "12": "cart add",
    "13": "cart remove",
    "14": "cart view",
}

PURCHASE_EVENT = "1"
CART_ADD_EVENT = "12"

# Money is held exactly; totals are cast back to this type.
MONEY_TYPE = "decimal(24,6)"

# Display headers of the published report file.
REPORT_HEADERS: tuple[str, str, str] = ("Search Engine Domain", "Search Keyword", "Revenue")
# Column names of report DataFrames (the display headers in snake case).
REPORT_COLUMNS: tuple[str, str, str] = ("search_engine_domain", "search_keyword", "revenue")


def missing_hit_columns(columns) -> list[str]:
    """Required hit columns absent from ``columns`` (exact case), in the usual order."""
    present = set(columns)
    return [name for name in HIT_COLUMNS if name not in present]


class MissingColumnsError(ValueError):
    """A hit table or file lacks required columns."""

    def __init__(self, missing, where: str | None = None):
        self.missing = list(missing)
        place = f" in {where}" if where else ""
        super().__init__(f"Missing required columns{place}: {', '.join(self.missing)}")
