"""The order-feed contract: column names, mandatory values, layout and limits.

Every operator takes its column lists from a :class:`FeedContract`, so a feed
with other names can reuse the whole pipeline. ``ORDER_FEED`` is the default.
"""

from __future__ import annotations

from dataclasses import dataclass


# The ten column names every delivered CSV header must contain, in the
# order they are published and staged.
REQUIRED_COLUMNS = (
    "client_id",
    "client_name",
    "order_id",
    "product_id",
    "product_description",
    "product_price",
    "product_ccf",
    "product_volume",
    "point_of_sale_channel",
    "status",
)

# The five columns a row must carry a value in; a row lacking one is dropped.
MANDATORY_COLUMNS = ("client_id", "order_id", "product_id", "product_price", "status")

# Optional columns that some deliveries add and that staging keeps.
EXTRA_COLUMNS = ("note",)

# Staging directory layout: first by status, then by sales channel.
PARTITION_COLUMNS = ("status", "point_of_sale_channel")

# Delimiters a delivery may use, and the wider set the detector scores,
# in tie-breaking order.
ALLOWED_DELIMITERS = (",", ";", "|")
CANDIDATE_DELIMITERS = (",", ";", "|", "\t", ":")

# Text that the small-file path reads as a missing value: the empty string
# plus the default missing-value markers of the pandas CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Files of this many bytes or more take the large-file path, which replaces
# staging; smaller files are appended (500 MiB).
LARGE_FILE_BYTES = 524_288_000

# Delimiter sample sizes: characters on the small-file path, bytes on the
# large-file path.
SMALL_SAMPLE_CHARS = 2048
LARGE_SAMPLE_BYTES = 1024

# The landing bucket whose uploads start an ingest run.
RAW_BUCKET = "orders-raw-landing-prd"

# Lookup API: path -> (published model, request parameter, key column).
LOOKUP_ROUTES = {
    "/clients": ("clients", "client_id", "client_id"),
    "/orders": ("orders", "order_id", "order_id"),
    "/orders_per_client": ("orders_per_client", "client_id", "client_id"),
    "/orders_status_summary": ("orders_status_summary", "status_id", "status"),
    "/products": ("products", "product_id", "product_id"),
    "/sales_per_product": ("sales_per_product", "product_id", "product_id"),
}


@dataclass(frozen=True)
class FeedContract:
    required: tuple[str, ...] = REQUIRED_COLUMNS
    mandatory: tuple[str, ...] = MANDATORY_COLUMNS
    extra: tuple[str, ...] = EXTRA_COLUMNS
    partition_by: tuple[str, ...] = PARTITION_COLUMNS
    allowed_delimiters: tuple[str, ...] = ALLOWED_DELIMITERS
    candidate_delimiters: tuple[str, ...] = CANDIDATE_DELIMITERS
    null_tokens: tuple[str, ...] = NULL_TOKENS
    large_file_bytes: int = LARGE_FILE_BYTES

    @property
    def staging_columns(self) -> tuple[str, ...]:
        """Data columns of staging: the required names, then the extras."""
        return self.required + tuple(c for c in self.extra if c not in self.required)

    @property
    def staging_ddl(self) -> str:
        return ", ".join(f"`{c}` STRING" for c in self.staging_columns)


ORDER_FEED = FeedContract()


@dataclass(frozen=True)
class Sample:
    """How much of a file's start the delimiter detector looks at."""

    size: int
    unit: str  # "chars" or "bytes"


SMALL_FILE_SAMPLE = Sample(SMALL_SAMPLE_CHARS, "chars")
LARGE_FILE_SAMPLE = Sample(LARGE_SAMPLE_BYTES, "bytes")
