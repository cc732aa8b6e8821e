"""Business rules that can be configured per run."""

from dataclasses import dataclass, field
from datetime import datetime

# Order statuses that count as a sale.
SALE_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")

# Rules for choosing which sale determines a customer's home location.
EARLIEST_PURCHASE, SOURCE_ORDER = HOME_RULES = ("earliest_purchase", "source_order")


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all tables, reports, streams and models.

    Attributes:
        churn_window_days: A customer is churned after more than this many full days without a sale.
        valid_statuses: Order statuses that count as a sale, matched exactly.
        snapshot: Timezone-naive as-of timestamp for measuring recency; later orders are ignored.
            Defaults to the timestamp of the latest sale.
        lifespan_years: Projection horizon for an active customer's lifetime value.
        min_observed_years: Minimum tenure used to compute a purchase rate, so that a single
            recent order is not extrapolated to one order per day.
        zip_width: Zip prefixes shorter than this are padded with leading zeros.
        unknown_label: Placeholder for a missing location, category or payment type.
        time_formats: Timestamp formats to try in order, such as ``dd/MM/yyyy HH:mm``.
            Defaults to year-first ISO formats.
        home_rule: Whether a customer's home location comes from their earliest sale or from
            their first sale in source row order.
        multiline_csv: Whether CSV fields may contain line breaks. If true, Spark reads each file in
            a single task. If false, it splits large files and skips whitespace-only lines.
    """

    churn_window_days: int = 180
    valid_statuses: tuple[str, ...] = SALE_STATUSES
    snapshot: datetime | None = None
    lifespan_years: float = 2.0
    min_observed_years: float = 1.0
    zip_width: int = 5
    unknown_label: str = "unknown"
    time_formats: tuple[str, ...] = ()
    home_rule: str = EARLIEST_PURCHASE
    multiline_csv: bool = field(default=True, compare=False)

    def __post_init__(self) -> None:
        if self.churn_window_days < 0:
            raise ValueError("churn_window_days must not be negative")
        if isinstance(self.valid_statuses, str) or not self.valid_statuses:
            raise ValueError("valid_statuses must be a non-empty sequence of statuses")
        if self.lifespan_years <= 0 or self.min_observed_years <= 0:
            raise ValueError("lifespan_years and min_observed_years must be positive")
        if self.snapshot is not None and self.snapshot.tzinfo is not None:
            raise ValueError("snapshot must be a wall-clock time without a zone")
        if isinstance(self.time_formats, str):
            raise ValueError("time_formats must be a sequence of formats")
        if self.home_rule not in HOME_RULES:
            raise ValueError(f"home_rule must be one of {', '.join(HOME_RULES)}")

    @property
    def days_to_churn(self) -> int:
        """Minimum full days of inactivity for a customer to count as churned."""
        return self.churn_window_days + 1


DEFAULT_SETTINGS = Settings()
