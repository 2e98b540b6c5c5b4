"""Business rules shared by all jobs: therapy areas, thresholds and key columns."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class TherapyArea:
    """A group of product codes whose sales are aggregated for reporting."""

    name: str
    column: str
    codes: tuple[str, ...]

    @property
    def total(self) -> str:
        """Name of the area's daily sales column."""
        return f"{self.column}_total"


# Therapy areas and their ATC product codes. The first listed wins ties for a day's dominant area.
THERAPY_AREAS = (
    TherapyArea("Anti-Inflammatory", "anti_inflammatory", ("m01ab", "m01ae")),
    TherapyArea("Analgesics", "analgesics", ("n02ba", "n02be")),
    TherapyArea("CNS Drugs", "cns_drugs", ("n05b", "n05c")),
    TherapyArea("Respiratory", "respiratory", ("r03", "r06")),
)
PRODUCT_CODES = tuple(code for area in THERAPY_AREAS for code in area.codes)
AREA_COLUMNS = tuple(area.column for area in THERAPY_AREAS)
AREA_TOTALS = tuple(area.total for area in THERAPY_AREAS)
TOTAL = "total_daily_sales"
# The total as a string, for the rare file records whose amounts exceed their type's precision.
LONG_TOTAL = "long_total"

# A day underperforms when its sales are below this fraction of its baseline.
UNDERPERFORMANCE_FACTOR = Decimal("0.8")
# A quarter raises an alert when more than this percentage of its days underperform.
ALERT_PCT = 50
# Month-over-month growth of at least this percentage is classified as strong.
STRONG_GROWTH_PCT = 10
# A year in which sales fall by this percentage or more is a crisis year.
CRISIS_DECLINE_PCT = 10
# One therapy area with more than this percentage of revenue is a concentration risk.
CONCENTRATION_PCT = 50
# An outlet is considered closed when it lags the overall latest sales date by this many days.
CLOSED_AFTER_DAYS = 90
# The quality report warns when at least this many days have zero sales.
ZERO_SALES_WARNING_DAYS = 10
# Minimum record count for a run to pass the quality gate.
MIN_RECORDS = 100

# Grouping keys for the operators' ``by`` argument. Without keys, operators use the whole portfolio.
OUTLET_KEY = ("outlet_id",)
CHAIN_KEY = ("chain_id",)
FILE_KEY = ("outlet_id", "file_id")
FILTER_KEY = ("filter_id",)
