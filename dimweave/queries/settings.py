"""Topic, timestamps, thresholds and table definitions used by the built-in queries."""

from datetime import UTC, datetime, timedelta
from fractions import Fraction

from dimweave.operators import typed
from dimweave.operators.enrichment import Lookup
from dimweave.reports.dimensions import ForeignKey
from dimweave.streaming.enrichment import FactEnrichmentSpec

CHANGE_TOPIC = "erp_changes"

# Prefixes for printed records.
ROUTED_LABEL = "dim>>>>"
TOPIC_LABEL = "changes>>>"
RULES_LABEL = "rules>>>"

ARCHIVE_START = datetime(2025, 3, 5, tzinfo=UTC)
RESTORE_TIMESTAMP = datetime(2025, 3, 23, tzinfo=UTC)
FIRST_PUBLICATION = datetime(2025, 3, 17, tzinfo=UTC)
NET_CHANGE_SPAN = (datetime(2025, 3, 17, tzinfo=UTC), datetime(2025, 3, 24, tzinfo=UTC))
TRAINING_SPAN = (datetime(2025, 3, 3, tzinfo=UTC), datetime(2025, 3, 24, tzinfo=UTC))
FORECAST_HORIZON = timedelta(weeks=1)

LATENESS_THRESHOLD = timedelta(seconds=600)
SILENCE_THRESHOLD = timedelta(hours=3)
HOT_KEY_MIN_SHARE = Fraction(2, 1000)
NUM_KEY_RANGES = 16

PARTNER_TABLE = "dim_partner"
PARTNER_COLUMNS = (
    typed.TypedColumn("name", "info"),
    typed.TypedColumn("segment", "info"),
    typed.TypedColumn("grade", "risk"),
    typed.TypedColumn("sector_id", "info", typed.BIGINT),
    typed.TypedColumn("credit_limit", "info", typed.DECIMAL),
    typed.TypedColumn("active", "info", typed.BOOLEAN),
    typed.TypedColumn("updated_at", "info", typed.UTC_TIMESTAMP),
)

DEPARTMENT_TABLE = "dim_department"
DEPARTMENT_PARENT = ("info", "parent_id")

REFERENCES = (
    ForeignKey("dim_partner", "info", "sector_id", "dim_sector"),
    ForeignKey("dim_partner", "info", "manager_id", "dim_employee"),
    ForeignKey("dim_employee", "info", "department_id", "dim_department"),
    ForeignKey("dim_asset", "info", "partner_id", "dim_partner"),
    ForeignKey("dim_contact", "info", "partner_id", "dim_partner"),
)

PAYMENT_TABLE = "payment"
PAYMENT_FIELDS = {"payment_id": "id", "partner_id": "partner_id", "amount": "amount"}
PAYMENT_PARTNER_CELLS = {
    "partner_name": ("info", "name"),
    "segment": ("info", "segment"),
    "grade": ("risk", "grade"),
}

WIDE_AGREEMENTS = FactEnrichmentSpec(
    source_table="agreement",
    fields={
        "agreement_id": "id",
        "amount": "amount",
        "partner_id": "partner_id",
        "asset_id": "asset_id",
        "employee_id": "employee_id",
    },
    lookups=(
        Lookup("partner_name", "partner_id", "dim_partner", "info", "name"),
        Lookup("asset_model", "asset_id", "dim_asset", "info", "model"),
        Lookup("sector_id", "partner_id", "dim_partner", "info", "sector_id"),
        Lookup("sector_name", "sector_id", "dim_sector", "info", "name"),
        Lookup("employee_name", "employee_id", "dim_employee", "info", "name"),
    ),
)
