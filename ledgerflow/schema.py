"""The standard schemas that all client and invoice rows are normalized to."""

CLIENTS = "clients"
INVOICES = "invoices"
FEEDS = (CLIENTS, INVOICES)

MONEY_TYPE = "decimal(18,2)"
AMOUNT_COLUMNS = ("subtotal", "tax", "total")

CLIENT_FIELDS = ("client_name", "status", "start_date", "tier")
INVOICE_FIELDS = ("client_id", "start_date", *AMOUNT_COLUMNS, "shipment_type")

CLIENT_COLUMNS = ("client_id", *CLIENT_FIELDS)
INVOICE_COLUMNS = ("invoice_id", *INVOICE_FIELDS)
MODEL_COLUMNS = (
    "client_id",
    "client_name",
    "invoice_id",
    "start_date",
    "total",
    "shipment_type",
)
STANDARD_COLUMNS = {CLIENTS: CLIENT_COLUMNS, INVOICES: INVOICE_COLUMNS}

_COLUMN_TYPES = {"start_date": "date", **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TYPE)}


def ddl(*columns: str) -> str:
    """Return the DDL schema string for the given standard columns."""
    return ", ".join(
        f"{column} {_COLUMN_TYPES.get(column, 'string')}" for column in columns
    )
