"""Schema definitions and validation for the raw layer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from subtally.functions.cleaning import TEMPORAL_TYPES
from subtally.functions.columns import named

INGEST_SEQ = "ingest_seq"
LOADED_AT = "loaded_at"

_ID = LongType()
_TEXT = StringType()

# Required types for the columns that staging cannot coerce. Dates and amounts may be strings or typed values.
_REQUIRED_KINDS = {
    INGEST_SEQ: ("numeric", NumericType),
    LOADED_AT: ("a date or time", TEMPORAL_TYPES),
    "is_paid": ("boolean", BooleanType),
}


class SchemaError(ValueError):
    """A table does not match its declared schema."""


class MissingColumnsError(SchemaError):
    """A table is missing required columns."""


@dataclass(frozen=True)
class RawTable:
    """A raw table definition: business fields in export order, plus ingestion metadata columns.

    ``ingest_seq`` is a row's unique position in the export and defines "first" and "last". ``loaded_at`` is
    the ingestion timestamp. Dates and amounts remain strings until staging.
    """

    name: str
    fields: dict[str, DataType]
    optional: tuple[str, ...] = ()
    load_columns: tuple[str, ...] = (INGEST_SEQ, LOADED_AT)

    @property
    def export_name(self) -> str:
        """The table name used by the source application and its exports."""
        return self.name.removeprefix("raw_")

    @property
    def schema(self) -> StructType:
        """The full schema of the stored table, including ingestion metadata columns."""
        column_types = {
            INGEST_SEQ: LongType(),
            **self.fields,
            LOADED_AT: TimestampNTZType(),
        }
        stored_columns = {*self.fields, *self.load_columns}
        return StructType(
            [
                StructField(name, dtype)
                for name, dtype in column_types.items()
                if name in stored_columns
            ]
        )

    def check(self, df: DataFrame, with_load_columns: bool = True) -> DataFrame:
        """Return ``df`` if valid, or raise an error listing all missing or mistyped columns. Extra columns are allowed."""
        expected_columns = self.schema.names if with_load_columns else self.fields
        missing = [
            name
            for name in expected_columns
            if name not in df.columns and name not in self.optional
        ]
        errors = [f"lacks required columns: {', '.join(missing)}"] if missing else []
        for field in df.schema:
            type_label, allowed_types = _REQUIRED_KINDS.get(field.name, ("", DataType))
            if field.name in self.schema.names and not isinstance(
                field.dataType, allowed_types
            ):
                errors.append(
                    f"has {field.name} as {field.dataType.simpleString()}, but it must be {type_label}"
                )
        if errors:
            raise (MissingColumnsError if missing else SchemaError)(
                f"{self.name} {'; '.join(errors)}"
            )
        return df


USERS = RawTable("raw_users", {"user_id": _ID, "signup_date": _TEXT, "region": _TEXT})
SESSIONS = RawTable(
    "raw_sessions",
    {
        "session_id": _ID,
        "user_id": _ID,
        "session_date": _TEXT,
        "utm_source": _TEXT,
        "utm_medium": _TEXT,
        "utm_campaign": _TEXT,
    },
)
PLANS = RawTable(
    "raw_plans", {"plan_id": _ID, "plan_name": _TEXT, "monthly_price": _TEXT}
)
SUBSCRIPTIONS = RawTable(
    "raw_subscriptions",
    {
        "subscription_id": _ID,
        "user_id": _ID,
        "plan_id": _ID,
        "start_date": _TEXT,
        "end_date": _TEXT,
        "status": _TEXT,
    },
    optional=("end_date",),
)
INVOICES = RawTable(
    "raw_invoices",
    {
        "invoice_id": _ID,
        "subscription_id": _ID,
        "period_start": _TEXT,
        "period_end": _TEXT,
        "invoice_date": _TEXT,
        "amount": _TEXT,
        "is_paid": BooleanType(),
    },
)
EVENTS = RawTable(
    "raw_events",
    {"user_id": _ID, "event_date": _TEXT, "event_name": _TEXT},
    optional=("event_name",),
    load_columns=(LOADED_AT,),
)

RAW_LAYER = {
    table.name: table
    for table in (USERS, SESSIONS, PLANS, SUBSCRIPTIONS, INVOICES, EVENTS)
}

# Supplied by marketing for the return-on-spend reports; the pipeline does not require it.
CHANNEL_SPEND = RawTable(
    "raw_channel_spend",
    {"channel": _TEXT, "spend_date": DateType(), "spend": DecimalType(18, 2)},
    load_columns=(),
)


def export_order(df: DataFrame) -> list[Column]:
    """Return the sort columns that define a table's "first" rows, independent of storage order.

    Uses ``ingest_seq`` if present, otherwise ``loaded_at`` followed by all other columns.
    """
    if INGEST_SEQ in df.columns:
        return [named(INGEST_SEQ)]
    return [
        named(name) for name in sorted(df.columns, key=lambda name: name != LOADED_AT)
    ]
