"""Column contract of the billing fact table and its side tables.

Inside the library every column has a snake_case name; display headers are
restored only by the sinks.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(21, 2)
RATE = T.DecimalType(21, 13)

# The 13 usage columns every feed must carry, in feed order, with their types
# and the display header each feed and report uses for them.
USAGE_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("invoice_month", T.StringType(), "Invoice Month"),
    ("allocation", T.StringType(), "Project - Allocation"),
    ("allocation_id", T.StringType(), "Project - Allocation ID"),
    ("pi", T.StringType(), "Manager (PI)"),
    ("cluster", T.StringType(), "Cluster Name"),
    ("invoice_email", T.StringType(), "Invoice Email"),
    ("invoice_address", T.StringType(), "Invoice Address"),
    ("institution", T.StringType(), "Institution"),
    ("institution_code", T.StringType(), "Institution - Specific Code"),
    ("su_hours", T.LongType(), "SU Hours (GBhr or SUhr)"),
    ("su_type", T.StringType(), "SU Type"),
    ("rate", RATE, "Rate"),
    ("cost", MONEY, "Cost"),
]

# Columns the billing steps add, with their types and display headers.
BILLING_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("is_course", T.BooleanType(), "Is Course"),
    ("vendor_rate", MONEY, "SU Charge"),
    ("vendor_charge", MONEY, "Charge"),
    ("is_billable", T.BooleanType(), "Is Billable"),
    ("missing_pi", T.BooleanType(), "Missing PI"),
    ("credit", MONEY, "Credit"),
    ("credit_code", T.StringType(), "Credit Code"),
    ("balance", MONEY, "Balance"),
    ("pi_balance", MONEY, "PI Balance"),
    ("project", T.StringType(), "Project"),
    ("subsidy", MONEY, "Subsidy"),
    ("group_name", T.StringType(), "Prepaid Group Name"),
    ("group_institution", T.StringType(), "Prepaid Group Institution"),
    ("group_managed", T.BooleanType(), "Prepaid Group Managed"),
    ("group_used", MONEY, "Prepaid Group Used"),
    ("group_balance", MONEY, "Prepaid Group Balance"),
]

USAGE_NAMES = [name for name, _, _ in USAGE_COLUMNS]
BILLING_NAMES = [name for name, _, _ in BILLING_COLUMNS]
TYPES = {name: dtype for name, dtype, _ in USAGE_COLUMNS + BILLING_COLUMNS}
HEADERS = {name: header for name, _, header in USAGE_COLUMNS + BILLING_COLUMNS}

# Identity of a usage line: the feed file and its line number (header is line 1).
LINE_KEY = ["source_file", "line_no"]

# Column order of a closed billing month.
FACT_NAMES = LINE_KEY + USAGE_NAMES + BILLING_NAMES

# Raw usage table: one row per feed line with where it came from.
USAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed_month", T.StringType()),
    ]
    + [T.StructField(name, dtype) for name, dtype, _ in USAGE_COLUMNS]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("export_pos", T.LongType()),
        T.StructField(
            "project",
            T.StructType([T.StructField("pi", T.StringType()), T.StructField("title", T.StringType())]),
        ),
        T.StructField("resource", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

ALIAS_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

PI_POLICY_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("non_billed_su_types", T.ArrayType(T.StringType())),
    ]
)

PROJECT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("start_month", T.StringType()),
        T.StructField("end_month", T.StringType()),
        T.StructField("is_billable", T.BooleanType()),
        T.StructField(
            "clusters",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("start_month", T.StringType()),
                        T.StructField("end_month", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

CREDIT_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("pi", T.StringType()),
        T.StructField("first_invoice_month", T.StringType()),
        T.StructField("initial_credits", MONEY),
        T.StructField("used_1", MONEY),
        T.StructField("used_2", MONEY),
    ]
)

PREPAY_CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("managed", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

PREPAY_PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

PREPAY_CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("credit", MONEY),
    ]
)

PREPAY_DEBITS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("debit", MONEY),
    ]
)

INSTITUTIONS_SCHEMA = T.StructType(
    [
        T.StructField("display_name", T.StringType()),
        T.StructField("domains", T.ArrayType(T.StringType())),
        T.StructField("partnership_start", T.StringType()),
        T.StructField("include_in_consolidated", T.BooleanType()),
        T.StructField("courses_nonbillable", T.BooleanType()),
    ]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("from_month", T.StringType()),
        T.StructField("until_month", T.StringType()),
    ]
)
