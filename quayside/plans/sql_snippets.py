"""Reusable pieces of the reference SQL that states what queries return.

The SQL runs on DuckDB over the same tables and is used only to check the
Spark jobs; the jobs themselves are DataFrame plans.
"""

# Customer version order: newest business time, then newest arrival, then a
# soft delete first, then name, dob and country ascending; NULLs last.
VERSION_ORDER_SQL = (
    "source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, "
    "is_deleted DESC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, "
    "country ASC NULLS LAST"
)

CHANGE_COLUMNS_SQL = "party_key, source_updated_at, name, dob, country, is_deleted, ingested_at"

# dob as a date only when it is exactly a real yyyy-MM-dd date.
DOB_DATE_SQL = (
    "(CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END)"
)


def utc_day_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def violated_sql(as_of: str) -> str:
    """TRUE when the row has at least one quarantine reason."""
    return (
        "(party_key IS NULL OR (country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) "
        "OR source_updated_at IS NULL OR ingested_at IS NULL "
        f"OR {DOB_DATE_SQL} IS NULL OR {DOB_DATE_SQL} > DATE '{as_of}' OR name IS NULL)"
    )


def reasons_sql(as_of: str) -> str:
    """The reason list of a row, in rule order."""
    parts = [
        ("party_key IS NULL", "party_key_null"),
        ("country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')", "invalid_country"),
        ("source_updated_at IS NULL", "source_updated_at_null"),
        ("ingested_at IS NULL", "ingested_at_null"),
        (f"{DOB_DATE_SQL} IS NULL OR {DOB_DATE_SQL} > DATE '{as_of}'", "dob_invalid_or_future"),
        ("name IS NULL", "name_null"),
    ]
    pieces = [f"(CASE WHEN {cond} THEN ['{name}'] ELSE CAST([] AS VARCHAR[]) END)" for cond, name in parts]
    expr = pieces[0]
    for p in pieces[1:]:
        expr = f"list_concat({expr}, {p})"
    return expr


def half_up_pct_sql(n: str, d: str) -> str:
    """100 * n / d rounded half up to two decimals, in integer arithmetic."""
    return f"(CASE WHEN ({d}) > 0 THEN ((({n}) * 20000 + ({d})) // (2 * ({d}))) / 100.0 END)"
