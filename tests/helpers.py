import datetime
from decimal import Decimal

import duckdb

TABLES = [
    "usage_lines", "allocation_registry", "pi_aliases", "pi_policy", "project_rules", "credit_ledger",
    "prepay_contacts", "prepay_projects", "prepay_credits", "prepay_debits", "institutions", "rates",
    "lineitem", "orders",
]


def norm(v):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
