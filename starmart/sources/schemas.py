"""Declared schemas of the star tables.

Each star table has a declared set of business columns (the columns the
reports use) and, for the fact and the two versioned dimensions, one audit
timestamp that orders deliveries or versions. The landing batch holds the
fact's business columns as raw text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of each star table, in stored order, as (name, Spark SQL type).
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "sales_fact": [
        ("SalesID", "bigint"),
        ("DateID", "int"),
        ("StoreID", "bigint"),
        ("ProductID", "bigint"),
        ("CustomerID", "bigint"),
        ("Sales_Amount", "decimal(18,2)"),
        ("Quantity_Sold", "int"),
    ],
    "date_dim": [
        ("DateID", "int"),
        ("Date", "date"),
        ("Day", "int"),
        ("Month", "string"),
        ("Year", "int"),
        ("Quarter", "string"),
    ],
    "product_dim": [
        ("ProductID", "bigint"),
        ("Product", "string"),
        ("Category", "string"),
        ("Price", "decimal(18,2)"),
    ],
    "customer_dim": [
        ("CustomerID", "bigint"),
        ("Customer_Name", "string"),
        ("Region", "string"),
    ],
    "store_dim": [
        ("StoreID", "bigint"),
        ("Store_Name", "string"),
        ("City", "string"),
        ("Country", "string"),
    ],
}

# The audit timestamp of each table that carries one: arrival time of a fact
# delivery, or the time a dimension version took effect.
AUDIT_COLUMN: dict[str, str] = {
    "sales_fact": "Ingested_At",
    "product_dim": "Updated_At",
    "customer_dim": "Updated_At",
}

STAR_TABLES: tuple[str, ...] = ("sales_fact", "date_dim", "customer_dim", "product_dim", "store_dim")
DIMENSIONS: tuple[str, ...] = ("date_dim", "customer_dim", "product_dim", "store_dim")

# Each dimension and the fact column that refers to it.
DIMENSION_KEYS: dict[str, str] = {
    "date_dim": "DateID",
    "customer_dim": "CustomerID",
    "product_dim": "ProductID",
    "store_dim": "StoreID",
}

FACT_COLUMNS: list[str] = [name for name, _ in DECLARED_COLUMNS["sales_fact"]]
FACT_KEYS: list[str] = ["DateID", "StoreID", "ProductID", "CustomerID"]
LANDING_COLUMNS: list[str] = FACT_COLUMNS + ["Ingested_At", "Source_File"]


_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(columns: list[tuple[str, str]], nullable: bool) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], nullable) for name, kind in columns])


def declared_schema(table: str, with_audit: bool = True, nullable: bool = True) -> T.StructType:
    """The declared schema of a star table.

    ``with_audit`` appends the table's audit timestamp, as stored. Stored
    tables are nullable; ``nullable=False`` gives the required-field form
    the loaders enforce.
    """
    columns = list(DECLARED_COLUMNS[table])
    if with_audit and table in AUDIT_COLUMN:
        columns.append((AUDIT_COLUMN[table], "timestamp"))
    return _struct(columns, nullable)


def landing_schema() -> T.StructType:
    """Schema of the raw text landing batch: business columns as text plus arrival data."""
    fields = [T.StructField(name, T.StringType(), True) for name in FACT_COLUMNS]
    fields.append(T.StructField("Ingested_At", T.TimestampType(), True))
    fields.append(T.StructField("Source_File", T.StringType(), True))
    return T.StructType(fields)


def type_label(data_type: T.DataType) -> str:
    """Upper-case SQL name of a Spark type: BIGINT, INT, DECIMAL(18,2), TIMESTAMP, ..."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    return data_type.simpleString().upper()


def require(df, checks):
    """Keep ``df`` only if every row passes ``checks``; otherwise fail on the first bad row met.

    ``checks`` is a list of (condition that must hold, error message). The
    checks run as a filter, which the optimizer never prunes, so even a job
    that reads a single column of the result (or only counts it) validates
    every column.
    """
    from pyspark.sql import functions as F

    guard = None
    for ok, message in checks:
        fail = F.raise_error(F.lit(message))
        guard = F.when(~ok, fail) if guard is None else guard.when(~ok, fail)
    return df if guard is None else df.where(guard.otherwise(F.lit(True)))


def conform(df, table: str, with_audit: bool = False):
    """Bind ``df`` to the declared schema of ``table``: exact columns, types and required values.

    Each declared column is cast to its type. A null fails the job with an error
    naming the column, and so does a value that the cast would turn into null or
    into another value, such as 1.9 for a whole number. Extra columns are dropped.
    """
    from pyspark.sql import functions as F

    fields = declared_schema(table, with_audit=with_audit).fields
    given = dict(df.dtypes)
    checks = []
    for f in fields:
        cast = F.col(f.name).try_cast(f.dataType)
        kept = cast.isNotNull()
        if given[f.name] in ("float", "double") or given[f.name].startswith("decimal"):
            kept = F.coalesce(cast.cast(given[f.name]) == F.col(f.name), F.lit(False))
        elif given[f.name] == "string" and f.dataType.typeName() in ("long", "integer", "decimal"):
            kept = F.coalesce(cast == F.col(f.name).try_cast("decimal(38,10)"), F.lit(False))
        elif given[f.name].startswith("timestamp") and f.dataType.typeName() == "date":
            kept = F.coalesce(cast.cast(given[f.name]) == F.col(f.name), F.lit(False))
        message = f"{table}: required column {f.name} is null or does not convert to {f.dataType.simpleString()} unchanged"
        checks.append((kept, message))
    return require(df, checks).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
