"""Reading the star tables, from a folder of Parquet files or from a database of the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import STAR_TABLES


#: A data location that starts like this names a database with stored tables, as in ``catalog:sales``.
CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder or, for ``catalog:DATABASE``, the stored table of that name."""
    if root.startswith(CATALOG):
        return spark.table(f"`{root.removeprefix(CATALOG)}`.`{name}`")
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Star:
    """One fact and its four dimensions, as lazy DataFrames."""

    fact: DataFrame
    date: DataFrame
    customer: DataFrame
    product: DataFrame
    store: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The five tables under their stored names."""
        return {
            "sales_fact": self.fact,
            "date_dim": self.date,
            "customer_dim": self.customer,
            "product_dim": self.product,
            "store_dim": self.store,
        }

    @staticmethod
    def of(tables: dict[str, DataFrame]) -> "Star":
        """Build a star from a mapping of stored table names to DataFrames."""
        return Star(
            fact=tables["sales_fact"],
            date=tables["date_dim"],
            customer=tables["customer_dim"],
            product=tables["product_dim"],
            store=tables["store_dim"],
        )


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the five star tables from ``root``."""
    return Star.of({name: read_table(spark, root, name) for name in STAR_TABLES})


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``; in ``order_by`` order when given (planned as a top-n), else arbitrary."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
