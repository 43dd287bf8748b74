"""Relational database reads over JDBC.

Table names are validated as (optionally schema-qualified) identifiers before
they reach any SQL text, and credentials travel only as connection
properties, never inside the URL.  A numeric column with bounds splits the
read into parallel range queries.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a plain or schema-qualified identifier, else raise."""
    if not isinstance(name, str) or not _IDENT.match(name):
        raise ValueError(f"not a valid table identifier: {name!r}")
    return name


def _check_url(url: str) -> None:
    lowered = url.lower()
    if "password=" in lowered or "user=" in lowered or re.search(r"//[^/@]+:[^/@]+@", url):
        raise ValueError("credentials must be passed as properties, not inside the URL")


def connection_properties(user: str | None, password: str | None, driver: str | None = None,
                          fetch_size: int = 10_000) -> dict[str, str]:
    """JDBC connection properties carrying the credentials."""
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return props


def _read(spark: SparkSession, url: str, source: str, props: dict[str, str], partition_column: str | None,
          lower_bound: int | None, upper_bound: int | None, num_partitions: int | None) -> DataFrame:
    """Rows of a table or subquery; with a partition column, as parallel ranges.

    Spark's range reads cover every row exactly once: the first and last
    ranges are open-ended, so bounds only shape the split, never filter.
    """
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    validate_identifier(partition_column)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """All rows of ``table``; with a partition column, read as parallel ranges."""
    validate_identifier(table)
    _check_url(url)
    props = connection_properties(user, password, driver)
    return _read(spark, url, table, props, partition_column, lower_bound, upper_bound, num_partitions)


def as_subquery(query: str) -> str:
    """A query in the form in which a database reads from it like from a table."""
    return f"({query.strip().rstrip(';')}) extract_rows"


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of a query that the database runs; with a partition column of its result, as parallel ranges."""
    _check_url(url)
    props = connection_properties(user, password, driver)
    return _read(spark, url, as_subquery(query), props, partition_column, lower_bound, upper_bound, num_partitions)


SINGLE_FAMILY_EXTRACT_QUERY = (
    "SELECT p.parcelid, p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet, "
    "p.taxvaluedollarcnt, p.yearbuilt, p.taxamount, p.fips, "
    "CAST(p.propertylandusetypeid AS DOUBLE PRECISION) AS propertylandusetypeid, s.transactiondate "
    "FROM {parcels} p JOIN {sales} s ON p.parcelid = s.parcelid "
    "WHERE p.propertylandusetypeid IN (261, 279)"
)


def single_family_extract_query(parcels: str = "parcels", sales: str = "parcel_sales") -> str:
    """The narrow extract as SQL for the database to run."""
    return SINGLE_FAMILY_EXTRACT_QUERY.format(parcels=validate_identifier(parcels),
                                              sales=validate_identifier(sales))
