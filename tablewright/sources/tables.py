"""Declared schemas and readers for the property and customer tables.

Every table is read with its schema declared up front, so a job never pays
for inference and a drifted file fails loudly instead of silently changing
types.  Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

# Property records: the parcel key, the database row id, code columns,
# place, counts, areas, year and tax columns, in stored order.
PARCEL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("parcelid", L), ("id", L), ("airconditioningtypeid", L),
    ("architecturalstyletypeid", L), ("bathroomcnt", D), ("bedroomcnt", D),
    ("buildingclasstypeid", L), ("buildingqualitytypeid", L),
    ("calculatedbathnbr", D), ("decktypeid", L), ("finishedsquarefeet6", D),
    ("calculatedfinishedsquarefeet", D), ("finishedsquarefeet12", D),
    ("finishedsquarefeet13", D), ("finishedsquarefeet15", D),
    ("finishedsquarefeet50", D), ("fips", D), ("fullbathcnt", D),
    ("heatingorsystemtypeid", L), ("latitude", D), ("longitude", D),
    ("lotsizesquarefeet", D), ("pooltypeid10", L), ("pooltypeid2", L),
    ("pooltypeid7", L), ("propertycountylandusecode", S),
    ("propertylandusetypeid", L), ("propertyzoningdesc", S),
    ("rawcensustractandblock", D), ("regionidcity", L), ("regionidcounty", L),
    ("regionidneighborhood", L), ("regionidzip", L), ("roomcnt", D),
    ("storytypeid", L), ("typeconstructiontypeid", L), ("unitcnt", D),
    ("yardbuildingsqft17", D), ("yardbuildingsqft26", D), ("yearbuilt", D),
    ("structuretaxvaluedollarcnt", D), ("taxvaluedollarcnt", D),
    ("assessmentyear", D), ("landtaxvaluedollarcnt", D), ("taxamount", D),
    ("censustractandblock", D),
]

# The seven code lookups: table name, key column, description column.
LOOKUPS: list[tuple[str, str, str]] = [
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]

SALE_COLUMNS = [("id", L), ("parcelid", L), ("logerror", D), ("transactiondate", S)]
PARCEL_LIST_COLUMNS = [("parcelid", L)]

SHOPPER_COLUMNS = [
    ("customer_id", L), ("gender", S), ("age", L), ("annual_income", L),
    ("spending_score", L),
]

SUBSCRIBER_COLUMNS = [
    ("customer_id", S), ("gender", S), ("senior_citizen", L), ("partner", S),
    ("dependents", S), ("tenure", L), ("phone_service", S), ("multiple_lines", S),
    ("online_security", S), ("online_backup", S), ("device_protection", S),
    ("tech_support", S), ("streaming_tv", S), ("streaming_movies", S),
    ("paperless_billing", S), ("monthly_charges", D), ("total_charges", S),
    ("churn", S), ("contract_type_id", L), ("contract_type", S),
    ("internet_service_type_id", L), ("internet_service_type", S),
    ("payment_type_id", L), ("payment_type", S),
]


PASSENGER_COLUMNS = [
    ("passenger_id", L), ("sex", S), ("age", D), ("party_size", L), ("fare", D),
    ("embark_town", S), ("embarked", S), ("class", S), ("deck", S),
]

FLOWER_COLUMNS = [
    ("measurement_id", L), ("species_id", L), ("species_name", S), ("sepal_length", D),
    ("sepal_width", D), ("petal_length", D), ("petal_width", D),
]


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SCHEMAS: dict[str, T.StructType] = {
    "parcels": struct(PARCEL_COLUMNS),
    "parcel_sales": struct(SALE_COLUMNS),
    "parcel_list": struct(PARCEL_LIST_COLUMNS),
    "shoppers": struct(SHOPPER_COLUMNS),
    "subscribers": struct(SUBSCRIBER_COLUMNS),
    "passengers": struct(PASSENGER_COLUMNS),
    "flowers": struct(FLOWER_COLUMNS),
}
for _table, _key, _desc in LOOKUPS:
    SCHEMAS[_table] = struct([(_key, L), (_desc, S)])

PARCEL_NAMES = [n for n, _ in PARCEL_COLUMNS]
DESCRIPTION_NAMES = [d for _, _, d in LOOKUPS]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class PropertyTables:
    """The property snowflake: parcels, seven lookups, sales and a key list."""

    parcels: DataFrame
    lookups: dict[str, DataFrame]
    sales: DataFrame
    parcel_list: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "PropertyTables":
        return cls(
            parcels=read_table(spark, root, "parcels"),
            lookups={t: read_table(spark, root, t) for t, _, _ in LOOKUPS},
            sales=read_table(spark, root, "parcel_sales"),
            parcel_list=read_table(spark, root, "parcel_list"),
        )
