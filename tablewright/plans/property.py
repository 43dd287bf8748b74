"""Property snowflake jobs: the wide table, the narrow extract and their parts.

The wide table joins every parcel to its seven code descriptions, to its
latest sale and to the key-list flag.  Sales are reduced to one row per
parcel *before* the join, so the hot parcel that carries a large share of the
sales never fans out through the join, and the coordinate filter is applied
to parcels before any shuffle.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_calendar_date
from tablewright.functions.missing import is_present, present_value
from tablewright.functions.scalars import code_to_label, years_since
from tablewright.operators import relational as rel
from tablewright.operators.audit import audit_links
from tablewright.operators.neighbours import nearest_sites
from tablewright.session import work_dir
from tablewright.sources.cache import cache_by_content, read_through_cache, save_table
from tablewright.sources.tables import (
    DESCRIPTION_NAMES,
    LOOKUPS,
    PARCEL_NAMES,
    PropertyTables,
    read_table,
)

log = logging.getLogger(__name__)

SINGLE_FAMILY_CODES = (261, 279)

# Land-use labels of multi-unit and mixed properties, excluded from the
# single-home analyses (compared exactly, case and spaces counting).
MULTI_UNIT_LAND_USES = (
    "Duplex (2 Units, Any Combination)",
    "Triplex (3 Units, Any Combination)",
    "Quadruplex (4 Units, Any Combination)",
    "Planned Unit Development",
    "Cluster Home",
    "Commercial/Office/Residential Mixed Used",
)

# County names of the three FIPS codes in the data.
FIPS_COUNTIES = {6037.0: "Los Angeles", 6059.0: "Orange", 6111.0: "Ventura"}

NARROW_COLUMNS = [
    "parcelid", "bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt", "yearbuilt", "taxamount", "fips",
]

# Child table, key and parent table of every join behind the wide table.
PROPERTY_LINKS = [*(("parcels", key, table) for table, key, _ in LOOKUPS),
                  ("parcel_sales", "parcelid", "parcels"), ("parcel_list", "parcelid", "parcels")]

WIDE_COLUMNS = PARCEL_NAMES + DESCRIPTION_NAMES + ["sale_id", "logerror", "transactiondate", "unique"]


def _root_tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


# ---------------------------------------------------------------- building blocks


def enrich_with_lookups(parcels: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Append the seven lookup descriptions to every parcel."""
    return rel.lookup_enrich(
        parcels, [(lookups[t], key, [desc]) for t, key, desc in LOOKUPS]
    )


def latest_sales(sales: DataFrame) -> DataFrame:
    """One sale per parcel: latest real calendar date first, null dates last.

    Ties on the date go to the larger sale id.  Exact repeated sale rows are
    identical, so they never change the winner.
    """
    return rel.latest_per_key(
        sales,
        "parcelid",
        order=[parse_calendar_date("transactiondate"), F.col("id")],
        payload=["id", "logerror", "transactiondate"],
    )


def build_latest_enriched_records(t: PropertyTables) -> DataFrame:
    """The wide property table, as a lazy plan."""
    parcels = rel.require_present(t.parcels, ["latitude", "longitude"], how="any")
    enriched = enrich_with_lookups(parcels, t.lookups)
    latest = latest_sales(t.sales).withColumnRenamed("id", "sale_id")
    joined = enriched.join(latest, on="parcelid", how="inner")
    flagged = rel.membership_flag(joined, t.parcel_list, "parcelid")
    return flagged.select(*WIDE_COLUMNS)


def single_family_extract(parcels: DataFrame, sales: DataFrame) -> DataFrame:
    """Single-family parcels joined to every sale row, ten columns."""
    sf = rel.keep_codes(parcels, "propertylandusetypeid", SINGLE_FAMILY_CODES)
    sf = sf.select(*NARROW_COLUMNS, F.col("propertylandusetypeid").cast("double"))
    return rel.fact_join(sales.select("parcelid", "transactiondate"), sf, "parcelid", "inner").select(
        *NARROW_COLUMNS, "propertylandusetypeid", "transactiondate"
    )


# ---------------------------------------------------------------- jobs


def latest_enriched_records(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide property table and store it for later jobs."""
    wide = build_latest_enriched_records(PropertyTables.load(spark, root))
    return save_table(wide, work_dir(spark, f"latest_enriched_records/{_root_tag(root)}"))


def wide_table_cached(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The wide property table through its own read-through cache.

    The copy is found by the folder's name alone: replaced tables need ``refresh``,
    or ``wide_table_by_content``, which notices them.
    """
    path = work_dir(spark, f"cache/wide_table/{_root_tag(root)}")
    return read_through_cache(
        spark, path, lambda: build_latest_enriched_records(PropertyTables.load(spark, root)),
        refresh=refresh,
    )


def wide_table_by_content(spark: SparkSession, tables: PropertyTables, path: str) -> DataFrame:
    """The wide property table from a copy under ``path`` as long as none of the ten tables has changed."""
    inputs = {"parcels": tables.parcels, "parcel_sales": tables.sales, "parcel_list": tables.parcel_list, **tables.lookups}
    return cache_by_content(spark, path, inputs, lambda: build_latest_enriched_records(tables))


def read_through_cache_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide property table served from its cache when a complete copy exists."""
    return wide_table_cached(spark, root)


def filtered_extract(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """Narrow single-family extract, kept in its own cache location."""
    path = work_dir(spark, f"cache/filtered_extract/{_root_tag(root)}")
    return read_through_cache(
        spark, path,
        lambda: single_family_extract(read_table(spark, root, "parcels"),
                                      read_table(spark, root, "parcel_sales")),
        refresh=refresh,
    )


def parcel_lookup_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel with its seven lookup descriptions."""
    t = PropertyTables.load(spark, root)
    return enrich_with_lookups(t.parcels, t.lookups)


def parcel_sales_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row with its parcel's attributes (sale id as ``sale_id``)."""
    parcels = read_table(spark, root, "parcels")
    sales = read_table(spark, root, "parcel_sales").withColumnRenamed("id", "sale_id")
    return rel.fact_join(sales, parcels, "parcelid", "inner").select(
        *PARCEL_NAMES, "sale_id", "logerror", "transactiondate"
    )


def parcel_list_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel with 'unique' when it is in the key list."""
    parcels = read_table(spark, root, "parcels").select("parcelid")
    return rel.membership_flag(parcels, read_table(spark, root, "parcel_list"), "parcelid")


def latest_sale_per_parcel(spark: SparkSession, root: str) -> DataFrame:
    """The latest sale of every parcel that has sales."""
    latest = latest_sales(read_table(spark, root, "parcel_sales"))
    return latest.select("id", "parcelid", "logerror", "transactiondate")


def require_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with a latitude or a longitude."""
    parcels = read_table(spark, root, "parcels").select("parcelid", "latitude", "longitude")
    return rel.require_present(parcels, ["latitude", "longitude"], how="any")


def drop_zero_bed_bath(spark: SparkSession, root: str) -> DataFrame:
    """Parcels except those with zero bedrooms and zero bathrooms."""
    parcels = read_table(spark, root, "parcels").select("parcelid", "bedroomcnt", "bathroomcnt")
    return rel.drop_all_zero(parcels, ["bedroomcnt", "bathroomcnt"], how="all")


def single_family_codes_filter(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with a single-family land-use code."""
    parcels = read_table(spark, root, "parcels").select("parcelid", "propertylandusetypeid")
    return rel.keep_codes(parcels, "propertylandusetypeid", SINGLE_FAMILY_CODES)


def exclude_multi_unit_land_uses(spark: SparkSession, root: str) -> DataFrame:
    """Parcels except multi-unit and mixed land uses; unlabelled parcels stay."""
    parcels = read_table(spark, root, "parcels").select("parcelid", "propertylandusetypeid")
    lookup = read_table(spark, root, "propertylandusetype")
    labelled = rel.lookup_enrich(parcels, [(lookup, "propertylandusetypeid", ["propertylandusedesc"])])
    return rel.exclude_values(labelled, "propertylandusedesc", MULTI_UNIT_LAND_USES)


def drop_id_columns(spark: SparkSession, root: str) -> DataFrame:
    """Parcels without the columns whose name contains 'id'."""
    return rel.drop_id_columns(read_table(spark, root, "parcels"))


def select_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with their numeric columns only."""
    return rel.select_numeric(read_table(spark, root, "parcels"))


def with_sale_dates(sales: DataFrame) -> DataFrame:
    """Sale rows with the parsed date and a validity flag."""
    d = parse_calendar_date("transactiondate")
    return sales.select("id", "parcelid", "transactiondate", d.alias("sale_date")).withColumn(
        "valid", F.col("sale_date").isNotNull()
    )


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows with their parsed date and a validity flag.

    The number of rows with an unusable date is logged for the data owner.
    """
    parsed = with_sale_dates(read_table(spark, root, "parcel_sales"))
    bad = parsed.agg(F.count_if(~F.col("valid")).alias("n")).first()["n"]
    log.warning("parcel_sales rows with an invalid transactiondate: %d", bad)
    return parsed


def fips_to_county(spark: SparkSession, root: str, mapping: dict | None = None) -> DataFrame:
    """Parcels with a county name for their FIPS code."""
    parcels = read_table(spark, root, "parcels")
    return parcels.select(
        "parcelid", "fips",
        code_to_label(present_value(parcels, "fips"), mapping or FIPS_COUNTIES).alias("fips_location"),
    )


def home_age(spark: SparkSession, root: str, as_of_year: int = 2017) -> DataFrame:
    """Age of every home in years as of a given year."""
    parcels = read_table(spark, root, "parcels")
    return parcels.select(
        "parcelid", years_since(present_value(parcels, "yearbuilt"), as_of_year).alias("home_age")
    )


def comparable_homes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest sold single-family homes of every single-family home, to judge its assessed value by theirs.

    A home needs both coordinates; a comparable also needs an assessed value and a sale.
    """
    parcels = read_table(spark, root, "parcels").select("parcelid", "latitude", "longitude", "propertylandusetypeid", "taxvaluedollarcnt")
    homes = rel.keep_codes(parcels, "propertylandusetypeid", SINGLE_FAMILY_CODES)
    homes = rel.require_present(homes, ["latitude", "longitude"], how="all").drop("propertylandusetypeid")
    sold = read_table(spark, root, "parcel_sales").select("parcelid").distinct()
    comparables = homes.where(is_present(homes, "taxvaluedollarcnt")).join(sold, "parcelid", "left_semi")
    found = nearest_sites(homes, comparables, "parcelid", "taxvaluedollarcnt", k, unit=1e6)
    return found.select("parcelid", "rank", F.col("site").alias("comparable_id"), "distance_km",
                        F.col("taxvaluedollarcnt").alias("tax_value"), F.col("site_value").alias("comparable_tax_value"))


def join_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """What each of the nine links behind the wide property table matches and loses.

    The keys that match nothing are stored with their row counts.
    """
    tables = {t: read_table(spark, root, t) for t in ("parcels", "parcel_sales", "parcel_list", *(t for t, _, _ in LOOKUPS))}
    out = work_dir(spark, f"join_integrity/{_root_tag(root)}", fresh=True)
    return audit_links(tables, PROPERTY_LINKS, out)[0]


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_DUCK_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)

LATEST_SALE_PER_PARCEL_SQL = f"""
SELECT id, parcelid, logerror, transactiondate FROM (
  SELECT *, row_number() OVER (PARTITION BY parcelid
        ORDER BY {_DUCK_DATE.format(c='transactiondate')} DESC NULLS LAST, id DESC) AS rn
  FROM parcel_sales) WHERE rn = 1
"""

_LOOKUP_JOINS = "\n".join(
    f"LEFT JOIN {t} USING ({k})" for t, k, _ in LOOKUPS
)

PARCEL_LOOKUP_ENRICH_SQL = f"""
SELECT parcels.*, {", ".join(DESCRIPTION_NAMES)}
FROM parcels
{_LOOKUP_JOINS}
"""

LATEST_ENRICHED_RECORDS_SQL = f"""
WITH latest AS ({LATEST_SALE_PER_PARCEL_SQL}),
members AS (SELECT DISTINCT parcelid, 'unique' AS "unique" FROM parcel_list)
SELECT parcels.*, {", ".join(DESCRIPTION_NAMES)},
       latest.id AS sale_id, latest.logerror, latest.transactiondate, members."unique"
FROM parcels
{_LOOKUP_JOINS}
JOIN latest USING (parcelid)
LEFT JOIN members USING (parcelid)
WHERE NOT ((latitude IS NULL OR isnan(latitude)) AND (longitude IS NULL OR isnan(longitude)))
"""

FILTERED_EXTRACT_SQL = """
SELECT p.parcelid, p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet,
       p.taxvaluedollarcnt, p.yearbuilt, p.taxamount, p.fips,
       CAST(p.propertylandusetypeid AS DOUBLE) AS propertylandusetypeid, s.transactiondate
FROM parcels p JOIN parcel_sales s ON p.parcelid = s.parcelid
WHERE p.propertylandusetypeid IN (261, 279)
"""

PARCEL_SALES_JOIN_SQL = f"""
SELECT {", ".join('p.' + c for c in PARCEL_NAMES)}, s.id AS sale_id, s.logerror, s.transactiondate
FROM parcels p JOIN parcel_sales s ON p.parcelid = s.parcelid
"""

PARCEL_LIST_FLAG_SQL = """
SELECT p.parcelid, m."unique" FROM parcels p
LEFT JOIN (SELECT DISTINCT parcelid, 'unique' AS "unique" FROM parcel_list) m USING (parcelid)
"""

REQUIRE_COORDINATES_SQL = """
SELECT parcelid, latitude, longitude FROM parcels
WHERE NOT ((latitude IS NULL OR isnan(latitude)) AND (longitude IS NULL OR isnan(longitude)))
"""

DROP_ZERO_BED_BATH_SQL = """
SELECT parcelid, bedroomcnt, bathroomcnt FROM parcels
WHERE NOT (coalesce(bedroomcnt = 0, false) AND coalesce(bathroomcnt = 0, false))
"""

SINGLE_FAMILY_CODES_FILTER_SQL = """
SELECT parcelid, propertylandusetypeid FROM parcels WHERE propertylandusetypeid IN (261, 279)
"""

EXCLUDE_MULTI_UNIT_LAND_USES_SQL = """
SELECT parcelid, propertylandusetypeid, propertylandusedesc
FROM parcels LEFT JOIN propertylandusetype USING (propertylandusetypeid)
WHERE propertylandusedesc IS NULL OR propertylandusedesc NOT IN (
  'Duplex (2 Units, Any Combination)', 'Triplex (3 Units, Any Combination)',
  'Quadruplex (4 Units, Any Combination)', 'Planned Unit Development', 'Cluster Home',
  'Commercial/Office/Residential Mixed Used')
"""

DROP_ID_COLUMNS_SQL = f"""
SELECT {", ".join(c for c in PARCEL_NAMES if 'id' not in c)} FROM parcels
"""

SELECT_NUMERIC_COLUMNS_SQL = """
SELECT * EXCLUDE (propertycountylandusecode, propertyzoningdesc) FROM parcels
"""

PARSE_SALE_DATES_SQL = f"""
SELECT id, parcelid, transactiondate, {_DUCK_DATE.format(c='transactiondate')} AS sale_date,
       {_DUCK_DATE.format(c='transactiondate')} IS NOT NULL AS valid
FROM parcel_sales
"""

FIPS_TO_COUNTY_SQL = """
SELECT parcelid, fips,
  CASE WHEN fips IS NULL OR isnan(fips) THEN NULL
       WHEN fips = 6037 THEN 'Los Angeles' WHEN fips = 6059 THEN 'Orange'
       WHEN fips = 6111 THEN 'Ventura' ELSE CAST(fips AS VARCHAR) END AS fips_location
FROM parcels
"""

HOME_AGE_SQL = """
SELECT parcelid, CASE WHEN isnan(yearbuilt) THEN NULL ELSE 2017 - yearbuilt END AS home_age
FROM parcels
"""

COMPARABLE_HOMES_SQL = """
WITH homes AS (
  SELECT parcelid, latitude / 1e6 AS lat, longitude / 1e6 AS lon, taxvaluedollarcnt AS v FROM parcels
  WHERE propertylandusetypeid IN (261, 279) AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)),
sold AS (SELECT * FROM homes WHERE v IS NOT NULL AND NOT isnan(v) AND parcelid IN (SELECT parcelid FROM parcel_sales)),
pairs AS (
  SELECT h.parcelid, s.parcelid AS comparable_id, h.v AS tax_value, s.v AS comparable_tax_value,
    2 * 6371 * asin(least(1, sqrt(sin(radians(h.lat - s.lat) / 2) ** 2
      + cos(radians(h.lat)) * cos(radians(s.lat)) * sin(radians(h.lon - s.lon) / 2) ** 2))) AS distance_km
  FROM homes h JOIN sold s ON h.parcelid <> s.parcelid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY round(distance_km, 9), comparable_id) AS rank FROM pairs)
SELECT parcelid, CAST(rank AS INT) AS rank, comparable_id, distance_km, tax_value, comparable_tax_value
FROM ranked WHERE rank <= 5
"""

JOIN_INTEGRITY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child, '{key}' AS key, '{parent}' AS parent, count(*) AS n_rows,
  count(*) FILTER (WHERE {key} IS NULL) AS n_missing,
  count(*) FILTER (WHERE {key} IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_matched,
  count(*) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_unmatched,
  count(DISTINCT {key}) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_unmatched_keys,
  (SELECT count(*) FROM {parent} p WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{key} = p.{key})) AS n_unused_parents
FROM {child}""" for child, key, parent in PROPERTY_LINKS)
