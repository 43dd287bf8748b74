import pytest

from tablewright.plans import property as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.latest_sale_per_parcel, P.LATEST_SALE_PER_PARCEL_SQL),
    (P.parcel_lookup_enrich, P.PARCEL_LOOKUP_ENRICH_SQL),
    (P.latest_enriched_records, P.LATEST_ENRICHED_RECORDS_SQL),
    (P.filtered_extract, P.FILTERED_EXTRACT_SQL),
    (P.parcel_sales_join, P.PARCEL_SALES_JOIN_SQL),
    (P.parcel_list_flag, P.PARCEL_LIST_FLAG_SQL),
    (P.require_coordinates, P.REQUIRE_COORDINATES_SQL),
    (P.drop_zero_bed_bath, P.DROP_ZERO_BED_BATH_SQL),
    (P.single_family_codes_filter, P.SINGLE_FAMILY_CODES_FILTER_SQL),
    (P.exclude_multi_unit_land_uses, P.EXCLUDE_MULTI_UNIT_LAND_USES_SQL),
    (P.drop_id_columns, P.DROP_ID_COLUMNS_SQL),
    (P.select_numeric_columns, P.SELECT_NUMERIC_COLUMNS_SQL),
    (P.parse_sale_dates, P.PARSE_SALE_DATES_SQL),
    (P.fips_to_county, P.FIPS_TO_COUNTY_SQL),
    (P.home_age, P.HOME_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_property_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[j.__name__ for j, _ in CASES[:3]])
def test_property_job_on_odd_rows(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


def test_wide_table_has_one_row_per_parcel(spark, root):
    wide = P.latest_enriched_records(spark, root)
    assert wide.count() == wide.select("parcelid").distinct().count()
    assert wide.columns == P.WIDE_COLUMNS


def test_cache_hit_equals_miss(spark, root):
    cold = P.wide_table_cached(spark, root, refresh=True)
    warm = P.wide_table_cached(spark, root)
    assert cold.schema == warm.schema
    assert cold.exceptAll(warm).count() == 0 and warm.exceptAll(cold).count() == 0


def test_fact_joins_with_hot_parcel_isolated(spark, root, monkeypatch):
    from tablewright.operators import relational
    from tablewright.plans import sales

    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(relational.fact_join, "__defaults__", ("inner", 50, True))
    assert not relational.hot_keys(P.read_table(spark, root, "parcel_sales"), "parcelid", 50).isEmpty()
    assert_matches_sql(P.parcel_sales_join(spark, root), P.PARCEL_SALES_JOIN_SQL, root)
    assert_matches_sql(sales.county_logerror_profile(spark, root), sales.COUNTY_LOGERROR_PROFILE_SQL, root)
    assert_matches_sql(sales.sale_validation_quarantine(spark, root), sales.SALE_VALIDATION_QUARANTINE_SQL, root)
