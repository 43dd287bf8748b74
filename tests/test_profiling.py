import pytest

from tablewright.plans import cleaning as C
from tablewright.plans import exploration as E
from tablewright.plans import profiling as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.column_info, P.COLUMN_INFO_SQL),
    (P.nulls_by_col, P.NULLS_BY_COL_SQL),
    (P.nulls_by_row, P.NULLS_BY_ROW_SQL),
    (P.distinct_counts, P.DISTINCT_COUNTS_SQL),
    (P.classify_columns, P.CLASSIFY_COLUMNS_SQL),
    (P.value_counts, P.VALUE_COUNTS_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.quantiles, P.QUANTILES_SQL),
    (P.iqr_fences, P.IQR_FENCES_SQL),
    (P.binned_counts, P.BINNED_COUNTS_SQL),
    (C.drop_sparse_rows, C.DROP_SPARSE_ROWS_SQL),
    (C.impute_mean, C.IMPUTE_MEAN_SQL),
    (C.impute_mode, C.IMPUTE_MODE_SQL),
    (C.remove_outliers, C.REMOVE_OUTLIERS_SQL),
    (C.upper_outlier_distance, C.UPPER_OUTLIER_DISTANCE_SQL),
    (C.upper_outlier_summary, C.UPPER_OUTLIER_SUMMARY_SQL),
    (E.histogram, E.HISTOGRAM_SQL),
    (E.box_stats, E.BOX_STATS_SQL),
    (E.category_counts, E.CATEGORY_COUNTS_SQL),
    (E.target_mean_by_category, E.TARGET_MEAN_BY_CATEGORY_SQL),
    (E.scatter_summary, E.SCATTER_SUMMARY_SQL),
    (E.spearman_matrix, E.SPEARMAN_MATRIX_SQL),
    (E.univariate_profile, E.UNIVARIATE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)
