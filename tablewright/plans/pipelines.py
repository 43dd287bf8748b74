"""End-to-end preparation flows composed from the operators.

* ``data_prep``        - clean the wide property table
* ``wide_table_prep``  - wide table, cleaning, fences, mode fills, exploration,
                         split and min-max scaling
* ``regression_prep``  - narrow single-family extract prepared for regression
* recipes              - small impute/rename/encode flows for other tables

Every intermediate that later steps fit on is saved under the job's work
folder, which cuts the lineage and lets each fit read a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_calendar_date
from tablewright.functions.missing import numeric_columns
from tablewright.functions.scalars import code_to_label, years_since
from tablewright.operators import binning, clean, explore, scale, split
from tablewright.operators import relational as rel
from tablewright.plans.property import (
    FIPS_COUNTIES, MULTI_UNIT_LAND_USES, NARROW_COLUMNS, SINGLE_FAMILY_CODES, _root_tag,
    build_latest_enriched_records,
)
from tablewright.session import work_dir
from tablewright.sources import versioned
from tablewright.sources.cache import save_table
from tablewright.sources.tables import PropertyTables, read_table

# Sparse or redundant columns of the wide table removed before the
# sparse-column rule runs.
WIDE_REDUNDANT_COLUMNS = [
    "finishedsquarefeet6", "finishedsquarefeet50", "finishedsquarefeet15", "finishedsquarefeet13",
    "finishedsquarefeet12", "propertycountylandusecode", "propertyzoningdesc", "rawcensustractandblock",
    "yardbuildingsqft26", "yardbuildingsqft17", "unique",
]
# Columns never fenced: coordinates, tract code and low-information counts.
FENCE_EXCLUDE = ["roomcnt", "latitude", "longitude", "censustractandblock", "logerror"]
WIDE_MODE_COLUMNS = ["unitcnt", "heatingorsystemdesc", "censustractandblock"]
# Columns kept out of scaling: dates, coordinates, year, tract, labels, target noise.
SCALE_EXCLUDE = ["transactiondate", "latitude", "longitude", "yearbuilt", "censustractandblock",
                 "propertylandusedesc", "heatingorsystemdesc", "logerror"]
REGRESSION_RENAMES = {
    "bedroomcnt": "bedrooms", "bathroomcnt": "bathrooms", "calculatedfinishedsquarefeet": "squarefeet",
    "taxvaluedollarcnt": "tax_value", "propertylandusetypeid": "propertytypeid",
}


def data_prep(df: DataFrame, cols_to_remove: Sequence[str] = (), prop_required_columns: float = 0.5,
              prop_required_rows: float = 0.75, keep: Sequence[str] = ("parcelid",)) -> DataFrame:
    """Drop multi-unit land uses, id columns (except ``keep``), named columns,
    then sparse columns and sparse rows."""
    out = rel.exclude_values(df, "propertylandusedesc", MULTI_UNIT_LAND_USES)
    out = rel.drop_id_columns(out, keep=[k for k in keep if k in out.columns])
    out = rel.drop_columns(out, [c for c in cols_to_remove])
    kept = clean.drop_sparse_columns(out, prop_required_columns)
    kept_cols = [c for c in kept.columns if c not in keep]
    rows = clean.drop_sparse_rows(kept, prop_required_rows, kept_cols)
    return rows.select(*[k for k in keep if k in rows.columns], *kept_cols)


def data_prep_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide property table cleaned by ``data_prep`` with the redundant columns removed."""
    out = work_dir(spark, f"data_prep/{_root_tag(root)}", fresh=True)
    wide = save_table(build_latest_enriched_records(PropertyTables.load(spark, root)), f"{out}/wide")
    return data_prep(wide, WIDE_REDUNDANT_COLUMNS)


def wide_table_prep(spark: SparkSession, root: str, seed: int = 1349) -> DataFrame:
    """The full property notebook flow; returns the scaled rows with their set."""
    out = work_dir(spark, f"wide_table_prep/{_root_tag(root)}", fresh=True)
    wide = save_table(build_latest_enriched_records(PropertyTables.load(spark, root)), f"{out}/wide")
    cleaned = save_table(data_prep(wide, WIDE_REDUNDANT_COLUMNS), f"{out}/cleaned")
    fenced_cols = clean.continuous_columns(cleaned, min_distinct=10, min_present=0.5, exclude=FENCE_EXCLUDE)
    fenced, _ = clean.remove_outliers(cleaned, fenced_cols)
    modes = [c for c in WIDE_MODE_COLUMNS if c in fenced.columns]
    filled = save_table(clean.fit_mode(fenced, modes).transform(fenced), f"{out}/filled")
    target = "taxvaluedollarcnt"
    profile_cols = [c for c in filled.columns if c not in ("parcelid", "transactiondate")]
    versioned.write_version(explore.univariate_profile(filled, profile_cols, 5), f"{out}/univariate")
    versioned.write_version(explore.bivariate_profile(filled, profile_cols, target, 5), f"{out}/bivariate")
    num = [c for c in numeric_columns(filled) if c not in ("parcelid",)]
    versioned.write_version(explore.spearman_matrix(filled, num), f"{out}/spearman")
    labelled = save_table(split.assign_split(filled, ["parcelid"], seed=seed), f"{out}/labelled")
    roles = explore.column_roles(labelled, [c for c in labelled.columns if c not in ("parcelid", "split")], 5)
    to_scale = [c for c, r in roles.items() if r == "numeric" and c not in SCALE_EXCLUDE
                and c in numeric_columns(labelled)]
    scaled, _ = scale.fit_on_train(labelled, to_scale, scale.MinMaxScaler)
    return scaled


def narrow_extract_with_keys(parcels: DataFrame, sales: DataFrame) -> DataFrame:
    """The single-family extract with the sale id and a copy number, so that
    repeated sale rows each get a unique key."""
    sf = rel.keep_codes(parcels, "propertylandusetypeid", SINGLE_FAMILY_CODES)
    sf = sf.select(*NARROW_COLUMNS, F.col("propertylandusetypeid").cast("double"))
    rows = rel.fact_join(sales.select("parcelid", F.col("id").alias("sale_id"), "transactiondate"), sf, "parcelid")
    copy = F.row_number().over(Window.partitionBy("sale_id").orderBy("transactiondate"))
    return rows.withColumn("copy", copy)


def regression_prep(spark: SparkSession, root: str, seed: int = 123) -> DataFrame:
    """Narrow extract prepared for regression, one row per sale row with its set.

    Dates parsed; homes with zero bedrooms and bathrooms dropped; columns
    renamed; fences fitted on all rows before filtering; county names added;
    split 56/24/20; year built filled with the train median; home age derived.
    Histograms, box statistics and county counts of the train set are saved.
    """
    out = work_dir(spark, f"regression_prep/{_root_tag(root)}", fresh=True)
    rows = narrow_extract_with_keys(read_table(spark, root, "parcels"), read_table(spark, root, "parcel_sales"))
    rows = rows.withColumn("transactiondate", parse_calendar_date("transactiondate"))
    rows = rel.rename_columns(rel.drop_all_zero(rows, ["bedroomcnt", "bathroomcnt"]), REGRESSION_RENAMES)
    rows = save_table(rows, f"{out}/extract")
    fenced, _ = clean.remove_outliers(rows, ["bedrooms", "bathrooms", "squarefeet", "tax_value", "taxamount"])
    fenced = fenced.withColumn("fips_location", code_to_label(F.col("fips"), FIPS_COUNTIES)) \
        .withColumn("fips", F.col("fips").cast("long")) \
        .withColumn("propertytypeid", F.col("propertytypeid").cast("long"))
    labelled = save_table(split.assign_split(fenced, ["sale_id", "copy"], seed=seed), f"{out}/labelled")
    median = clean.fit_median(labelled.where(F.col("split") == "train"), ["yearbuilt"])
    done = median.transform(labelled).withColumn("yearbuilt", F.col("yearbuilt").cast("long")) \
        .withColumn("property_age", years_since(F.col("yearbuilt"), 2017))
    train = done.where(F.col("split") == "train")
    main = ["bedrooms", "bathrooms", "squarefeet", "tax_value", "yearbuilt"]
    versioned.write_version(binning.histograms(train, main, 10, "left"), f"{out}/histograms")
    versioned.write_version(explore.box_stats(train, main), f"{out}/box_stats")
    versioned.write_version(explore.category_counts(train, "fips"), f"{out}/county_counts")
    return done


# ---------------------------------------------------------------- recipes


def impute_encode_prep(df: DataFrame, drop: Sequence[str], impute: Sequence[str],
                       encode: Sequence[str]) -> DataFrame:
    """Drop redundant columns, fill ``impute`` with their means, one-hot
    ``encode`` (first level dropped) and drop the encoded sources."""
    out = rel.drop_columns(df, list(drop))
    out = clean.fit_mean(out, impute).transform(out)
    return scale.one_hot(out, encode, drop_first=True, keep_source=False)


def rename_encode_prep(df: DataFrame, drop: Sequence[str], renames: dict[str, str],
                       encode: Sequence[str]) -> DataFrame:
    """Drop the id columns named, rename, one-hot keeping the sources."""
    out = rel.rename_columns(rel.drop_columns(df, list(drop)), renames)
    return scale.one_hot(out, encode, drop_first=True, keep_source=True)


def passenger_impute_encode_prep(spark: SparkSession, root: str) -> DataFrame:
    """Passengers with missing ages filled by the mean and indicators for sex and town.

    The id, the class, the mostly missing deck and ``embarked``, which repeats the town, are dropped.
    """
    return impute_encode_prep(read_table(spark, root, "passengers"), ["passenger_id", "embarked", "class", "deck"], ["age"], ["sex", "embark_town"])


def flower_rename_encode_prep(spark: SparkSession, root: str) -> DataFrame:
    """Flower measurements without ids, the species renamed and encoded."""
    flowers = read_table(spark, root, "flowers")
    return rename_encode_prep(flowers, ["species_id", "measurement_id"], {"species_name": "species"}, ["species"])


def wide_table_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of the wide property table after each cleaning step.

    Long form (step_no, step, column, num_rows_missing, n_rows): the table
    as built, after the land-use, id and named-column drops, after the
    sparse-column and sparse-row rules, after the continuous-column fences
    and after the mode fills.  Each step is stored before it is profiled, so
    every profile reads a stored table.
    """
    from tablewright.operators import profile

    out = work_dir(spark, f"wide_table_cleaning/{_root_tag(root)}", fresh=True)
    steps = []
    wide = save_table(build_latest_enriched_records(PropertyTables.load(spark, root)), f"{out}/0")
    steps.append(("built", wide))
    trimmed = rel.exclude_values(wide, "propertylandusedesc", MULTI_UNIT_LAND_USES)
    trimmed = rel.drop_columns(rel.drop_id_columns(trimmed, keep=["parcelid"]), WIDE_REDUNDANT_COLUMNS)
    trimmed = save_table(trimmed, f"{out}/1")
    steps.append(("land use, ids and named columns dropped", trimmed))
    cols = save_table(clean.drop_sparse_columns(trimmed, 0.5), f"{out}/2")
    steps.append(("sparse columns dropped", cols))
    kept = [c for c in cols.columns if c != "parcelid"]
    rows = save_table(clean.drop_sparse_rows(cols, 0.75, kept), f"{out}/3")
    steps.append(("sparse rows dropped", rows))
    fenced_cols = clean.continuous_columns(rows, min_distinct=10, min_present=0.5, exclude=FENCE_EXCLUDE)
    fenced = save_table(clean.remove_outliers(rows, fenced_cols)[0], f"{out}/4")
    steps.append(("continuous columns fenced", fenced))
    modes = [c for c in WIDE_MODE_COLUMNS if c in fenced.columns]
    steps.append(("modes filled", clean.fit_mode(fenced, modes).transform(fenced)))
    records = []
    for i, (name, df) in enumerate(steps):
        n, miss = profile.missing_counts(df)
        records += [(i, name, c, miss[c], n) for c in df.columns]
    return spark.createDataFrame(
        records, "step_no int, step string, column string, num_rows_missing bigint, n_rows bigint")
