"""Customer jobs: mall shoppers and telecom subscribers.

The shopper flow profiles the table, removes customers outside the Tukey
fences of age, income and score (all fences fitted before any removal),
encodes gender, splits 56/24/20 and min-max scales with train ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import binning, clean, profile, scale, split
from tablewright.operators.clean import Fences
from tablewright.operators.logistic import LogisticModel, log_loss
from tablewright.operators.segments import Segments
from tablewright.plans.property import _root_tag
from tablewright.session import work_dir
from tablewright.sources import versioned
from tablewright.sources.cache import save_table
from tablewright.sources.tables import read_table

CUSTOMER_NUMERIC = ["age", "annual_income", "spending_score"]
SEED = 1349

# What a churn model learns from: numbers, yes/no answers and categories.
CHURN_NUMBERS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
CHURN_ANSWERS = ["partner", "dependents", "phone_service", "multiple_lines", "online_security", "online_backup",
                 "device_protection", "tech_support", "streaming_tv", "streaming_movies", "paperless_billing"]
CHURN_CATEGORIES = ["gender", "contract_type", "internet_service_type", "payment_type"]

# Whole-cell codes of the churn recipe's service columns.
YES_NO_CODES = {"Yes": 1, "No": 0, "No phone service": 0, "No internet service": 0}


def random_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Shoppers assigned to train/validate/test, 56/24/20, repeatable for a seed."""
    shoppers = read_table(spark, root, "shoppers").select("customer_id")
    return split.assign_split(shoppers, ["customer_id"], seed=seed)


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Subscribers split 56/24/20 with each churn class in proportion."""
    subs = read_table(spark, root, "subscribers").select("customer_id", "churn")
    return split.assign_split(subs, ["customer_id"], seed=seed, stratify="churn")


def summary_report(df: DataFrame, keys: list[str], head: int = 3, bins: int = 10) -> dict[str, DataFrame]:
    """The one-call profile: first rows, column info, numeric summary, value
    counts for text columns, binned counts for numeric ones, nulls by column
    and by row.  Statistics share passes where they can."""
    from tablewright.functions.missing import numeric_columns, text_columns

    num = [c for c in numeric_columns(df) if c not in keys]
    text = text_columns(df)
    counted = profile.missing_counts(df)
    return {
        "head": df.orderBy(*keys).limit(head),
        "column_info": profile.column_info(df, counted),
        "describe": profile.describe_numeric(df, num),
        "value_counts": profile.value_frequencies(df, text) if text else None,
        "binned_counts": binning.histograms(df, num, bins, "right", lower_shift=True),
        "nulls_by_col": profile.nulls_by_col(df, counted),
        "nulls_by_row": profile.nulls_by_row(df, keys),
    }


def report_as_long(report: dict[str, DataFrame]) -> DataFrame:
    """A report bundle as one table: (section, row as JSON)."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"))
             for name, df in report.items() if df is not None]
    return reduce(DataFrame.unionByName, parts)


def shopper_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """The summary report of the shopper table as one long table."""
    return report_as_long(summary_report(read_table(spark, root, "shoppers"), ["customer_id"]))


@dataclass(frozen=True)
class CustomerPrep:
    """Result of the shopper flow: the labelled rows and the fitted state."""

    rows: DataFrame
    fences: Fences
    scaler: scale.MinMaxScaler
    tables: dict


def prepare_customers(shoppers: DataFrame, seed: int = SEED, out_dir: str | None = None) -> CustomerPrep:
    """Fence, encode, split and scale shoppers; optionally write the three sets."""
    kept, fences = clean.remove_outliers(shoppers, CUSTOMER_NUMERIC, 1.5)
    encoded = kept.withColumn("gender_Male", F.coalesce((F.col("gender") == "Male").cast("int"), F.lit(0)))
    labelled = split.assign_split(encoded, ["customer_id"], seed=seed)
    if out_dir:
        labelled = save_table(labelled, f"{out_dir}/labelled")
    scaler = scale.MinMaxScaler.fit(labelled.where(F.col("split") == "train"), CUSTOMER_NUMERIC)
    scaled = scaler.transform(labelled).select("customer_id", "split", *CUSTOMER_NUMERIC, "gender_Male")
    tables = {}
    if out_dir:
        # One write, one folder per set (split=train, split=validate, split=test).
        sets = versioned.write_version(scaled, f"{out_dir}/sets", partition_by=["split"])
        tables = {s: f"{sets}/split={s}" for s in ("train", "validate", "test")}
        fitted = [(c, *fences.bounds[c], *scaler.ranges[c]) for c in CUSTOMER_NUMERIC]
        versioned.write_version(shoppers.sparkSession.createDataFrame(
            fitted, "column string, q1 double, q3 double, lower_fence double, upper_fence double, "
                    "train_min double, train_max double"), f"{out_dir}/fitted")
    return CustomerPrep(scaled, fences, scaler, tables)


def customer_prep(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Shopper flow end to end; the profile is stored before cleaning starts."""
    shoppers = read_table(spark, root, "shoppers")
    out = work_dir(spark, f"customer_prep/{_root_tag(root)}", fresh=True)
    save_table(report_as_long(summary_report(shoppers, ["customer_id"])), f"{out}/profile")
    prep = prepare_customers(shoppers, seed, out)
    sets = prep.tables["train"].rsplit("/", 1)[0]
    # With the schema given, a flow that keeps no row reads back as an empty table.
    return spark.read.schema(prep.rows.schema).parquet(sets).select("customer_id", "split", *CUSTOMER_NUMERIC, "gender_Male")


# ---------------------------------------------------------------- recipes


def recode_encode_prep(df: DataFrame, drop: list[str], recode_cols: list[str], blank_number_cols: list[str],
                       encode_cols: list[str]) -> DataFrame:
    """Churn recipe: drop redundant columns, recode Yes/No cells to '1'/'0'
    and leave other cells as they are, turn blank numeric text into 0.0, and one-hot categories keeping the sources."""
    from tablewright.functions.scalars import blank_to_number, recode_values
    from tablewright.operators.relational import drop_columns

    out = drop_columns(df, drop)
    out = out.withColumns({c: recode_values(F.col(c), YES_NO_CODES) for c in recode_cols})
    out = out.withColumns({c: blank_to_number(F.col(c)) for c in blank_number_cols})
    return scale.one_hot(out, encode_cols, drop_first=True, keep_source=True)


def subscriber_recoded_answers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with the yes/no answers in every text column recoded to '1' and '0'."""
    from tablewright.functions.scalars import recode_values

    subs = read_table(spark, root, "subscribers")
    text = [c for c, kind in subs.dtypes if kind == "string" and c != "customer_id"]
    return subs.withColumns({c: recode_values(F.col(c), YES_NO_CODES) for c in text})


def subscriber_recode_encode_prep(spark: SparkSession, root: str) -> DataFrame:
    """The churn recipe applied to the subscriber table."""
    subs = read_table(spark, root, "subscribers")
    yes_no = ["partner", "dependents", "phone_service", "multiple_lines", "online_security", "online_backup",
              "device_protection", "tech_support", "streaming_tv", "streaming_movies", "paperless_billing", "churn"]
    return recode_encode_prep(subs, ["payment_type_id", "internet_service_type_id", "contract_type_id"],
                              yes_no, ["total_charges"],
                              ["gender", "contract_type", "internet_service_type", "payment_type"])


def scaled_split_report(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per set and scaled shopper column: rows, min, max and mean after
    min-max scaling fitted on train only.  Train values span exactly [0, 1];
    holdout sets may fall outside, which shows that they never entered the fit."""
    prep = prepare_customers(read_table(spark, root, "shoppers"), seed)
    long = prep.rows.unpivot(["split"], CUSTOMER_NUMERIC, "column", "value")
    return long.groupBy("split", "column").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"))


# ---------------------------------------------------------------- models


def churn_features(subscribers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Subscribers with ``churn`` as 0/1 and every feature as a number, and the features' names."""
    from tablewright.functions.scalars import blank_to_number

    coded = subscribers.withColumns({c: (F.col(c) == "Yes").cast("int") for c in [*CHURN_ANSWERS, "churn"]})
    coded = coded.withColumn("total_charges", blank_to_number(F.col("total_charges")))
    coded = scale.one_hot(coded.select("customer_id", "churn", *CHURN_NUMBERS, *CHURN_ANSWERS, *CHURN_CATEGORIES), CHURN_CATEGORIES)
    return coded, [c for c in coded.columns if c not in ("customer_id", "churn")]


def fit_churn_model(subscribers: DataFrame, out_dir: str, seed: int = SEED) -> tuple[DataFrame, LogisticModel]:
    """Split, scale and fit; store the model and its log loss beside that of a constant guess.

    ``<out_dir>/model`` holds a row for the intercept and each feature with its
    weight and scaling, ``<out_dir>/log_loss`` one for each holdout set.
    """
    spark = subscribers.sparkSession
    coded, features = churn_features(subscribers)
    labelled = save_table(split.assign_split(coded, ["customer_id"], seed=seed, stratify="churn"), f"{out_dir}/labelled")
    scaled, scaler = scale.fit_on_train(labelled, features, scale.MinMaxScaler)
    # Newton's steps read the scaled train rows again and again.
    train = save_table(scaled.where(F.col("split") == "train").select("churn", *features), f"{out_dir}/train")
    model = LogisticModel.fit(train, features, "churn")
    rows = [("(intercept)", model.intercept, None, None), *((c, w, *scaler.ranges[c]) for c, w in zip(features, model.weights))]
    save_table(spark.createDataFrame(rows, "term string, weight double, train_min double, train_max double"), f"{out_dir}/model")
    scored = scaled.select("customer_id", "split", "churn", model.probability().alias("p_churn"))
    share = train.agg(F.avg("churn")).first()[0]
    losses = scored.where(F.col("split") != "train").groupBy("split").agg(
        log_loss(F.col("churn"), F.col("p_churn")).alias("log_loss"), log_loss(F.col("churn"), F.lit(share)).alias("constant_log_loss"))
    save_table(losses, f"{out_dir}/log_loss")
    return scored, model


def churn_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every subscriber's probability of leaving, by a logistic model of the train subscribers."""
    out = work_dir(spark, f"churn_model/{_root_tag(root)}", fresh=True)
    return fit_churn_model(read_table(spark, root, "subscribers"), out, seed)[0]


def segment_shoppers(shoppers: DataFrame, out_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Shoppers inside the fences with their segment; ``<out_dir>/segments`` describes the segments."""
    kept, _ = clean.remove_outliers(shoppers, CUSTOMER_NUMERIC, 1.5)
    segments = Segments.fit(kept, CUSTOMER_NUMERIC, k, seed)
    numbered = kept.select("customer_id", *CUSTOMER_NUMERIC, segments.number().alias("segment"))
    save_table(numbered.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in CUSTOMER_NUMERIC]), f"{out_dir}/segments")
    return numbered.select("customer_id", "segment")


def shopper_segments(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Mall customers in five segments of similar age, income and spending score."""
    out = work_dir(spark, f"shopper_segments/{_root_tag(root)}", fresh=True)
    return segment_shoppers(read_table(spark, root, "shoppers"), out, seed=seed)
