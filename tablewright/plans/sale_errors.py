"""What was known before each sale, and a model of the sale errors learnt from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_calendar_date
from tablewright.functions.missing import is_present, present_value
from tablewright.operators import ranks, scale, selection
from tablewright.operators.relational import bounded_broadcast, fact_join
from tablewright.plans.property import _root_tag
from tablewright.session import work_dir
from tablewright.sources.cache import save_table
from tablewright.sources.tables import read_table

HISTORY = ["n_prior_sales", "days_since_prior", "prior_mean_logerror", "n_city_errors", "city_mean_logerror"]
PARCEL_FEATURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt"]
ERROR_FEATURES = [*PARCEL_FEATURES, "n_prior_sales", "prior_mean_logerror", "city_mean_logerror"]


def sale_history(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """For every distinct sale with a real date, its parcel's and its city's sales before that day.

    Sales are first added up by parcel and day, and by city and day, so running
    totals are taken over days: a parcel or city with very many sales has no
    more days than any other.  The distinct sales and the parcels' days are
    stored, as several steps read them.
    """
    stored = work_dir(sales.sparkSession, "sale_history", fresh=True)
    sales = sales.select("id", "parcelid", "logerror", "transactiondate").distinct()
    sales = sales.withColumn("sale_date", parse_calendar_date("transactiondate")).where("sale_date is not null").drop("transactiondate")
    sales = save_table(sales, f"{stored}/sales")
    error = present_value(sales, "logerror")
    days = sales.groupBy("parcelid", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.count(error).alias("errors"), F.coalesce(F.sum(error), F.lit(0.0)).alias("total"))
    days = save_table(days.join(parcels.select("parcelid", "regionidcity"), "parcelid", "left"), f"{stored}/days")

    def before(key: str, column: str) -> Column:
        earlier = Window.partitionBy(key).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    cities = days.where("regionidcity is not null").groupBy("regionidcity", "sale_date").agg(
        F.sum("errors").alias("errors"), F.sum("total").alias("total"))
    cities = cities.select("regionidcity", "sale_date", before("regionidcity", "errors").alias("n_city_errors"),
                           before("regionidcity", "total").alias("city_total"))
    (cities,) = bounded_broadcast([cities])
    last = F.lag("sale_date").over(Window.partitionBy("parcelid").orderBy("sale_date"))
    known = days.select("*", before("parcelid", "n").alias("n_prior_sales"), before("parcelid", "errors").alias("prior_errors"),
                        before("parcelid", "total").alias("prior_total"), last.alias("last"))
    known = known.join(cities, ["regionidcity", "sale_date"], "left").select(
        F.struct("parcelid", "sale_date").alias("day"), "n_prior_sales",
        F.date_diff("sale_date", "last").alias("days_since_prior"),
        F.try_divide("prior_total", "prior_errors").alias("prior_mean_logerror"),
        F.coalesce("n_city_errors", F.lit(0)).cast("long").alias("n_city_errors"),
        F.try_divide("city_total", "n_city_errors").alias("city_mean_logerror"))
    rows = sales.withColumn("day", F.struct("parcelid", "sale_date"))
    return fact_join(rows, known, "day").select("id", "parcelid", "sale_date", "logerror", *HISTORY)


def sale_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known before the day of every sale."""
    return sale_history(read_table(spark, root, "parcel_sales"), read_table(spark, root, "parcels"))


def sale_error_model(spark: SparkSession, root: str, last_train_day: str = "2017-12-31") -> DataFrame:
    """The error predicted for every sale by a ridge model of the sales up to ``last_train_day``.

    Medians, scaling and weights come from those sales alone and are stored,
    with each set's error beside that of predicting the train mean.
    """
    out = work_dir(spark, f"sale_error_model/{_root_tag(root)}", fresh=True)
    parcels = read_table(spark, root, "parcels")
    history = sale_history(read_table(spark, root, "parcel_sales"), parcels)
    rows = fact_join(history.where(is_present(history, "logerror")), parcels.select("parcelid", *PARCEL_FEATURES), "parcelid")
    split = F.when(F.col("sale_date") <= F.lit(last_train_day).cast("date"), "train").otherwise("test")
    rows = save_table(rows.select("id", "parcelid", "sale_date", split.alias("split"), "logerror", *ERROR_FEATURES), f"{out}/rows")
    medians = {c: q[0] if q[0] is not None else 0.0
               for c, q in ranks.exact_quantiles(rows.where("split = 'train'"), ERROR_FEATURES, [0.5]).items()}
    filled = rows.withColumns({c: F.coalesce(present_value(rows, c).cast("double"), F.lit(medians[c])) for c in ERROR_FEATURES})
    scaled, scaler = scale.fit_on_train(filled, ERROR_FEATURES, scale.MinMaxScaler)
    m = selection.moments(scaled.where("split = 'train'"), [*ERROR_FEATURES, "logerror"])
    if not m.n:
        return rows.select("id", "parcelid", "sale_date", "split", "logerror", F.lit(None).cast("double").alias("predicted_logerror"))
    intercept, beta = selection.ridge_coefficients(m, ERROR_FEATURES, "logerror")
    model = selection.LinearModel(tuple(ERROR_FEATURES), intercept, tuple(beta.tolist()))
    terms = [("(intercept)", intercept, None, None, None),
             *((c, b, medians[c], *scaler.ranges[c]) for c, b in zip(ERROR_FEATURES, model.coefficients))]
    save_table(spark.createDataFrame(terms, "term string, weight double, median double, train_min double, train_max double"), f"{out}/model")
    scored = scaled.select("id", "parcelid", "sale_date", "split", "logerror", model.predict().alias("predicted_logerror"))
    mean = float(m.mean[-1])
    squares = [F.sqrt(F.avg((F.col("logerror") - x) ** 2)).alias(name) for x, name in ((F.col("predicted_logerror"), "rmse"), (F.lit(mean), "train_mean_rmse"))]
    save_table(scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *squares), f"{out}/errors")
    return scored


SALE_HISTORY_FEATURES_SQL = """
WITH sales AS (
  SELECT DISTINCT id, parcelid, logerror, try_strptime(transactiondate, '%Y-%m-%d')::DATE AS sale_date
  FROM parcel_sales WHERE regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(transactiondate, '%Y-%m-%d') IS NOT NULL),
located AS (
  SELECT s.*, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS e, regionidcity AS city
  FROM sales s LEFT JOIN parcels USING (parcelid))
SELECT id, parcelid, sale_date, logerror,
  count(*) OVER own AS n_prior_sales,
  CAST(date_diff('day', max(sale_date) OVER own, sale_date) AS INT) AS days_since_prior,
  avg(e) OVER own AS prior_mean_logerror,
  CASE WHEN city IS NULL THEN 0 ELSE count(e) OVER near END AS n_city_errors,
  CASE WHEN city IS NOT NULL THEN avg(e) OVER near END AS city_mean_logerror
FROM located
WINDOW own AS (PARTITION BY parcelid ORDER BY sale_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
  near AS (PARTITION BY city ORDER BY sale_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
