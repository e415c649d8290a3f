"""Learned analyses: payment delay regression, late delivery classification, customer
segments and per-product demand forecasts.

Features are built with DataFrame operations and models are fitted with Spark ML, so both
scale with the data. Training and held-out rows are split by a hash of the order key,
which is stable across runs and partitionings. The two predictors return their held-out
quality next to a naive baseline, so a reader can see what the model adds. The two scoring jobs
keep what they fitted in a folder and score open orders with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import delivery_days, pay_days, state_code
from ledgerline.model import Tables, folder_query, read_tables
from ledgerline.operators.procurement import LATE_DAYS
from ledgerline.operators.sales import distinct_orders
from ledgerline.session import new_work_folder, shared_folder, spread, stored

HELD_OUT_PERCENT = 20
UNKNOWN_DAYS = 30.0  # days to pay that are expected before any order has been paid
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def held_out(key: str, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100)) < HELD_OUT_PERCENT


def _metrics(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def regression_metrics(scored: DataFrame, predictions: dict[str, str]) -> dict[str, dict[str, float]]:
    """RMSE, MAE and R² of each prediction column against ``label``, in one pass over ``scored``.

    R² is 1 - SS_err / SS_tot with SS_tot taken about the mean label of ``scored``, as in
    Spark's RegressionEvaluator.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("label").alias("sy"), F.sum(F.col("label") ** 2).alias("syy")]
    for name, col in predictions.items():
        err = F.col(col) - F.col("label")
        aggs += [F.sum(err**2).alias(f"{name}__sse"), F.sum(F.abs(err)).alias(f"{name}__sae")]
    r = scored.agg(*aggs).first()
    n = r["n"] or 0
    ss_tot = (r["syy"] or 0.0) - ((r["sy"] or 0.0) ** 2 / n if n else 0.0)
    out = {}
    for name in predictions:
        sse, sae = r[f"{name}__sse"] or 0.0, r[f"{name}__sae"] or 0.0
        out[name] = {
            "rmse": (sse / n) ** 0.5 if n else float("nan"),
            "mae": sae / n if n else float("nan"),
            "r2": 1.0 - sse / ss_tot if ss_tot > 0 else float("nan"),
        }
    return out


def payment_features(t: Tables) -> DataFrame:
    """One row per paid sales order: days to pay, and what is known of it when it is received."""
    orders = distinct_orders(t["customerorder"]).where(pay_days().isNotNull())
    customers = t["customer_account"].select("custid", state_code("custstate").alias("state"))
    return orders.join(customers, "custid", "left").select(
        "custorderid",
        "custid",
        pay_days().cast("double").alias("label"),
        F.log1p(F.coalesce(F.col("custorderpayment").cast("double"), F.lit(0.0))).alias("log_payment"),
        F.col("custorderpayment").isNull().cast("double").alias("no_payment"),
        F.month("custorderrecddate").cast("double").alias("month"),
        F.dayofweek("custorderrecddate").cast("double").alias("weekday"),
        F.coalesce(F.col("state"), F.lit("unknown")).alias("state"),
    )


@folder_query
def payment_delay_model(t: Tables, seed: int = 42, smoothing: float = 20.0) -> DataFrame:
    """Fit a linear model of days to pay; report held-out RMSE, MAE and R² against the mean.

    A customer's habit is its mean days to pay over training rows only, shrunk towards the
    overall mean by ``smoothing`` pseudo-orders; a training row's own label is left out of
    its habit, and held-out rows never inform any feature. Without training or held-out rows there
    is nothing to report.
    """
    # Every pass below (prior, habits, indexer, fit, evaluation) reads the features once built.
    data = payment_features(t).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(~held_out("custorderid", seed)), data.where(held_out("custorderid", seed))
    if train.isEmpty() or test.isEmpty():
        return _metrics(data.sparkSession, [])
    overall = train.agg(F.avg("label")).first()[0]
    habits = train.where(F.col("custid").isNotNull()).groupBy("custid").agg(
        F.sum("label").alias("h_sum"), F.count(F.lit(1)).alias("h_n")
    )
    habits = stored(habits, "customer-habits")

    def with_habit(df, leave_one_out):
        own = F.col("label") if leave_one_out else F.lit(0.0)
        n_own = F.lit(1) if leave_one_out else F.lit(0)
        habit = (F.coalesce(F.col("h_sum") - own, F.lit(0.0)) + F.lit(smoothing * overall)) / (
            F.coalesce(F.col("h_n") - n_own, F.lit(0)) + F.lit(smoothing)
        )
        return df.join(habits, "custid", "left").withColumn("customer_habit", habit).drop("h_sum", "h_n")

    train, test = with_habit(train, True), with_habit(test, False)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["state_ix"], outputCols=["state_vec"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["month"], outputCols=["month_vec"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["customer_habit", "log_payment", "no_payment", "state_vec",
                           "month_vec", "weekday_vec"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("baseline", F.lit(float(overall)))
    n_test = test.count()
    found = regression_metrics(scored, {"linear_regression": "prediction", "training_mean": "baseline"})
    rows = [
        (name, "held_out", n_test, metric, float(value))
        for name, values in found.items()
        for metric, value in values.items()
    ]
    data.unpersist()
    return _metrics(data.sparkSession, rows)


def delivery_features(t: Tables) -> DataFrame:
    """One row per delivered purchase order: late flag and order, line and supplier features."""
    lines = t["supplierorderitem"].groupBy("suporderid").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units")
    )
    orders = t["supplierorder"].where(delivery_days().isNotNull())
    suppliers = t["supplier_account"].select(
        "supplierid", F.lower(F.trim(F.col("region"))).alias("region")
    )
    return (
        orders.join(lines, "suporderid", "left")
        .join(suppliers, "supplierid", "left")
        .select(
            "suporderid",
            "supplierid",
            (delivery_days() > F.lit(LATE_DAYS)).cast("double").alias("label"),
            F.log1p(F.coalesce(F.col("suporderamount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)).alias("n_lines"),
            F.log1p(F.coalesce(F.col("units").cast("double"), F.lit(0.0))).alias("log_units"),
            F.month("supordersenddate").cast("double").alias("month"),
            F.coalesce(F.col("region"), F.lit("unknown")).alias("region"),
        )
    )


@folder_query
def late_delivery_classifier(t: Tables, seed: int = 42, smoothing: float = 20.0) -> DataFrame:
    """Fit a logistic model of lateness; report held-out AUC and accuracy against the majority.

    Each supplier's late rate is learned from training rows only, without the row it describes,
    and smoothed towards the overall rate, so suppliers with few orders and unseen suppliers are
    handled alike. Without training or held-out rows there is nothing to report.
    """
    # Every pass below (prior, rates, indexer, fit, evaluation) reads the features once built.
    data = delivery_features(t).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(~held_out("suporderid", seed)), data.where(held_out("suporderid", seed))
    if train.isEmpty() or test.isEmpty():
        return _metrics(data.sparkSession, [])
    prior = train.agg(F.avg("label")).first()[0]
    rates = train.where(F.col("supplierid").isNotNull()).groupBy("supplierid").agg(
        F.sum("label").alias("late"), F.count(F.lit(1)).alias("delivered")
    )
    rates = stored(rates, "supplier-rates")

    def with_rate(df, own_label, own_count):
        late = F.coalesce(F.col("late") - own_label, F.lit(0.0)) + smoothing * prior
        delivered = F.coalesce(F.col("delivered") - own_count, F.lit(0)) + smoothing
        return df.join(rates, "supplierid", "left").withColumn("supplier_rate", late / delivered)

    train, test = with_rate(train, F.col("label"), F.lit(1)), with_rate(test, F.lit(0.0), F.lit(0))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="region", outputCol="region_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["region_ix", "month"], outputCols=["region_vec", "month_vec"],
                          handleInvalid="keep"),
            VectorAssembler(
                inputCols=["supplier_rate", "log_amount", "n_lines", "log_units", "region_vec", "month_vec"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    scored = pipeline.fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    majority = 1.0 if prior >= 0.5 else 0.0
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("base_acc"),
    ).first()
    n_test, acc, base_acc = counts["n"], counts["acc"], counts["base_acc"]
    data.unpersist()
    rows = [
        ("logistic_regression", "held_out", n_test, "auc", float(auc)),
        ("logistic_regression", "held_out", n_test, "accuracy", float(acc or 0.0)),
        ("majority_class", "held_out", n_test, "auc", 0.5),
        ("majority_class", "held_out", n_test, "accuracy", float(base_acc or 0.0)),
    ]
    return _metrics(data.sparkSession, rows)


def _habit(df: DataFrame, habits: DataFrame, key: str, overall: float, smoothing: float, own: bool) -> DataFrame:
    """``df`` with its key's mean label, shrunk towards ``overall``; a row's ``own`` label can be left out."""
    total, n = F.coalesce("h_sum", F.lit(0.0)), F.coalesce("h_n", F.lit(0))
    if own:
        total, n = total - F.col("label"), n - 1
    return df.join(habits, key, "left").withColumn("habit", (total + smoothing * overall) / (n + smoothing))


def _fit_and_save(
    train: DataFrame, key: str, order_key: str, inputs: list[str], estimator, folder: str, smoothing: float, seed: int, guess: float
) -> None:
    """Fit on ``train`` (label and inputs) and save all that scoring needs, with its held-out error.

    ``folder`` gets the habits by ``key``, the overall mean, the fitted pipeline and a table of the
    mean absolute and mean squared error on held-out rows, beside those of the overall mean. If there is
    nothing to learn from, only ``guess`` is saved, as the overall mean, and scores every row.
    """
    train = stored(train, "training")
    known, test = train.where(~held_out(order_key, seed)), train.where(held_out(order_key, seed))
    found = known.agg(F.avg("label")).first()[0]
    overall = guess if found is None else float(found)
    habits = known.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("label").alias("h_sum"), F.count(F.lit(1)).alias("h_n")
    )
    habits.write.parquet(f"{folder}/habits")
    habits = train.sparkSession.read.parquet(f"{folder}/habits")
    train.sparkSession.createDataFrame(
        [(overall, smoothing, found is not None)], "overall double, smoothing double, learned boolean"
    ).write.parquet(f"{folder}/overall")
    if found is None:
        return
    assembler = VectorAssembler(inputCols=["habit", *inputs], outputCol="features")
    rows = _habit(known.where(F.col(key).isNotNull()), habits, key, overall, smoothing, own=True)
    rows = rows.unionByName(_habit(known.where(F.col(key).isNull()), habits, key, overall, smoothing, own=False))
    Pipeline(stages=[assembler, estimator]).fit(rows).save(f"{folder}/model")
    error = F.col("score") - F.col("label")
    base = F.lit(overall) - F.col("label")
    _score_saved(test, key, folder).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
        F.avg(F.abs(base)).alias("guess_absolute_error"),
        F.avg(base * base).alias("guess_squared_error"),
    ).write.parquet(f"{folder}/held_out_error")


def _score_saved(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` with the prediction of the model saved in ``folder`` as ``score``."""
    spark = rows.sparkSession
    overall, smoothing, learned = spark.read.parquet(f"{folder}/overall").first()
    if not learned:
        return rows.withColumn("score", F.lit(overall))
    rows = _habit(rows, spark.read.parquet(f"{folder}/habits"), key, overall, smoothing, own=False)
    found = PipelineModel.load(f"{folder}/model").transform(rows)
    chance = vector_to_array("probability")[1] if "probability" in found.columns else F.col("prediction")
    return found.withColumn("score", chance)


def score_unpaid_orders(
    t: Tables, folder: str, as_of: str | dt.date = "2025-12-31", smoothing: float = 20.0, seed: int = 42
) -> DataFrame:
    """An expected payment date for every order unpaid on the day ``as_of``.

    A linear model of days to pay is fitted on orders paid by then and saved in ``folder`` with its
    held-out error. The date lies after ``as_of``, whatever the model says of an overdue order.
    """
    today = F.lit(str(as_of)).cast("date")
    amount = F.log1p(F.greatest(F.coalesce(F.col("custorderpayment").cast("double"), F.lit(0.0)), F.lit(0.0)))
    month = F.month("custorderrecddate")
    season = [F.sin(month * 0.5235987755982988).alias("season_a"), F.cos(month * 0.5235987755982988).alias("season_b")]
    orders = distinct_orders(t["customerorder"].where(F.col("custorderrecddate") <= today)).withColumn("amount", amount)
    paid = orders.where(F.col("custorderpaymentrecd") <= today)
    inputs = ["amount", "season_a", "season_b"]
    _fit_and_save(
        paid.select("custorderid", "custid", pay_days().cast("double").alias("label"), "amount", *season),
        "custid", "custorderid", inputs, LinearRegression(regParam=0.01), folder, smoothing, seed, UNKNOWN_DAYS,
    )
    unpaid = orders.where(F.col("custorderpaymentrecd").isNull() | (F.col("custorderpaymentrecd") > today))
    scored = _score_saved(unpaid.select("*", *season), "custid", folder)
    expected = F.date_add("custorderrecddate", F.round("score").cast("int"))
    return scored.select(
        "custorderid",
        "custid",
        "custorderrecddate",
        F.col("custorderpayment").alias("amount_due"),
        F.greatest(expected, F.date_add(today, 1)).alias("expected_payment_date"),
    )


def score_unpaid_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``score_unpaid_orders`` over a folder; the model goes to a new shared work folder."""
    return score_unpaid_orders(read_tables(spark, folder), new_work_folder(spark, "payment-model"))


def score_open_purchase_orders(
    t: Tables,
    folder: str,
    as_of: str | dt.date = "2025-12-31",
    late_days: int = LATE_DAYS,
    smoothing: float = 20.0,
    seed: int = 42,
) -> DataFrame:
    """The probability that each purchase order open on the day ``as_of`` takes over ``late_days`` days.

    A logistic model is fitted on orders received by then and saved in ``folder`` with its held-out
    error. Its probability holds on the day of sending; every day without a delivery raises it, as
    the punctual orders that usually come by then are ruled out. An order that has been open for
    ``late_days`` days or more is late for certain.
    """
    today = F.lit(str(as_of)).cast("date")
    lines = t["supplierorderitem"].dropDuplicates(["suporderid", "prodid"]).groupBy("suporderid").agg(
        F.log1p(F.greatest(F.sum("quantity"), F.lit(0)).cast("double")).alias("units")
    )
    amount = F.log1p(F.greatest(F.coalesce(F.col("suporderamount").cast("double"), F.lit(0.0)), F.lit(0.0)))
    orders = t["supplierorder"].where(F.col("supordersenddate") <= today).join(lines, "suporderid", "left")
    orders = orders.withColumn("amount", amount).withColumn("units", F.coalesce("units", F.lit(0.0)))
    received = orders.where(F.col("suporderrecddate") <= today)
    late = (delivery_days() > F.lit(late_days)).cast("double").alias("label")
    _fit_and_save(
        received.select("suporderid", "supplierid", late, "amount", "units"),
        "supplierid", "suporderid", ["amount", "units"],
        LogisticRegression(regParam=0.001), folder, smoothing, seed, 0.5,
    )
    waiting = orders.where(F.col("suporderrecddate").isNull() | (F.col("suporderrecddate") > today))
    waiting = waiting.withColumn("days_open", F.datediff(today, "supordersenddate"))
    punctual = received.where(delivery_days() <= late_days)
    come = F.array(*(F.coalesce(F.avg((delivery_days() <= d).cast("double")), F.lit(0.0)) for d in range(late_days)))
    punctual.agg(come.alias("come")).write.parquet(f"{folder}/punctual_by_day")
    come = F.array(*map(F.lit, waiting.sparkSession.read.parquet(f"{folder}/punctual_by_day").first()["come"]))
    may_come = (1 - F.col("score")) * (1 - F.coalesce(F.get(come, "days_open"), F.lit(0.0)))
    late_yet = F.coalesce(F.try_divide("score", F.col("score") + may_come), F.lit(1.0))
    return _score_saved(waiting, "supplierid", folder).select(
        "suporderid",
        "supplierid",
        "days_open",
        F.when(F.col("days_open") >= late_days, F.lit(1.0)).otherwise(late_yet).alias("late_probability"),
    )


def score_open_purchase_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``score_open_purchase_orders`` over a folder; the model goes to a new shared work folder."""
    return score_open_purchase_orders(read_tables(spark, folder), new_work_folder(spark, "delivery-model"))


def rfm(t: Tables, as_of: str | dt.date) -> DataFrame:
    """Recency (days since last order), frequency (distinct orders) and money paid per customer.

    Orders received and payments made after ``as_of`` do not count; undated ones do.
    """
    day = F.lit(str(as_of)).cast("date")
    known = lambda date: F.col(date).isNull() | (F.col(date) <= day)
    n = t["customerorder"].count()
    orders = t["customerorder"].where(F.col("custid").isNotNull() & known("custorderrecddate"))
    orders = spread(distinct_orders(spread(orders, n, "custorderid")), n, "custid")
    orders = orders.withColumn("custorderpayment", F.when(known("custorderpaymentrecd"), F.col("custorderpayment")))
    per = orders.groupBy("custid").agg(
        F.datediff(day, F.max("custorderrecddate")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("custorderpayment"), F.lit(0).cast("decimal(20,2)")).alias("monetary"),
    )
    return per.join(t["customer_account"].select("custid"), "custid", "left_semi")


@folder_query
def customer_segments(t: Tables, k: int = 4, as_of: str = "2025-12-31", seed: int = 42) -> DataFrame:
    """Cluster customers by log-scaled, standardised recency, frequency and money into ``k`` groups.

    Segments are numbered 0..k-1 from the highest mean money paid to the lowest.
    """
    base = rfm(t, as_of)
    shared_folder(base.sparkSession)
    base = base.checkpoint()
    if base.isEmpty():
        return base.withColumn("segment", F.lit(0))
    data = base.select(
        "custid",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.coalesce(F.col("recency_days"), F.lit(0)), F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    scored = pipeline.fit(data).transform(data)
    # At most k rows: the mean money paid per cluster, ranked on the driver.
    means = {
        r["cluster"]: r["mm"]
        for r in scored.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("mm")).collect()
    }
    ranked = sorted(means, key=lambda c: (-means[c], c))
    segment_of = F.create_map(*[F.lit(x) for rank, c in enumerate(ranked) for x in (c, rank)])
    out = scored.select(
        "custid", "recency_days", "frequency", "monetary", segment_of[F.col("cluster")].cast("int").alias("segment")
    )
    return out.orderBy("custid")


def _month_index(date_col: str) -> F.Column:
    return (F.year(date_col) * 12 + F.month(date_col) - 1).cast("long")


@folder_query
def monthly_demand_forecast(t: Tables, horizon: int = 3) -> DataFrame:
    """Forecast units sold per product for the ``horizon`` months after the last month of sales.

    Each product gets a least-squares linear trend over the months from its first sale to
    the last month in the data, months without sales counting as zero. The sums over the
    full month range have closed forms, so only months with sales are materialised and
    no product-by-month grid is built. Forecasts are floored at zero.
    """
    n = t["customerorderitem"].count()
    orders = t["customerorder"].where(F.col("custorderrecddate").isNotNull()).select("custorderid", "custorderrecddate")
    orders = distinct_orders(spread(orders, n, "custorderid")).select(
        "custorderid", _month_index("custorderrecddate").alias("x")
    )
    lines = t["customerorderitem"].join(t["product"].select("prodid"), "prodid", "left_semi")
    sold = spread(lines, n, "custorderid").join(orders, "custorderid")
    monthly = spread(sold, n, "prodid", "x").groupBy("prodid", "x").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("y")
    )
    shared_folder(monthly.sparkSession)
    monthly = monthly.checkpoint()
    last = monthly.agg(F.max("x")).first()[0]
    if last is None:
        return monthly.select("prodid", F.lit(None).cast("string").alias("month"),
                              F.lit(None).cast("double").alias("forecast_units")).where(F.lit(False))
    per = monthly.groupBy("prodid").agg(
        F.min("x").alias("x0"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy")
    )
    # Over x = x0..last: n terms; sums of x and x^2 in closed form, centred at x0 for precision.
    n = (F.lit(last) - F.col("x0") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("sxy") - F.col("x0") * F.col("sy")
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * sxy - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    fitted = per.select("prodid", "x0", slope.alias("slope"), intercept.alias("intercept"))
    ahead = fitted.select(
        "prodid", "x0", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    x = F.lit(last) + F.col("h")
    out = ahead.select(
        "prodid",
        F.format_string("%04d-%02d", F.floor(x / 12).cast("int"), (F.pmod(x, F.lit(12)) + 1).cast("int")).alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * (x - F.col("x0")), F.lit(0.0)).alias("forecast_units"),
    )
    return out.orderBy("prodid", "month")
