"""Conversion, payer churn and new-user spend prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    log2,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    var_pop,
    when,
)

from lectern.functions.crm import PAID, STATUSES, age_band, has_status, all_not_null
from lectern.functions.dates import day_of, days_between
from lectern.functions.numbers import to_money
from lectern.marts.payments import filter_payments
from lectern.models.chance import predict_probability
from lectern.operators.dimensions import with_price
from lectern.operators.users import distinct_users, summarize_users
from lectern.reports.conversion import first_payments
from lectern.session import materialize

CONVERSION_PERIOD = timedelta(days=30)
CHURN_PERIOD = timedelta(days=30)

# Feature and target windows for user value prediction, in days since sign-up (bounds inclusive).
FIRST_WEEK = (0, 6)
FOLLOWING_WEEKS = (7, 41)

_PROFILE_COLUMNS = ["source_id", "city_id", "age"]


def _profile_categories() -> dict[str, Column]:
    return {"source": col("source_id"), "city": col("city_id"), "age": age_band()}


def _log2_bucket(count: Column | str) -> Column:
    """Bucket a count on a log2 scale: 0, 1, 2 to 3, 4 to 7 and so on."""
    return coalesce(floor(log2(count)) + 1, lit(0))


def predict_conversion(
    users: DataFrame, enrollments: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the `probability` of paying within 30 days for users registered on or after `cutoff`.

    The model is trained on earlier users' channel, city and age band. Scored users' enrollments are not used.
    """
    training_df = first_payments(
        users.filter(day_of("registered_at") < cutoff), enrollments, _PROFILE_COLUMNS
    )
    converted = coalesce(
        col("first_paid_at") < col("registered_at") + CONVERSION_PERIOD, lit(False)
    )
    scoring_df = distinct_users(
        users.filter(day_of("registered_at") >= cutoff), *_PROFILE_COLUMNS
    )
    predictions = predict_probability(
        training_df, converted, scoring_df, _profile_categories(), numbers={}
    )
    return predictions.select("user_id", col("chance").alias("probability"))


def predict_churn(enrollments: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing payer's `risk` of making no payment in the 30 days starting at `cutoff`.

    The model is trained on payment recency, frequency and tenure as of 30 days before `cutoff`.
    Data on or after `cutoff` is not used.
    """
    payments = filter_payments(enrollments).filter(
        all_not_null("user_id") & (col("date") < cutoff)
    )
    payers = materialize(
        payments.groupBy("user_id").agg(collect_set("date").alias("days"))
    )

    def build_snapshot(as_of: date) -> DataFrame:
        prior_dates = F.filter("days", lambda day: day < as_of)
        return payers.filter(array_min("days") < as_of).select(
            "user_id",
            days_between(array_max(prior_dates), as_of).alias("recency_days"),
            days_between(array_min("days"), as_of).alias("tenure_days"),
            size(prior_dates).alias("paying_days"),
            (array_max("days") < as_of).alias("lapsed"),
        )

    categorical_features = {
        "recency": _log2_bucket("recency_days"),
        "tenure": _log2_bucket("tenure_days"),
    }
    numeric_features = {
        "recency": log1p("recency_days"),
        "frequency": log("paying_days"),
    }
    training_df = build_snapshot(cutoff - CHURN_PERIOD)
    scoring_df = build_snapshot(cutoff)
    predictions = predict_probability(
        training_df, col("lapsed"), scoring_df, categorical_features, numeric_features
    )
    return predictions.select("user_id", "recency_days", col("chance").alias("risk"))


def _predict_conditional_spend(training_df: DataFrame) -> Column:
    """Predict `later_spend`, given that it is positive, from the highest course price in the first week.

    Spend is assumed to be log-normal and is fitted on a log scale so that group accounts cannot dominate.
    """
    log_spend = log("later_spend")
    log_price = log1p("dearest_price")
    regression_aggs = (
        regr_intercept(log_spend, log_price),
        regr_slope(log_spend, log_price),
        regr_r2(log_spend, log_price),
    )
    stats = (
        training_df.filter("later_spend > 0")
        .agg(*regression_aggs, avg(log_spend), var_pop(log_spend))
        .first()
    )
    intercept, slope, r_squared, mean, variance = (
        lit(value).cast("double") for value in stats
    )
    log_expected_spend = intercept + slope * log_price + variance * (1 - r_squared) / 2
    return coalesce(exp(log_expected_spend), exp(mean + variance / 2), lit(0.0))


def predict_user_value(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, cutoff: date
) -> DataFrame:
    """Return first-week spend and predicted spend over the next five weeks for each new user.

    Users registered on or after `cutoff` are scored with a hurdle model: the probability of paying times
    the expected spend if they do. Both parts are trained on earlier users' profiles and first-week activity.
    """
    events = enrollments.filter(has_status(*STATUSES))
    priced_events = with_price(events, courses).select(
        "id", "user_id", "enrolled_at", "payment_status", "price"
    )
    days_since_signup = days_between("registered_at", "enrolled_at")
    in_first_week = days_since_signup.between(*FIRST_WEEK)
    in_target_window = days_since_signup.between(*FOLLOWING_WEEKS)
    summaries = materialize(
        summarize_users(
            users,
            priced_events,
            _PROFILE_COLUMNS,
            first_week_spend=to_money(
                F.sum(when(in_first_week & has_status(PAID), col("price")))
            ),
            later_spend=to_money(
                F.sum(when(in_target_window & has_status(PAID), col("price")))
            ),
            dearest_price=F.max(when(in_first_week, col("price"))).cast("double"),
            last_active_day=F.max(when(in_first_week, days_since_signup)),
            **{
                status: count_if(in_first_week & has_status(status))
                for status in STATUSES
            },
        )
    )
    training_df = summaries.filter(day_of("registered_at") < cutoff)
    scoring_df = summaries.filter(day_of("registered_at") >= cutoff)
    activity_bucket = concat_ws("/", *map(_log2_bucket, STATUSES))
    categorical_features = _profile_categories() | {
        "activity": activity_bucket,
        "last_active": col("last_active_day"),
    }
    numeric_features = {status: log1p(status) for status in STATUSES}
    predictions = predict_probability(
        training_df,
        col("later_spend") > 0,
        scoring_df,
        categorical_features,
        numeric_features,
    )
    expected_spend = col("chance") * _predict_conditional_spend(training_df)
    return predictions.select(
        "user_id", "first_week_spend", expected_spend.alias("predicted_spend")
    )
