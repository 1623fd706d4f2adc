"""A learned suspicion score per user, from the traits of their payment events.

What an event shows (network, country, payment method, amount band and so on) is
hashed into a fixed number of traits. A user is described by how often, and
whether ever, each trait occurs, and a logistic regression learns which traits
users with a suspicious behaviour pattern have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAITS = 512
FOLDS = 5


def _seen(events: DataFrame) -> Column:
    """What an event shows, as texts; nulls say nothing."""
    text = lambda name: F.lower(F.trim(F.col(name)))
    amount = F.col("amount")
    shown = {
        "network": F.nullif(F.regexp_extract("ip_address", r"^(\d+\.\d+)\.", 1), F.lit("")),
        "country": F.col("location.country"), "method": text("payment_method"), "category": text("product_category"),
        "device": text("device_type"), "browser": text("browser"), "status": text("status"), "currency": text("currency"),
        "amount": F.when((amount > 0) & ~F.isnan("amount"), F.floor(F.log2(amount)).cast("string")),
        "mail": F.regexp_extract("user_email", "@(.+)$", 1),
    }
    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}:"), value) for name, value in shown.items()]))


def user_traits(events: DataFrame, traits: int = TRAITS) -> DataFrame:
    """One row per user: ``user_id``, ``event_count``, ``is_suspicious`` and ``features``.

    ``event_count`` counts distinct transaction ids. ``is_suspicious`` is null where no
    event has a behaviour pattern; ``features`` do not draw on that pattern.
    """
    events = events.where("user_id is not null")
    users = events.groupBy("user_id").agg(
        F.count_distinct(F.nullif("transaction_id", F.lit(""))).alias("event_count"),
        F.max(F.col("behavior_pattern") == "suspicious").alias("is_suspicious"), F.count("*").alias("rows"))
    seen = events.select("user_id", F.explode(_seen(events)).alias("trait")).groupBy(
        "user_id", F.pmod(F.xxhash64("trait"), F.lit(traits)).alias("trait")).agg(F.count("*").alias("n"))
    seen = seen.groupBy("user_id").agg(  # one entry per trait at most
        F.map_from_entries(F.collect_list(F.struct("trait", F.col("n").cast("double").alias("n")))).alias("n"))
    rows = users.join(seen, "user_id", "left")
    often = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(traits - 1).cast("long")),
                        lambda k: F.coalesce(F.try_element_at("n", k), F.lit(0.0)))
    return rows.withColumn("often", often).select(
        "user_id", "event_count", "is_suspicious", array_to_vector(F.concat(
            F.transform("often", lambda n: n / F.col("rows")), F.transform("often", lambda n: F.signum(n)),
            F.array(F.log1p("event_count")))).alias("features"))


def fit_suspicion(users: DataFrame) -> LogisticRegressionModel | None:
    """A model of the labelled ones among ``users``; None unless there are users of both kinds."""
    labelled = users.where("is_suspicious is not null").select("features", F.col("is_suspicious").cast("double").alias("label"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.05, maxIter=50).fit(labelled)


def suspicion(model: LogisticRegressionModel | None, users: DataFrame) -> DataFrame:
    """``users`` with ``suspicion_score``, from 0 to 1; 0.5 without a model."""
    if model is None:
        return users.withColumn("suspicion_score", F.lit(0.5))
    return model.transform(users).withColumn("suspicion_score", vector_to_array("probability")[1]).select(
        *users.columns, "suspicion_score")


def cross_scored(users: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``users`` with a ``suspicion_score`` from a model that was trained without them."""
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds))
    return reduce(DataFrame.union, [
        suspicion(fit_suspicion(users.where(fold != k)), users.where(fold == k)) for k in range(folds)])
