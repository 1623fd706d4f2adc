"""A text quality classifier made of short rules over text statistics.

Small trees, fitted to labelled texts, propose rules: each path from the root
is a conjunction of comparisons. A logistic regression with a lasso penalty
keeps the few rules that matter and weighs them, and the result is one Spark
column expression, so scoring a corpus runs no Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Labelled texts that a model is fitted to at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Score from which a text is kept.
KEEP = 0.7
TREES, DEPTH = 12, 3
LASSO = 0.002

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; all are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    per = lambda part, whole: (part / F.greatest(whole, F.lit(1))).cast("double")
    following = F.slice(words, F.lit(2), F.size(words))
    again = F.zip_with(words, following, lambda a, b: F.when(a == b, 1).otherwise(0))
    # Pairs of words stay distinct in long prose, where single words recur.
    pairs = F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))
    return {
        "stat_chars": F.length(text).cast("double"),
        "stat_symbols": per(count(r"[\p{L}\p{N}\s.,;:'\"()-]+"), F.length(text)),
        "stat_capitals": per(count(r"[^\p{Lu}]+"), F.length(text)),
        "stat_digits": per(count(r"[^0-9]+"), F.length(text)),
        "stat_word_length": per(F.length(text), F.size(words)),
        "stat_stops": per(count(r"[^.?!]+"), F.size(words)),
        "stat_distinct": per(F.size(F.array_distinct(pairs)), F.size(words)),
        "stat_repeats": per(F.aggregate(again, F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0))), F.size(words)),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a text's score is the logistic function of the weights of those it meets."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score from the columns of ``statistics``."""
        total = reduce(lambda a, b: a + b, [
            F.when(_meets(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _meets(rule: Sequence[Condition]) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule])


def tree_rules(description: str, names: Sequence[str]) -> set[tuple[Condition, ...]]:
    """The conjunction that leads to each inner and last node of the trees, as Spark describes them."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, value = step.groups()
            path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(value)))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> RuleModel:
    """Fit rules to ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``rows`` labels are used. Labels that are null or without a document
    are left out; if the rest are all alike or missing, there are no rules and
    every text scores their smoothed share.
    """
    spark = docs.sparkSession
    chosen = labels.where("label in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("label").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    stats = statistics(F.col("text"))
    folder = run_dir(spark, "quality")
    # The labels are few by the limit above, so only their documents are worked on.
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", F.xxhash64("doc_id").alias("order"), *[value.alias(name) for name, value in stats.items()],
    ).coalesce(8).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled").coalesce(1).sortWithinPartitions("order", "label")
    good, total = labelled.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        share = (good + 1) / (total + 2)
        return RuleModel(_logit(share), ())

    vectors = labelled.select("label", array_to_vector(F.array(*stats)).alias("features")).cache()
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="0.6", seed=7).fit(vectors)
    vectors.unpersist()
    rules = sorted(tree_rules(forest.toDebugString, list(stats)))
    if not rules:
        return RuleModel(_logit(good / total), ())
    met = labelled.select("label", array_to_vector(
        F.array(*[_meets(rule).cast("double") for rule in rules])).alias("features")).cache()
    weights = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=100).fit(met)
    met.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, weights.coefficients, strict=True) if w]
    return RuleModel(float(weights.intercept), tuple(kept))


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with the column ``quality_score`` added: the likelihood, 0 to 1, of a good text.

    Only ``text`` is looked at; null and empty texts get the score of their
    statistics, which are 0. Columns named like the statistics are replaced.
    """
    stats = statistics(F.col("text"))
    return docs.drop(*stats).withColumns(stats).withColumn("quality_score", model.score()).drop(*stats)


def _held_out() -> Column:
    """A fixed quarter of the ids is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fitted_model(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> RuleModel:
    """The model for the ``labels`` of a data folder, without the held-out quarter."""
    labels = read_table(spark, base_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, base_dir, "documents") if docs is None else docs, labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each of the ``documents``: score, whether it is kept, and whether its label was held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fitted_model(spark, base_dir))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP).cast("int").alias("predicted"))
