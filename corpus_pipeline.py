"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before kept and, but for the last, returns the
columns of the documents. ``run`` writes every stage to the shared folder and
reads it again, so a lost executor costs one stage at most.

A stage drops documents or changes their text; one with a null text counts as
empty, and a table without rows passes through all stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.decontamination import find_leaks
from tillguard.llm.personal_data import find_personal_data, masked
from tillguard.llm.pieces import encode_texts, read_model
from tillguard.llm.quality import KEEP, fitted_model, score_quality
from tillguard.llm.similarity_join import similar_texts
from tillguard.session import run_dir
from tillguard.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the folder's labels, do not reject."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_quality(rows, fitted_model(spark, base_dir, docs)).where(F.col("quality_score") >= KEEP).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; those without an id all stay."""
    first = similar_texts(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(
        docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark."""
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark"), keep=docs.columns)
    return leaks.where("size(spans) = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data itself."""
    found = find_personal_data(docs, keep=docs.columns).select("row.*", F.col("spans").alias("personal_spans"))
    clean = found.withColumn("text", F.when(F.size("personal_spans") > 0, masked(F.col("text"), F.col("personal_spans")))
                             .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as token ids, with the byte of the text at which each piece begins."""
    others = [name for name in docs.columns if name not in ("text", "n_tokens", "ids", "starts")]
    return encode_texts(docs, read_model(), keep=others).select("row.*", "n_tokens", "ids", "starts")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` of a data folder after all stages."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
