"""Toxicity as a severity grade, by cumulative-link ordinal regression.

Grade k or more has the likelihood ``sigmoid(w x - c_k)``: one set of weights
``w`` serves all grades, and only the thresholds ``c_1 < c_2 < ...`` differ. The
expected severity is the sum of these likelihoods. What is weighed are marks:
whole words and beginnings of words, so that a stem counts in all its forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.words import PUNCTUATION, U64, WordBatch, mix, slices, span_hashes
from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Labelled texts that a model is fitted to at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Lengths in characters of the beginnings that can be marks, beside whole words.
BEGINNINGS = (3, 4, 5, 6)
#: Log-likelihood ratio from which a mark is taken to be no accident: chance exceeds it about once in a million marks.
#: It does not depend on other marks, so those of a rare language count as soon as there are enough texts.
EVIDENCE = 24.0
#: Grades above 0.
GRADES = 3
RIDGE = 1e-3

@dataclass(frozen=True)
class Sparse:
    """A matrix of texts by marks, as the places and values that are not 0."""

    text: np.ndarray
    mark: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """One sum over the marks of each text."""
        return np.bincount(self.text, self.value * weights[self.mark], self.shape[0])

    def back(self, texts: np.ndarray) -> np.ndarray:
        """One sum over the texts of each mark."""
        return np.bincount(self.mark, self.value * texts[self.text], self.shape[1])


@dataclass(frozen=True)
class SeverityModel:
    """Marks by their hashes in rising order, their weights, and the thresholds of the grades."""

    marks: tuple[int, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """For each text, the likelihood of each grade from 1 on, or a higher one."""
        level = mark_counts(texts, self.marks)[0].times(np.array(self.weights, dtype=float))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds)[None, :] - level[:, None], -500, 500)))


def text_marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (first row) and of their beginnings (a row per length), and the text of each word.

    The hash is 0 where a word is shorter than the beginning.
    """
    words = WordBatch(texts, PUNCTUATION, lower=True)
    rows = [words.hashes()]
    # Bytes that begin a character; the places after the last one lie behind every word.
    opens = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first = np.searchsorted(opens, words.begin)
    for size in BEGINNINGS:
        end = opens[np.minimum(first + size, len(opens) - 1)]
        fits = (first + size < len(opens)) & (end <= words.end)
        row = np.zeros(len(first), U64)
        row[fits] = mix(span_hashes(words.data, words.begin[fits], end[fits]) + U64(size))
        rows.append(row)
    return np.stack(rows).view(np.int64), words.text_of_word()


def mark_counts(texts: pa.Array, marks: tuple[int, ...]) -> tuple[Sparse, np.ndarray]:
    """The logarithm of 1 + how often each text has each mark, and how many words of each text have any."""
    hashes, owner = text_marks(texts)
    known = np.array(marks, dtype=np.int64)
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = known[place] == hashes if len(known) else np.zeros(hashes.shape, dtype=bool)
    held = np.bincount(owner[hit.any(axis=0)], minlength=len(texts))
    pairs, counts = np.unique(np.broadcast_to(owner, hit.shape)[hit] * max(len(known), 1) + place[hit], return_counts=True)
    text, mark = np.divmod(pairs, max(len(known), 1))
    return Sparse(text, mark, np.log1p(counts), (len(texts), len(known))), held


def fit_ordinal(features: Sparse, grades: np.ndarray, top: int, ridge: float = RIDGE, steps: int = 2000):
    """Weights and rising thresholds that make the grades 0 to ``top`` most likely (Adam on the exact gradient)."""
    count, width = features.shape
    # Thresholds are the first one and the logarithms of the gaps to the next.
    shares = np.array([(np.sum(grades >= k) + 0.5) / (count + 1) for k in range(1, top + 1)])
    start = np.maximum.accumulate(np.log((1 - shares) / shares) + 1e-2 * np.arange(top))
    values = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(count)
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1 :])
        cuts = values[width] + np.concatenate([[0], np.cumsum(gaps)])
        reach = np.ones((count, top + 2))
        reach[:, 1:-1] = 1 / (1 + np.exp(np.clip(cuts[None, :] - features.times(weights)[:, None], -500, 500)))
        reach[:, -1] = 0
        low, high = reach[rows, grades], reach[rows, grades + 1]
        own = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / own, high * (1 - high) / own
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, -by_low)
        np.add.at(by_cut, grades + 1, by_high)
        by_cut = by_cut[1:-1] / count
        gradient = np.concatenate([
            features.back(by_low - by_high) / count - ridge * weights, [by_cut.sum()],
            np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = values[width] + np.concatenate([[0], np.cumsum(np.exp(values[width + 1 :]))])
    return values[:width], cuts


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> SeverityModel:
    """Learn severity from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    The marks are all words and beginnings of words that toxic texts have more often
    than chance explains. A text labelled 0 has grade 0; one labelled 1 has a grade
    from 1 to ``GRADES`` by how many words with a mark it holds, compared with the other
    toxic texts. At most ``rows`` labels are used; null ones are left out. If they are all
    alike or missing, nothing counts and the severity is 0.
    """
    spark = docs.sparkSession
    chosen = labels.where("label in (0, 1) and doc_id is not null").select(
        "doc_id", "label").orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    folder = run_dir(spark, "toxicity")
    docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", "text").dropDuplicates(["text"]).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    toxic, total = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    nothing = SeverityModel((), (), (np.inf,) * GRADES)
    if toxic in (0, total):
        return nothing

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, owner = text_marks(part.column("text"))
                owner = np.broadcast_to(owner, hashes.shape)[hashes != 0]
                hashes = hashes[hashes != 0]
                order = np.lexsort((owner, hashes))
                owner, hashes = owner[order], hashes[order]
                once = np.ones(len(order), dtype=bool)
                once[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
                marks, place, texts = np.unique(hashes[once], return_inverse=True, return_counts=True)
                bad = np.bincount(place, part.column("label").to_numpy()[owner[once]], len(marks)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(texts), pa.array(bad)], ["mark", "texts", "toxic"])

    labelled = labelled.withColumn("label", F.col("label").cast("int"))
    share = toxic / total
    clean = F.col("texts") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("texts") * (1 - share)))).otherwise(0.0))
    marks = tuple(r.mark for r in (
        labelled.select("text", "label").mapInArrow(tally, "mark long, texts long, toxic long")
        .groupBy("mark").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") > F.col("texts") * share) & (evidence >= EVIDENCE)).select("mark").orderBy("mark").collect()))
    if not marks:
        return nothing

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, held = mark_counts(part.column("text"), marks)
                ends = np.searchsorted(found.text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array(held), pa.ListArray.from_arrays(ends, pa.array(found.mark)),
                     pa.ListArray.from_arrays(ends, pa.array(found.value))], ["doc_id", "label", "held", "marks", "values"])

    sample = labelled.mapInArrow(
        count, "doc_id long, label int, held long, marks array<long>, values array<double>").orderBy("doc_id").toPandas()
    features = Sparse(
        np.repeat(np.arange(len(sample)), sample["marks"].map(len)), np.concatenate(sample["marks"].to_numpy()).astype(np.int64),
        np.concatenate(sample["values"].to_numpy()), (len(sample), len(marks)))
    is_toxic, held = sample["label"].to_numpy() == 1, sample["held"].to_numpy()
    cuts = np.quantile(held[is_toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(is_toxic, 1 + (held[:, None] > cuts[None, :]).sum(axis=1), 0)
    weights, thresholds = fit_ordinal(features, grades, GRADES)
    return SeverityModel(marks, tuple(map(float, weights)), tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every document: ``doc_id``, ``severity``, ``toxicity`` and ``toxic``.

    ``severity`` is the expected grade, 0 to ``GRADES``; ``toxicity`` the likelihood of
    grade 1 or more, and ``toxic`` whether that is at least 0.5. Null and empty
    texts score like a text without any mark.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                reach = model.likelihoods(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(reach.sum(axis=1)), pa.array(reach[:, 0]), pa.array(reach[:, 0] >= 0.5)],
                    ["doc_id", "severity", "toxicity", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, toxicity double, toxic boolean")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How severe the abuse in each of the ``documents`` is, learned from the toxic ``labels``."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_severity(docs, fit_severity(docs, labels))
