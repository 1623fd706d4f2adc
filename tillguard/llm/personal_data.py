"""Personal data in texts, and the terms that give it away.

Fixed patterns find e-mail and network addresses, card and phone numbers. The
corpus then tells which other terms disclose such a value: a term found in
nearly no text without it carries nearly all the information of the value
itself, so hiding the value alone would not hide it. Everything here is Spark
column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.session import run_dir
from tillguard.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: What must be in a text for the full pattern to be worth a try, and the pattern.
#: Possessive repeats and the look-behinds keep long runs from being tried at each of their characters.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"[^\p{L}\p{N}]+"

#: Texts that must hold a term and a value together before they say anything.
SUPPORT = 3
#: Share of a value's information that a term may disclose.
DISCLOSURE = 0.9
#: Log-likelihood ratio that a term also needs to disclose a domain or a kind. So many texts share these that rare words
#: stand beside them by accident; chance exceeds this about once in a million words.
EVIDENCE = 24.0
#: Rows of a join side that are sent to every task; more are shuffled.
BROADCAST_ROWS = 200_000

#: Matches of a text that are replaced together, in wide groups dealt into smaller ones, and that are placed together.
WIDE, GROUP, PLACED = 8192, 128, 64

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "term": F.lit(True),
    }[kind]


def _record(**fields: Column) -> Column:
    """A struct whose names also hold next to an ``explode``, where Spark drops aliases."""
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often and deep inside it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _groups(items: Column, work: Callable[[Column, Column], Column], size: int) -> Column:
    """``work`` on each ``size`` items in a row and the number of their group.

    Folding all items of a text into one array copies that array for each of them.
    """
    count = F.ceil(F.size(items) / size).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda k: work(F.slice(items, k * size + 1, F.lit(size)), k))


def _spans(text: Column, kind: str, pattern: Column) -> Column:
    """All valid matches with their places in characters, from the lengths of matches and of the text between them."""
    steps = _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.zip_with(
        matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lambda value, gap: _record(
            gap=F.length(gap), size=F.length(value), value=F.when(_valid(kind, value), value))))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = _record(start=start, kind=F.lit(KINDS.index(kind)), end=start + step["size"], value=step["value"])
        return _record(at=start + step["size"], spans=F.when(
            step["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))))

    begin = _record(at=F.lit(0), spans=F.array().cast(f"array<{_SPAN}>"))
    # Each group counts from 0; it begins where the ones before it end.
    starts = lambda placed: F.aggregate(
        placed, F.array(F.lit(0)), lambda ends, g: F.concat(ends, F.array(F.element_at(ends, -1) + g["at"])))
    moved = lambda g, at: F.transform(g["spans"], lambda s: _record(
        start=s["start"] + at, kind=s["kind"], end=s["end"] + at, value=s["value"]))
    return _with(steps, lambda steps: _with(
        _groups(steps, lambda group, _: F.aggregate(group, begin, place), PLACED),
        lambda placed: F.flatten(F.zip_with(placed, F.slice(starts(placed), F.lit(1), F.size(placed)), moved))))


def pattern_spans(text: Column) -> Column:
    """Valid matches of all patterns in a text, by start and kind; places count characters, end exclusive."""
    found = []
    for kind, (sign, pattern) in PATTERNS.items():
        spans = F.when(text.rlike(sign), _spans(text, kind, F.lit(pattern)))
        found.append(F.coalesce(spans, F.array().cast(f"array<{_SPAN}>")))
    return F.array_sort(F.concat(*found))


def _replaced(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with ``new(span, place)`` for each span; ``place`` is where the text not yet dealt with begins.

    ``spans`` are in order. One that begins before ``place`` overlaps an earlier one.
    """
    def deal(spans: Column, part: Column, begin: Column, size: int, work: Callable[[Column, Column, Column], Column]) -> Column:
        # Characters are counted from the start of a text, so small groups are cut from the part of a wide one.
        # Groups meet where a group's first span begins, or where earlier spans end if that is later.
        heads = _groups(spans, lambda group, _: _record(
            start=F.get(group, F.lit(0))["start"], end=F.array_max(F.transform(group, lambda s: s["end"]))), size)
        start = _record(reach=begin, borders=F.array().cast("array<int>"))
        borders = F.aggregate(heads, start, lambda done, head: _record(
            reach=F.greatest(done["reach"], head["end"]),
            borders=F.concat(done["borders"], F.array(F.greatest(head["start"], done["reach"])))))["borders"]
        return F.array_join(_with(F.concat(borders, F.array(begin + F.length(part))), lambda borders: _groups(
            spans, lambda group, k: _with(F.when(k == 0, begin).otherwise(F.get(borders, k)), lambda first: _with(
                F.substring(part, first - begin + 1, F.get(borders, k + 1) - first),
                lambda own: work(group, own, first))), size)), "")

    def cut(group: Column, part: Column, begin: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            start = F.greatest(span["start"], done["at"])
            between = F.substring(part, done["at"] - begin + 1, start - done["at"])
            return _record(at=F.greatest(done["at"], span["end"]), out=F.concat(done["out"], between, new(span, done["at"])))
        return F.aggregate(group, _record(at=begin, out=F.lit("")), step, lambda done: F.concat(
            done["out"], F.substring(part, done["at"] - begin + 1, F.length(part))))

    return F.when(F.size(spans) > 0, _with(spans, lambda spans: deal(
        spans, text, F.lit(0), WIDE, lambda group, part, begin: deal(group, part, begin, GROUP, cut)))).otherwise(text)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of its spans; all else stays where it is."""
    return _replaced(text, spans, lambda s, at: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))))


def _terms(text: Column, spans: Column) -> Column:
    """The different words of a text outside its spans, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(_blanked(text, spans)), WORD)), "")


def _entities(spans: Column) -> Column:
    """What the spans of a text tell: each value, the domain of each mail address, and each kind."""
    told = lambda s: F.array(
        F.concat(F.lit("value "), s["value"]), F.concat(F.lit("kind "), s["kind"].cast("string")),
        F.when(s["kind"] == KINDS.index("email"), F.concat(F.lit("domain "), F.lower(F.substring_index(s["value"], "@", -1)))))
    return F.array_compact(F.array_distinct(F.flatten(F.transform(spans, told))))


def _bounded(df: DataFrame) -> DataFrame:
    """Broadcast a written table if it is small; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _beside(found: DataFrame, entities: DataFrame) -> DataFrame:
    """The different words (``terms``) of each text, once for each of its entities that is among ``entities``.

    Entities are looked up before words join them, so that a text is not copied for each of its values.
    """
    held = found.select("line", F.explode(_entities(F.col("spans"))).alias("entity")).join(_bounded(entities), "entity")
    held = held.groupBy("line").agg(F.collect_list(F.struct(*entities.columns)).alias("held"))
    return found.join(held, "line").select(
        "line", _terms(F.col("text"), F.col("spans")).alias("terms"), F.explode("held").alias("held")).select("line", "terms", "held.*")


def disclosing_terms(found: DataFrame, texts: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """Terms that give away personal data: ``entity`` and ``term``.

    ``found`` has ``text``, ``spans`` and a unique ``line`` of the texts with personal
    data, ``texts`` the ``text`` of the whole corpus. Exact copies count as one text, and words inside
    of personal data are no terms there. An entity is a value or what recurs where
    values do not: a mail domain or a kind of data. With N texts, an entity in v of
    them, a term in t and both in b, the term discloses ``log(N b / (t v)) / log(N / v)``
    of the entity: all of it if every text with the term has the entity, nothing if
    they are independent.
    """
    spark = found.sparkSession
    folder = run_dir(spark, "terms")
    texts = texts.where("text is not null").select("text")
    total = texts.select(F.xxhash64("text")).distinct().count()
    found = found.where("size(spans) > 0")
    found.groupBy(F.sha2("text", 256)).agg(F.min("line").alias("line")).select("line").write.parquet(f"{folder}/different")
    holders = found.join(_bounded(spark.read.parquet(f"{folder}/different")), "line", "left_semi")
    holders.select(F.explode(_entities(F.col("spans"))).alias("entity")).groupBy("entity").agg(
        F.count("*").alias("entity_texts")).where((F.col("entity_texts") >= support) & (F.col("entity_texts") < total)
                                                  ).write.parquet(f"{folder}/recurring")
    _beside(holders, spark.read.parquet(f"{folder}/recurring")).select(
        "entity", "entity_texts", F.explode("terms").alias("term"),
    ).groupBy("entity", "entity_texts", "term").agg(F.count("*").alias("both")).where(
        F.col("both") >= support).write.parquet(f"{folder}/together")
    together = spark.read.parquet(f"{folder}/together")
    terms = together.select("term").distinct()
    candidates = terms.count()
    if not candidates:
        return together.select("entity", "term")
    words = texts.distinct().select("text", pattern_spans(F.col("text")).alias("spans")).select(
        F.explode(_terms(F.col("text"), F.col("spans"))).alias("term"))
    # Many terms are looked up after counting, so that no frequent word is shuffled row by row.
    if candidates <= BROADCAST_ROWS:
        words = words.join(F.broadcast(terms), "term", "left_semi")
    counts = words.groupBy("term").agg(F.count("*").alias("term_texts"))
    n, v, t, b = F.lit(float(total)), F.col("entity_texts"), F.col("term_texts"), F.col("both")
    share = F.log(n * b / (t * v)) / F.log(n / v)
    evidence = 2 * (b * F.log(n * b / (t * v)) + F.when(t > b, (t - b) * F.log(n * (t - b) / (t * (n - v)))).otherwise(0.0))
    return together.join(counts, "term").where(
        (share >= disclosure) & (F.col("entity").startswith("value ") | (evidence >= EVIDENCE))).select("entity", "term")


def find_personal_data(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), support: int = SUPPORT, disclosure: float = DISCLOSURE
) -> DataFrame:
    """Spans of personal data and of terms that disclose it, for every document.

    ``docs`` needs ``text``; its columns in ``keep`` are returned inside the struct
    ``row``, so they cannot clash. ``spans`` are (``start``, ``kind``, ``end``,
    ``value``) by start and kind: ``kind`` counts ``KINDS`` from 0, and places count
    characters from 0, end exclusive. Terms are marked in the texts that hold what
    they disclose. A null text counts as empty and has no spans; rows
    that repeat are each returned.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "personal")
    text = F.coalesce("text", F.lit(""))
    docs.select(F.struct(*keep).alias("row"), text.alias("text")).withColumn("spans", pattern_spans(F.col("text"))).select(
        F.monotonically_increasing_id().alias("line"), "row", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text"),
    ).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    disclosing_terms(found, docs.select("text"), support, disclosure).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    _beside(found.where("size(spans) > 0"), terms.select("entity").distinct()).select(
        "line", "entity", F.explode("terms").alias("term"),
    ).join(_bounded(terms), ["entity", "term"]).groupBy("line").agg(F.collect_set("term").alias("terms")).select(
        "line", F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("pattern"),
    ).write.parquet(f"{folder}/patterns")
    marked = _bounded(spark.read.parquet(f"{folder}/patterns"))

    outside = _spans(_blanked(F.col("text"), F.col("spans")), "term", F.col("pattern"))
    return found.join(marked, "line", "left").select("row", F.when(
        F.col("pattern").isNotNull(), F.array_sort(F.concat("spans", outside))).otherwise(F.col("spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with its kind in brackets in place of each span; of overlapping spans, the first names the kind."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    return _replaced(text, spans, lambda s, at: F.when(s["start"] >= at, F.get(names, s["kind"])).otherwise(""))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each of the ``documents``: counts by kind, a digest of the pattern spans, and all spans."""
    names = F.array(*map(F.lit, KINDS))
    label = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(F.array_join(F.transform(fixed, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
    )
