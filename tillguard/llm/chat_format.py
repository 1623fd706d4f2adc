"""Reply trees as training conversations.

Messages that answer each other form trees. Self-joins that double their reach
each time find every message's way to the root, so the best branches can be
ranked and laid out, each as one text with marked turns and a loss mask over
what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.session import run_dir

#: Marks around a turn; a line with the role follows the first.
TURN, END = "<|turn|>", "<|end|>\n"
#: Beginnings of these and other common control strings; inside a text, a backslash is put into them.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
_BACKSLASH = "\\"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back."""
    doubled = F.replace(text, F.lit(_BACKSLASH), F.lit(_BACKSLASH * 2))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _way_up(messages: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Per message: its depth, the score of its path, and its ancestors 1, 2, 4 ... steps up (``up_0`` ...).

    A tree whose messages have all reached their root is set aside, so that one
    long conversation does not keep the short ones in the joins.
    """
    spark = messages.sparkSession
    known = messages.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    nodes = (
        messages.join(known.withColumn("known", F.lit(True)), ["tree_id", "parent_id"], "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up_0"),
                F.lit(1).cast("long").alias("depth"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
        .dropDuplicates(["tree_id", "message_id"])
    )
    step, finished = 0, []
    while True:
        nodes.write.parquet(f"{folder}/way_{step}")
        nodes = spark.read.parquet(f"{folder}/way_{step}")
        up, further = f"up_{step}", f"up_{step + 1}"
        open_ways, size = nodes.agg(F.count(up), F.count("*")).first()
        if not open_ways or 1 << step > size:  # a way longer than the messages goes round in a circle
            nodes.where(F.col(up).isNull()).write.parquet(f"{folder}/finished_{step}")
            # Trees set aside early lack the later steps, which read as null.
            return spark.read.schema(nodes.schema).parquet(*finished, f"{folder}/finished_{step}"), step
        trees = nodes.where(F.col(up).isNotNull()).select("tree_id").distinct()
        finished.append(f"{folder}/finished_{step}")
        nodes.join(trees, "tree_id", "left_anti").write.parquet(finished[-1])
        going = nodes.join(trees, "tree_id", "left_semi")
        above = going.select(
            "tree_id", F.col("message_id").alias(up), F.col(up).alias(further),
            F.col("depth").alias("more"), F.col("total").alias("extra"))
        ups = [f"up_{k}" for k in range(step + 2)]
        climbed = going.where(F.col(up).isNotNull()).join(above, ["tree_id", up]).select(
            "tree_id", "message_id", *ups, (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("extra")).alias("total"))
        at_root = going.where(F.col(up).isNull()).withColumn(further, F.lit(None).cast(nodes.schema[up].dataType))
        nodes = climbed.unionByName(at_root)
        step += 1


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every tree, by mean score.

    Returns ``tree_id``, ``branch`` (from 1), ``depth`` (from 1 at the root) and
    ``message_id``. See ``format_conversations`` for ``messages``.
    """
    spark = messages.sparkSession
    folder = run_dir(spark, "conversations")
    links = messages.select("tree_id", "message_id", "parent_id", "score").where(
        "tree_id is not null and message_id is not null")
    nodes, steps = _way_up(links, folder)
    answered = nodes.where("up_0 is not null").select("tree_id", F.col("up_0").alias("message_id")).distinct()
    ranked = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    paths = (
        nodes.join(answered, ["tree_id", "message_id"], "left_anti")
        .withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= branches)
        .select("tree_id", "branch", "message_id", "depth")
    )
    # Each message at 2**k steps or more from the root adds its ancestor so many steps up: every one is reached once.
    # The longest steps come first, while there are few messages to take them.
    for k in reversed(range(steps)):
        ups = nodes.where(F.col(f"up_{k}").isNotNull()).select("tree_id", "message_id", F.col(f"up_{k}").alias("up"))
        further = paths.join(ups, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth"))
        paths = paths.union(further)
        paths.write.parquet(f"{folder}/paths_{k}")
        paths = spark.read.parquet(f"{folder}/paths_{k}")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of every reply tree, each as one conversation.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. Ids are unique in a tree; rows that repeat one count once. A
    parent that is null or missing makes a root, and paths of all roots of a tree
    compete. Null roles, texts and scores count as '', '' and 0; messages without a
    tree or id, or whose parents go round in a circle, are left out.

    Returns ``tree_id``, ``branch``, ``n_turns``, ``text`` and ``loss``: the places
    (``begin``, ``end``) in ``text``, in characters, of what the assistant says. In
    ``text`` control strings that a message holds are escaped; ``read_turns``
    undoes that.
    """
    said = messages.select(
        "tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).dropDuplicates(["tree_id", "message_id"])
    turns = best_paths(messages, branches).join(said, ["tree_id", "message_id"]).groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    head = lambda t: F.concat(
        F.lit(TURN), F.replace(escape(t["role"]), F.lit("\n"), F.lit(_BACKSLASH + "\n")), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == LEARNED).alias("learned")))

    def mask(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(part["learned"], F.concat(done["loss"], F.array(F.struct(begin.alias("begin"), end.alias("end")))))
            .otherwise(done["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("loss"))
    return turns.withColumn("parts", parts).select(
        "tree_id", "branch", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("parts", start, mask)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    pieces = F.split(text, r"<\|end\|>\n", -1)
    whole = r"(?s)^<\|turn\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.regexp_extract(piece, whole, 1)).alias("role"),
        unescape(F.regexp_extract(piece, whole, 2)).alias("text")))


def read_learned(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were said."""
    return F.transform(loss, lambda s: unescape(F.substring(text, s["begin"] + 1, s["end"] - s["begin"])))


def as_replies(turns: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as messages that each answer the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns without a number
    come first, and those that share one follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select("conv_id", "role", "text", place.alias("message_id")).select(
        F.col("conv_id").alias("tree_id"), "message_id", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Stored conversations formatted and read back: counts and digests of turns and learned text."""
    formatted = format_conversations(as_replies(turns)).withColumn("said", read_turns(F.col("text"))).withColumn(
        "learned", F.array_join(read_learned(F.col("text"), F.col("loss")), ""))
    lines = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        F.col("tree_id").alias("conv_id"), F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
