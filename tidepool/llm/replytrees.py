"""Chat formatting of reply trees: the best root-to-leaf path of each tree becomes one conversation.

Paths come from self-joins that double their reach each time: after k joins every message knows its ancestor 2^k steps
up and the score gained on the way, so a thread of n messages takes log2(n) joins.

The template writes a turn as ``<turn ROLE>TEXT</turn>`` and a line break. Control strings inside a text get a backslash
after their ``<`` (one more, if they have some already), which reading back takes away again; other text stays as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree: tree_id, branch (1 is the best), node_id, step (0 first).

    ``messages`` needs tree_id, node_id, parent_id and score (null counts as 0). A path ranks by its mean score, then
    by length, then by its leaf's id. A message whose parent is null or missing is a root. Of repeated node ids one
    row counts. Messages that answer each other in a circle have no root and lie on no path.
    """
    nodes = messages.groupBy("tree_id", "node_id").agg(
        F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
    nodes = nodes.select("tree_id", "node_id", "m.parent_id", "m.score")
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = (nodes.join(known, ["tree_id", "parent_id"], "left")
            .select("tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "score",
                    F.lit(1).cast("long").alias("length"))).checkpoint()
    steps = [jump.filter("up IS NOT NULL").select("tree_id", "node_id", "up")]
    done, total = jump.filter("up IS NULL"), jump.count()
    open_ = jump.filter("up IS NOT NULL")
    while (1 << (len(steps) - 1)) <= total and not open_.isEmpty():
        above = jump.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                            F.col("score").alias("more"), F.col("length").alias("longer"))
        moved = open_.join(above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("longer")).alias("length"))
        jump = done.unionByName(moved).checkpoint()
        done, open_ = jump.filter("up IS NULL"), jump.filter("up IS NOT NULL")
        steps.append(open_.select("tree_id", "node_id", "up"))
    parents = steps[0].select("tree_id", F.col("up").alias("node_id"))
    leaves = done.join(parents, ["tree_id", "node_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy((F.col("score") / F.col("length")).desc(), F.desc("length"), "node_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
    path = chosen.select("tree_id", "branch", "node_id", (F.col("length") - 1).alias("step")).checkpoint()
    for k in reversed(range(len(steps))):
        reached = (path.join(steps[k], ["tree_id", "node_id"])
                   .select("tree_id", "branch", F.col("up").alias("node_id"), (F.col("step") - (1 << k)).alias("step")))
        path = path.unionByName(reached).checkpoint()
    return path


def format_conversations(paths: DataFrame, messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per path: tree_id, branch, segments and the ``formatted`` text they add up to.

    A segment is a piece of the formatted text with its loss mask: true for the texts of ``loss_roles`` and false for
    marks and all other texts. ``messages`` needs tree_id, node_id, role and text; null roles and texts are empty.
    """
    turns = (paths.join(messages.select("tree_id", "node_id", "role", "text").dropDuplicates(["tree_id", "node_id"]),
                        ["tree_id", "node_id"])
             .groupBy("tree_id", "branch")
             .agg(F.array_sort(F.collect_list(F.struct("step", F.coalesce("role", F.lit("")).alias("role"),
                                                       F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">"))
        return F.array(piece(head, F.lit(False)), piece(escape(turn["text"]), turn["role"].isin(*loss_roles)),
                       piece(F.lit(END), F.lit(False)))

    made = turns.select("tree_id", "branch", F.flatten(F.transform("turns", segments)).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were before formatting."""
    marked = F.filter(F.split(formatted, END), lambda turn: turn != "")
    return F.transform(marked, lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, r"^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"^<turn [^>]*>", "")).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "node_id",
                           F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                           F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what the result holds when read back.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn), loss_chars and
    loss_sha256 (all text under the loss mask) and formatted_chars. Turns are ordered by turn number, null first, and
    rows that share one by role and text; rows without a conv_id belong to no conversation; an empty table gives no rows.
    """
    messages = linear_threads(conversations)
    made = format_conversations(reply_paths(messages), messages)
    lines = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = loss_text(F.col("segments"))
    return made.select(F.col("tree_id").alias("conv_id"), F.size(lines).cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
