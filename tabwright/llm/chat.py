"""Chat transcripts for training, one per root-to-leaf path of a reply tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.frames import save

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Hide control strings: a backslash is doubled, and one goes between ``<`` and ``|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``, and line ends written as backslash and n."""
    parts = F.split(text, r"\\\\")
    plain = F.transform(parts, lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("<\\|"), F.lit("<|")))
    return F.array_join(plain, "\\")


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The paths from roots to leaves of the trees that ``parent`` links of ``messages`` form.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``, and a node once. Returns ``leaf``,
    ``tree``, ``branch`` (1 for the tree's path of the highest mean score, ties by leaf), ``node`` and
    ``place`` (from 1 at the root) for the ``branches`` best paths of each tree (null: all).

    Each self-join doubles the distance that a link to an ancestor spans, so a path of a thousand
    messages takes ten joins, and rows hold identifiers only. A node whose parent is missing is a
    root. Messages whose ancestry runs in a circle belong to no path.
    """
    nodes = messages.select("node")
    known = messages.join(nodes.select(F.col("node").alias("parent")), "parent", "left_semi").select("node", "parent")
    state = save(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("total")).join(known, "node", "left")
                 .select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("steps"), "total"), "replies")
    # After as many rounds as the longest possible path needs, only circles are left.
    first, hops, rounds = state, [], state.count().bit_length()
    while len(hops) < rounds and not state.where("up IS NOT NULL").isEmpty():
        hops.append(state.where("up IS NOT NULL").select("node", "up"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("s"), F.col("total").alias("t"))
        longer = state.join(above, "up").select(
            "tree", "node", F.col("next").alias("up"), (F.col("steps") + F.col("s")).alias("steps"),
            (F.col("total") + F.col("t")).alias("total"))
        state = save(longer.union(state.where("up IS NULL")), "replies")
    inner = first.select(F.col("up").alias("node")).where("node IS NOT NULL")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    leaves = state.where("up IS NULL").join(inner, "node", "left_anti").withColumn("branch", F.row_number().over(order))
    if branches is not None:
        leaves = leaves.where(F.col("branch") <= branches)
    members = save(leaves.select(F.col("node").alias("leaf"), "tree", "branch", "node", F.col("steps").alias("place")), "paths")
    for k, hop in reversed(list(enumerate(hops))):
        further = members.join(hop, "node").select("leaf", "tree", "branch", F.col("up").alias("node"), (F.col("place") - (1 << k)).alias("place"))
        members = save(members.union(further), "paths")
    return members


def format_chats(messages: DataFrame, branches: int | None = None, learned_role: str = "assistant") -> DataFrame:
    """Format each reply path as one conversation.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and ``text``; other columns are
    ignored. Of rows with the same node the smallest counts. Returns ``tree``, ``branch``, ``chat`` (the
    text) and ``loss``: spans ``start`` and ``end``, in characters of ``chat``, of the texts that
    ``learned_role`` says, which are those to learn from.

    Texts and roles are escaped, so that control strings inside them can't pass for the template's own,
    and ``read_chats`` gets them back unchanged. Null texts and roles are empty. A tree without messages
    has no row. One conversation is one row of the result, so it has to fit an executor's memory.
    """
    fields = ["tree", "parent", "score", "role", "text"]
    messages = messages.groupBy("node").agg(F.min(F.struct(*fields)).alias("m")).select("node", "m.*")
    turns = reply_paths(messages, branches).join(messages.select("node", "role", "text"), "node")
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    turns = turns.withColumn("head", head).withColumn("body", escape(F.coalesce("text", F.lit(""))))
    before = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("said"), "start",
                    (F.col("start") + F.length("body")).alias("end"), F.col("role").eqNullSafe(learned_role).alias("learned"))
    grouped = turns.groupBy("leaf", "tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return grouped.select("tree", "branch", F.array_join("turns.said", "").alias("chat"), spans.alias("loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``turns`` (``role`` and ``text`` each) and ``learned``, the
    texts under the loss spans, are added."""
    said = F.split("chat", F.lit(END.replace("|", r"\|")))
    cut = lambda s: F.instr(s, "\n")
    turns = F.transform(F.slice(said, F.lit(1), F.size(said) - 1), lambda s: F.struct(
        unescape(s.substr(F.lit(len(START) + 1), cut(s) - len(START) - 1)).alias("role"),
        unescape(s.substr(cut(s) + 1, F.length(s))).alias("text")))
    learned = F.transform("loss", lambda s: unescape(
        F.col("chat").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.withColumn("turns", turns).withColumn("learned", learned)
