"""Conversations from reply trees, formatted with a chat template that can be read back.

A reply tree has one message per node, and each answer names the message it
replies to. Every way from a root to a leaf is one possible conversation. All
ancestors are found by self-joins that double the distance each time, so a
path of n messages takes about log2(n) joins on ids alone; texts are joined
once, for the paths that are kept.

The template writes a turn as `<|im_start|>role`, a line feed, the text and
`<|im_end|>`. Inside texts, `<|` becomes `<\\|`, and any backslashes already there
gain one, so no text can end its turn and reading takes one away again. A role
stands on one line: its line feeds become `\\n`, and its backslashes are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def several_lines(role: Column) -> Column:
    # Pairs of backslashes are taken from the left, so a backslash that is left begins `\n`.
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def as_reply_tree(turns: DataFrame) -> DataFrame:
    """Chain turns (conv_id, turn, role, text) into trees without branches.

    Turns without a number come first; equal numbers are ordered by role and
    text. Each row is a message, repeated rows too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("node", node)
            .select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1)
                    .alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def leaf_paths(messages: DataFrame, keep: int | None = 1) -> DataFrame:
    """(tree, leaf, path_rank, node, depth): the messages on each tree's `keep` best root-to-leaf paths.

    A path is as good as the mean score of its messages, null scores counting
    as 0; ties go to the smaller leaf. depth counts from the leaf. keep=None
    keeps every path. A message whose parent is missing is a root. Messages
    that reply to each other in a circle have no root and are on no path.
    """
    links = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select("tree", F.col("node").alias("parent")).withColumn("known", F.lit(True))
    links = (links.join(known, ["tree", "parent"], "left")
             .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), "score"))
    step = stored(links.withColumn("length", F.lit(1).cast("long")), "replies")
    leaves = step.join(step.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    leaves = leaves.select("tree", F.col("node").alias("leaf"))
    steps, count = [step.select("tree", "node", "above")], step.count()
    while 2 ** (len(steps) - 1) <= count and not step.where("above is not null").isEmpty():
        up = step.select("tree", F.col("node").alias("above"), F.col("above").alias("next"),
                         F.col("score").alias("more"), F.col("length").alias("further"))
        # Messages whose path has reached its root stay as they are.
        further = step.where("above is not null").join(up, ["tree", "above"]).select(
            "tree", "node", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("further")).alias("length"))
        step = stored(further.unionByName(step.where("above is null")), "replies")
        steps.append(step.select("tree", "node", "above"))
    rooted = step.where("above is null")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), "leaf")
    paths = (leaves.join(rooted.withColumnRenamed("node", "leaf"), ["tree", "leaf"])
             .withColumn("path_rank", F.row_number().over(order)))
    if keep is not None:
        paths = paths.where(F.col("path_rank") <= keep)
    paths = paths.select("tree", "leaf", "path_rank", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("depth"))
    for power in reversed(range(len(steps) - 1)):
        higher = (paths.join(steps[power].where("above is not null"), ["tree", "node"])
                  .select("tree", "leaf", "path_rank", F.col("above").alias("node"),
                          (F.col("depth") + 2**power).alias("depth")))
        paths = stored(paths.union(higher), "paths")
    return paths


def format_conversations(messages: DataFrame, keep: int | None = 1) -> DataFrame:
    """(tree, path_rank, formatted, loss_turns) for the best paths of each reply tree.

    Messages have (tree, node, parent, score, role, text); (tree, node) is
    unique, and messages without tree or node are left out. Null texts and roles
    are empty.
    loss_turns says for each turn whether its text counts for the loss:
    assistant texts do. Extra columns are ignored.
    """
    role = one_line(escape(F.coalesce("role", F.lit(""))))
    turn = F.concat(F.lit(START), role, F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(END))
    turns = (leaf_paths(messages, keep).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
             .select("tree", "path_rank", F.struct(
                 (-F.col("depth")).alias("place"), turn.alias("turn"),
                 F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss")).alias("turn")))
    whole = turns.groupBy("tree", "path_rank").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("tree", "path_rank", F.array_join("turns.turn", "").alias("formatted"),
                        F.col("turns.loss").alias("loss_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs (role, text)."""
    whole = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$"
    turns = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        unescape(several_lines(F.regexp_extract(turn, whole, 1))).alias("role"),
        unescape(F.regexp_extract(turn, whole, 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) and digest what can be read back from them."""
    read = (format_conversations(as_reply_tree(turns))
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("marked", F.arrays_zip("turns", "loss_turns")))
    all_text = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = read.withColumn("loss", F.array_join(F.transform(
        F.filter("marked", lambda m: m.loss_turns), lambda m: m.turns.text), ""))
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(all_text, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
