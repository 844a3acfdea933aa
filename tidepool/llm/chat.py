"""Chat transcripts from reply trees.

Self-joins that double their reach find all messages between a leaf and its
root, so a thread of n replies takes log n rounds. The branches of a tree are
ranked by score, and each chosen one becomes one transcript with a loss mask
over the assistant's words.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stage

# Strings that steer a model. Inside a text each gets a backslash after its first
# character, one more than it already has, so taking one away restores it.
_CONTROL = r"/?s>|<SYS>>|</SYS>>|/?INST\]|/?ROLE\]"
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")
_TURN = re.compile(r"<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n|\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?) </s>"
                   r"|\[ROLE\](?P<role>\S*) (?P<other>.*?) \[/ROLE\]", re.DOTALL)
_TEMPLATES = {"system": ("<<SYS>>\n", "\n<</SYS>>\n"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}

TURNS = "array<struct<role: string, text: string>>"


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) turns, and where the assistant's texts stand in it."""
    out, loss, at = ["<s>"], [], 3
    for role, text in turns:
        before, after = _TEMPLATES.get(role) or (f"[ROLE]{quote(role or '', safe='')} ", " [/ROLE]")
        body = escape(text or "")
        if role == "assistant":
            loss.append((at + len(before), at + len(before) + len(body)))
        out += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(out), loss


def read_turns(transcript: str) -> list[tuple[str, str]]:
    """The turns of a transcript; a null role comes back as an empty one."""
    turns = []
    for found in _TURN.finditer(transcript, 3):
        kind = found.lastgroup
        role = unquote(found["role"]) if kind == "other" else kind
        turns.append((role, unescape(found[kind])))
    return turns


def branches(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of reply trees.

    ``nodes`` has tree_id, node_id, parent_id, role, text and score; node_id is
    unique within its tree, and a node whose parent is null or missing is a root.
    A path's score is the mean over its nodes, null counting as 0; ties go to the
    smaller leaf id. Returns tree_id, leaf_id, rank (from 1), score and turns, an
    array of (role, text) from the root down. Trees without an id are left out.
    """
    nodes = stage(nodes.select("tree_id", "node_id", "parent_id", "role", "text",
                               F.coalesce("score", F.lit(0.0)).alias("score")), "nodes")
    ids = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    jumps = [stage(nodes.join(ids, ["tree_id", "parent_id"]).select(
        "tree_id", "node_id", F.col("parent_id").alias("above")), "replies")]
    deepest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(jumps) < deepest:
        last = jumps[-1]
        further = last.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"))
        jumps.append(stage(last.join(further, ["tree_id", "above"])
                           .select("tree_id", "node_id", F.col("next").alias("above")), "replies"))

    members = (nodes.join(jumps[0].select("tree_id", F.col("above").alias("node_id")), ["tree_id", "node_id"], "left_anti")
               .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("distance")))
    for k in reversed(range(len(jumps))):
        up = members.join(jumps[k], ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("distance") + (1 << k)).alias("distance"))
        members = stage(members.unionByName(up), "paths")

    scored = (members.join(nodes.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score")))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_tree)
    turns = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("place"), "role", "text")))
    return (members.join(chosen, ["tree_id", "leaf_id"]).join(nodes.drop("score", "parent_id"), ["tree_id", "node_id"])
            .groupBy("tree_id", "leaf_id", "rank", "score").agg(turns.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def transcripts(paths: DataFrame) -> DataFrame:
    """Add transcript and loss, the (start, end) of each trained text in code points."""
    make = F.udf(format_turns, "struct<transcript: string, loss: array<struct<start: int, end: int>>>", useArrow=True)
    return paths.withColumn("made", make("turns")).select("*", "made.*").drop("made")


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn as reply trees without branches.

    ``conversations`` has conv_id, turn, role and text. Rows that repeat a turn
    follow each other, in the order of role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("tree_id"), F.row_number().over(in_order).alias("node_id"),
                                "role", "text").select(
        "tree_id", "node_id", (F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(1.0).alias("score"))


def _read_back(transcript: str, loss: list) -> tuple[int, str, str]:
    turns = read_turns(transcript)
    return (len(turns), "".join(f"{role}\n{text}\n" for role, text in turns),
            "".join(unescape(transcript[start:end]) for start, end in loss))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What the transcripts of ``conversations`` hold when they are read back.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars; the digests are over all turns and over the trained text.
    """
    made = transcripts(branches(conversation_nodes(conversations)))
    read = F.udf(_read_back, "struct<n_turns: long, turns: string, loss: string>", useArrow=True)
    return made.withColumn("read", read("transcript", "loss")).select(
        F.col("tree_id").alias("conv_id"), "read.n_turns", F.sha2("read.turns", 256).alias("turns_sha256"),
        F.length("read.loss").cast("long").alias("loss_chars"), F.sha2("read.loss", 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"))


FORMATTED_CONVERSATIONS_SQL = """
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(coalesce(role, '') || chr(10) || coalesce(text, '') || chr(10), ''
                         ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)) AS turns_sha256,
       coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
       sha256(coalesce(string_agg(text, '' ORDER BY turn NULLS FIRST, text NULLS FIRST) FILTER (role = 'assistant'), '')) AS loss_sha256
FROM conversations GROUP BY conv_id
"""
