"""Formatting the best branch of each reply tree as one conversation.

Messages name the message that they answer.  Self-joins double the reach of each
message's link to its ancestors until all links arrive at a root, so a thread of
n messages takes about log2(n) joins of ids and numbers.  A branch runs from a
root to a message without replies; its score is the mean score of its messages.
The best branches of each tree are chosen, their messages are found along the
same links, and only then are the texts joined.

Template, for each turn::

    <|im_start|>ROLE
    TEXT<|im_end|>

Texts may hold these control strings themselves.  Inside a text, a backslash goes
between ``<`` and ``|``, also where there are some already; ``unescape`` takes it
out again.  So ``<|`` only ever begins a control string of the template.

Null roles and texts count as empty.  A message whose parent doesn't exist is a
root; messages in a circle of replies are left out.  Of equal branches the one
with the smallest last message wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abundance.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on a line of their own, so their line breaks are written as a backslash and n."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def ancestor_links(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links to the ancestor 1, 2, 4, ... steps up; then score and length of the way from each message to its root."""
    links = []
    reach = stored(messages.select(
        "tree", "message", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"),
        F.lit(1).cast("long").alias("length")), "replies")
    for _ in range(reach.count().bit_length() + 1):
        links.append(reach.where("up IS NOT NULL").select("tree", "message", "up"))
        if links[-1].isEmpty():
            break
        above = reach.select("tree", F.col("message").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("length").alias("further"))
        further = reach.where("up IS NOT NULL").join(above, ["tree", "up"], "left").select(
            "tree", "message", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"))
        reach = stored(reach.where("up IS NULL").unionByName(further), "replies")
    return links, reach.where("up IS NULL")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``branch`` (its last message), ``message`` and ``back`` (steps from the end) of each chosen branch."""
    links, to_root = ancestor_links(messages)
    answered = messages.where("parent IS NOT NULL").select("tree", F.col("parent").alias("message"))
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "message")
    members = (
        to_root.join(answered, ["tree", "message"], "left_anti")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches)
        .select("tree", F.col("message").alias("branch"), "message", F.lit(0).cast("long").alias("back"))
    )
    for step, link in enumerate(links[:-1]):
        further = members.join(link, ["tree", "message"]).select(
            "tree", "branch", F.col("up").alias("message"), (F.col("back") + (1 << step)).alias("back"))
        members = stored(members.unionByName(further), "branches")
    return members


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row for each chosen branch: ``tree``, ``branch`` and ``segments``.

    ``messages`` has tree, message (unique in its tree), parent, role, text and
    score.  The texts of ``segments``, joined, are the formatted conversation; a
    model is trained on those marked ``trained``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = best_branches(messages, branches).join(messages.select(
        "tree", "message", role.alias("role"), text.alias("text")), ["tree", "message"])
    ordered = turns.groupBy("tree", "branch").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "role", "text"))).alias("turns"))

    def segment(part: Column, trained: Column) -> Column:
        return F.struct(part.alias("text"), trained.alias("trained"))

    never = F.lit(False)
    return ordered.select("tree", "branch", F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")), never),
        segment(escape(t["text"]), t["role"] == TRAINED_ROLE),
        segment(F.lit(END), never)))).alias("segments"))


def conversation(segments: str = "segments") -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    turns = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, size)).alias("text"))

    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), turn)


def trained_text(segments: str = "segments") -> Column:
    """All text that a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def formatted_digests(messages: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them, for each tree."""
    read = format_branches(messages).withColumn("formatted", conversation()).select(
        "tree", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), trained_text().alias("trained"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "tree", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
