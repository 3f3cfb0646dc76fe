"""Formatting conversations for training with a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.text import sha256


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: its text stands between two control strings."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Control strings, loss and turn order of a chat format.

    A role that ``roles`` doesn't list is written with its name, as
    ``name_opens role name_closes text name_ends``, and bears no loss.  ``follows``
    gives the roles that may come after each role, and after ``start``.

    Control strings must not contain a backslash, which marks escapes: inside a
    text, ``\\\\`` stands for a backslash, and ``\\:`` for nothing, after the first
    character of what would else read as a control string.
    """

    roles: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("<<SYS>>", "<</SYS>>"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("<s>", "</s>", loss=True),
        }
    )
    name_opens: str = "[ROLE]"
    name_closes: str = "[TEXT]"
    name_ends: str = "[/TEXT]"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def controls(self) -> str:
        """A pattern that matches each control string."""
        own = [c for turn in self.roles.values() for c in (turn.opens, turn.closes)]
        return "|".join(re.escape(c) for c in (*own, self.name_opens, self.name_closes, self.name_ends))

    def escape(self, text: Column) -> Column:
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(doubled, f"(?s)(?=(?:{self.controls()}))(.)", r"$1\\:")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(?:(\\)|:)", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One training text per conversation: ``conv_id, n_turns, segments, valid, invalid_turn``.

    ``turns`` has ``conv_id, turn, role, text``.  ``segments`` is an array of
    ``(text, loss)`` that joined give the formatted conversation; only texts of
    roles with loss have it, not their control strings.

    A state machine walks through the roles.  ``invalid_turn`` is the place, from
    1, of the first turn whose role may not follow the one before; ``valid`` is
    true if there is none.  Conversations of invalid order are formatted as well.

    Turns are in the order of ``turn``, nulls first; equal ones are in the order of
    role and text, and repeated rows stay.  Null roles and texts are empty.  Rows
    without conv_id form one conversation.  A conversation becomes one row, so
    it must fit a task's memory, as it must that of the training job.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("row"),
    )
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    pair = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def written(row: Column) -> Column:
        text = template.escape(row["text"])
        named = F.concat(F.lit(template.name_opens), template.escape(row["role"]), F.lit(template.name_closes))
        out = F.array(pair(named, False), pair(text, False), pair(F.lit(template.name_ends), False))
        for role, turn in template.roles.items():
            own = F.array(pair(F.lit(turn.opens), False), pair(text, turn.loss), pair(F.lit(turn.closes), False))
            out = F.when(row["role"] == role, own).otherwise(out)
        return out

    allowed = [f"{before}>{after}" for before, after in template.follows.items() for after in after]
    first = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))

    def step(seen: Column, row: Column) -> Column:
        right = F.concat(seen["state"], F.lit(">"), row["role"]).isin(allowed)
        at = seen["at"] + 1
        return F.struct(
            row["role"].alias("state"),
            at.alias("at"),
            F.coalesce(seen["wrong"], F.when(~right, at)).alias("wrong"),
        )

    walked = F.aggregate("rows", first, step, lambda seen: seen["wrong"])
    return listed.select(
        "conv_id",
        F.size("rows").cast("long").alias("n_turns"),
        F.flatten(F.transform("rows", written)).alias("segments"),
        walked.isNull().alias("valid"),
        walked.alias("invalid_turn"),
    )


def joined(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    parts = []
    for turn in template.roles.values():
        parts.append(f"{re.escape(turn.opens)}.*?{re.escape(turn.closes)}")
    parts.append(f"{re.escape(template.name_opens)}.*?{re.escape(template.name_ends)}")
    # a text holds no control string, so a turn ends where the first one follows
    turns = F.regexp_extract_all(formatted, F.lit(f"(?s)({'|'.join(parts)})"), F.lit(1))

    def read(turn: Column) -> Column:
        inside = lambda opens, closes: F.substr(
            turn, F.lit(len(opens) + 1), F.length(turn) - F.lit(len(opens) + len(closes))
        )
        named = inside(template.name_opens, template.name_ends)
        role = F.substring_index(named, template.name_closes, 1)
        text = F.substr(named, F.length(role) + F.lit(len(template.name_closes) + 1))
        for name, own in template.roles.items():
            mine = turn.startswith(F.lit(own.opens))
            role = F.when(mine, F.lit(name)).otherwise(role)
            text = F.when(mine, inside(own.opens, own.closes)).otherwise(text)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(turns, read)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests read back from each formatted conversation, to hold against its source.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    done = format_conversations(turns, template).withColumn("formatted", joined(F.col("segments")))
    back = F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    read = done.select(
        "conv_id", F.size(back).cast("long").alias("n_turns"), "valid", "invalid_turn",
        F.array_join(back, "").alias("turns"), F.array_join(masked, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", sha256(F.col("turns")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), sha256(F.col("loss")).alias("loss_sha256"),
        "formatted_chars", "valid", "invalid_turn",
    )
