"""Chat formatting: conversations as one text with marked turns, which can be read back exactly.

The grammar of a formatted conversation, one rule a role::

    system     <<SYS>>text<</SYS>>
    user       [INST]text[/INST]
    assistant  <s>text</s>
    any other  [ROLE]role[/ROLE]text[/TURN]

A text may hold such marks itself. Each turn is first rendered as it is and parsed again. If it
doesn't come back the same, it is escaped: a backslash goes into each mark, and one more into
each mark that has some already. Parsing takes one out again. At last the whole conversation is
parsed, and one that differed from its source would raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = {"system": "<<SYS>>", "user": "[INST]", "assistant": "<s>"}
CLOSE = {"system": "<</SYS>>", "user": "[/INST]", "assistant": "</s>"}
OTHER_OPEN, OTHER_NAMED, OTHER_CLOSE = "[ROLE]", "[/ROLE]", "[/TURN]"

#: A mark's first bracket, any backslashes, and the rest of it.
MARK = r"(<<|<|\[)(\\*)(/?(?:SYS>>|s>|INST\]|ROLE\]|TURN\]))"
ESCAPED = r"(<<|<|\[)\\(\\*)(/?(?:SYS>>|s>|INST\]|ROLE\]|TURN\]))"
#: Between a closing mark and the next opening one.
TURN_END = r"(?<=<</SYS>>|\[/INST\]|</s>|\[/TURN\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column) -> tuple[Column, Column]:
    """What goes before and after the text of a turn."""
    before = F.concat(F.lit(OTHER_OPEN), escape(role), F.lit(OTHER_NAMED))
    after = F.lit(OTHER_CLOSE)
    for name in OPEN:
        before = F.when(role == name, F.lit(OPEN[name])).otherwise(before)
        after = F.when(role == name, F.lit(CLOSE[name])).otherwise(after)
    return before, after


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of ``role`` and ``text``."""
    def turn(t: Column) -> Column:
        other = F.substring_index(t, OTHER_NAMED, 1)
        role = unescape(F.substring(other, len(OTHER_OPEN) + 1, 2 ** 31 - 1))
        body = F.substr(t, F.length(other) + F.lit(len(OTHER_NAMED) + 1),
                        F.length(t) - F.length(other) - F.lit(len(OTHER_NAMED) + len(OTHER_CLOSE)))
        text = unescape(body)
        for name in OPEN:
            is_it = t.startswith(OPEN[name])
            inner = F.substr(t, F.lit(len(OPEN[name]) + 1), F.length(t) - F.lit(len(OPEN[name]) + len(CLOSE[name])))
            role, text = F.when(is_it, F.lit(name)).otherwise(role), F.when(is_it, unescape(inner)).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.filter(F.split(formatted, TURN_END), lambda t: t != ""), turn)


def format_chats(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row a conversation: ``id``, ``formatted`` and ``segments``.

    ``segments`` holds the same text cut into structs of ``text`` and ``loss``; loss is true for
    the (escaped) texts of the assistant, which a model is trained to write. Turns are ordered by turn
    number, then role, then text, with nulls first. Null texts and roles count as empty. Repeated rows are
    turns of their own. Rows without a conversation id form one conversation with a null id.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    chats = (rows.select(F.col(conversation).alias("id"), one.alias("t"))
             .groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def rendered(t: Column) -> Column:
        before, after = render(t["role"])
        same = parse(F.concat(before, t["text"], after)) == F.array(F.struct(t["role"], t["text"]))
        return F.struct(before.alias("before"), F.when(same, t["text"]).otherwise(escape(t["text"])).alias("text"),
                        after.alias("after"), (t["role"] == "assistant").alias("loss"))

    def cut(t: Column) -> Column:
        off = F.lit(False).alias("loss")
        return F.array(F.struct(t["before"].alias("text"), off), F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
                       F.struct(t["after"].alias("text"), off))

    parts = chats.select("id", "turns", F.transform("turns", rendered).alias("parts"))
    whole = F.array_join(F.transform("parts", lambda t: F.concat(t["before"], t["text"], t["after"])), "")
    done = parts.select("id", "turns", whole.alias("formatted"),
                        F.flatten(F.transform("parts", cut)).alias("segments"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(parse(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation can't be read back")).cast("string"))
    return done.select("id", checked.alias("formatted"), "segments")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
