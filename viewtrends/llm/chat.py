"""Bring chat records of different layouts into one training format.

A record's fingerprint is a hash of its own nested field paths.  Records of one
source mostly share it, so a collection has few; each fingerprint is looked at
once and given the fullest known layout whose paths it holds, and that layout's
declarative mapping turns the records into turns (role and text).
Turns are written between marks; anything in a text that reads like a mark or
another model's control string is escaped, and reading back undoes that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.sizing import broadcast_if_small

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# A control string is an opening bracket and one of these; an escape adds a backslash between the two.
_CONTROL = r"\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|/?SYS>"

_PAIR = "array(named_struct('role', 'user', 'text', {0}), named_struct('role', 'assistant', 'text', {1}))"
_FIELD = "try_variant_get(record, '$.{0}', 'string')"
_LIST = (
    "transform(try_variant_get(record, '$.{0}', 'array<struct<{1}:string,{2}:string>>'),"
    " t -> named_struct('role', CASE t.{1} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.{1} END, 'text', t.{2}))"
)


def _pair(prompt: str, answer: str) -> str:
    return _PAIR.format(_FIELD.format(prompt), _FIELD.format(answer))


# Field paths of each layout and the SQL that makes turns of it.  Of layouts with as many paths, the first counts.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("messages[0].content", "messages[0].role"): _LIST.format("messages", "role", "content"),
    ("conversations[0].from", "conversations[0].value"): _LIST.format("conversations", "from", "value"),
    ("completion", "prompt"): _pair("prompt", "completion"),
    ("prompt", "response"): _pair("prompt", "response"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("input", "instruction", "output"): _PAIR.format(
        f"concat_ws('\\n\\n', {_FIELD.format('instruction')}, nullif({_FIELD.format('input')}, ''))", _FIELD.format("output")
    ),
    ("answer", "question"): _pair("question", "answer"),
    ("role", "text"): f"array(named_struct('role', {_FIELD.format('role')}, 'text', {_FIELD.format('text')}))",
}
_PATHS = sorted({path for paths in LAYOUTS for path in paths})
# Beside the fields of any layout, one of these can hold the system's turn.
_SYSTEM = f"coalesce({_FIELD.format('system')}, {_FIELD.format('system_prompt')})"


def _layout(paths: tuple[str, ...]) -> Column:
    return F.lit(",".join(paths))


def fingerprint() -> Column:
    """Hash of the nested field paths of the variant column ``record``, those
    of the first element of each list of turns by themselves: that one tells
    the layout, while the paths of a list are those of all its elements."""
    lists = sorted({path.partition(".")[0] for path in _PATHS if "[0]" in path})
    return F.xxhash64(F.schema_of_variant("record"), *(F.expr(f"schema_of_variant(variant_get(record, '$.{path}', 'variant'))") for path in lists))


def with_layout(records: DataFrame) -> DataFrame:
    """``records`` with ``layout``: the paths of the fullest layout whose field
    paths its variant column ``record`` holds, null values included.  Further
    fields do not matter; null if there is no such layout."""
    records = records.withColumn("fingerprint", fingerprint())
    present = {path: F.expr(f"variant_get(record, '$.{path}', 'variant') IS NOT NULL") for path in _PATHS}
    fullest = sorted(LAYOUTS, key=len, reverse=True)
    layout = F.coalesce(*(F.when(reduce(Column.__and__, [present[p] for p in paths]), _layout(paths)) for paths in fullest))
    examples = records.groupBy("fingerprint").agg(F.any_value("record").alias("record"))
    return records.join(broadcast_if_small(examples.select("fingerprint", layout.alias("layout"))), "fingerprint").drop("fingerprint")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``part``, ``role``, ``text``,
    ``unmapped``) of records (``conv_id``, ``turn``, ``record``).  A record is
    one turn or a whole conversation; ``part`` numbers the turns within it.
    Null roles and texts become empty.  A system field beside the turns comes
    first, unless they hold it already.  A record of no known layout is one
    row that is marked ``unmapped`` and has the whole record as its text."""
    turns = reduce(
        lambda rest, layout: F.when(F.col("layout") == _layout(layout[0]), F.expr(layout[1])).otherwise(rest),
        LAYOUTS.items(),
        F.lit(None),
    )
    read = with_layout(records.select("conv_id", "turn", "record")).select("conv_id", "turn", "record", turns.alias("turns"), F.expr(_SYSTEM).alias("system"))
    system = F.struct(F.lit("system").alias("role"), F.col("system").alias("text"))
    missing = (F.col("system") != "") & ~F.exists("turns", lambda t: t.eqNullSafe(system))
    said = F.when(missing, F.concat(F.array(system), F.col("turns"))).otherwise(F.col("turns"))
    whole = F.array(F.struct(F.lit("").alias("role"), F.to_json("record").alias("text")))
    return read.select("conv_id", "turn", F.col("turns").isNull().alias("unmapped"), F.posexplode(F.coalesce(said, whole)).alias("part", "said")).select(
        "conv_id", "turn", "part", F.coalesce("said.role", F.lit("")).alias("role"), F.coalesce("said.text", F.lit("")).alias("text"), "unmapped"
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss``, which has for
    each turn where its trained text begins within the turn and how many
    characters that has (none but for the assistant).

    Turns are in order of turn and part, then role and text where these are
    equal; repeated turns stay.  Texts are marked and escaped row by row, and
    gathered inside each task before they are exchanged.  Rows marked
    ``unmapped`` are no turns and are left out.
    """
    if "unmapped" in turns.columns:
        turns = turns.where(~F.col("unmapped"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    trained = F.col("role") == "assistant"
    pieces = turns.select(
        "conv_id",
        F.struct(
            "turn",
            "part",
            F.concat(head, body, F.lit(END)).alias("piece"),
            F.struct(F.length(head).alias("start"), F.when(trained, F.length(body)).otherwise(0).alias("chars")).alias("loss"),
        ).alias("said"),
    )
    return (
        pieces.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.array_join("said.piece", "").alias("formatted"), F.col("said.loss").alias("loss"))
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role and text) and ``trained`` (the text
    under the loss mask) read back from it."""
    pieces = F.split("formatted", END.replace("|", r"\|"), -1)
    parts = formatted.withColumn("pieces", F.slice(pieces, 1, F.size("loss")))
    return parts.select(
        *formatted.columns,
        F.transform(
            F.transform("pieces", lambda p: F.split(p, TEXT.replace("|", r"\|"), 2)),
            lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(TURN) + 1))).alias("role"), unescape(p[1]).alias("text")),
        ).alias("turns"),
        F.array_join(F.zip_with("pieces", "loss", lambda p, mask: unescape(F.substr(p, mask.start + 1, mask.chars))), "").alias("trained"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what each formatted conversation holds."""
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
