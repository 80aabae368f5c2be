"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  Its turns can be kept, given to another
speaker or deleted, and empty turns inserted.

Each place in a conversation, together with the speaker before it, is a node
of a graph whose arcs are edits.  The cost from every node to the end is found
from the back, for many conversations at once, and only arcs on cheapest ways
are kept.  Of equally cheap ways, the one whose audit (the initials of its
edits) comes first is taken: nodes are ranked by the audits that start at them,
of one edit, then two, four and so on, each round joining two ranks through a
pointer that leads twice as far as before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3  # costs of the edits
TRUNCATED = 3  # cost of leaving a turn that ends in the middle of a sentence

# Who spoke last: nobody yet, the system, a user or an assistant.
_START, _SYSTEM, _USER, _ASSISTANT, _NOWHERE = range(5)
_SPEAKERS = b"?sua"
# From each of these, the user or assistant who can speak next.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
# Where keeping a turn leads, by its role's initial.
_KEPT = {
    "s": [_SYSTEM, _NOWHERE, _NOWHERE, _NOWHERE],
    "u": [_USER, _USER, _NOWHERE, _USER],
    "a": [_NOWHERE, _NOWHERE, _ASSISTANT, _NOWHERE],
}
_EDITS = b"DIKR"  # in the order that decides between equal costs
_FAR = 1 << 40  # more than any repair costs

_BLANK = r"^[\x20\x09-\x0D]*\z"
_WHOLE = r"[.!?][\x20\x09-\x0D]*\z"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each letter of a shape, where keeping the turn leads from each
    speaker, and what it costs to leave it."""
    kept, cost = np.full((256, 4), _NOWHERE), np.zeros(256, dtype=np.int64)
    for initial, leads in _KEPT.items():
        kept[ord(initial)] = kept[ord(initial.upper())] = leads
    cost[[ord(c) for c in "SUAX"]] = TRUNCATED
    cost[[ord("-"), ord("\n")]] = _FAR
    return kept, cost


_LEADS, _LEAVING = _tables()


def _costs(turns: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least cost from every place and last speaker to the end."""
    cost = np.full((len(turns), 5), _FAR, dtype=np.int64)
    for back in range(int(lengths.max(initial=-1)) + 1):
        at = ends[lengths >= back] - back
        if back:
            after = cost[at + 1]
            leave = _LEAVING[turns[at]][:, None]
            here = np.minimum(after[:, :4] + DELETE, after[:, _NEXT] + REROLE + leave)
            here = np.minimum(here, np.take_along_axis(after, _LEADS[turns[at]], axis=1) + KEEP + leave)
        else:
            here = np.tile([0, _FAR, _FAR, 0], (len(at), 1))
        # Two inserted turns lead back to the same speaker, so one is enough to compare with.
        for speakers in ([_USER, _ASSISTANT], [_START, _SYSTEM]):
            here[:, speakers] = np.minimum(here[:, speakers], here[:, _NEXT[speakers]] + INSERT)
        cost[at, :4] = here
    return cost


def _least_edits(turns: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every node, the edit that begins its least audit (-1 at the end) and
    the node that it leads to, as flat arrays of four nodes per place."""
    places, speakers = np.arange(len(turns))[:, None], np.arange(4)[None, :]
    after, leave = np.minimum(places + 1, len(turns) - 1), _LEAVING[turns][:, None]
    following = np.broadcast_to(_NEXT, (len(turns), 4))
    inner = np.where(turns == ord("\n"), _FAR, 0)[:, None]
    arcs = [  # in the order of _EDITS: cost, place and speaker reached
        (DELETE + inner, after, np.broadcast_to(speakers, following.shape)),
        (INSERT, places, following),
        (KEEP + leave, after, _LEADS[turns]),
        (REROLE + leave, after, following),
    ]
    cheapest = np.stack([(price + cost[place, who] == cost[:, :4]) & (cost[place, who] < _FAR) for price, place, who in arcs])
    leads = np.stack([np.broadcast_to(place * 4, who.shape) + np.minimum(who, 3) for _, place, who in arcs])
    cheapest, leads = cheapest.reshape(4, -1), leads.reshape(4, -1)
    nodes = np.arange(len(turns) * 4)
    at_end = ~cheapest.any(axis=0)
    edit = np.where(at_end, -1, cheapest.argmax(axis=0))
    rank, pointer = edit + 1, np.where(at_end, nodes, leads[edit, nodes])
    while not at_end[pointer].all():
        _, rank = np.unique(rank * (len(nodes) + 5) + rank[pointer], return_inverse=True)
        pointer = pointer[pointer]
    audits = np.arange(4)[:, None] * (len(nodes) + 5) + rank[leads]
    edit = np.where(at_end, -1, np.where(cheapest, audits, np.iinfo(np.int64).max).argmin(axis=0))
    return edit, np.where(at_end, nodes, leads[edit, nodes])


def _ways(edit: np.ndarray, leads: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes on the ways from ``starts``, one way after another, without
    their ends, and the number of edits in each."""
    steps, pointer, on = (edit >= 0).astype(np.int64), leads, starts
    on = on[edit[on] >= 0]
    while (edit[pointer[starts]] >= 0).any():
        further = pointer[on]
        on = np.concatenate([on, further[edit[further] >= 0]])
        steps, pointer = steps + steps[pointer], pointer[pointer]
    way = np.searchsorted(starts, on, side="right") - 1
    return on[np.lexsort((-steps[on], way))], steps[starts]


def plan_edits(shapes: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest edits of conversations given as one letter per turn: the
    role's initial (``x`` for other roles), a capital if the turn is truncated,
    ``-`` if it must go.

    Returns the cost and the number of edits of each conversation, and of every
    edit its initial, its turn's place (-1 if inserted) and who speaks then."""
    turns = np.frombuffer("".join(s + "\n" for s in shapes).encode(), dtype=np.uint8)
    lengths = np.array([len(s) for s in shapes], dtype=np.int64)
    ends = np.cumsum(lengths + 1) - 1
    firsts = ends - lengths
    cost = _costs(turns, ends, lengths)
    edit, leads = _least_edits(turns, cost)
    on, edits = _ways(edit, leads, firsts * 4 + _START)
    place = on // 4 - np.repeat(firsts, edits)
    initial = np.frombuffer(_EDITS, dtype=np.uint8)[edit[on]]
    return cost[firsts, _START], edits, initial, np.where(initial == ord("I"), -1, place), leads[on] % 4


_TURN = StructType().add("place", "integer").add("role", "string")
_PLAN = StructType().add("cost", "long").add("audit", "string").add("turns", ArrayType(_TURN))


@F.arrow_udf(_PLAN)
def _plan(shapes: pa.Array) -> pa.Array:
    cost, edits, initial, place, speaker = plan_edits(shapes.to_pylist())
    bounds = np.concatenate([[0], np.cumsum(edits)])
    letters = initial.tobytes().decode()
    stays = initial != ord("D")
    given = np.array([None, None, "user", "assistant"], dtype=object)[np.where(initial == ord("K"), 0, speaker)]
    turns = pa.StructArray.from_arrays([pa.array(place[stays], pa.int32()), pa.array(given[stays], pa.string())], ["place", "role"])
    offsets = np.concatenate([[0], np.cumsum(stays)])[bounds]
    return pa.StructArray.from_arrays(
        [
            pa.array(cost, pa.int64()),
            pa.array([letters[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), turns),
        ],
        ["cost", "audit", "turns"],
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, the faults found, and the repair.

    ``gaps`` counts turn numbers that are missing; ``blank``, ``duplicate`` and
    ``truncated`` the turns with no text, with a role and text seen earlier, and
    without the end of a sentence, each turn by the first that holds;
    ``illegal`` the neighbours whose roles do not follow each other.  ``cost``
    and ``audit`` are those of the cheapest edits (K keep, R another role, D
    delete, I insert); blank and duplicate turns are always deleted.
    ``turns`` holds the repaired roles and texts.

    Turns go by number, null first, then by role and text.  A null role or text
    counts as empty; a row whose number, role and text are all null is no turn
    and only keeps its conversation in the result.  A conversation's turns meet
    in one task, since its repaired turns are one value.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    real = F.col(turn_col).isNotNull() | F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), real.alias("real")
    ).repartition("id")
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    fault = F.when(F.col("text").rlike(_BLANK), "blank").when(copy > 1, "duplicate").when(~F.col("text").rlike(_WHOLE), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*_KEPT), initial).otherwise("x")
    turn = F.struct("turn", "role", "text", copy.alias("copy"), fault.alias("fault"), initial.alias("initial"))
    # The window is a step of its own: an aggregate cannot hold it.
    rows = rows.select("id", F.when(F.col("real"), turn).alias("own"))
    told = rows.groupBy("id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    numbers = F.array_distinct(F.filter(F.transform("own", lambda t: t["turn"]), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    letter = lambda t: F.when(t["fault"].isin("blank", "duplicate"), "-").when(t["fault"] == "truncated", F.upper(t["initial"])).otherwise(t["initial"])
    told = told.withColumn("plan", _plan(F.array_join(F.transform("own", letter), "")))
    initials = F.array_join(F.transform("own", lambda t: t["initial"]), "")
    follow = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    own = lambda t: F.get("own", t["place"])
    repaired = F.transform(
        "plan.turns",
        lambda t: F.struct(F.coalesce(t["role"], own(t)["role"]).alias("role"), F.coalesce(own(t)["text"], F.lit("")).alias("text")),
    )
    faults = F.transform("own", lambda t: t["fault"])
    counts = [(F.size(faults) - F.size(F.array_remove(faults, f))).cast("long").alias(f) for f in ("blank", "duplicate", "truncated")]
    return told.select(
        F.col("id").alias(id_col), gaps.cast("long").alias("gaps"), *counts,
        (F.greatest(F.size("own") - 1, F.lit(0)) - follow).cast("long").alias("illegal"),
        "plan.cost", "plan.audit", repaired.alias("turns"),
    )
