"""Repair the order of roles in conversations at least cost, and render them for training.

A conversation may open with a system turn; then user and assistant alternate.
Each turn moves an automaton whose state is the role of the last turn. A turn
that does not fit can be merged into the one before, take another role, or
follow an empty turn; dynamic programming finds the cheapest combination.

Costs of a run of turns, from every state to every state, form a small matrix,
and the matrices of consecutive runs combine. So a conversation of any length is
cut into parts: matrices are made part by part, combined to find the states at
the cuts, and each part is repaired between its two states on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.session import materialize

# Turn numbers per part.
PART_TURNS = 512

ROLES = ("start", "system", "user", "assistant")
NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1  # NAME is the cost of a role for a turn without a known one
NEVER = 1 << 40

REPAIRED = pa.struct([("rendered", pa.string()), ("merged", pa.int64()), ("relabelled", pa.int64()),
                      ("inserted", pa.int64())])


def role_code(role: str | None) -> int:
    """Position in ``ROLES``; 0 for a missing or unknown role."""
    name = (role or "").strip().lower()
    name = NAMES.get(name, name)
    return ROLES.index(name) if name in ROLES[1:] else 0


def ways() -> dict[tuple[int, int], tuple[int, bool, tuple[int, ...]]]:
    """From state to state: the least cost, whether it merges, and the empty turns put between."""
    found = {}
    for a, before in enumerate(ROLES):
        reached = {(): before}
        for _ in range(3):
            for path, role in list(reached.items()):
                for b in NEXT[role]:
                    code = ROLES.index(b)
                    option = (INSERT * len(path), False, path)
                    found[a, code] = min(found.get((a, code), (NEVER, False, ())), option)
                    reached[(*path, code)] = b
        if a:
            found[a, a] = min(found.get((a, a), (NEVER, False, ())), (MERGE, True, ()))
    return found


WAYS = ways()
# By role code of a turn: cost from each state to each state.
COSTS = np.full((4, 4, 4), NEVER, dtype=np.int64)
for (_a, _b), (_cost, *_rest) in WAYS.items():
    for _role in range(4):
        COSTS[_role, _a, _b] = _cost + (0 if _role == _b else RELABEL if _role else NAME)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs of going through both."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), NEVER)


def states(matrices: list[np.ndarray], start: int, end: int | None) -> list[int]:
    """The states of the cheapest way through, from ``start``; ``end`` None leaves the last one open."""
    costs = [np.where(np.arange(4) == start, 0, NEVER)]
    for m in matrices:
        costs.append(np.minimum((costs[-1][:, None] + m).min(axis=0), NEVER))
    found = [int(costs[-1].argmin()) if end is None else end]
    for m, before in zip(reversed(matrices), reversed(costs[:-1])):
        found.append(int((before + m[:, found[-1]]).argmin()))
    return found[::-1]


def repair(turns: list[dict], start: int, end: int, last: bool) -> tuple[str, int, int, int]:
    """Render a part between two states, and count merges, new roles and empty turns."""
    codes = [role_code(t["role"]) for t in turns]
    path = states([COSTS[c] for c in codes], start, end)
    out, merged, relabelled, inserted = [], 0, 0, 0
    for turn, code, a, b in zip(turns, codes, path, path[1:]):
        _, merge, empty = WAYS[a, b]
        text = (turn["text"] or "").replace("<|im_", "<| im_")  # text cannot open or close a turn
        if merge:
            out.append(f"\n\n{text}")
        else:
            for role in (*empty, b):
                out.append(f"{'<|im_end|>\n' if a else ''}<|im_start|>{ROLES[role]}\n")
                a = role
            out.append(text)
        merged, relabelled, inserted = merged + merge, relabelled + (code != b), inserted + len(empty)
    return "".join(out) + ("<|im_end|>\n" if last else ""), merged, relabelled, inserted


def part_costs(roles: pa.Array) -> pa.Array:
    found = []
    for names in roles.to_pylist():
        matrix = COSTS[role_code(names[0])]
        for name in names[1:]:
            matrix = combine(matrix, COSTS[role_code(name)])
        found.append(matrix.ravel())
    return pa.array(found, pa.list_(pa.int64()))


def cut_states(matrices: pa.Array) -> pa.Array:
    return pa.array([states([np.array(m).reshape(4, 4) for m in row], 0, None) for row in matrices.to_pylist()],
                    pa.list_(pa.int32()))


def repaired(turns: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    rows = [repair(t, a, b, z) for t, a, b, z in zip(*(c.to_pylist() for c in (turns, start, end, last)))]
    return pa.array([dict(zip(REPAIRED.names, r)) for r in rows], REPAIRED)


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``rendered`` and the counts of repairs, for every conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. The parts of a
    conversation, joined in order, are its text; only conversations with turn
    numbers from ``PART_TURNS`` on have several. Turns of equal number are taken
    in the order of role and text, turns without a number first. A null text is
    empty, a null or unknown role is replaced by the cheapest one, and null
    ``conv_id`` values form one conversation. An empty table stays empty.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1 << 62)).alias("number")
    parts = materialize(turns.groupBy("conv_id", part).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    costs = parts.select("conv_id", "number", F.arrow_udf(part_costs, "array<bigint>")("turns.role").alias("costs"))
    cuts = (costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("number", "costs"))).alias("parts"))
            .withColumn("states", F.arrow_udf(cut_states, "array<int>")("parts.costs"))
            .select(F.col("conv_id").alias("conv"), "states", F.posexplode("parts.number").alias("part", "at"))
            .select("conv", "part", "at", F.get("states", F.col("part")).alias("start"),
                    F.get("states", F.col("part") + 1).alias("end"),
                    (F.col("part") == F.size("states") - 2).alias("last")))
    both = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("number") == F.col("at"))
    render = F.arrow_udf(repaired, "struct<rendered: string, merged: bigint, relabelled: bigint, inserted: bigint>")
    return (parts.join(cuts, both).withColumn("r", render("turns", "start", "end", "last"))
            .select("conv_id", "part", "r.*"))
