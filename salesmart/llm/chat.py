"""Repair the order of speakers in chat conversations, and render the result for training.

A legal conversation has at most one system turn, at its start, and then user and assistant in
turn, beginning with the user. Dynamic programming over that automaton finds the cheapest way to
make a conversation legal: merge a turn into the one before it, give it another role, or insert
an empty turn. Long conversations are solved in chunks: what a chunk costs between any two
states is a small table, and the tables are joined before the turns are decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.groups import consecutive
from salesmart.llm.tables import keep, map_rows, read_table

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow each state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Cost of naming a role that is missing or unknown.
NAME = 0.5
CHUNK = 4096


def step_costs(role: str | None) -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, int]]]:
    """Cheapest way through one turn between every two states, and what it does.

    The second value maps (state before, state after) to the action and the role of an
    inserted empty turn (0: none). Equal costs prefer the action that comes first here.
    """
    own = ROLES.index(role) + 1 if role in ROLES else 0
    costs, actions = np.full((4, 4), np.inf), {}

    def offer(a: int, b: int, cost: float, action: str, inserted: int = 0) -> None:
        if cost < costs[a, b]:
            costs[a, b], actions[a, b] = cost, (action, inserted)

    for before in range(4):
        for after in NEXT[before]:
            offer(before, after, 0 if after == own else RELABEL if own else NAME, "keep" if after == own else "relabel")
        if before:
            offer(before, before, MERGE + (0 if own == before else RELABEL if own else NAME), "merge")
        for between in NEXT[before]:
            for after in NEXT[between]:
                offer(before, after, INSERT + (0 if after == own else RELABEL if own else NAME), "insert", between)
    return costs, actions


STEPS = {role: step_costs(role) for role in (*ROLES, None)}


def chunk_costs(roles: list[str | None]) -> np.ndarray:
    """Cheapest cost of a run of turns between every two states."""
    total = np.where(np.eye(4) == 1, 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEPS[role if role in ROLES else None][0][None]).min(axis=1)
    return total


def best_path(tables: list[np.ndarray], first: int, last: int | None = None) -> list[int]:
    """States after each table on the cheapest way from ``first`` to ``last`` (None: any)."""
    best, back = np.where(np.arange(4) == first, 0.0, np.inf), []
    for table in tables:
        options = best[:, None] + table
        back.append(options.argmin(axis=0))
        best = options.min(axis=0)
    states = [int(best.argmin()) if last is None else last]
    for choice in reversed(back[1:]):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}\n"


def repair(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Legal roles for ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one row per input turn.

    Adds ``new_role``, ``action`` (keep, relabel, merge, insert), ``inserted`` (role of the empty
    turn before this one, or NULL) and ``rendered``; the rendered turns of a conversation, joined
    in order, are its training text. Turns with equal or missing numbers are ordered by role and
    text. Unknown roles may take any role; NULL text is empty; turns without ``conv_id`` form
    one conversation.
    """
    order = "partition by conv_id order by turn, role, text"
    turns = keep(
        conversations.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.expr(f"row_number() over ({order}) - 1")).withColumn("chunk", F.floor(F.col("place") / chunk)), "turns",
    )
    task = F.xxhash64(F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.lit(0), "chunk")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in consecutive(batches, "task"):
            yield pd.DataFrame({"task": [group["task"].iloc[0]], "costs": [chunk_costs(group["role"].tolist()).ravel().tolist()]})

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        states = best_path([np.array(c).reshape(4, 4) for c in group["costs"]], START)
        return pd.DataFrame({"task": group["task"], "enter": [START, *states[:-1]], "leave": states})

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for group in consecutive(batches, "task"):
            texts, given = group["text"].tolist(), group["role"].tolist()
            steps = [STEPS[role if role in ROLES else None] for role in given]
            enter, leave = int(group["enter"].iloc[0]), group["leave"].iloc[0]
            states = best_path([costs for costs, _ in steps], enter, None if pd.isna(leave) else int(leave))
            for conv, turn, role, text, (_, actions), before, state in zip(
                group["conv_id"].tolist(), group["turn"].tolist(), given, texts, steps, [enter, *states[:-1]], states, strict=True
            ):
                action, between = actions[before, state]
                inserted, new = ROLES[between - 1] if between else None, ROLES[state - 1]
                shown = (render(inserted, "") if inserted else "") + (f"{text}\n" if action == "merge" else render(new, text))
                rows.append((conv, turn, role, text, new, action, inserted, shown))
            if len(rows) > 5000:
                yield pd.DataFrame(rows, columns=schema.names)
                rows = []
        yield pd.DataFrame(rows, columns=schema.names)

    placed = turns.withColumn("task", task)
    long = placed.where(F.col("chunk") > 0).select("conv_id").distinct().withColumnRenamed("conv_id", "long_id")
    parts = placed.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    tables = parts.repartition("task").sortWithinPartitions("task", "place").select("task", "role").mapInPandas(measure, "task long, costs array<double>")
    ends = parts.select("conv_id", "task", "chunk").distinct().join(tables, "task").groupBy("conv_id").applyInPandas(connect, "task long, enter int, leave int")
    ready = placed.join(ends, "task", "left").withColumn("enter", F.coalesce("enter", F.lit(START)))
    schema = turns.drop("place", "chunk").schema.add("new_role", "string").add("action", "string").add("inserted", "string").add("rendered", "string")
    columns = [f for f in turns.columns if f not in ("place", "chunk")]
    dealt = ready.select(*columns, "place", "chunk", "task", "enter", "leave").repartition("task").sortWithinPartitions("task", "place")
    return map_rows(dealt, decide, schema, ("conv_id", "turn"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations of the corpus for chat training."""
    return repair(read_table(spark, folder, "conversations"))
