"""Repair the roles of conversations and render them.

A legal conversation has at most one system turn, at the start, then user
and assistant in turn, beginning with the user.  Each turn can keep its role, take another, or join the turn
before it, and empty turns can be put in between; the cheapest repair wins.

The cost of a stretch of turns is a table from the state before it to the
state after it, and tables of neighbouring stretches combine.  So turns are
range-partitioned by conversation and turn, and a conversation of any length
is repaired in pieces that never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored

ROLES = ("system", "user", "assistant")
#: Role of the last turn so far; the first state is before any turn.
STATES = ("start", *ROLES)
#: Legal last role for each next role.
BEFORE = {"system": ("start",), "user": ("start", "system", "assistant"), "assistant": ("user",)}


@dataclass(frozen=True)
class Costs:
    """What each repair of a turn costs."""

    relabel: float = 3.0
    merge: float = 1.0
    insert: float = 2.0


def _moves(costs: Costs) -> dict[str | None, list[tuple[int, int, float, str, str]]]:
    """Per role as given: state before, state after, cost, inserted roles (comma-joined), and ``merge`` or the new role."""
    moves: dict[str | None, list[tuple[int, int, float, str, str]]] = {}
    for given in (*ROLES, None):
        best: dict[tuple[int, int], tuple[float, str, str]] = {}
        for a, last in enumerate(STATES):
            for role in ROLES:
                change = 0.0 if role == given else costs.relabel
                options = [(change + costs.merge, "", "merge")] if role == last else []
                if last in BEFORE[role]:
                    options.append((change, "", role))
                for between in ("user", "assistant"):
                    if last in BEFORE[between] and between in BEFORE[role]:
                        options.append((change + costs.insert, between, role))
                for option in options:
                    key = (a, STATES.index(role))
                    best[key] = min(best.get(key, option), option)
        moves[given] = [(a, b, *best[a, b]) for a, b in sorted(best)]
    return moves


def _tables(costs: Costs) -> dict[str | None, np.ndarray]:
    out = {}
    for role, moves in _moves(costs).items():
        out[role] = np.full((len(STATES), len(STATES)), np.inf)
        for a, b, cost, *_ in moves:
            out[role][a, b] = cost
    return out


def _known(role: object) -> str | None:
    name = str(role).strip().lower() if isinstance(role, str) else None
    return name if name in ROLES else None


def best_states(tables: list[np.ndarray], first: int, end_costs: np.ndarray) -> list[int]:
    """The cheapest state after each step, from state ``first``; ``end_costs`` come on top at the end."""
    costs, back = np.full(len(STATES), np.inf), []
    costs[first] = 0.0
    for table in tables:
        ways = costs[:, None] + table
        back.append(ways.argmin(axis=0).astype(np.int8))
        costs = ways.min(axis=0)
    states = [int((costs + end_costs).argmin())]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[list[pd.DataFrame]]:
    """The rows of each value of ``key`` in sorted batches: per batch, those that are complete."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero((held[key] != held[key].shift()).to_numpy())
        yield [held.iloc[i:j] for i, j in zip(starts[:-1], starts[1:])]
        held = held.iloc[starts[-1] :] if len(starts) else None
    if held is not None:
        yield [held]


def _piece_tables(costs: Costs):
    tables = _tables(costs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The combined table of each piece; only the table so far is kept of a long one."""
        last, total = None, None
        for batch in batches:
            done = []
            for conv, piece, role in zip(batch["conv"], batch["piece"], batch["role"]):
                table = tables[_known(role)]
                if (conv, piece) == last:
                    total = (total[:, :, None] + table[None, :, :]).min(axis=1)
                    continue
                if last is not None:
                    done.append((*last, total.ravel().tolist()))
                last, total = (conv, piece), table
            yield pd.DataFrame(done, columns=["conv", "piece", "table"])
        if last is not None:
            yield pd.DataFrame([(*last, total.ravel().tolist())], columns=["conv", "piece", "table"])

    return run


def _piece_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states before and after each piece on the cheapest way through its conversation."""
    for runs in _runs(batches, "conv"):
        done = []
        for pieces in runs:
            states = best_states([np.array(t).reshape(len(STATES), -1) for t in pieces["table"]], 0, np.zeros(len(STATES)))
            done += zip(pieces["conv"], pieces["piece"], [0, *states[:-1]], states)
        yield pd.DataFrame(done, columns=["conv", "piece", "first", "last"])


def _repairs(costs: Costs):
    tables, moves = _tables(costs), {r: {(a, b): m for a, b, *m in found} for r, found in _moves(costs).items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in _runs(batches, "part"):
            done = []
            for turns in runs:
                roles, first = [_known(r) for r in turns["role"]], int(turns["first"].iloc[0])
                end = np.full(len(STATES), np.inf)
                end[int(turns["last"].iloc[0])] = 0.0
                states = best_states([tables[r] for r in roles], first, end)
                for row, role, before, after in zip(turns["row"], roles, [first, *states[:-1]], states):
                    cost, inserted, action = moves[role][before, after]
                    done.append((row, STATES[after], inserted, action == "merge", float(cost)))
            yield pd.DataFrame(done, columns=["row", "new_role", "inserted", "merged", "cost"])

    return run


def repair_roles(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest legal roles for every row of ``turns`` (``conv_id, turn, role, text``; more columns are ignored).

    Returns ``conv_id, turn, role, text, new_role, inserted, merged, cost``:
    ``inserted`` names an empty turn to put before this one, if any, and
    ``merged`` says that the turn continues the one before it.  Unknown and
    null roles can become any role at the price of a relabel.  Rows without
    a ``conv_id`` form one conversation.  Turns are taken by number, null
    first, and equal numbers by role and text.
    """
    B.ship_to_workers(__name__)
    order = ["conv", "turn", "role", "text"]
    ordered = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        "conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"),
    ).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("row"))
    ordered = stored(ordered, "turns")
    # Roles alone are dealt out again, each piece of a conversation to one task.
    part = F.concat("conv", F.lit("\n"), "piece")
    roles = ordered.select("conv", "piece", "row", "role", part.alias("part"))
    tables = roles.repartition("part").sortWithinPartitions("part", "row").mapInPandas(
        _piece_tables(costs), "conv string, piece int, table array<double>")
    ends = tables.repartition("conv").sortWithinPartitions("conv", "piece").mapInPandas(
        _piece_ends, "conv string, piece int, first int, last int")
    known = roles.join(stored(ends, "turn-states"), ["conv", "piece"]).repartition("part").sortWithinPartitions("part", "row")
    repairs = known.mapInPandas(_repairs(costs), "row long, new_role string, inserted string, merged boolean, cost double")
    return ordered.join(repairs, "row").select(
        "conv_id", "turn", "role", "text", "new_role", "inserted", "merged", "cost", "conv", "row")


def render_turns(repaired: DataFrame) -> DataFrame:
    """Add ``rendered``: each turn's part of the chat markup; a conversation's parts in order make up its text."""
    empty = F.when(F.col("inserted") != "", F.concat(F.lit("<|"), "inserted", F.lit("|>\n\n"))).otherwise("")
    head = F.when(F.col("merged"), "").otherwise(F.concat(F.lit("<|"), "new_role", F.lit("|>\n")))
    return repaired.withColumn("rendered", F.concat(empty, head, F.coalesce("text", F.lit("")), F.lit("\n")))


def repaired_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its part of the rendered chat.

    ``place`` puts the turns of a conversation in order, also where their numbers are equal or missing.
    """
    turns = render_turns(repair_roles(read_table(spark, tables_dir, "conversations")))
    return turns.select("conv_id", "turn", "role", "new_role", "inserted", "merged", "cost", "rendered", F.col("row").alias("place"))
