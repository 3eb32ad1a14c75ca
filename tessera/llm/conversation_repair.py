"""Cheapest repair of chat conversations into an alternation of user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept (K), given the role that fits (R), deleted (D) or inserted
empty (I). For each conversation, dynamic programming over turns and the last role finds the
least cost from every point to the end; the moves that lose nothing form a graph of cheapest
repairs. Its moves are ranked by the one, two, four, ... letters that follow from them, with
pointers that double alike, until the ranks cover whole paths; the least-ranked first move then
gives the alphabetically least of the cheapest repairs.

Turns are sorted by Spark and pass through a task as a stream. A task holds a few numbers for
each turn of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Turns whose repairs are ranked together.
RANKED_TURNS = 20_000

#: What turns of one conversation are sorted by.
ORDER = ["turn", "role", "head", "digest"]
#: The edit of one turn with the insertions before it, and after the last turn those at the end.
EDITS_OF_A_TURN = re.compile("I*[KRD](?:I+$)?")

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or relabelled turn takes, by the role before it.
FITTING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}


def _kept(last: int, initial: str) -> int | None:
    """The last role after a turn is kept as it is, or None if it doesn't fit there."""
    if initial == "s":
        return SYSTEM if last == START else None
    role = {"u": USER, "a": ASSISTANT}.get(initial)
    return role if role == FITTING[last] else None


def _moves(last: int, turn: tuple[str, bool, bool]) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, last role after it) of every way to pass a turn: initial, deleted, unfinished."""
    initial, must_go, unfinished = turn
    yield "D", DELETE, last
    if not must_go:
        extra = UNFINISHED if unfinished else 0
        if (role := _kept(last, initial)) is not None:
            yield "K", extra, role
        yield "R", RELABEL + extra, FITTING[last]


def _cheapest_moves(turns: list[tuple[str, bool, bool]]) -> tuple[int, list[tuple[int, str, int]]]:
    """The cost of the cheapest repairs, and their moves as (from, letter, to).

    Points are numbered 4 * turns passed + last role; the repair begins at 0. -1 is the end.
    """
    left = [[0, 2 * INSERT, INSERT, 0]]  # least cost from each last role on, from the end backwards
    for turn in reversed(turns):
        after = left[-1]
        now = [min(cost + after[role] for _, cost, role in _moves(last, turn)) for last in range(4)]
        now[USER], now[ASSISTANT] = min(now[USER], INSERT + now[ASSISTANT]), min(now[ASSISTANT], INSERT + now[USER])
        for last in (START, SYSTEM):
            now[last] = min(now[last], INSERT + now[USER])
        left.append(now)
    left.reverse()
    moves, open_points, seen = [], [0], {0}
    while open_points:
        point = open_points.pop()
        passed, last = divmod(point, 4)
        cost = left[passed][last]
        found = [("I", 4 * passed + FITTING[last])] if cost == INSERT + left[passed][FITTING[last]] else []
        if passed < len(turns):
            found += [
                (letter, 4 * (passed + 1) + role)
                for letter, price, role in _moves(last, turns[passed])
                if cost == price + left[passed + 1][role]
            ]
        for letter, to in found:
            moves.append((point, letter, to))
            if to not in seen:
                seen.add(to)
                open_points.append(to)
    return left[0][0], moves


def _least_audits(graphs: list[list[tuple[int, str, int]]]) -> list[str]:
    """The least string of letters from point 0 to a point without moves, for each graph.

    The moves from one point have different letters, so the first letters decide where each
    move leads on, and every further round doubles the letters that the ranks compare.
    """
    sizes = [len(g) for g in graphs]
    if not sum(sizes):
        return [""] * len(graphs)
    graph = np.repeat(np.arange(len(graphs)), sizes)
    points, letters, targets = zip(*chain.from_iterable(graphs))
    width = max(targets) + 1
    points, targets = graph * width + np.array(points), graph * width + np.array(targets)
    letters = np.frombuffer("".join(letters).encode(), np.uint8).astype(np.int64)
    order = np.lexsort((letters, points))
    graph, points, letters, targets = graph[order], points[order], letters[order], targets[order]

    # One more move, without a letter, stands for the end and leads to itself.
    end = len(points)
    follow = np.searchsorted(points, targets)
    jump = np.append(np.where(np.append(points, -1)[follow] == targets, follow, end), end)
    rank = np.append(letters, 0)
    at = np.flatnonzero(points == graph * width)  # first moves, each with its path
    path, place, first = at, np.zeros(len(at), np.int64), at
    span = 1
    while (jump[:end] != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        ahead = jump[path]
        more = ahead != end
        first, place = np.append(first, first[more]), np.append(place, place[more] + span)
        path = np.append(path, ahead[more])
        jump, span = jump[jump], 2 * span

    best = at[np.lexsort((rank[at], graph[at]))]
    best = best[np.unique(graph[best], return_index=True)[1]]
    chosen = np.isin(first, best)
    path, place = path[chosen], place[chosen]
    path = path[np.lexsort((place, graph[path]))]
    text = letters[path].astype(np.uint8).tobytes().decode()
    ends = np.cumsum(np.bincount(graph[path], minlength=len(graphs))).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _in_order(turns: DataFrame, *more: Column) -> DataFrame:
    """Turns with what their order and faults depend on; nulls in role and text read as a space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.substring(text, 1, 32).alias("head"),
        F.unhex(F.md5(text)).alias("digest"),
        *more,
    )


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and its cheapest repair as a string of K, R, D and I.

    ``turns`` has ``conv_id``, an integer ``turn``, and strings ``role`` and ``text``, of which
    any may be null; repeated rows are turns of their own. Turns come in order of ``turn`` (null
    first); those that share one, by role and text (by digest if 32 characters are alike).

    A turn counts under its first fault: ``blank`` (only white space), ``duplicate`` (role and
    text occurred before) or ``truncated`` (doesn't end in one of ``.!?``). The first two must be
    deleted. ``gaps`` counts missing turn numbers, ``illegal`` neighbours that aren't system and
    user, user and assistant, or assistant and user. Of repairs that cost the same, the
    alphabetically least is taken. Roles are known by their first letter.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(SPACE)), F.lit(1))
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def count(own):
        """The faults of one conversation, and each turn as the repair sees it."""
        numbers = [turn for _, turn, *_ in own if turn is not None]
        gaps = numbers[-1] - numbers[0] + 1 - len(set(numbers)) if numbers else 0
        seen, kept, faults = set(), [], [0, 0, 0]
        for _, _, role, digest, end in own:
            repeated, unfinished = (role, digest) in seen, end not in (".", "!", "?")
            seen.add((role, digest))
            kept.append((role[:1], not end or repeated, unfinished))
            for fault, found in enumerate((not end, repeated, unfinished)):
                if found:
                    faults[fault] += 1
                    break
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kept, kept[1:]))
        return [gaps, *faults, illegal], kept

    def audit(batches):
        first = next(batches, None)
        if first is None:
            return
        rows = (
            row
            for batch in chain([first], batches)
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "last")))
        )
        ids, counts, graphs, size = [], [], [], 0

        def report():
            columns = [pa.array(ids, first.schema.field("conv_id").type), *(pa.array(c, pa.int64()) for c in zip(*counts))]
            return pa.record_batch([*columns, pa.array(_least_audits(graphs))], ["conv_id", *names, "audit"])

        for conv_id, own in groupby(rows, itemgetter(0)):
            found, kept = count(list(own))
            cost, moves = _cheapest_moves(kept)
            ids.append(conv_id)
            counts.append([*found, cost])
            graphs.append(moves)
            size += len(kept)
            if size >= RANKED_TURNS:
                yield report()
                ids, counts, graphs, size = [], [], [], 0
        if ids:
            yield report()

    longs = ", ".join(f"{c} long" for c in names)
    return (
        _in_order(turns, last.alias("last"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *ORDER)
        .mapInArrow(audit, f"conv_id {kind}, {longs}, audit string")
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, edit): the turns that the audits keep, relabel or insert.

    ``audits`` are those of the same turns. A conversation's rows follow each other in order,
    with ``place`` counting from 0. Inserted turns have an empty text.
    """
    kind = turns.select("conv_id").schema[0].dataType.simpleString()

    def repair(batches):
        edits, last, place = iter(()), START, 0
        for batch in batches:
            out = []
            for conv_id, role, text, audit in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))
            ):
                if audit is not None:
                    edits, last, place = EDITS_OF_A_TURN.finditer(audit), START, 0
                    continue
                for edit in next(edits)[0]:
                    if edit == "D":
                        continue
                    last = _kept(last, role[:1]) if edit == "K" else FITTING[last]
                    new_role = role if edit == "K" else NAMES[last]
                    out.append((conv_id, place, new_role, "" if edit == "I" else text, edit))
                    place += 1
            if out:
                types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string())
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.record_batch(columns, ["conv_id", "place", "role", "text", "edit"])

    texts = _in_order(turns, F.coalesce("text", F.lit(" ")).alias("text"), F.lit(None).cast("string").alias("audit"))
    return (
        texts.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
        .mapInArrow(repair, f"conv_id {kind}, place long, role string, text string, edit string")
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of rows as ``repaired_turns`` leaves them: in order, side by side."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        conversation = None  # its id, and the digest of its turns so far
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))
            ):
                if place == 0:
                    done += [conversation] if conversation else []
                    conversation = conv_id, hashlib.sha256()
                conversation[1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield report(done, batch.schema.field("conv_id").type)
        if conversation:
            yield report([conversation], batch.schema.field("conv_id").type)

    def report(done, type_of_id):
        columns = [pa.array([c for c, _ in done], type_of_id), pa.array([d.hexdigest() for _, d in done], pa.string())]
        return pa.record_batch(columns, ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``conversation_audits`` of the turns, with the SHA-256 of each repaired conversation.

    The digest is that of ``role:text`` for each turn, joined by line feeds.
    """
    path = shared_dir(turns.sparkSession, "conversation_audits")
    conversation_audits(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    digests = _digests(repaired_turns(turns, audits))
    digest = F.coalesce("d.repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return (
        audits.alias("a")
        .join(digests.hint("merge").alias("d"), F.col("a.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
        .select("a.*", digest)
    )
