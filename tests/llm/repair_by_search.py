"""Pure Python reference for conversation repair, using shortest-path search instead of a parser."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

from shelfloom.llm.conversation_repair import EditCosts


def detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and ``(role, text)`` pairs of the minimum-cost repair.

    ``rows`` must be ordered ``(turn, role, text)`` tuples.
    """
    faults = detect_faults(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((pos, initials[-1:]))
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            _, role, text = rows[pos]
            edits.append((costs.delete, "D", []))
            if faults[pos] in (None, "truncated"):
                penalty = costs.truncated if faults[pos] else 0
                edits += [
                    (costs.rerole + penalty, "R", [(r, text)])
                    for r in ("user", "assistant")
                ]
                edits.append((penalty, "K", [(role or "?", text)]))
        for edit_cost, edit, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    pos + (edit != "I"),
                    (*repaired, *added),
                ),
            )


def group_by_conversation(turns: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    def nulls_first(row: tuple) -> list[tuple]:
        return [() if value is None else (value,) for value in row]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role, text or ""))
    return {
        conv_id: sorted(rows, key=nulls_first)
        for conv_id, rows in conversations.items()
    }


def build_report_row(conv_id: int | None, rows: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    initials = [(role or "?")[0] for _, role, _ in rows]
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
    )
    faults, (cost, audit, repaired) = Counter(
        detect_faults(rows)
    ), find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    fault_counts = (faults[name] for name in ("blank", "duplicate", "truncated"))
    return conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest
