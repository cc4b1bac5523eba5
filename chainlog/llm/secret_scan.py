"""Secrets in texts: credentials, access keys, tokens and private keys.

All rules are compiled into one deterministic automaton, which reads every byte once.
It tells where a match of a rule ends; the rule's reversed automaton, run back
from there, tells where it begins. Texts are cut at bytes that put
the automaton back to its start whatever came before, and many such strips are
read side by side, one byte of each per step.

Matches of a rule are the leftmost ones that do not overlap, each as long as it can
be; those shorter than the rule's least length are dropped.

The automaton finds a private key by its heading and a JSON web token by its first letters. The key's lines, up to
and including its END line, and the token's parts are then read by patterns of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.llm.automaton import Automaton, backwards, compile_automaton, parse
from chainlog.llm.text_batches import pieces
from chainlog.session import ship_package

STRIP_BYTES = 512
SIDE_BY_SIDE = 16


# What follows a private key's heading: all up to its END line, or else, in a key cut short, the lines that are base64.
# A break between lines may be written as \n, as in JSON.
KEY_LINES = (
    r"(?>(?s:.*?)-----)END (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{40,}+=*+)*+"
    r"(?:(?:\s|\\[nr])*+(?:[A-Za-z0-9+/]++=++|[A-Za-z0-9+/]++(?=\s*\Z)))?"
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of the pattern's last group, or else of the whole match.

    A match also takes in what ``rest`` matches right after it.
    """

    kind: str
    pattern: str
    least: int = 1
    rest: str = ""


PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN (?:(?:(?:RSA|EC|DSA|OPENSSH|ENCRYPTED) )?PRIVATE KEY|PGP PRIVATE KEY BLOCK)-----",
    rest=KEY_LINES,
)
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{8,}", 24),  # counting to 24 in the automaton would triple its states
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    PRIVATE_KEY,
    Rule("github_fine", r"github_pat_[A-Za-z0-9_]+", 40),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    # Its three open parts in the automaton would give that six times the states.
    Rule("web_token", r"eyJ", 40, rest=r"[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"),
)


class Scanner:
    """Compiled rules; ``spans`` finds their matches in a run of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        trees = [parse(rule.pattern) for rule in rules]
        self.forward = compile_automaton(trees, anywhere=True)
        self.back = [compile_automaton([backwards(tree)], anywhere=False) for tree in trees]
        self.checks = [re.compile(rule.pattern.encode()) for rule in rules]
        self.rests = [re.compile(rule.rest.encode()) if rule.rest else None for rule in rules]
        moves, accepts = self.forward.moves, self.forward.accepts
        self._n_classes = moves.shape[1]
        self._moves = moves.ravel()
        self._ended = (accepts[:, None] & ~accepts[moves]).ravel()
        self._resets = (moves == 0).all(axis=0)[self.forward.byte_class]

    def _strips(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, ends) of strips that begin in the automaton's start state."""
        marks = np.arange(STRIP_BYTES, len(data), STRIP_BYTES)
        resets = np.flatnonzero(self._resets[data]) + 1
        at = np.searchsorted(resets, marks)
        cuts = np.unique(np.concatenate([offsets, resets[at[at < len(resets)]]]))
        return cuts[:-1], cuts[1:]

    def _ends(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """(end, rule) of every longest match, in order."""
        if not len(data):
            return []
        starts, stops = self._strips(data, offsets)
        order = np.argsort(starts - stops, kind="stable")
        starts, stops = starts[order], stops[order]
        lengths = stops - starts
        classes = self.forward.byte_class[data].astype(np.int64)
        state = np.zeros(len(starts), np.int64)
        found: list[tuple[int, int]] = []

        def note(end: int, rules: int) -> None:
            found.extend((end, k) for k in range(len(self.rules)) if rules >> k & 1)

        step, active = 0, len(starts)
        while active >= SIDE_BY_SIDE:
            move = state[:active] * self._n_classes + classes[starts[:active] + step]
            ended = self._ended[move]
            if ended.any():
                for i in np.flatnonzero(ended):
                    note(int(starts[i]) + step, int(ended[i]))
            state[:active] = self._moves[move]
            step += 1
            active = int(np.searchsorted(-lengths, -step, "left"))
        for i in range(active):  # the few longest strips, one by one
            now = int(state[i])
            for at in range(int(starts[i]) + step, int(stops[i])):
                move = now * self._n_classes + int(classes[at])
                if self._ended[move]:
                    note(at, int(self._ended[move]))
                now = int(self._moves[move])
            state[i] = now
        for i in np.flatnonzero(self.forward.accepts[state]):
            note(int(stops[i]), int(self.forward.accepts[state[i]]))
        return sorted(found)

    def _start(self, data: np.ndarray, end: int, least: int, back: Automaton) -> int:
        """The first byte, from ``least`` on, of a match that ends at ``end``; -1 if there is none."""
        state, start = 0, -1
        for at in range(end - 1, least - 1, -1):
            state = int(back.moves[state, back.byte_class[data[at]]])
            if state == back.dead:
                break
            if back.accepts[state]:
                start = at
        return start

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """For each text, its (start, rule, end) in code points, in order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
        free: dict[tuple[int, int], int] = {}
        for end, k in self._ends(data, offsets):
            text = int(np.searchsorted(offsets, end, "left")) - 1
            start = self._start(data, end, free.get((text, k), int(offsets[text])), self.back[k])
            if start < 0:
                continue
            match = self.checks[k].fullmatch(data[start:end].tobytes())
            if self.rests[k] and (rest := self.rests[k].match(memoryview(data), end, int(offsets[text + 1]))):
                end = rest.end()
            free[text, k] = end
            if match and (len(match[match.re.groups]) if match.re.groups else end - start) >= self.rules[k].least:
                found[text].append((start, k, end))
        for text, own in enumerate(found):
            if own:
                begins = (data[offsets[text] : offsets[text + 1]] & 0xC0) != 0x80
                before = np.concatenate([[0], np.cumsum(begins)])
                places = [(int(before[a - offsets[text]]), k, int(before[b - offsets[text]])) for a, k, b in own]
                found[text] = sorted(places)
        return found


def find_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: an array of (kind, start, end) in code points, end exclusive.

    Ordered by start, then by the order of the rules; spans of different rules
    may overlap. A null or empty text has none. A column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    scanner = Scanner(rules)
    kinds = [rule.kind for rule in rules]

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(column: pa.Array) -> pa.Array:
        found = [own for _, data, offsets in pieces(column) for own in scanner.spans(data, offsets)]
        flat = [span for own in found for span in own]
        values = pa.StructArray.from_arrays(
            [
                pa.array([kinds[k] for _, k, _ in flat], pa.string()),
                pa.array([a for a, _, _ in flat], pa.int64()),
                pa.array([b for _, _, b in flat], pa.int64()),
            ],
            names=["kind", "start", "end"],
        )
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return documents.withColumn("secrets", scan.asNondeterministic()(F.col(text)))


def redacted(text: str, secrets: str, mark: str = "[SECRET]") -> Column:
    """Column ``text`` with every stretch that the spans in column ``secrets`` cover replaced by ``mark``."""
    return F.expr(
        f"""aggregate({secrets}, struct('' AS done, 0 AS at),
            (so_far, s) -> struct(
                IF(s.start >= so_far.at,
                   concat(so_far.done, substring({text}, so_far.at + 1, int(s.start) - so_far.at), '{mark}'),
                   so_far.done) AS done,
                greatest(so_far.at, int(s.end)) AS at),
            so_far -> concat(so_far.done, substring(coalesce({text}, ''), so_far.at + 1)))"""
    )


def without_private_keys(text: str, mark: str = "[SECRET]") -> Column:
    """Column ``text`` with every private key replaced by ``mark``, found without the other rules and without Python."""
    return F.regexp_replace(text, f"{PRIVATE_KEY.pattern}(?:{PRIVATE_KEY.rest})", mark)
