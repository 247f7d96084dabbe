"""URL filter: many wildcard rules run at once as one bit-parallel automaton.

All rules are packed into the bits of one state of several 64-bit words. Bit i is set while
the text read so far matches its rule up to symbol i. One shift and one mask advance every rule
by a character; a bit before a ``*`` stays set once reached. The tasks hold one such state for each
URL of a batch and advance the whole batch together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Between host and path in the text that rules are matched against. No UTF-8 text has this byte.
BORDER = b"\xff"


class Rule(NamedTuple):
    """Block or allow a host, its subdomains, and their paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> bytes:
        return b"*." + self.host.encode() + BORDER + self.path.encode() + b"*"


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
         Rule("org", "/fr/", "allow"))

#: Hosts with a name of these forms are blocked where no rule decides.
BLOCKED_HOSTS = ("*.casino*", "*.poker-*", "*.free-bets*", "*.cheap-pills*", "*.adult-*", "*.porn*", "*.ads-*",
                 "*.adserver*")


class Automaton:
    """Glob patterns (``*`` any run, ``?`` any byte) over byte strings, as multiword masks."""

    def __init__(self, globs: list[bytes]):
        symbols, always, once, stay, last = [], [], [], [], []
        for glob in globs:
            if not glob.strip(b"*"):
                raise ValueError("a pattern needs at least one symbol besides *")
            first = len(symbols)
            for c in glob:
                if c != ord("*"):
                    symbols.append(c)
                elif len(symbols) > first:
                    stay.append(len(symbols) - 1)
            (always if glob[:1] == b"*" else once).append(first)
            last.append(len(symbols) - 1)
        self.words = (len(symbols) + 63) // 64
        self.always, self.stay = self.mask(always), self.mask(stay)
        self.once, self.firsts = self.mask(once), self.mask(always + once)
        self.last = last
        self.accepts = np.stack([self.mask([i for i, s in enumerate(symbols) if s in (c, ord("?"))])
                                 for c in range(256)])

    def mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for i in bits:
            out[i // 64] |= np.uint64(1 << i % 64)
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, with a true value for each pattern that matches all of it."""
        size = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-size, kind="stable")
        start = (np.cumsum(size) - size)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.zeros((len(texts), self.words), np.uint64)
        active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
        one, top = np.uint64(1), np.uint64(63)
        for j, n in enumerate(active):
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved = moved & ~self.firsts | (self.always if j else self.always | self.once)
            state[:n] = moved & self.accepts[data[start[:n] + j]] | now & self.stay
        found = np.zeros((len(texts), len(self.last)), bool)
        for k, bit in enumerate(self.last):
            found[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & one == one
        return found


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_url(host: Column, path: Column, rules: tuple[Rule, ...] = RULES,
              blocked_hosts: tuple[str, ...] = BLOCKED_HOSTS) -> Column:
    """``rule`` (name of the longest rule that fits, or null) and ``verdict`` as a struct.

    Where no rule fits, a host of a blocked form is blocked and any other allowed, also an empty
    one. Of rules of equal length the earlier wins.
    """
    automaton = Automaton([r.glob for r in rules] + [g.encode() + BORDER + b"*" for g in blocked_hosts])
    by_length = sorted(range(len(rules)), key=lambda k: -len(rules[k].name))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = automaton.matches([b"." + h.encode() + BORDER + p.encode() for h, p in zip(hosts, paths)])
        blocked = found[:, len(rules):].any(axis=1)
        out = []
        for row, bad in zip(found, blocked):
            fits = next((rules[k] for k in by_length if row[k]), None)
            out.append((fits.name, fits.verdict) if fits else (None, "block" if bad else "allow"))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    return verdicts(host, path)
