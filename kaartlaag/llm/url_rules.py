"""Judge URLs by glob rules, all rules at once.

Every rule is a row of states, one for each character matched so far, and all
rules' states lie side by side in a few 64-bit words.  Reading one character
moves every state of every rule with a shift and an AND (Shift-And); a ``*``
is a state that may also stay.  A batch of URLs is read in step, so the work
is the number of characters times the number of words, however many rules hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .schemas import TEXT, extended
from .words import slices, text_bytes

#: Stands between host and path; no UTF-8 text holds this byte, so a ``*`` for subdomains can't run into the path.
BORDER = 0xFF

#: Globs over a whole URL's host and path that mark pages of no use as training text, for URLs that no site rule fits.
UNWANTED = ("*casino*", "*free-bets*", "*cheap-pills*", "*porn*", "*/wp-login*", "*/cart/*", "*.exe", "*.zip")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton:
    """Glob patterns (``*``: any bytes, ``?``: one byte) as Shift-And masks over several words."""

    def __init__(self, patterns: list[bytes]):
        steps = [[] for _ in patterns]  # of each pattern: (byte or None for any, may stay before it)
        tails = []
        for pattern, own in zip(patterns, steps):
            stay = False
            for c in pattern:
                if c == ord("*"):
                    stay = True
                else:
                    own.append((None if c == ord("?") else c, stay))
                    stay = False
            tails.append(stay)
        bits = sum(len(own) + 1 for own in steps)
        self.words = max(1, -(-bits // 64))
        reach = np.zeros((256, self.words * 64), bool)
        begin, stays = np.zeros(self.words * 64, bool), np.zeros(self.words * 64, bool)
        self.last = np.zeros(len(patterns), np.int64)
        at = 0
        for i, own in enumerate(steps):
            begin[at] = True
            for c, stay in own:
                stays[at] = stay
                at += 1
                reach[slice(None) if c is None else c, at] = True
            stays[at] = tails[i]
            self.last[i] = at
            at += 1
        self.reach, self.begin, self.stays = map(self._packed, (reach, begin, stays))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, states = offsets[:-1][order], np.repeat(self.begin[None], len(length), 0)
        counts = len(length) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), side="right")
        for step, n in enumerate(counts.tolist()):  # the first n texts still have a byte here
            now = states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.reach[data[begin[:n] + step]]
            states[:n] = moved | (now & self.stays)
        found = np.empty((len(length), len(self.last)), bool)
        found[order] = states[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: list[SiteRule], unwanted: tuple[str, ...] = UNWANTED,
               url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path goes on up to ``?``, ``#`` or the end.
    A null URL or one without ``://`` has both empty.  The longest fitting site
    rule decides (of equals, the one that blocks); ``rule`` is its host and
    path.  Where none fits, ``rule`` is null and the verdict is ``block`` if a
    glob of ``unwanted`` fits host and path, else ``allow``.  Existing columns
    of these names are replaced.
    """
    rules = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name))
    border = bytes([BORDER])
    exact = [r.host.encode() + border + r.path.encode() + b"*" for r in rules]
    patterns = exact + [b"*." + p for p in exact] + [g.encode() for g in unwanted]
    names = np.array([*(r.name for r in rules), None], object)
    verdicts = np.array([*(r.verdict for r in rules), ""], object)

    kept = pages.drop("host", "path", "rule", "verdict")
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    parts = (kept.withColumn("host", F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER))
             .withColumn("path", F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)))
    columns = parts.columns
    host_at, path_at = columns.index("host"), columns.index("path")

    def run(batches):
        automaton = Automaton(patterns)
        plain = Automaton([g.encode() for g in unwanted])
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(host_at))[1]) + np.diff(text_bytes(batch.column(path_at))[1])
            for a, b in slices(sizes + 1, 1 << 20):
                part = batch.slice(a, b - a)
                hosts, paths = part.column(host_at), part.column(path_at)
                joined = [h.encode() + border + p.encode() for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in joined])])
                found = automaton.matches(np.frombuffer(b"".join(joined), np.uint8), ends)
                k = len(rules)
                fits = np.column_stack([found[:, :k] | found[:, k:2 * k], np.ones(len(joined), bool)]).argmax(axis=1)
                bad = found[:, 2 * k:].any(axis=1)
                verdict = np.where(fits < k, verdicts[fits], np.where(bad, "block", "allow"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[fits], pa.string()), pa.array(verdict, pa.string())],
                    [*columns, "rule", "verdict"])

    return parts.mapInArrow(run, extended(parts, rule=TEXT, verdict=TEXT))
