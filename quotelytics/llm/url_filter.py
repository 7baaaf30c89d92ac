"""URL allowlist and blocklist filtering using longest-match lookups in a trie."""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.tasks import map_texts, share

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SEGMENT = re.compile(r"[^/]*/|[^/]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self.host!r} and {self.path!r} are not a host and a path"
            )


class UrlTrie:
    """A trie of rules keyed by host labels in reverse order, then by path segments.

    Segments keep their trailing slash and labels never have one, so both edge types share a table.
    A rule that ends mid-segment is stored on the preceding node. Lookup cost depends on the URL
    length, not the number of rules.
    """

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], UrlRule] = {}
        self._tail_lengths: dict[int, set[int]] = {}
        for rule in rules:
            segments = _SEGMENT.findall(rule.path)
            tail = segments.pop() if segments and not segments[-1].endswith("/") else ""
            node = 0
            for part in [
                *reversed(rule.host.translate(_ASCII_LOWERCASE_TABLE).split(".")),
                *segments,
            ]:
                node = self._edges.setdefault((node, part), len(self._edges) + 1)
            if rule.verdict == BLOCK or (node, tail) not in self._rules:
                self._rules[node, tail] = rule
            self._tail_lengths.setdefault(node, set()).add(len(tail))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the most characters, breaking ties by longest host."""
        matches, node = [], 0
        for label in reversed(host.split(".")):
            node = self._edges.get((node, label))
            if node is None:
                break
            matches += self._path_rules(node, path)
        return max(
            matches, key=lambda r: (len(r.host + r.path), len(r.host)), default=None
        )

    def _path_rules(self, node: int | None, path: str) -> list[UrlRule]:
        matches, start = [], 0
        while node is not None:
            tails = (
                path[start : start + size] for size in self._tail_lengths.get(node, ())
            )
            matches += [
                self._rules[node, tail] for tail in tails if (node, tail) in self._rules
            ]
            end = path.find("/", start) + 1
            node = self._edges.get((node, path[start:end])) if end else None
            start = end
        return matches


def apply_url_rules(
    df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, longest matching ``rule`` and ``verdict`` columns for ``url_col``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. An entry on both lists is
    blocked. Duplicate rows are preserved, and existing columns with these names are overwritten.

    The trie is broadcast, so more than ``MAX_RULES`` rules raise ``ValueError``. No shuffle occurs.
    """
    rule_list = list(islice(rules, MAX_RULES + 1))
    if len(rule_list) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules are too many to broadcast")
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {default!r}")
    trie = share(df.sparkSession, UrlTrie(rule_list))

    def match_rules(locations: list[bytes]) -> pa.Array:
        parts = (
            location.decode(errors="replace").partition("/") for location in locations
        )
        matches = [
            trie.value.longest_match(host, slash + rest) for host, slash, rest in parts
        ]
        names = pa.array(
            [rule and rule.host + rule.path for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    authority = F.regexp_extract(url, _HOST_AND_PATH, 1)
    host = F.translate(authority, string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    rule_match = map_texts(
        F.concat(host, path), match_rules, "rule string, verdict string"
    )
    return df.withColumns(
        {
            "host": host,
            "path": path,
            "rule": rule_match["rule"],
            "verdict": rule_match["verdict"],
        }
    )
