"""Match URLs against allowlist and blocklist rules using a broadcast trie.

The trie indexes each rule by its host labels in reverse order, followed by its path segments.
A single traversal of a URL's host therefore visits the rules for all its parent domains, and lookup
cost is independent of the number of rules.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import greatest, regexp_extract, struct, when

from curbline.functions.text import ascii_lower
from curbline.llm.columns import null_to_empty
from curbline.llm.tasks import search_in_blocks, make_arrow_udf

VERDICTS = ("allow", "block")
# About 300,000 rules, which take roughly 100 MB as a trie.
TRIE_RULE_BYTES = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = (
    "struct<length: bigint, host_length: bigint, blocks: boolean, rule: string>"
)


class RuleMatch(NamedTuple):
    """A matched rule. When several rules match, the greatest tuple takes precedence."""

    length: int
    host_length: int
    blocks: bool
    rule: str


_NO_MATCH = RuleMatch(-1, -1, False, "")


class RuleTrie:
    """A trie of ``(host, path, verdict)`` rules, stored as nested dictionaries.

    Keys are host labels and complete path segments, plus two integer sentinels. ``_PATHS`` links a
    host to its paths. ``_ENDINGS`` links a path to the rules that end in its next segment, indexed
    by the prefix that segment must match.
    """

    _PATHS, _ENDINGS = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root: dict = {}
        for host, path, verdict in rules:
            if verdict not in VERDICTS:
                raise ValueError(
                    f"The rule {host}{path} has the unknown verdict {verdict!r}."
                )
            *segments, last_segment = path.split("/")
            node = self._root
            for key in [*self._labels(host), self._PATHS, *segments, self._ENDINGS]:
                node = node.setdefault(key, {})
            match = RuleMatch(
                len(host + path), len(host), verdict == "block", host + path
            )
            rules_by_prefix = node.setdefault(len(last_segment), {})
            rules_by_prefix[last_segment] = max(
                match, rules_by_prefix.get(last_segment, _NO_MATCH)
            )

    @staticmethod
    def _labels(host: str) -> list[str]:
        return host.split(".")[::-1] if host else []

    @staticmethod
    def _walk(node: dict, keys: list[str]) -> Iterator[dict]:
        yield node
        for key in keys:
            if (node := node.get(key)) is None:
                return
            yield node

    def longest_match(self, host: str, path: str) -> RuleMatch:
        """Return the highest-precedence match for a URL, or ``_NO_MATCH`` (negative length)."""
        best_match, segments = _NO_MATCH, path.split("/")
        for domain in self._walk(self._root, self._labels(host)):
            for segment, node in zip(
                segments, self._walk(domain.get(self._PATHS, {}), segments)
            ):
                for length, rules_by_prefix in node.get(self._ENDINGS, {}).items():
                    best_match = max(
                        best_match, rules_by_prefix.get(segment[:length], _NO_MATCH)
                    )
        return best_match


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_bytes: int = TRIE_RULE_BYTES,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased
    and includes any port or user info. The path ends at ``?`` or ``#``. ``rules`` has ``host``,
    ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, then the longer host, then block
    over allow. If no rule matches, ``rule`` is null and ``default`` applies. Rule sets larger than
    ``trie_bytes`` are split across multiple tries.

    A URL that is null or lacks ``://`` has an empty host and path. An empty or null host or path in
    a rule is a wildcard, and rules with a null verdict are ignored. Every row is classified
    independently, including duplicates and URLs of any length. Empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    spark = pages.sparkSession

    def match_rules(rule_batch: list[Row]) -> Column:
        trie = spark.sparkContext.broadcast(RuleTrie(rule_batch))

        def find_longest_matches(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            matches = map(
                trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
            )
            return pa.StructArray.from_arrays(list(zip(*matches)), RuleMatch._fields)

        return make_arrow_udf(spark, find_longest_matches, _MATCH_TYPE)("host", "path")

    def resolve_verdict(match: Column) -> Column:
        is_match = match["length"] >= 0
        verdict = (
            when(~is_match, default).when(match["blocks"], "block").otherwise("allow")
        )
        return struct(
            when(is_match, match["rule"]).alias("rule"), verdict.alias("verdict")
        )

    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    normalized_rules = rules.dropna(subset="verdict").select(
        ascii_lower(null_to_empty("host")), null_to_empty("path"), "verdict"
    )
    return search_in_blocks(
        parsed_pages,
        normalized_rules,
        trie_bytes,
        match_rules,
        greatest,
        resolve_verdict,
    )
