"""Match URLs against allow and block rules using a sort-merge range join.

Hosts are keyed in reverse domain notation: ``www.example.net`` becomes ``net.example.www.``. A host
and its subdomains form the interval of keys with that prefix, and any two such intervals are either
disjoint or nested. Rules and URLs are therefore sorted together and matched in a single sweep, with
a stack of the rules that cover the current key. Neither side is broadcast, so both can be any size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.tasks import Batches, map_batches
from snapgrid.llm.text import lower_ascii
from snapgrid.operators.columns import create_local_table

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a rules DataFrame from pairs such as ``(BLOCK, "example.com/de/")``."""
    parsed_rules = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    records = [
        (host, slash + path, verdict) for verdict, host, slash, path in parsed_rules
    ]
    return create_local_table(
        spark, records, "host string, path string, verdict string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or a subdomain
    (ignoring ASCII case) whose path starts with the rule's path. The longest rule takes precedence,
    then the longer host, then the verdict that sorts last, so block overrides allow. Unmatched URLs
    get ``default``. A null rule path is treated as empty; rules lacking a host or verdict are
    ignored.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and includes any port. A
    ``url`` that is null or has no ``://`` has an empty host and path. Each input row produces one
    output row, including duplicates and null ids. Other columns are ignored, and empty input
    produces no rows.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select(
        F.col("page_id").cast("long"),
        lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    # Salt the key so that a large host can span partitions while its URLs stay in its interval.
    salt = F.hex(F.xxhash64("page_id", "path"))
    keyed_urls = urls.withColumn("key", F.concat(_host_key(), F.lit("/"), salt))
    keyed_rules = (
        rules.filter("host != '' AND NOT contains(host, '/') AND verdict IS NOT NULL")
        .select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .withColumn("key", _host_key())
    )
    combined = keyed_urls.unionByName(keyed_rules, allowMissingColumns=True)
    sorted_df = _partition_by_range(combined).sortWithinPartitions("key").drop("range")
    schema = "page_id long, host string, path string, rule string, verdict string"
    return map_batches(sorted_df, lambda batches: _sweep(batches, default), schema)


def _host_key() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Range-partition URLs evenly by key and replicate each rule to the partitions it overlaps."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        df.select("key")
        .orderBy(F.xxhash64("key"))
        .limit(n_partitions * _SAMPLES_PER_RANGE)
    )
    keys = sorted(key for (key,) in sample.collect())
    boundaries = sorted(set(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))

    def assign_partitions(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            keys = batch["key"].to_pylist()
            first_partitions = [bisect_right(boundaries, key) for key in keys]
            # Rule keys end in ".", and "/" is the next ASCII character, giving the upper bound.
            last_partitions = [
                (
                    bisect_right(boundaries, key[:-1] + "/")
                    if key.endswith(".")
                    else partition
                )
                for key, partition in zip(keys, first_partitions)
            ]
            yield *batch.columns, first_partitions, last_partitions

    schema = f"{df.schema.toDDL().replace(' NOT NULL', '')}, first int, last int"
    assigned = map_batches(df, assign_partitions, schema)
    exploded = assigned.select(
        *df.columns, F.explode(F.sequence("first", "last")).alias("range")
    )
    return exploded.repartitionById(len(boundaries) + 1, "range")


class _RuleMatch(NamedTuple):
    """A matching rule. The match that compares greatest takes precedence."""

    length: int
    host_length: int
    rule: str | None
    verdict: str


@dataclass
class _HostRules:
    """The rules for one host, active while the sweep is within that host's key interval."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(verdict, self.verdicts.get(path, verdict))
        self.path_lengths.add(len(path))

    def matches(self, path: str) -> Iterator[_RuleMatch]:
        for length in self.path_lengths:
            if (prefix := path[:length]) in self.verdicts:
                rule = self.host + prefix
                yield _RuleMatch(len(rule), len(self.host), rule, self.verdicts[prefix])


def _sweep(batches: Batches, default: str) -> Iterator[Sequence]:
    stack: list[_HostRules] = []
    default_match = _RuleMatch(0, 0, None, default)
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (match for rules in stack for match in rules.matches(path))
                best_matches.append(max(matches, default=default_match))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        yield *urls.columns, [m.rule for m in best_matches], [
            m.verdict for m in best_matches
        ]
