"""URL rules looked up through a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds the keys of the
corpus that the first one wrongly accepts, the third the listed keys that the
second accepts, and so on until a level is empty.  A key's answer is decided
by the first level that rejects it, which is exact for every key of the
corpus the cascade was built on.  The filters are small constants in the
query plan, so judging URLs needs neither a join nor a shuffle.

A rule names a host and a start of the path, and fits that host and all its
subdomains.  Every URL therefore has a few candidate keys: one for each
combination of host labels and path length that occurs among the rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import stage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_BYTES = 256 << 20  # a filter travels inside the plan; about 100 million rules


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url.contains("://"), F.lit(False))
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower())
    return (
        F.when(known, host).otherwise(F.lit("")),
        F.when(known, F.regexp_extract(url, pattern, 2)).otherwise(F.lit("")),
    )


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its bytes, its number of hash probes and its hash salt."""

    content: bytes
    probes: int
    salt: int

    @property
    def bits(self) -> int:
        return 8 * len(self.content)

    def accepts(self, key: Column) -> Column:
        """Column that is true when all probed bits of ``key`` are set."""
        content = F.lit(self.content)

        def is_set(place: Column) -> Column:
            byte = F.conv(F.hex(F.substring(content, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
            return F.getbit(byte.cast("int"), F.pmod(place, F.lit(8)).cast("int")) == 1

        return F.forall(bit_places(key, self.bits, self.probes, self.salt), is_set)


def bit_places(key: Column, bits: int, probes: int, salt: int) -> Column:
    """The bits of a key, by double hashing."""
    start = F.pmod(F.xxhash64(F.lit(salt), key), F.lit(bits))
    step = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(bits - 1)) + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(probes - 1)), lambda i: F.pmod(start + i * step, F.lit(bits).cast("long"))
    )


def build_level(keys: DataFrame, count: int, error: float, salt: int) -> BloomLevel:
    """Filter over the ``key`` column that wrongly accepts other keys at rate ``error``."""
    probes = max(1, math.ceil(-math.log2(error)))
    size = math.ceil(count * probes / math.log(2) / 8) + 1
    if size > _MAX_BYTES:
        raise ValueError(f"{count} keys need a filter of {size} bytes; split the rule list")
    bytes_set = (
        keys.select(F.explode(bit_places(F.col("key"), 8 * size, probes, salt)).alias("place"))
        .groupBy((F.col("place") / 8).cast("long").alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(pmod(place, 8) as int))")).alias("value"))
    )
    row = (
        keys.sparkSession.range(size).join(bytes_set, F.col("id") == F.col("byte"), "left")
        .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("value", F.lit(0)).alias("value")))).alias("all"))
        .select(F.unhex(F.array_join(F.transform("all", lambda b: F.lpad(F.hex(b["value"]), 2, "0")), "")))
    ).first()
    return BloomLevel(bytes(row[0]), probes, salt)


def cascade_contains(levels: list[BloomLevel], key: Column) -> Column:
    """Exact membership for every key of the universe the cascade was built on."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in range(len(levels) - 1, -1, -1):
        # Rejected by the filter of listed keys: not listed; by one of the others': listed.
        answer = F.when(levels[number].accepts(key), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> list[BloomLevel]:
    """Levels that tell the ``key`` values of ``listed`` from all others of ``universe``.

    The first level's error rate is set so that its wrongly accepted keys
    number about as many as the listed ones; ``universe_size`` may be a rough
    upper estimate.  The universe is scanned once.
    """
    inside = stage(listed.select("key").distinct(), "listed-keys")
    count = inside.count()
    if count == 0:
        return []
    error = min(0.5, count / (math.sqrt(2) * max(universe_size, 1)))
    levels = [build_level(inside, count, error, 0)]
    accepted = stage(
        universe.where(levels[0].accepts(F.col("key"))).select("key").distinct().join(inside, "key", "left_anti"),
        "false-positives",
    )
    encoded, other = accepted, inside
    while (count := encoded.count()) > 0:
        level = build_level(encoded, count, 1 / 16, len(levels))
        levels.append(level)
        encoded, other = other.where(level.accepts(F.col("key"))), encoded
    return levels


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rule keys a URL could match: host endings joined with path starts."""
    return F.array(*[
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)) for labels, length in shapes
    ])


def read_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(host, path, verdict)`` as a table, hosts lower-cased."""
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return table.select(F.translate("host", _UPPER, _UPPER.lower()).alias("host"), "path", "verdict")


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Return ``(id, host, path, rule, verdict)``, one row per input row.

    The longest rule that fits decides, and of two rules with the same host
    and path a blocking one; ``rule`` is its host and path.  URLs that no rule
    fits get ``otherwise`` and a null rule.  Null URLs and those without
    ``://`` have an empty host and path.
    """
    keyed = rules.select("host", "path", "verdict", F.concat("host", "path").alias("key"))
    shapes = [
        (row["labels"], row["length"])
        for row in keyed.select(
            F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length")
        ).distinct().collect()
    ]
    host, path = url_parts(F.col(url_col))
    # Built from an array so that the parts are worked out once per row.
    parted = pages.select(F.col(id_col).alias("id"), F.array(F.struct(host.alias("host"), path.alias("path"))).alias("url"))
    parted = parted.select("id", F.inline("url"))
    if not shapes:
        return parted.select(
            F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"),
            F.lit(otherwise).alias("verdict"),
        )
    candidates = candidate_keys(F.col("host"), F.col("path"), shapes)
    universe = parted.select(F.explode(candidates).alias("key"))
    listed = build_cascade(keyed, universe, pages.count() * len(shapes))
    blocking = keyed.where("verdict = 'block'")
    blocked = build_cascade(blocking, keyed, keyed.count())
    fitting = F.filter(candidates, lambda key: cascade_contains(listed, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))
    ruled = parted.select("id", "host", "path", F.array(longest["key"]).alias("rule")).select(
        "id", "host", "path", F.explode("rule").alias("rule")
    )
    verdict = F.when(F.col("rule").isNull(), F.lit(otherwise)).when(
        cascade_contains(blocked, F.col("rule")), F.lit("block")
    ).otherwise(F.lit("allow"))
    return ruled.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
