"""Filter web addresses by pattern rules that are looked up by their rarest token."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.session import ship_package


class Rule(NamedTuple):
    """A pattern, and ``allow`` or ``block``.

    In a pattern, ``||`` at the start stands for the start of the host or
    of one of its labels, ``*`` for any characters and ``^`` for a separator or the
    end.  The rest is literal.  It is matched against host, path
    and what follows, without the scheme.
    """

    pattern: str
    verdict: str


# Words in addresses of pages that sell or deceive; whole tokens only.
UNWANTED = [Rule(f"^{word}^", "block") for word in ("spam", "casino", "poker", "viagra", "pills", "xxx", "porn", "warez", "torrent", "malware", "phishing")]

_TOKEN = re.compile(r"[a-z0-9]+")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all subdomains and a path's beginning, written like ``example.org/en/``."""
    return Rule(f"||{site}", verdict)


def expression(pattern: str) -> str:
    """The regular expression of a rule's pattern."""
    anchored = pattern.startswith("||")
    signs = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|^|$)"}
    return (r"^(?:[^/?#]*\.)?" if anchored else "") + "".join(signs.get(c, re.escape(c)) for c in pattern[2 * anchored :])


def literal_tokens(pattern: str) -> set[str]:
    """Tokens that every address that fits the pattern holds whole: those with a border on both sides."""
    anchored = pattern.startswith("||")
    text = pattern[2 * anchored :].lower()
    found = set()
    for m in _TOKEN.finditer(text):
        left = anchored if m.start() == 0 else text[m.start() - 1] != "*"
        if left and m.end() < len(text) and text[m.end()] != "*":
            found.add(m[0])
    return found


def _address_parts(url: str) -> list:
    """Host in lower case, path, and all after the scheme, as columns; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower())
    return [host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"), F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1).alias("rest")]


def token_frequencies(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many addresses (``host``, ``rest``) each of the rules' tokens occurs."""
    whole = F.translate(F.concat("host", "rest"), _CAPITALS, _CAPITALS.lower())
    found = addresses.select(F.explode(F.array_distinct(F.split(whole, "[^a-z0-9]+"))).alias("token"))
    wanted = addresses.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    return {r["token"]: r["n"] for r in found.join(F.broadcast(wanted), "token").groupBy("token").agg(F.count("*").alias("n")).collect()}


class RuleIndex:
    """Rules by their rarest token; those without a whole token are tried on every address."""

    def __init__(self, rules: Iterable[Rule], frequencies: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always: list = []
        for rule in rules:
            tokens = sorted(literal_tokens(rule.pattern), key=lambda t: (frequencies.get(t, 0), t))
            entry = (rule, re.compile(expression(rule.pattern), re.DOTALL))
            (self.by_token[tokens[0]] if tokens else self.always).append(entry)

    def fitting(self, address: str) -> list[Rule]:
        """All rules that fit; only those that share a token with the address run."""
        tokens = set(_TOKEN.findall(address.lower()))
        candidates = [*self.always, *(e for t in tokens if t in self.by_token for e in self.by_token[t])]
        return [rule for rule, compiled in candidates if compiled.search(address)]


def _judge(sites: list[Rule], patterns: list[Rule], frequencies: dict[str, int]) -> Callable:
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site_index, pattern_index = RuleIndex(sites, frequencies), RuleIndex(patterns, frequencies)
        for batch in batches:
            rules, verdicts = [], []
            for host, rest in zip(batch["host"].to_pylist(), batch["rest"].to_pylist(), strict=True):
                best = max(site_index.fitting(host + rest), key=lambda r: (len(r.pattern), r), default=None)
                rules.append(best.pattern.removeprefix("||") if best else None)
                if best is None:
                    fits = pattern_index.fitting(host + rest)
                    best = max(fits, key=lambda r: (r.verdict == "allow", r), default=Rule("", "allow"))
                verdicts.append(best.verdict)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return judge


def judge_urls(pages: DataFrame, sites: list[Rule], patterns: list[Rule] = UNWANTED) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting site rule decides and is named in ``rule``.  Without one,
    ``rule`` is null and the patterns decide: an address is blocked if one of them
    blocks it and none allows it.  A null url or one without ``://`` has an empty host
    and path and is allowed.  Repeated pages are judged each; an empty table gives no rows.
    """
    ship_package(pages.sparkSession)
    addresses = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("address")).select("page_id", *_address_parts("address"))
    tokens = {t for rule in [*sites, *patterns] for t in literal_tokens(rule.pattern)}
    frequencies = token_frequencies(addresses, tokens)
    schema = "page_id long, host string, path string, rule string, verdict string"
    return addresses.mapInArrow(_judge(sites, patterns, frequencies), schema)
