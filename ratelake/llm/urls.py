"""URL filtering by host and path rules, falling back to a weighted term blocklist."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICT_SCHEMA = (
    "rule string, verdict string, strict_terms array<string>, soft_terms array<string>, "
    "soft_weight double, n_hits long"
)


class UrlRule(NamedTuple):
    """An `allow` or `block` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or at least `min_soft_terms` distinct soft terms
    with a total weight of at least `min_soft_weight`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Terms that indicate adult, gambling, pharma and spam sites. Soft terms also have benign uses.
DEFAULT_TERM_BLOCKLIST = TermBlocklist(
    strict=(
        "camgirls",
        "casino",
        "cialis",
        "hentai",
        "porn",
        "porno",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        **dict.fromkeys(
            ("adult", "bets", "betting", "escort", "jackpot", "nude"), 0.75
        ),
        **dict.fromkeys(("payday", "pills", "poker", "sex", "slots", "spam"), 0.75),
        **dict.fromkeys(
            ("ads", "bet", "bonus", "crack", "dating", "loans", "track"), 0.5
        ),
        **dict.fromkeys(("cheap", "farm", "free", "hot", "pharmacy", "win"), 0.25),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the matched terms for each row.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path follows it up to `?` or `#`. The longest matching rule applies, with ties going to the
    longer host and then to `block`. If no rule matches, `vocabulary` determines the verdict. A
    single Aho-Corasick pass finds its terms in the full percent-decoded, lowercased URL. A match
    counts only if it is not adjacent to a letter, so `essex` is not flagged.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Long URLs are
    not truncated. Duplicate rows and null ids are preserved, and other columns are ignored.
    Rules and terms are sent to executors in the task closure.
    """
    url = F.make_valid_utf8(F.coalesce(F.col(url_col), F.lit("")))
    df = pages.select(
        F.col(id_col).alias("page_id"),
        url.alias("url"),
        F.translate(
            F.regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER, _UPPER.lower()
        ).alias("host"),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
    )
    classifier = _UrlClassifier(rules, vocabulary)
    return map_rows(
        df,
        classifier,
        ["url", "host", "path"],
        _VERDICT_SCHEMA,
        keep=["page_id", "host", "path"],
    )


class _UrlClassifier:
    def __init__(self, rules: Sequence[UrlRule], vocabulary: TermBlocklist):
        self._rules: dict[str, list[UrlRule]] = {}
        for rule in rules:
            if rule.verdict not in ("allow", "block") or not rule.host:
                raise ValueError(
                    f"A rule needs a host and the verdict allow or block: {rule}"
                )
            self._rules.setdefault(rule.host.lower(), []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )
        self._vocabulary = vocabulary
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in {*self._strict, *self._soft}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, url: str, host: str, path: str) -> tuple:
        hits = self._hits(unquote(url).lower())
        strict = sorted(self._strict & {*hits})
        soft = sorted({*hits} - self._strict)
        weight = float(sum(self._soft[term] for term in soft))
        vocabulary = self._vocabulary
        is_flagged = (
            len(soft) >= vocabulary.min_soft_terms
            and weight >= vocabulary.min_soft_weight
        )
        rule = self._longest_rule(host, path)
        verdict = rule.verdict if rule else "block" if strict or is_flagged else "allow"
        return rule and rule.host + rule.path, verdict, strict, soft, weight, len(hits)

    def _hits(self, url: str) -> list[str]:
        padded = f" {url} "
        return [
            term
            for end, term in (
                self._automaton.iter(padded) if len(self._automaton) else ()
            )
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        ]

    def _longest_rule(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        rules = (rule for domain in domains for rule in self._rules.get(domain, ()))
        matching = (rule for rule in rules if path.startswith(rule.path))
        return max(
            matching,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            default=None,
        )
