"""Allow and block lists for URLs, of any length, in built-in functions only.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` starts ``com.example.www.``.
One range join finds the rules' hosts above each address, and a second the rules' paths below those hosts.
Neither the pages nor the rules are broadcast, and no page meets a rule that does not fit it.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caselake.functions.expressions import literal, named_columns
from caselake.llm.prefix_join import join_prefixes
from caselake.operators.skew import lookup_join
from caselake.storage.scratch import materialize, workspace

RULE_SCHEMA = "host string, path string, verdict string"
# After the first "://": the host up to "/", "?" or "#", then the path up to "?" or "#".
_URL_PARTS = literal(r"://([^/?#]*)([^?#]*)")


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _host_key(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"


def split_urls(pages: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host``, with A-Z lower-cased, and ``path``. Both are empty for null or without ``://``."""
    host, path = (
        f"coalesce(regexp_extract(make_valid_utf8(url), {_URL_PARTS}, {part}), '')"
        for part in (1, 2)
    )
    return pages.withColumns({"host": expr(_ascii_lower(host)), "path": expr(path)})


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (as in ``example.com/de/``) and its ``verdict`` to every page.

    A rule fits its host and all subdomains, if the page's path starts with its own. The longest fitting rule wins;
    of equally long ones, that with the longer host, and then ``block``. Where none fits, ``rule`` is null and the
    verdict is ``default``. Repeated pages are each judged. Other columns stay, unless they have one of these names.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A null path fits every path, rules with
            a null host or verdict are ignored, and repeats count once.
    """
    addressed = split_urls(pages.drop("rule", "verdict"))
    deciding = _match_rules(addressed.select("host", "path").distinct(), rules)
    judged = lookup_join(addressed, deciding, ["host", "path"])
    verdict = f"coalesce(verdict, {literal(default)}) AS verdict"
    return judged.selectExpr(
        "* EXCEPT (host, path, rule, verdict)", "host", "path", "rule", verdict
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule`` and ``verdict`` for each distinct ``host`` and ``path`` that some rule fits."""
    rules = rules.filter("host NOT LIKE '%/%' AND verdict IS NOT NULL").select(
        *named_columns(
            host_key=_host_key(_ascii_lower("host")),
            path="coalesce(path, '')",
            verdict="verdict",
        )
    )
    with workspace(addresses.sparkSession) as store:
        by_host = store(addresses.withColumn("key", expr(_host_key("host"))))
        under_hosts = join_prefixes(
            by_host, rules.selectExpr("host_key AS prefix", "'' AS tag"), store
        )
        by_path = under_hosts.select(
            "host",
            "path",
            *named_columns(
                rule_host="right(host, length(prefix) - 1)",
                key="concat(prefix, '/', path)",
            ),
        )
        rule_keys = rules.selectExpr(
            "concat(host_key, '/', path) AS prefix", "verdict AS tag"
        )
        fitting = join_prefixes(store(by_path), rule_keys, store)
        fitting = fitting.withColumn(
            "rule", expr("concat(rule_host, substring(prefix, length(rule_host) + 3))")
        )
        best = "max(struct(length(rule), length(rule_host), tag AS verdict, rule))"
        winners = fitting.groupBy("host", "path").agg(*named_columns(best=best))
        return materialize(
            winners.select("host", "path", "best.rule", "best.verdict"), "url-rules"
        )
