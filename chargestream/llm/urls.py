"""Block and allow lists for web pages, applied across redirects and canonical links.

A page that no rule names may still be another address of a page that one
does.  Redirects and canonical links are the edges of a graph of addresses;
its connected components hold the addresses of one page, and a decision on one
member holds for the members without a rule.  An explicit allow goes before a
block: a page's own rule is never overruled, and a component with an allowed
member is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.operators.graph import connected_components
from chargestream.sources import read_table

#: Rule and verdict.  A rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    parts = F.split(path, "/")
    ends_in_folder = F.when(F.element_at(parts, -1).isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))  # the empty part before the first "/" stays
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    kept = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.slice(parts, 1, 1), step)
    return F.when(path.contains("/."), F.concat(F.array_join(kept, "/"), ends_in_folder)).otherwise(path)


def address_of(url: Column) -> Column:
    """An address without scheme, dot segments and fragment, or NULL where there is none."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), _without_dots(path_of(url)), query))


def resolved(to: Column, base: Column) -> Column:
    """The whole url that ``to`` means on a page at ``base`` (RFC 3986); NULL for schemes without a host, such as ``mailto:``."""
    scheme = F.regexp_extract(base, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(base))
    folder = F.concat(F.regexp_extract(path_of(base), r"(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(to.startswith("//"), F.concat(scheme, F.lit(":"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?"), F.concat(site, path_of(base), to))
        .when(to.startswith("#"), base)
        .otherwise(F.concat(site, folder, to))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``src, dst``: addresses joined by a canonical link or a page's own redirect.

    Relative targets start from the page's ``<base>``, or else from its url.
    """
    tag = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    base = F.regexp_extract(html, r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    targets = F.array(
        F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    found = pages.where(F.col(url).contains("://")).select(F.col(url).alias("url"), base.alias("base"), F.explode(targets).alias("to"))
    found = found.where(F.col("to") != "")
    start = F.when(F.col("base") != "", resolved(F.col("base"), F.col("url")))
    found = found.withColumn("start", F.coalesce(start, "url"))
    links = found.select(address_of(F.col("url")).alias("src"), address_of(resolved(F.col("to"), F.col("start"))).alias("dst"))
    return links.where(F.col("src") != F.col("dst"))


def longest_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for each distinct place that a rule fits; the longest rule wins.

    Of equally long rules, the one with the longer host wins, then an allow.
    """
    parts = rules.select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("on"), F.expr("substring(rule, instr(rule, '/'))").alias("under")
    )
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = places.select("host", "path").distinct().withColumn("on", F.explode(ends)).join(parts, "on")
    rank = F.struct(F.length("rule").alias("n"), F.length("on").alias("h"), (F.col("verdict") == "allow").alias("a"), "rule", "verdict")
    best = fits.where(F.expr("startswith(path, under)")).groupBy("host", "path").agg(F.max(rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; columns of these names are replaced.

    ``rules``: ``rule, verdict``.  ``links``: two columns of addresses as
    ``address_of`` gives them, from pages or from a crawler's redirect log.
    A page without an address, rule or judged alias is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host_of(F.col(url)), "path": path_of(F.col(url)), "_node": address_of(F.col(url))}
    )
    groups = connected_components(links)
    as_url = F.concat(F.lit("x://"), "node")
    members = groups.withColumns({"host": host_of(as_url), "path": path_of(as_url)})
    ruled = longest_rule(pages.select("host", "path").union(members.select("host", "path")), rules)
    shared = (
        members.join(ruled, ["host", "path"])
        .groupBy("component")
        .agg(F.min("verdict").alias("_shared"))  # "allow" sorts before "block"
        .join(groups, "component")
        .select(F.col("node").alias("_node"), "_shared")
    )
    judged = pages.join(ruled, ["host", "path"], "left").join(shared, "_node", "left")
    return judged.withColumn("verdict", F.coalesce("verdict", "_shared", F.lit("allow"))).drop("_node", "_shared")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page, with the rule that fits its url."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    judged = judge(pages.select("page_id", "url"), rules, page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
