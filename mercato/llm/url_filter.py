"""URL filtering by kept rules and by rules mined from labels.

Rules kept by hand decide first. For all other urls, frequent-pattern mining finds combinations of host and
path words that mostly occur in urls labelled as blocked. Rules with enough support and confidence are
indexed by one of their words, so a url is compared only with the rules that hold one of its words.
"""

from __future__ import annotations

import string
from html.entities import name2codepoint
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

BLOCKED, ALLOWED = "=blocked", "=allowed"
#: Characters of a page's title and a document's opening that are compared.
TITLE = 60
#: Words of one url that mining combines with each other; this bounds the combinations. A url's further words form further groups.
GROUP_WORDS = 12


def url_host(url: str = "url") -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty for null urls and those without ``://``."""
    found = F.regexp_extract(_rest(url), r"\A[^/?#]*", 0)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """Path up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.regexp_extract(_rest(url), r"\A[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def url_words(host: str = "host", path: str = "path") -> Column:
    """Distinct words of host and path, marked by where they stand; numbers are left out."""
    of = lambda text, mark: F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}")), lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(of(host, "host:"), of(path, "path:")))


def kept_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null.

    A rule (``allow`` or ``block``, ``host/path``) fits its host and all subdomains if the url's path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        inside = (F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name))
        fits = F.when(inside & F.startswith(F.col(path), F.lit(slash + rest)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_urls: int = 5, min_confidence: float = 0.8) -> DataFrame:
    """Word combinations (words, confidence, support) that predict blocking, from distinct urls (url, blocked).

    A rule needs the given share of the urls and at least ``min_urls``. A url with both labels counts as blocked. Fewer urls than that give no rules.
    All words of a url are mined, but for those in too few blocked urls to be in any rule. Of more than ``GROUP_WORDS`` that are left, the most common
    ones are combined with each other, then the next, so a url counts at most once for each combination.
    """
    distinct = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").alias("blocked"))
    parts = distinct.select(F.monotonically_increasing_id().alias("id"), "blocked", url_host().alias("host"), url_path().alias("path"))
    urls = materialize(parts.select("id", "blocked", url_words().alias("words")), "urls")
    count = urls.count()
    least = max(ceil(min_support * count), min_urls)
    words = urls.select("id", "blocked", F.explode("words").alias("word"))
    common = words.groupBy("word").agg(F.count_if("blocked").alias("n")).where(F.col("n") >= least)
    ordered = words.join(common, "word").groupBy("id", "blocked").agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False)["word"].alias("words"))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(GROUP_WORDS))
    groups = ordered.select("blocked", F.explode(F.transform(starts, lambda at: F.slice("words", at, GROUP_WORDS))).alias("words"))
    items = materialize(groups.select(F.concat("words", F.array(F.when(F.col("blocked"), BLOCKED).otherwise(ALLOWED))).alias("items")), "items")
    size = items.count()
    if size < least:
        return items.select(F.col("items").alias("words"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support")).limit(0)
    # Half a url less than the least number, so that rounding can't ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / size, minConfidence=min_confidence).fit(items).associationRules
    return found.where(F.col("consequent")[0] == BLOCKED).select(F.col("antecedent").alias("words"), "confidence", (F.col("support") * size / count).alias("support"))


def filter_urls(pages: DataFrame, kept: list[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` with host, path, rule and verdict, which replace columns of those names.

    ``rule`` names the kept rule that decides, else it is null. Other urls are blocked if a mined rule's words all
    occur in them, and allowed if not, as are null urls.
    """
    own = ["host", "path", "rule", "verdict"]
    split = pages.drop(*own).withColumns({"host": url_host(), "path": url_path()}).withColumn("_kept", kept_rule(kept))
    index = materialize(mined.select("words", F.array_min("words").alias("word")), "rules")
    words = split.where("_kept IS NULL AND host <> ''").select("url").distinct().withColumns({"host": url_host(), "path": url_path()}).withColumn("all", url_words())
    blocked = (words.select("url", "all", F.explode("all").alias("word")).join(index, "word")
               .where(F.size(F.array_except("words", "all")) == 0).select("url").distinct().withColumn("_mined", F.lit(True)))
    verdict = F.coalesce(F.col("_kept.verdict"), F.when(F.col("_mined"), "block").otherwise("allow"))
    return (split.join(blocked, "url", "left").withColumns({"rule": F.col("_kept.rule"), "verdict": verdict})
            .select(*pages.drop(*own).columns, *own))


def unescaped(text: Column) -> Column:
    """Text with its HTML entities, named or numeric, as characters; unknown ones stay."""
    names = F.create_map(*[F.lit(x) for name, code in ({"apos": 39} | name2codepoint).items() for x in (name, chr(code))])

    def read(part: Column) -> Column:
        entity = F.regexp_extract(part, r"\A(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        digits = F.regexp_extract(entity, r"\A#[xX]?(.+)", 1)
        code = F.when(entity.rlike(r"\A#[xX]"), F.conv(digits, 16, 10)).when(F.startswith(entity, F.lit("#")), digits).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.try_element_at(names, entity))
        return F.coalesce(F.concat(character, F.substring(part, F.length(entity) + 2, F.length(part))), F.concat(F.lit("&"), part))

    return F.array_join(F.transform(F.split(text, "&"), lambda part, i: F.when(i == 0, part).otherwise(read(part))), "")


def _title(html: Column) -> Column:
    """The first ``TITLE`` characters of a title in HTML, as plain text; an entity that the cut splits is left out."""
    cut = F.substring(html, 1, TITLE)
    return F.trim(unescaped(F.when(F.length(cut) == TITLE, F.regexp_replace(cut, "&[#A-Za-z0-9]*$", "")).otherwise(cut)))


def pages_like_documents(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels (url, blocked) for pages whose title is the first line with text of a labelled document.

    A toxic or poor document blocks the url. Lines and titles are compared over ``TITLE`` characters. Sites cut long titles
    before or after they write them as HTML, so a line has both forms.
    """
    bad = labels.groupBy("doc_id").agg(F.max((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("blocked"))
    line = F.regexp_extract("text", rf"\A\s*+([^\r\n]{{1,{TITLE}}})", 1)
    lines = documents.select("doc_id", line.alias("line")).where("line <> ''").join(bad, "doc_id").groupBy("line").agg(F.max("blocked").alias("blocked"))
    html = F.col("line")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        html = F.replace(html, F.lit(character), F.lit(entity))
    openings = lines.select("blocked", F.explode(F.array_distinct(F.array(F.trim("line"), _title(html)))).alias("title")).groupBy("title").agg(F.max("blocked").alias("blocked"))
    titled = pages.select("url", _title(F.regexp_extract("html", r"<title>([^<]*)", 1)).alias("title")).where("title <> ''").distinct()
    return titled.join(openings, "title").select("url", "blocked")
