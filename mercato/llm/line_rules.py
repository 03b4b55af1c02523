"""Quality rules within documents, and rules on lines that many documents of a host share.

Lines are normalised (trimmed, lower case, digits as 0) and hashed. A line that more than ``LIMIT`` documents of a host hold is
boilerplate and is removed; a document that keeps too little is rejected. Copies of a text share all of their lines, so a host's
group of copies counts as one document. Texts that share at least ``COPIED`` of their word windows, as estimated from the smallest
window hashes of each, form a group, as do texts that such pairs connect. Pages that hold little but a shared menu look like copies
too. So a member counts as a copy only if the lines that are its own repeat words of the group's first text, as a changed line does;
a page with words of its own between shared lines is a document of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.graph import connected_components
from mercato.session import materialize

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
#: Documents of a host from which a shared line is boilerplate.
LIMIT = 10
#: Least share of their word windows that copies have in common.
COPIED = 0.8
#: Window hashes kept for each text; those of the first ``BUCKETS`` find possible copies.
SKETCH = 32
BUCKETS = 8
#: Least share of its words that a document must keep.
KEEP = 0.2
#: Least share of the words in a copy's own lines that the group's first text has too.
REPEATED = 0.5
#: Word hashes kept for each line, the smallest ones.
LINE_WORDS = 8
WINDOW = 5


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_facts(documents: DataFrame) -> DataFrame:
    """All rows with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and sketch; a null text has none.

    n_dup_lines counts the lines with a word that equal an earlier one. n_repeat_words counts the words in windows of ``WINDOW``
    words that occur twice or more, the first time included. sketch holds the smallest hashes of a text's windows; a text of
    at most ``WINDOW`` words is one window.
    """
    text = documents.withColumn("_text", F.coalesce("text", F.lit("")))
    words = F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.transform(F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    step = text.withColumns({"_words": F.transform(words, lambda w: F.xxhash64(w)), "_lines": lines})
    at = lambda i: F.get("_words", i)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[at(i + k) for k in range(WINDOW)]))
    step = step.withColumn("_windows", F.when(F.size("_words") > WINDOW, windows))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_pairs", F.when(repeats, pairs))
    other = lambda i: F.get("_pairs", i)["h"]
    places = F.filter(F.transform("_pairs", lambda p, i: F.when((other(i - 1) == p["h"]) | (other(i + 1) == p["h"]), p["i"])), lambda i: i.isNotNull())
    step = step.withColumn("_places", F.sort_array(places))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    return step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": _without("_text", SPACES).cast("long"),
        "n_symbols": (F.length("_text") - _without("_text", SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "sketch": F.slice(F.sort_array(F.array_distinct(F.coalesce("_windows", F.array(F.xxhash64("_words"))))), 1, SKETCH),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda s, c: s + c), F.lit(0)).cast("long"),
    }).drop("_text", "_words", "_lines", "_windows", "_pairs", "_places")


def normal_line(line: Column) -> Column:
    return F.translate(F.lower(F.trim(line)), "123456789", "000000000")


def _line_facts(line: Column) -> Column:
    words = F.filter(F.split(normal_line(line), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.sort_array(F.array_distinct(F.transform(words, lambda w: F.hash(w))))
    return F.struct(F.xxhash64(normal_line(line)).alias("line"), F.size(words).alias("words"), F.slice(hashes, 1, LINE_WORDS).alias("sample"))


def line_hashes(text: str = "text") -> Column:
    """Hash, number of words and smallest word hashes of each line with a word."""
    return F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), _line_facts)


def copied_texts(texts: DataFrame) -> DataFrame:
    """(node, component) of the texts (host, node, sketch) that have copies in their host; the component names the group.

    Texts with one of their smallest hashes in common form a bucket. Each is compared with two members that an order of the
    bucket's own picks, so the pairs grow with the number of texts.
    """
    bucket = F.explode(F.transform(F.slice("sketch", 1, BUCKETS), lambda h: F.xxhash64("host", h)))
    members = materialize(texts.select("node", bucket.alias("bucket")), "buckets")
    own = F.col("node").bitwiseXOR(F.col("bucket"))
    picked = members.groupBy("bucket").agg(F.min(own).alias("low"), F.max(own).alias("high")).where("low <> high")
    hub = F.explode(F.array(F.col("low").bitwiseXOR(F.col("bucket")), F.col("high").bitwiseXOR(F.col("bucket"))))
    pairs = members.join(picked, "bucket").select(F.col("node").alias("a"), hub.alias("b")).where("a <> b").distinct()
    side = lambda name: texts.select(F.col("node").alias(name), F.col("sketch").alias(f"s_{name}"))
    least = F.slice(F.sort_array(F.array_union("s_a", "s_b")), 1, F.greatest(F.size("s_a"), F.size("s_b")))
    least = F.when((F.size("s_a") < SKETCH) & (F.size("s_b") < SKETCH), F.array_union("s_a", "s_b")).otherwise(least)
    common = F.size(F.array_intersect(least, F.array_intersect("s_a", "s_b")))
    alike = pairs.join(side("a"), "a").join(side("b"), "b").where(common >= COPIED * F.size(least))
    return connected_components(materialize(alike.select("a", "b"), "copies"))


def _true_copies(grouped: DataFrame, texts: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows (node, component) of ``grouped`` whose own lines, those not in ``shared`` (node, line), repeat the group's first text.

    Each text is compared with one other, so the work grows with the number of texts and a group's size changes no verdict.
    """
    lines = texts.join(grouped, "node").select("node", F.explode("lines").alias("l")).select("node", "l.line", "l.sample")
    own = lines.join(shared.select("node", "line"), ["node", "line"], "left_anti")
    own = own.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("sample"))).alias("own"))
    first = texts.join(grouped.select(F.col("component").alias("node")).distinct(), "node", "left_semi")
    first = first.select(F.col("node").alias("component"), F.array_distinct(F.flatten("lines.sample")).alias("first"))
    repeated = F.size(F.array_intersect("own", "first")) >= REPEATED * F.size("own")
    return (grouped.join(own, "node", "left").join(first, "component")
            .where(F.col("own").isNull() | repeated).select("node", "component"))


def _boilerplate(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """(host, line) of the lines that more than ``LIMIT`` documents of a host hold, each group of copies counted once."""
    held = lines.select("host", "line", "node").distinct()
    often = lambda rows: rows.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LIMIT).select("host", "line")
    held = materialize(held, "lines")
    held = materialize(held.join(often(held), ["host", "line"]), "shared-lines")
    concerned = materialize(texts.join(held.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "texts")
    copies = _true_copies(copied_texts(concerned), concerned, held)
    grouped = held.join(copies, "node", "left").select("host", "line", F.coalesce("component", "node").alias("group"))
    return often(grouped.distinct())


def _text_key(host: str) -> Column:
    """Names a text within its host."""
    return F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("")), F.coalesce("text", F.lit("")))


def _judged(documents: DataFrame, host: str) -> DataFrame:
    """Facts, verdict, text key and boilerplate lines (null if none) of every row."""
    facts = text_facts(documents.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), _text_key(host).alias("key")))
    facts = facts.withColumn("lines", line_hashes()).drop("text").withColumn("row", F.monotonically_increasing_id())
    facts = facts.withColumn("node", F.xxhash64("host", "sketch"))
    facts = materialize(facts, "facts")
    lines = facts.select("row", "host", "node", F.explode("lines").alias("l")).select("row", "host", "node", "l.line", "l.words")
    common = materialize(_boilerplate(lines, facts.select("host", "node", "sketch", "lines")), "boilerplate")
    lost = lines.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (facts.drop("lines", "sketch").join(lost, "row", "left")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.col("boilerplate_words") >= KEEP * F.col("n_words"))))


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """Facts and verdict per row: doc_id, the columns of ``text_facts``, base_failed, boilerplate_words and kept.

    base_failed marks fewer than 10 words or more than 20 % of them in repeated windows. kept is false for those,
    and for documents that boilerplate lines leave less than ``KEEP`` of their words. Rows without a host share one.
    """
    return _judged(documents, host).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "boilerplate_words", "base_failed", "kept")


def clean_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, their texts without boilerplate lines; other columns stay."""
    kept = _judged(documents, host).where("kept").select(F.col("key").alias("_key"), F.col("boilerplate").alias("_boilerplate")).dropDuplicates(["_key"])
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_boilerplate", F.xxhash64(normal_line(line))))
    return (documents.withColumn("_key", _text_key(host)).join(kept, "_key")
            .withColumn("text", F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
            .select(*documents.columns))
