"""Personal data and secrets in texts: fixed formats, and further spans that boosted trees select.

E-mail addresses, IP addresses, payment cards and phone numbers have formats and checks of their own, and are always spans.
Other identifiers and keys have none. Loose patterns propose words that hold a digit, values that are assigned to a name, and numbers in
groups; their proposals may overlap. Numbers that their format, check digits or the words before them show to be a person's are always
spans. Gradient-boosted trees judge each other proposal by its characters and by the characters around it. They
learn from proposals whose kind is plain: known key prefixes, values of credential names and personal numbers against other numbers,
versions and matches that fail a format's check. The threshold is the lowest score with enough precision on proposals not trained on.

Only matches leave the scan of the texts, each with the length of the text before it, so positions are running sums.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

KINDS = ["email", "ip", "card", "phone"]
#: Possessive forms that match the same text as their greedy ones, but in linear time and without recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "word": r"(?<![^\s\"'=:,;()<>])(?=[^\s\"'=:,;()<>0-9]{0,64}[0-9])[^\s\"'=:,;()<>]{6,}+",
    "value": r"(?<==|:)\x20?[\"']?[^\s\"'=:,;()<>]{6,}+[\"']?",
    "number": r"(?<![0-9A-Za-z])(?:[A-Z]{2}[0-9]{2}\x20?[0-9A-Z]{4}(?:\x20?[0-9][0-9A-Z]{3}){1,6}+(?:\x20?[0-9]{1,3})?+(?![0-9A-Za-z])"
              r"|\([0-9]{2,5}\)\x20?[0-9]++(?:[\x20.-][0-9]++)*+|[0-9]++(?:[\x20-][0-9]++)++)",
}
#: Words before a number that is a person's.
PERSONAL = (r"(?i)(?<![a-z])(?:(?:tele|cell)?phone|tel|mobile|cell|fax|call|ssn|social\x20security|account|acct|a/c|iban|passport)"
            r"(?:\x20?(?:no|number|nr|is|at|id))*[\x20.:=#\"'(]*$")
#: Formats of social security and telephone numbers, and of international bank accounts.
SOCIAL = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"
TELEPHONE = r"^(?:\([2-9][0-9]{2}\)\x20?[0-9]{3}[\x20.-]|[2-9][0-9]{2}-[0-9]{3}-|[2-9][0-9]{2}\.[0-9]{3}\.)[0-9]{4}$"
ACCOUNT = r"^[A-Z]{2}[0-9]{2}[0-9A-Z\x20]{11,}$"
CREDENTIAL = r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key)\x20?[=:]?\x20?[\"']?$"
KEY_PREFIX = r"^(?:AKIA|ASIA|ghp_|xox[abp]-|sk_live_)"
AROUND = 24
#: In training, all different values of one label together weigh at most this much, so that many plain numbers don't outweigh few secrets.
LABEL_WEIGHT = 10_000
#: About as many values are put in order by one task.
ORDERED = 20_000
PRECISION = 0.98


def _digits(value: str = "value") -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the doubled digits' sum ends in 0."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def _account_checks() -> Column:
    """Whether an international account number leaves 1 when divided by 97, its first four characters last and letters as 10 to 35."""
    plain = F.replace("value", F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))
    number = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda s, c: F.when(c == "", s).otherwise((s * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)) == 1


def _personal_number() -> Column:
    """Whether format, check digits or the words before show that a number is a person's."""
    named = F.col("value").rlike(r"^[0-9(][0-9()\x20./-]+$") & F.length(_digits()).between(7, 20) & F.col("before").rlike(PERSONAL)
    return F.when(F.col("value").rlike(ACCOUNT), _account_checks()).otherwise(F.col("value").rlike(SOCIAL) | F.col("value").rlike(TELEPHONE) | named)


def _sound() -> Column:
    """Whether a match of a fixed format passes its check."""
    count = F.length(_digits())
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.forall(F.split("value", r"\."), lambda part: part.cast("double") <= 255))
            .when(F.col("kind") == "card", F.when(count.between(14, 19), _luhn(_digits())).otherwise(False))
            .when(F.col("kind") == "phone", count.between(10, 15)).otherwise(False))


def _with_surroundings(kind: str) -> Column:
    """The matches ``f_kind`` as structs with the length of the gap before each and the characters around it."""
    gaps = f"g_{kind}"
    parts = F.transform(f"f_{kind}", lambda value, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), value.alias("value"),
        F.right(F.get(gaps, i), F.lit(AROUND)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AROUND)).alias("after")))
    return F.coalesce(parts, F.array().cast("array<struct<kind:string,i:int,gap:int,value:string,before:string,after:string>>"))


def _matches(documents: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, end, value, before, after) of every match; a row without one has a null kind."""
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    numbers = F.col("text").rlike("[0-9]")
    needed = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")), "value": F.col("text").rlike("[=:]")}
    for kind, pattern in PATTERNS.items():
        found = F.when(needed.get(kind, numbers), F.regexp_extract_all("text", F.lit(pattern), 0))
        text = text.withColumn(f"f_{kind}", found)
        text = text.withColumn(f"g_{kind}", F.when(F.size(f"f_{kind}") > 0, F.split("text", pattern, -1)))
    parts = [_with_surroundings(kind) for kind in PATTERNS]
    rows = materialize(text.select("row", "doc_id", F.explode_outer(F.concat(*parts)).alias("m")).select("row", "doc_id", "m.*"), "matches")
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("i"))
    found = rows.withColumn("end", upto).withColumn("start", upto - F.length("value"))
    # A proposed value's quotes and blanks are not part of it.
    lead = F.when(F.col("kind") == "value", F.length("value") - F.length(F.regexp_replace("value", "^[\\x20\"']+", ""))).otherwise(0)
    trail = F.when(F.col("kind") == "value", F.length("value") - F.length(F.regexp_replace("value", "[\"']+$", ""))).otherwise(
        F.when(F.col("kind") == "word", F.length("value") - F.length(F.regexp_replace("value", "[.!?]+$", ""))).otherwise(0))
    found = found.withColumns({"lead": lead, "trail": trail})
    inner = F.substring(F.col("value"), F.col("lead") + 1, F.length("value") - F.col("lead") - F.col("trail"))
    return found.select("row", "doc_id", "kind", (F.col("start") + F.col("lead")).alias("start"), (F.col("end") - F.col("trail")).alias("end"), inner.alias("value"),
                        F.concat("before", F.substring(F.col("value"), F.lit(1), F.col("lead"))).alias("before"), "after")


def _features(proposals: DataFrame) -> tuple[DataFrame, list[str]]:
    """Shape of the proposed characters and of what stands around them. Names and prefixes that give labels are no features."""
    size = F.greatest(F.length("value"), F.lit(1))
    share = lambda characters: (F.length("value") - F.length(F.regexp_replace("value", characters, ""))) / size
    columns = {
        "x_size": F.least(size, F.lit(100)).cast("double"), "x_digits": share("[0-9]"), "x_upper": share("[A-Z]"), "x_lower": share("[a-z]"),
        "x_hex": share("[0-9a-f]"), "x_marks": share("[^0-9A-Za-z]"), "x_distinct": F.size(F.array_distinct(F.split("value", ""))) / size,
        "x_changes": F.size(F.split("value", "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])")) / size,
        "x_assigned": F.col("before").rlike("[=:]\\x20?[\"']?$").cast("double"), "x_quoted": F.col("before").rlike("[\"']$").cast("double"),
    }
    return proposals.withColumns(columns), list(columns)


def _examples(labelled: DataFrame) -> DataFrame:
    """(label, features, weight, test) of all different values of each label. About every fourth is for the test."""
    near = F.xxhash64("before", "after")
    values = materialize(labelled.groupBy("value", "label").agg(F.min_by("features", near).alias("features")), "values")
    counts = {r["label"]: r["count"] for r in values.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for label, count in counts.items():
        weight = F.when(F.col("label") == label, min(1.0, LABEL_WEIGHT / count)).otherwise(weight)
    group = F.pmod(F.xxhash64("value"), F.lit(sum(counts.values()) // ORDERED + 1))
    place = F.row_number().over(Window.partitionBy("label", group).orderBy(F.xxhash64("value"), "value"))
    return materialize(values.select("label", "features", weight.alias("weight"), (place % 4 == 0).alias("test")), "examples")


def _select(proposals: DataFrame) -> DataFrame:
    """The proposals (row, start, end) that the trees accept; of overlapping ones the best."""
    rows, names = _features(proposals)
    secret = F.col("before").rlike(CREDENTIAL) | F.col("value").rlike(KEY_PREFIX)
    # Long numbers in groups may be a person's or not, dates and thousands aside; they are no examples.
    unknown = (F.col("value").rlike(r"^[0-9(][0-9()\x20.]*[\x20)-][0-9()\x20.-]*$") & (F.length(_digits()) >= 7) & (F.length(_digits()) < 14)
               & ~F.col("value").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{1,3}(?:\x20[0-9]{3})+$"))
    plain = F.col("value").rlike(r"^[0-9.,/%\x20()-]+$") | F.col("value").rlike(r"^[vV]?[0-9]+(\.[0-9]+)+$") | (F.col("value").rlike("^[^0-9]+$") & ~secret)
    rows = rows.withColumn("personal", _personal_number())
    label = F.when(F.col("personal") | (secret & F.col("value").rlike("[0-9]")), 1.0).when(unknown, None).when(F.col("sound").isNotNull() | plain, 0.0)
    rows = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(rows.withColumn("label", label)), "proposals")
    examples = _examples(rows.where("label IS NOT NULL"))
    known = {r["label"] for r in examples.where("NOT test").select("label").distinct().collect()}
    free = rows.where("sound IS NULL")
    # The longest personal number at a place goes before all scores.
    sure = free.where("personal").withColumn("score", 1.0 + F.col("end") - F.col("start"))
    if len(known) < 2:
        return _best(sure)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=5, weightCol="weight").fit(examples.where("NOT test"))
    score = vector_to_array("probability")[1]
    tested = model.transform(examples.where("test")).select(F.round(score, 2).alias("score"), "label").groupBy("score").agg(
        F.sum("label").alias("good"), F.count("*").alias("n"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))  # at most 101 scores
    threshold = (tested.withColumn("precision", F.sum("good").over(above) / F.sum("n").over(above))
                 .where((F.col("precision") >= PRECISION) & (F.col("score") >= 0.5)).agg(F.min("score")).first()[0])
    chosen = model.transform(free.where("NOT personal")).withColumn("score", score).where(F.col("score") >= (0.9 if threshold is None else threshold - 0.005))
    return _best(chosen.select("row", "start", "end", "score").union(sure.select("row", "start", "end", "score")))


def _best(chosen: DataFrame) -> DataFrame:
    """The proposals (row, start, end) that are left if they are taken by falling score and those that overlap one already taken are skipped.

    Only proposals in one chain of overlaps are gathered together.
    """
    near = Window.partitionBy("row").orderBy("start", F.desc("end"))
    upto = F.max("end").over(near.rowsBetween(Window.unboundedPreceding, -1))
    chained = chosen.withColumn("free", F.coalesce(F.col("start") >= upto, F.lit(True)).cast("int")).withColumn("chain", F.sum("free").over(near))
    best_first = F.sort_array(F.collect_set(F.struct("score", (-F.col("start")).alias("back"), "end")), asc=False)
    spans = F.transform(best_first, lambda p: F.struct((-p["back"]).cast("long").alias("start"), p["end"].cast("long").alias("end")))
    overlaps = lambda p: lambda taken: (taken["start"] < p["end"]) & (p["start"] < taken["end"])
    taken = F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), lambda kept, p: F.when(F.exists(kept, overlaps(p)), kept).otherwise(F.concat(kept, F.array(p))))
    return chained.groupBy("row", "chain").agg(taken.alias("taken")).select("row", F.explode("taken").alias("t")).select("row", "t.start", "t.end")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(row, doc_id, spans) for every row of ``documents``; spans are sorted structs (start, rank, kind, end).

    Positions are code points from 0, ends exclusive. Kinds are those of ``KINDS`` and, for spans that the trees select, ``secret``.
    A null or empty text has no spans.
    """
    matches = materialize(_matches(documents).withColumn("sound", F.when(F.col("kind").isin(KINDS), _sound())), "spans")
    base = matches.where("sound").select("row", "start", "end", "kind")
    # Proposals that touch a span of a fixed format are that span; both lists are ordered together to find them.
    placed = Window.partitionBy("row").orderBy("start", "end")
    upto = F.max(F.when(F.col("sound"), F.col("end"))).over(placed.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("sound"), F.col("start"))).over(placed.rowsBetween(0, Window.unboundedFollowing))
    free = matches.where("kind IS NOT NULL").withColumns({"upto": upto, "following": following}).where(
        (F.coalesce("upto", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("following") >= F.col("end"), F.lit(True)))).where("sound IS NULL OR NOT sound")
    added = _select(free.drop("upto", "following")).withColumn("kind", F.lit("secret"))
    rank = F.array_position(F.array(*map(F.lit, [*KINDS, "secret"])), F.col("kind")).cast("int")
    spans = base.unionByName(added).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return matches.groupBy("row").agg(F.first("doc_id").alias("doc_id")).join(spans, "row", "left").withColumn("spans", F.coalesce("spans", empty))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame) -> DataFrame:
    """Counts per fixed kind, a digest of those spans, and all spans as ``kind:start:end`` joined by commas."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """All rows and columns with each span of ``text`` replaced by its kind in brackets. Overlapping spans become one.

    Rows are matched by doc_id and text hash, so equal rows get equal results; null texts stay null.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = documents.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text")
    found = find_personal_data(keyed).where(F.size("spans") > 0).select(F.col("doc_id.key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    step = lambda s, span: F.struct(
        F.when(span["start"] >= s["at"], F.concat(s["text"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int")), F.lit("["), span["kind"], F.lit("]")))
        .otherwise(s["text"]).alias("text"), F.greatest(s["at"], span["end"]).alias("at"))
    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s["text"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    joined = documents.withColumn("_key", key).join(found, "_key", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))).select(*documents.columns)
