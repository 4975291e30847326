"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn digits, number ranges) give the spans that are always redacted.  Looser patterns
propose more spans, overlapping ones too, in formats that the strict ones miss.  Boosted trees learn which proposals are
personal data from all strict finds, rewritten into those formats, and from all proposals that cannot be any.  A
threshold per kind, set on how each example is judged by trees that have not seen it, selects those that are redacted as
well.  Proposals that may be either are never taken
as examples, however common they are.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charterbase.llm.common import keyed, stored

KINDS = ("email", "ip", "card", "phone")

# Per kind: what a text must hold to be searched, and the pattern.  A match starts where its run of characters does or
# where the last match ended (\G), and its repeats never give back, so that long runs take linear time.
STRICT = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": (r"@|[(\[]at[)\]]", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++"
                                 r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\]?[.,]", r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|[.,])[0-9]{1,3}){3}(?![0-9])"),
    "card": (r"[0-9].?.?[0-9]", r"(?<![0-9])[0-9](?:[\x20._/-]{0,2}[0-9]){12,18}(?![0-9])"),
    "phone": (r"[0-9].?.?[0-9]", r"(?<![0-9])[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}(?![0-9])"),
}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|payment",
           "phone": "phone|tel|call|fax|mobile"}
SHOWN = 80  # characters kept from before a proposal's end
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"

# What looser formats write between the parts of a find.
AT, DOT = (" (at) ", "(at)", " [at] ", " @ "), (" (dot) ", ".", " [dot] ")
BETWEEN = {"ip": ("[.]", ","), "card": (".", "/", "_", ". "), "phone": (" ", ".", "-", "/", "")}

STEPS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24)  # numbers from which on the trees may tell proposals apart
EVEN = 5_000          # examples of a kind and label that count in full; more of them share this weight in the trees
FOLDS = 2             # parts of the examples, each judged by trees that learnt from the others
PRECISION = 0.995
LEAST_FINDS = 30      # finds of a kind without which it gets no threshold
BLOCK = 256          # characters within which selected spans are compared
PART = 256           # spans that are redacted in one cut of a text
MOST_SENT = 200_000  # selected spans of some 100 bytes that are sent to every executor


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running combination of an array of numbers, in rounds that reach twice as far each time."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)).cast("double"))).cast("int"))
    return F.aggregate(rounds, values, lambda done, k: F.transform(done, lambda x, i: F.coalesce(
        combine(x, F.get(done, i - F.pow(F.lit(2), k).cast("int"))), x)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def part(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(1), F.length(number))
    return F.aggregate(F.transform(places, part), F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The check that a strict match has to pass."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        number = digits(value)
        return F.when(F.length(number).between(14, 19), luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def sound(value: Column, before: Column) -> Column:
    """Whether a proposal of the column ``kind`` can be personal data; ``before`` is the text in front of it."""
    kind = F.col("kind")
    return (F.when(kind == "email", value.rlike(r"[^A-Za-z0-9-][A-Za-z][A-Za-z0-9-]+$"))
            .when(kind == "ip", valid("ip", F.regexp_replace(value, r"\[\.\]|,", ".")) & ~before.rlike("[0-9][.,]$"))
            .when(kind == "card", valid("card", value))
            .otherwise(valid("phone", value) & ~value.rlike(DATE)))


def loosened(value: Column, pick: Column) -> Column:
    """A find of the column ``kind`` in one of the formats that the strict patterns miss, chosen by the number ``pick``."""
    def one(choices: tuple[str, ...], number: Column) -> Column:
        return F.get(F.array(*map(F.lit, choices)), F.pmod(number, F.lit(len(choices))).cast("int"))

    kind, other = F.col("kind"), F.shiftright(pick, 8)
    at = r" ?(?:@|\(at\)|\[at\]) ?"
    host = F.regexp_replace(F.regexp_replace(value, F.lit(f"^.*?{at}"), F.lit("")),
                            F.lit(r" ?(?:\(dot\)|\[dot\]) ?|\."), one(DOT, other))
    # every other phone number is written as it is dialled within its country
    national = F.regexp_replace(value, r"^[0-9]{1,3}[^0-9]+", "")
    phone = F.when((F.pmod(other, F.lit(2)) == 0) & valid("phone", national), national).otherwise(value)
    return (F.when(kind == "email", F.concat(F.regexp_extract(value, r"^[A-Za-z0-9._%+-]+", 0), one(AT, pick), host))
            .when(kind == "ip", F.regexp_replace(value, F.lit(r"\[\.\]|[.,]"), one(BETWEEN["ip"], pick)))
            .when(kind == "card", F.regexp_replace(digits(value), F.lit("([0-9]{4})(?=[0-9])"),
                                                   F.concat(F.lit("$1"), one(BETWEEN["card"], pick))))
            .when(F.pmod(F.shiftright(pick, 16), F.lit(2)) == 0, phone)
            .otherwise(F.regexp_replace(phone, F.lit("[^0-9]+"), one(BETWEEN["phone"], pick))))


def _matches(df: DataFrame, patterns: dict[str, tuple[str, str]], out: str) -> DataFrame:
    """``df`` with an array column per kind, ``out_kind``: start, end, kind, value and what stands before it.

    Each match is taken together with the text since the last one, so that lengths give its place.
    """
    text = F.col("text")
    parts, ends, spans = {}, {}, {}
    for number, (kind, (guard, pattern)) in enumerate(patterns.items()):
        chunks = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))
        name = f"{out}_{kind}"
        # the match ends the piece; one that seems to begin with the piece may continue a run of characters before it
        own = rf"(?:{pattern})\z"
        parts[f"{name}_parts"] = F.transform(
            F.when(text.rlike(guard), chunks).otherwise(F.array().cast("array<string>")),
            lambda c: F.struct(F.length(c).alias("n"), F.regexp_extract(c, own, 0).alias("value"),
                                          F.substring(c, -SHOWN, SHOWN).alias("shown")))
        ends[f"{name}_ends"] = running(F.transform(f"{name}_parts", lambda p: p["n"]), lambda a, b: a + b)
        spans[name] = F.zip_with(f"{name}_parts", f"{name}_ends", lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), F.lit(number).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            p["value"].alias("value"), p["shown"].alias("shown")))
    return df.withColumns(parts).withColumns(ends).withColumns(spans).drop(*parts, *ends)


def _proposed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``at, row, strict, loose`` of every document, stored."""
    row = F.struct(*[F.col(f"`{c}`") for c in keep])
    found = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = _matches(_matches(found, STRICT, "strict"), LOOSE, "loose")
    strict = F.concat(*[F.transform(F.filter(f"strict_{k}", lambda s: valid(k, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))) for k in KINDS])
    found = found.select("row", F.array_sort(strict).alias("strict"), F.concat(*[f"loose_{k}" for k in KINDS]).alias("loose"))
    for name, kinds in (("found", KINDS), ("known", (None,))):
        found = _meeting(found, name, kinds)
    return stored(keyed(found.select("row", "strict", "loose"), "at"), "proposals", "zstd")


def _meeting(df: DataFrame, name: str, kinds: tuple[str | None, ...]) -> DataFrame:
    """``df`` with a field ``name`` in each of ``loose``: whether it overlaps one of ``strict``, of its own kind if kinds are given.

    Both are put in order of their starts.  A span overlaps another if one that starts before it reaches into it, or if
    the next one starts before its end, so that texts with very many finds take hardly more time for each.
    """
    fields = [f.name for f in df.schema["loose"].dataType.elementType.fields]
    none = F.lit(None).cast(df.schema["loose"].dataType.elementType)

    def of_kind(spans: str, kind: str | None) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind) if kind else F.col(spans)

    marks = {}
    for i, kind in enumerate(kinds):
        loose, strict = of_kind("loose", kind), of_kind("strict", kind)
        marks[f"marks_{i}"] = F.array_sort(F.concat(
            F.transform(strict, lambda s: F.struct(s["start"].alias("start"), F.lit(0).alias("own"), s["end"].alias("end"), none.alias("span"))),
            F.transform(loose, lambda s: F.struct(s["start"].alias("start"), F.lit(1).alias("own"), s["end"].alias("end"), s.alias("span")))))
    reach, following = {}, {}
    for m in marks:
        reach[f"{m}_reach"] = running(F.transform(m, lambda s: F.when(s["own"] == 0, s["end"])), F.greatest)
        following[f"{m}_next"] = F.reverse(running(F.reverse(F.transform(m, lambda s: F.when(s["own"] == 0, s["start"]))), F.least))
    flagged = [F.transform(F.filter(F.arrays_zip(F.col(m).alias("m"), F.col(f"{m}_reach").alias("r"), F.col(f"{m}_next").alias("n")),
                                    lambda z: z["m"]["own"] == 1), lambda z: F.struct(
        *[z["m"]["span"][f].alias(f) for f in fields],
        F.coalesce((z["r"] > z["m"]["start"]) | (z["n"] < z["m"]["end"]), F.lit(False)).alias(name))) for m in marks]
    return df.withColumns(marks).withColumns(reach | following).withColumn("loose", F.concat(*flagged)).select(*df.columns)


def _before() -> Column:
    """What is shown of the text in front of a proposal."""
    return F.substring("shown", F.lit(1), F.greatest(F.length("shown") - F.length("value"), F.lit(0)))


def _described(proposals: DataFrame) -> DataFrame:
    """Format and context features of proposals with ``kind, value, before``, as the vector ``features``.

    Any number of the right length can be a phone number, so neither its length nor its soundness is a feature: the trees
    have to tell it by its format and context.

    Numbers become one yes-or-no feature for each of ``STEPS``.  Spark would look for the steps of a numeric feature in a
    sample of the rows; yes-or-no features have none to look for, so that every row counts.
    """
    value, before = F.col("value"), F.lower("before")
    features = {f"is_{k}": F.col("kind") == k for k in KINDS}
    features |= {f"near_{k}": before.rlike(words) for k, words in CONTEXT.items()}
    features |= {
        "sound": (F.col("kind") != "phone") & sound(value, F.col("before")),
        "in_word": before.rlike(r"[\p{L}0-9_]$"), "line_start": before.rlike(r"(?:^|\n)$")}
    numbers = {f"n_{name}": F.length(F.regexp_replace(value, f"[^{chars}]", "")) for name, chars in (
        ("spaces", r"\x20"), ("dashes", "-"), ("dots", "."), ("brackets", r"()\[\]"), ("letters", "A-Za-z"),
        ("slashes", "/_"), ("commas", ","))}
    numbers |= {
        "groups": F.size(F.split(value, "[^0-9]+")), "last": F.length(F.regexp_extract(value, "[0-9]{0,5}$", 0)),
        # 1 to 10 for the digits, 0 for none
        "first": F.coalesce(F.expr("try_cast(substring(regexp_replace(value, '[^0-9]', ''), 1, 1) AS int)") + 1, F.lit(0))}
    steps = F.array(*map(F.lit, STEPS))
    stepped = F.flatten(F.transform(F.array(*numbers.values()), lambda n: F.transform(steps, lambda s: (n >= s).cast("double"))))
    size = len(features) + len(numbers) * len(STEPS)
    binary = {"ml_attr": {"attrs": {"binary": [{"idx": i} for i in range(size)]}, "num_attrs": size}}
    vector = array_to_vector(F.concat(F.array(*[v.cast("double") for v in features.values()]), stepped))
    return proposals.select("*", vector.alias("features", metadata=binary))


def _examples(proposals: DataFrame) -> DataFrame:
    """``kind, value, before, label, mixed`` of the proposals whose label does not depend on their format.

    Strict finds are examples of personal data, in a looser format each.  Proposals that fail the check of their kind, or
    that a strict find of another kind explains, are examples of other text.
    """
    passes = sound(F.col("value"), F.col("before"))
    label = F.when(F.col("found"), F.when(passes, 1.0)).when(F.col("known") | ~passes, 0.0)
    mixed = F.xxhash64("value", "before")
    return proposals.select("kind", "value", "before", label.alias("label"), mixed.alias("mixed")).filter(
        "label is not null").select(
        "kind", F.when(F.col("label") == 1, loosened(F.col("value"), F.shiftright("mixed", 8))).otherwise(
            F.col("value")).alias("value"), F.regexp_replace("before", r"\+$", "").alias("before"), "label", "mixed")


def _selected(proposals: DataFrame) -> DataFrame | None:
    """The proposals outside strict finds that the trees take for personal data; None where they can't learn."""
    proposals = proposals.withColumn("before", _before())
    # examples that look the same become one row with their number, so that even very many are few rows for the trees
    fold = F.pmod("mixed", F.lit(FOLDS)).alias("fold")
    examples = stored(_described(_examples(proposals)).groupBy("kind", "label", "features", fold).agg(
        F.count(F.lit(1)).alias("n")), "examples")
    if examples.select("fold", "label").distinct().count() < 2 * FOLDS:
        return None
    # all examples of a common kind together weigh little more than those of a rare one
    totals = F.broadcast(examples.groupBy("kind", "label").agg(F.sum("n").alias("total")))  # 8 rows
    examples = stored(examples.join(totals, ["kind", "label"]).withColumn(
        "weight", F.col("n") * F.least("total", F.lit(EVEN)) / F.col("total")), "weighted")
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=1, weightCol="weight")

    def scored(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
        chance = vector_to_array(F.col("probability"))[1]
        return model.transform(df).withColumn("percent", F.floor(chance * 100).cast("int"))

    judged = [scored(trees.fit(examples.filter(F.col("fold") != k)), examples.filter(F.col("fold") == k)).select(
        "kind", "label", "percent", "n") for k in range(FOLDS)]
    # per kind the lowest percentage from which on the examples are precise enough
    above = Window.partitionBy("kind").orderBy(F.desc("percent"))
    levels = reduce(DataFrame.union, judged).groupBy("kind", "percent").agg(
        F.sum(F.col("label") * F.col("n")).alias("finds"), F.sum("n").alias("n")).select(
        "kind", "percent", *[F.sum(c).over(above).alias(c) for c in ("finds", "n")])
    thresholds = levels.filter((F.col("finds") >= PRECISION * F.col("n")) & (F.col("finds") >= LEAST_FINDS)).groupBy(
        "kind").agg(F.min("percent").alias("least"))
    possible = proposals.filter(~F.col("known") & sound(F.col("value"), F.col("before")))
    return scored(trees.fit(examples), _described(possible)).join(F.broadcast(thresholds), "kind").filter(  # 4 rows
        F.col("percent") >= F.col("least"))


def private_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``row, strict, spans`` of every document: arrays of (start, rank, end, kind), sorted.

    docs: ``text`` and any other columns; those in ``keep`` (by default all) come back in the struct ``row``.
    ``strict`` holds the finds of the strict patterns, leftmost first and without overlap within a kind; ``spans``
    those and the selected proposals, of which overlapping ones leave the likeliest.  Places count code points, ends
    excluded.  Null and empty texts have no spans, repeated rows have equal ones, an empty table gives no rows.
    """
    found = _proposed(docs, docs.columns if keep is None else keep)
    selected = _selected(found.select("at", F.inline("loose")))
    if selected is None:
        return found.select("row", "strict", F.col("strict").alias("spans"))
    selected = stored(selected.select("at", "start", "rank", "end", "kind", "percent"), "selected")

    def best(s: Column) -> Column:
        return ~F.exists("near", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]) & (
            (o["percent"] > s["percent"]) | ((o["percent"] == s["percent"]) & (
                (o["start"] < s["start"]) | ((o["start"] == s["start"]) & (o["rank"] < s["rank"]))))))

    # spans that overlap share a block of text, and few fit into one
    blocks = F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))
    near = selected.select("*", F.explode(blocks).alias("block")).groupBy("at", "block").agg(
        F.collect_list(F.struct("start", "rank", "end", "kind", "percent")).alias("near"))
    judged = near.select("at", F.inline(F.transform("near", lambda s: F.struct(s.alias("span"), best(s).alias("best")))))
    left = judged.groupBy("at", "span").agg(F.every("best").alias("best")).filter("best")
    more = left.groupBy("at").agg(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.kind")).alias("more"))
    if selected.count() <= MOST_SENT:
        more = F.broadcast(more)  # whole texts then stay where they are
    return found.join(more, "at", "left").select("row", "strict", F.when(F.col("more").isNull(), F.col("strict")).otherwise(
        F.array_sort(F.concat("strict", "more"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[EMAIL]``; overlapping ones by one."""
    found = private_spans(docs).withColumn("text", F.col("row.text")).withColumn(
        "until", running(F.transform("spans", lambda s: s["end"]), F.greatest))

    def end_before(i: Column) -> Column:
        return F.coalesce(F.get("until", i - 1), F.lit(0))

    # finding a place takes longer the further back it lies, so long texts are first cut into parts of some spans each
    size = F.size("spans")
    parts = F.transform(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(PART)), lambda k: F.struct(
        k.alias("number"), end_before(k).alias("base"),
        F.substring(F.col("text"), end_before(k) + 1, end_before(F.least(k + PART, size)) - end_before(k)).alias("text")))

    def cleaned(part: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            last = end_before(part["number"] + i)
            return F.when(s["start"] >= last, F.concat(
                F.substring(part["text"], last - part["base"] + 1, s["start"] - last), F.lit("["), F.upper(s["kind"]),
                F.lit("]"))).otherwise("")

        return F.array_join(F.transform(F.slice("spans", part["number"] + 1, F.lit(PART)), piece), "")

    rest = F.substring(F.col("text"), F.element_at("until", -1) + 1, F.length("text"))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform(parts, cleaned), ""), rest)).otherwise(F.col("text"))
    return found.select(*[clean.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
