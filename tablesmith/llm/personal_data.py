"""Personal data in texts: strict formats, and spans that resemble them.

Strict patterns with checks (email, ip, card, phone) always count. Wide
generators propose further spans, overlapping ones too. Boosted trees learn
which formats and contexts look like personal data: from spans that a strict
pattern or the name of a secret confirms on one side, and on the other from spans that fail its check
or are too short to identify anyone. A threshold set for precision selects
what else is redacted. All of it runs as Spark
expressions; the trees see counts per combination of small integer features.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.session import materialize

#: Strict formats, each written so that a long run of characters is read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wide generators: groups of digits, and long mixed strings such as keys.
WIDE = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9]++(?:[ ().:/-]{0,2}+[0-9]++)*+(?![A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{16,}+",
}
KINDS = [*STRICT, *WIDE]
#: Quick tests that a text can hold a span at all.
HINTS = {"email": "@", "phone": "+"}
SPAN = "array<struct<kind:string,start:bigint,end:bigint,hit:string,before:string>>"
#: Most values of each feature, in the order in which they are packed.
FEATURES = {"digits": 20, "letters": 4, "groups": 6, "dots": 5, "plus": 2, "hex": 2, "assigned": 3, "check": 3}
#: What a text says before a secret that it assigns.
SECRET_NAME = r"(?i)(?:token|key|secret|password)\"? ?[=:] ?[\"']?$"
#: A number with fewer digits than this identifies nobody.
TELLING_DIGITS = 7


def spans(kind: str, pattern: str) -> Column:
    """All matches in column ``t`` with start and end in characters and the text before."""
    gaps, hits = F.split("t", pattern, -1), F.regexp_extract_all("t", F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("g"), h.alias("h")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("found"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["g"])
        end = begin + F.length(x["h"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["h"].alias("hit"),
                        F.right(x["g"], F.lit(16)).alias("before"))
        return F.struct(end.alias("at"), F.concat(a["found"], F.array(span)).alias("found"))

    # The last gap has no match after it.
    found = F.aggregate(F.filter(pairs, lambda x: x["h"].isNotNull()), start, step, lambda a: a["found"])
    hint = F.contains("t", F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
    return F.when(hint & F.col("t").rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]+", "")


def _small_parts(hit: Column) -> Column:
    """Whether all numbers between dots are at most 255."""
    return F.forall(F.split(hit, r"\."), lambda p: ~F.regexp_replace(p, "^0+", "").rlike("^[0-9]{4,}$")
                    & (F.right(p, F.lit(3)).try_cast("int") <= 255))


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit of the others."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.try_cast("int"))).otherwise(d.try_cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, s: Column) -> Column:
    digits = _digits(s["hit"])
    n = F.length(digits)
    if kind == "ip":
        return _small_parts(s["hit"])
    if kind == "phone":
        return n.between(9, 15)
    if kind == "card":
        return n.between(12, 19) & _luhn(digits)
    return F.lit(True)


def _features(s: Column) -> dict[str, Column]:
    """Format and context of a span, as small integers; the last value of each stands for all above."""
    hit = s["hit"]
    digits = _digits(hit)
    card = hit.rlike("^[0-9 -]+$") & F.length(digits).between(12, 19)
    address = hit.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    n = {
        "digits": F.length(digits),
        "letters": F.ceil(F.length(F.regexp_replace(hit, "[^A-Za-z]+", "")) / 8),
        "groups": F.regexp_count(hit, F.lit("[0-9]+")),
        "dots": F.length(F.regexp_replace(hit, r"[^.]+", "")),
        "plus": F.length(F.regexp_replace(hit, r"[^+]+", "")),
        "hex": hit.rlike("^[0-9a-fA-F]+$").cast("int"),
        "assigned": F.when(s["before"].rlike(SECRET_NAME), 2).when(s["before"].rlike("[=:] ?[\"']?$"), 1).otherwise(0),
        # No check applies, it holds, or it fails.
        "check": F.when(card, F.when(_luhn(digits), 1).otherwise(2)).when(
            address, F.when(_small_parts(hit), 1).otherwise(2)).otherwise(0),
    }
    return {k: F.least(v.cast("int"), F.lit(FEATURES[k] - 1)) for k, v in n.items()}


def _code(s: Column) -> Column:
    """All features of a span packed into one integer."""
    code = F.lit(0)
    for k, v in _features(s).items():
        code = code * FEATURES[k] + v
    return code


def accepted_codes(candidates: DataFrame, precision: float = 0.99) -> list[int]:
    """Feature combinations that boosted trees take for personal data.

    ``candidates`` has ``code``, ``confirmed`` (overlaps a strict span, or is named a secret) and
    ``refuted`` (overlaps only spans that fail the check of their kind).
    The list is bounded by the product of ``FEATURES``. Without examples of
    both classes nothing is accepted.
    """
    rest, columns = F.col("code"), []
    for k in reversed(FEATURES):
        columns.append((rest % FEATURES[k]).cast("double").alias(k))
        rest = F.floor(rest / FEATURES[k])
    counts = candidates.groupBy("code").agg(F.count_if("confirmed").alias("yes"), F.count_if("refuted").alias("no"), F.count("*").alias("n"))
    table = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        counts.select("code", "yes", "no", "n", *columns)), "span-features")
    # Telling spans in a format that no strict pattern knows are left open, not taken as negative.
    yes = table.filter("yes > 0").select("features", F.lit(1.0).alias("label"), F.col("yes").cast("double").alias("weight"))
    against = F.when(F.col("digits") < TELLING_DIGITS, F.col("n") - F.col("yes")).otherwise(F.col("no"))
    no = table.filter(against > 0).select("features", F.lit(0.0).alias("label"), against.cast("double").alias("weight"))
    if yes.isEmpty() or no.isEmpty():
        return []
    examples = yes.union(no).withColumn("weight", F.sqrt("weight"))
    model = GBTClassifier(maxIter=10, maxDepth=3, weightCol="weight", seed=1).fit(examples)
    score = vector_to_array("probability")[1]
    judged = sorted(model.transform(examples).select(score, "label", "weight").collect(), reverse=True)
    threshold, right, seen = 1.1, 0.0, 0.0
    for value, label, weight in judged:
        right, seen = right + label * weight, seen + weight
        if right >= precision * seen:
            threshold = value
    # Only secrets have letters; they need no digits.
    telling = (F.col("digits") >= TELLING_DIGITS) | (F.col("letters") > 0)
    chosen = model.transform(table).filter((score >= max(threshold, 0.5)) & telling)
    return sorted(r[0] for r in chosen.select("code").collect())


def _overlaps(s: Column, others: str) -> Column:
    return F.exists(others, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns by default) with a struct ``personal``.

    ``personal.base`` lists the strict spans and ``personal.more`` those the
    trees add where no strict span lies, each as kind, start and end in
    characters, by start and then kind. Null texts count as empty. Rows stay
    one for one; a column of ``docs`` named ``personal`` is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "personal"]
    df = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    df = df.select("row", *[spans(k, p).alias(k) for k, p in {**STRICT, **WIDE}.items()])
    strict = F.concat(*[F.filter(k, partial(_valid, k)) for k in STRICT])
    df = df.select("row", strict.alias("base"), F.concat(*STRICT).alias("formats"), F.concat(*WIDE).alias("wide"))
    df = df.select("row.*", F.struct("base", F.transform("wide", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _code(s).alias("code"),
        _overlaps(s, "base").alias("covered"), ((s["kind"] == "secret") & s["before"].rlike(SECRET_NAME)).alias("named"), (_overlaps(s, "formats") & ~_overlaps(s, "base")).alias("refuted"))).alias("wide")).alias("personal"))
    found = materialize(df, "personal-spans")
    codes = accepted_codes(found.select(F.explode("personal.wide").alias("s")).select(
        "s.code", (F.col("s.covered") | F.col("s.named")).alias("confirmed"), (F.col("s.refuted") & ~F.col("s.named")).alias("refuted")))
    chosen = F.filter("personal.wide", lambda s: ~s["covered"] & s["code"].isin(codes) if codes else F.lit(False))

    return found.select(*keep, F.struct(in_order(F.col("personal.base")).alias("base"),
                                        in_order(chosen).alias("more")).alias("personal"))


def in_order(found: Column) -> Column:
    """Spans by start and then kind, in the order of ``KINDS``."""
    kinds = F.lit(KINDS)
    placed = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"))))
    return F.transform(placed, lambda s: F.struct(
        F.element_at(kinds, s["place"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def all_spans(personal: Column) -> Column:
    """Strict and added spans together, in order."""
    return in_order(F.concat(personal["base"], personal["more"]))


def count_kind(found: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        new = s["start"] >= a["at"]
        kept = F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(a["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(a["out"]).alias("out"))

    rest = F.aggregate(found, start, step, lambda a: F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)
