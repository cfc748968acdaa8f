"""Personal data in texts: weak labelers, estimated reliabilities, a span classifier.

Regular expressions propose spans. Strict ones define the base spans, which are
always kept; wide ones propose more. Five labelers then vote for or against each
span or abstain: its shape, a gazetteer, a check of its value, the words before
it and the characters around it. Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, and the resulting soft
labels train a naive Bayes classifier on votes and surface features, which
decides about the wide spans. All of it is built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stepgate.llm.rows import row_key
from stepgate.session import materialize

#: Order of kinds in reports.
KINDS = ("email", "ip", "card", "phone")
#: Base patterns. Possessive loops and starts only where a run begins keep the
#: matches of the plain forms and bound the work on very long runs.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wide patterns: spelled-out addresses, full IPv6 addresses, card numbers with
#: dots, ten-digit phone numbers without a country code.
WIDE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]{1,63}){1,8}",
    "ip": r"(?i)(?<![0-9a-f:])[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}(?![0-9a-f:])",
    "card": r"(?<![0-9.])[0-9]{4}\.[0-9]{4}\.[0-9]{4}\.[0-9]{4}(?![0-9.])",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
#: Top-level domains, first digits of card issuers and country calling codes.
DOMAINS = "com org net edu gov int info io co eu us uk de fr es it nl be ch at pt pl se no dk fi ie ca au nz jp cn in br mx"
ISSUERS = "2 3 4 5 6"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 84 86 90 91 92"
#: Words that speak for a kind when they stand shortly before a span, and words
#: that speak against any.
CUES = {
    "email": "e-?mail|mail|contact|contacto|kontakt|courriel|correo",
    "ip": "ip|host|server|address|adresse|login",
    "card": "card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|telefon|téléphone|teléfono",
}
AGAINST = "version|isbn|issn|doi|serial|order|invoice|page|build"
LABELERS = ("shape", "gazetteer", "value", "context", "border")
EM_STEPS = 25


def _digits(column: str) -> str:
    return f"regexp_replace({column}, '[^0-9]', '')"


def _luhn(digits: str) -> str:
    """Whether a string of digits passes the Luhn check."""
    digit = f"int(substring({digits}, -i, 1))"
    return f"aggregate(sequence(1, length({digits})), 0, (a, i) -> a + if(i % 2 = 1, {digit}, 2 * {digit} - if({digit} > 4, 9, 0))) % 10 = 0"


#: What a base match must pass, by kind.
PASSES = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), x -> coalesce(try_cast(x as decimal(38, 0)) <= 255, false))",
    "card": f"case when length({_digits('value')}) between 13 and 19 then {_luhn(_digits('value'))} else false end",
    "phone": f"length({_digits('value')}) between 9 and 15",
}


def _matches(texts: DataFrame, kind: str, pattern: str, base: bool) -> DataFrame:
    """Leftmost non-overlapping matches with their place in code points."""
    found = texts.select(
        "key",
        F.posexplode(
            F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"), F.split("text", pattern, -1).alias("gap"))
        ).alias("pos", "m"),
    )
    found = found.select(
        "key", F.lit(kind).alias("kind"), F.lit(base).alias("base"), "pos", F.col("m.value").alias("value"),
        F.length("m.gap").alias("gap"), F.expr("right(m.gap, 32)").alias("before"), F.expr("left(m.gap, 1)").alias("first"),
    )
    return found


def candidate_spans(texts: DataFrame) -> DataFrame:
    """All base and wide matches of ``texts`` (key, text): kind, base, value, start, end."""
    held = {kind: F.col("text").contains("@") if kind == "email" else F.col("text").rlike("[0-9]") for kind in KINDS}
    parts = [_matches(texts.where(held[k]), k, BASE[k], True) for k in KINDS]
    parts += [_matches(texts.where(F.col("text").rlike(WIDE[k])), k, WIDE[k], False) for k in KINDS]
    every = reduce(DataFrame.union, parts).dropDuplicates(["key", "kind", "base", "pos"])  # repeated rows
    order = Window.partitionBy("key", "kind", "base").orderBy("pos")
    passes = reduce(lambda rest, k: f"case when kind = '{k}' then {PASSES[k]} else {rest} end", KINDS, "false")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    placed = every.select("*", end.alias("end"), F.lead("first").over(order).alias("after")).where("value is not null")
    return placed.withColumn("start", F.col("end") - F.length("value")).where(f"not base or ({passes})").drop("gap", "first", "pos")


def _votes(spans: DataFrame) -> DataFrame:
    """Adds one column per labeler: 1 for, -1 against, 0 abstains."""

    def by_kind(**votes: str) -> Column:
        return F.expr("case kind " + " ".join(f"when '{k}' then {v}" for k, v in votes.items()) + " else 0 end")

    def listed(value: str, names: str) -> str:
        return f"{value} in ({', '.join(repr(n) for n in names.split())})"

    digits = _digits("value")
    return (
        spans.withColumn("shape", by_kind(
            email="if(value rlike '^[A-Za-z0-9][^@]*[.][A-Za-z]{2,}$', 1, -1)",
            ip="if(value rlike '(^|[.])0[0-9]', -1, 1)",
            card="if(value rlike '^([0-9]{13,19}|[0-9]{4}([ .-][0-9]{4}){3})$', 1, -1)",
            phone="if(value rlike '[0-9]{3}.{0,2}[0-9]{3}[ .-]?[0-9]{4}$', 1, 0)"))
        .withColumn("gazetteer", by_kind(
            email=f"if({listed('lower(regexp_extract(value, \'([A-Za-z]+)$\', 1))', DOMAINS)}, 1, -1)",
            ip="if(value rlike '^(0|127|255)[.]', -1, 0)",
            card=f"if({listed(f'left({digits}, 1)', ISSUERS)}, 1, -1)",
            phone=f"if(left(value, 1) <> '+', 0, if({' or '.join(listed(f'left({digits}, {n})', CALLING_CODES) for n in (1, 2))}, 1, -1))"))
        .withColumn("value_check", by_kind(
            email="if(value like '%..%', -1, 0)",
            ip="if(value like '%:%', 1, 0)",
            card=f"if({PASSES['card']}, 1, -1)",
            phone=f"if({digits} rlike '^1?[2-9][0-9]{{9}}$', 1, 0)"))
        .withColumn("context", F.expr(
            f"case when lower(before) rlike '(^|[^a-z])({AGAINST})[^a-z]*$' then -1 "
            + " ".join(f"when kind = '{k}' and lower(before) rlike '(^|[^a-z])({CUES[k]})[^a-z]' then 1" for k in KINDS)
            + " else 0 end"))
        .withColumn("border", F.expr("if(right(before, 1) rlike '[\\\\p{L}0-9_]' or coalesce(after, '') rlike '[\\\\p{L}0-9_]', -1, 1)"))
        .withColumnRenamed("value_check", "value_vote")
    )


def _reliabilities(votes: DataFrame, names: list[str]) -> DataFrame:
    """Per kind and vote pattern, the probability that such a span is real.

    Runs expectation-maximisation over the counts of vote patterns, at most
    3**5 of them a kind. The state holds the share of real spans, then how often
    each labeler is right when it votes.
    """
    patterns = votes.groupBy("kind", *names).agg(F.count("*").cast("double").alias("n"))
    grouped = patterns.groupBy("kind").agg(F.collect_list(F.struct("n", *names)).alias("patterns"))

    def likelihood(real: bool) -> str:
        share = "s[0]" if real else "(1 - s[0])"
        return " * ".join([share, *(f"(case p.{v} when {1 if real else -1} then s[{j}] when {-1 if real else 1} then 1 - s[{j}] else 1D end)" for j, v in enumerate(names, 1))])

    real = f"({likelihood(True)}) / ({likelihood(True)} + {likelihood(False)})"
    total = lambda term: f"aggregate(patterns, 0D, (a, p) -> a + p.n * ({term}))"
    share = f"(1 + {total(real)}) / (2 + {total('1D')})"
    right = [f"(8 + {total(f'case p.{v} when 1 then {real} when -1 then 1 - {real} else 0D end')}) / (10 + {total(f'abs(p.{v})')})" for v in names]
    step = f"array({', '.join([share, *right])})"
    start = f"array({', '.join(['0.5D'] + ['0.8D'] * len(names))})"
    fitted = grouped.withColumn("s", F.expr(f"aggregate(sequence(1, {EM_STEPS}), {start}, (s, i) -> {step})"))
    return fitted.select("kind", F.explode(F.expr(f"transform(patterns, p -> struct({', '.join(f'p.{v}' for v in names)}, {real} as real))")).alias("p")).select("kind", "p.*")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Finds e-mail and IP addresses, card and phone numbers in whole texts.

    Returns one row per span: ``key`` (see ``row_key``),
    ``kind``, ``start`` and ``end`` in code points (end exclusive), ``value``,
    ``base`` and ``probability``. Base spans are always returned; a wide span is
    returned if the classifier gives it at least ``threshold`` and no base span
    overlaps it. Null and empty texts have no spans, repeated rows share theirs,
    and other columns are ignored.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    spans = materialize(_votes(candidate_spans(texts)), "candidates")
    names = ["shape", "gazetteer", "value_vote", "context", "border"]
    soft = materialize(_reliabilities(spans, names), "reliabilities")

    surface = [F.concat(F.lit(f"{v}="), v) for v in names]
    surface += [F.concat(F.lit("length="), F.length("value")), F.concat(F.lit("before="), F.expr("right(before, 1)")), F.concat(F.lit("after="), F.coalesce("after", F.lit("")))]
    features = F.explode(F.array(*surface)).alias("feature")
    trained = spans.join(soft, ["kind", *names]).select("kind", "real", features)
    weights = trained.groupBy("kind", "feature").agg(F.sum("real").alias("yes"), F.sum(1 - F.col("real")).alias("no"))
    sums = soft.join(spans.groupBy("kind", *names).count(), ["kind", *names]).groupBy("kind").agg(
        F.sum(F.col("real") * F.col("count")).alias("all_yes"), F.sum((1 - F.col("real")) * F.col("count")).alias("all_no")
    )
    weights = weights.join(sums, "kind").select("kind", "feature", F.expr("ln((yes + 1) / (all_yes + 2)) - ln((no + 1) / (all_no + 2))").alias("weight"))
    prior = sums.select("kind", F.expr("ln((all_yes + 1) / (all_no + 1))").alias("prior"))
    place = ["key", "kind", "start", "end", "base", "value"]
    scored = (
        spans.select(*place, features).join(weights, ["kind", "feature"]).groupBy(*place).agg(F.sum("weight").alias("weight"))
        .join(prior, "kind").select(*place, F.expr("1 / (1 + exp(-least(greatest(weight + prior, -500), 500)))").alias("probability"))
    )
    wide = scored.where(~F.col("base") & (F.col("probability") >= threshold)).alias("w")
    taken = spans.where("base").select("key", "start", "end").alias("b")
    wide = wide.join(taken, F.expr("w.key = b.key and w.start < b.end and b.start < w.end"), "left_anti")
    return scored.where("base").union(wide)


def span_lists(spans: DataFrame) -> DataFrame:
    """Per key: spans as ``kind:start:end`` in order of kind and place, and counts of base spans."""
    rank = F.expr("case kind " + " ".join(f"when '{k}' then {n}" for n, k in enumerate(KINDS)) + " end")
    entry = F.struct(rank.alias("rank"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("text"))
    return spans.groupBy("key").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS],
        F.array_sort(F.collect_list(F.when(F.col("base"), entry)))["text"].alias("base_spans"),
        F.array_sort(F.collect_list(entry))["text"].alias("spans"),
    )


def redact(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replaces every span in the texts by its kind in brackets; overlapping spans by the first's."""
    order = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = spans.withColumn("group", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("group", F.sum("group").over(order))
    merged = merged.groupBy("key", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", -F.col("end"), "kind")).alias("kind"))
    cuts = merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("__cuts"))
    begin = "if(i = 0, 0, __cuts[i - 1].end)"
    text = f"concat(array_join(transform(sequence(0, size(__cuts) - 1), i -> concat(substring(`{text_col}`, {begin} + 1, __cuts[i].start - {begin}), '[', upper(__cuts[i].kind), ']')), ''), substring(`{text_col}`, __cuts[size(__cuts) - 1].end + 1))"
    joined = docs.withColumn("__key", row_key(id_col, text_col)).join(cuts.withColumnRenamed("key", "__key"), "__key", "left")
    return joined.withColumn(text_col, F.expr(f"if(__cuts is null, `{text_col}`, {text})")).select(docs.columns)
