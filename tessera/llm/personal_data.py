"""Find personal data by patterns and by labelers whose votes are weighed without labels.

Addresses, card and phone numbers with a firm format are taken as they are.
Looser candidates (account-like numbers, values assigned to a credential's name)
get votes: does the form fit a pattern, is the name or prefix in a gazetteer, do
the words before it speak of such data, does the checksum hold?
Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is, and a naive Bayes classifier over votes and form, trained on
the outcome, decides on each span.  All steps are DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Kinds with a firm format. Possessive repeats keep the scan linear; a match
#: that could begin earlier in the same run is not tried again further on.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"  # shorter numbers are of no use
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: A name that is given a value, as in configuration files.
SECRET = r"(?<![A-Za-z])[A-Za-z][A-Za-z_-]{2,30}+\x20?[=:]\x20?[\x22\x27]?[A-Za-z0-9+/_-]{12,}+"
SECRET_NAMES = r"(?i)^(?:.*[_-])?(?:token|secret|password|passwd|key|apikey|credential|auth)s?\x20?[=:]"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|4|5)|35|62)"
ACCOUNT_WORDS = r"(?i)\b(?:card|account|visa|iban|credit|debit|konto|karte|carte|compte|tarjeta|cuenta)\b"
SECRET_WORDS = r"(?i)\b(?:login|access|private|api|credential|secret|bearer)\b"
VOTES = ("form", "gazetteer", "context", "checksum")
SHAPES = ("grouped", "long")
KINDS = ("email", "ip", "card", "phone", "account", "secret")
BLOCK = 256  # matches that are listed together before they join the others
SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def spans(text: Column, pattern: str, needs: str) -> Column:
    """Matches of ``pattern`` as (start, end, value, before), leftmost first, in code points; ``needs``: a text without it has none.

    The texts between matches come from a split by the same pattern, so
    positions are sums of lengths; ``before`` holds up to 40 characters.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def positions(matches: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            # An array is copied when it grows, so it grows by blocks.
            more = F.aggregate(F.slice(matches, first, BLOCK), F.struct(done["at"].alias("at"), start["spans"].alias("spans")), step)
            return F.struct(more["at"].alias("at"), F.concat(done["spans"], more["spans"]).alias("spans"))

        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK)), start, block)["spans"]

    # Within the lambda function the matches are a value, not a search to repeat.
    listed = F.transform(F.array(F.filter(found, lambda x: x["value"].isNotNull())), positions)[0]
    return F.when(text.rlike(needs), listed).otherwise(F.array().cast(f"array<{SPAN}>"))


def each(kind: str, body: Callable[[str, Column], Column]) -> Column:
    """``body(kind, span)`` for the spans of a kind."""
    return F.transform(kind, lambda s: body(kind, s))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_firm_spans(documents: DataFrame) -> DataFrame:
    """Add one array of spans for each firm kind, and the loose candidates ``account`` and ``secret``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumns({
        "email": spans(text, EMAIL, "@"),
        "ip": spans(text, IP, r"[0-9]\.[0-9]"),
        "__numbers": spans(text, CARD, "[0-9][0-9 -]{11}"),
        "phone": spans(text, PHONE, r"\+[0-9]"),
        "secret": spans(text, SECRET, r"[=:]\x20?[\x22\x27]?[A-Za-z0-9+/_-]{12}"),
    })
    size = lambda s: F.length(digits(s["value"]))
    passes = lambda s: size(s).between(13, 19) & F.call_function("luhn_check", digits(s["value"]))
    return found.withColumns({
        "ip": F.filter("ip", lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter("__numbers", passes),
        "phone": F.filter("phone", lambda s: size(s).between(9, 15)),
        "account": F.filter("__numbers", lambda s: size(s).between(13, 19)),
    }).drop("__numbers")


def _flags(kind: str, s: Column) -> Column:
    """Votes and shapes of a candidate, 0 or 1 each."""
    number = digits(s["value"])
    value = F.regexp_extract(s["value"], r"[A-Za-z0-9+/_-]+$", 0)
    tests = {
        "account": (
            F.length(number).between(15, 16), number.rlike(ISSUERS), s["before"].rlike(ACCOUNT_WORDS), F.call_function("luhn_check", number),
            s["value"].rlike("[ -]"), F.length(number) > 16,
        ),
        "secret": (
            value.rlike("[0-9]") & value.rlike("[A-Za-z]"), s["value"].rlike(SECRET_NAMES), s["before"].rlike(SECRET_WORDS), value.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$"),
            s["value"].rlike(r"[\x22\x27]"), F.length(value) > 30,
        ),
    }[kind]
    return F.struct(*(t.cast("int").alias(name) for name, t in zip(VOTES + SHAPES, tests)))


def _product(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a * b, parts)


def vote_patterns(found: DataFrame) -> DataFrame:
    """(kind, votes, shapes, n): how often each pattern occurs; at most 64 rows a kind, however many spans."""
    kinds = [each(kind, lambda k, s: F.struct(F.lit(k).alias("kind"), _flags(k, s).alias("f"))) for kind in ("account", "secret")]
    votes = found.select(F.explode(F.concat(*kinds)).alias("c")).select("c.kind", "c.f.*")
    return votes.groupBy("kind", *VOTES, *SHAPES).agg(F.count("*").cast("double").alias("n"))


def reliabilities(patterns: DataFrame, rounds: int = 12) -> dict[str, dict[str, float]]:
    """For each kind: the share of true candidates, and how often each labeler votes for true and for false ones.

    Each round weighs the pattern counts by the current belief and takes the
    new rates from one aggregate row a kind.
    """
    rates = {k: {"share": 0.5} | {f"{v}_{y}": (0.3, 0.7)[y] for v in VOTES for y in (0, 1)} for k in ("account", "secret")}
    for _ in range(rounds):
        believed = patterns.withColumn("p", belief(rates))
        weight = {1: F.col("p") * F.col("n"), 0: (1 - F.col("p")) * F.col("n")}
        sums = [F.sum(w * F.col(v)).alias(f"{v}_{y}") for v in VOTES for y, w in weight.items()]
        for row in believed.groupBy("kind").agg(F.sum(weight[1]).alias("yes"), F.sum(weight[0]).alias("no"), *sums).collect():
            of = {1: row.yes, 0: row.no}
            rates[row.kind] = {"share": (row.yes + 1) / (row.yes + row.no + 2)} | {f"{v}_{y}": (row[f"{v}_{y}"] + 1) / (of[y] + 2) for v in VOTES for y in of}
    return rates


def belief(rates: dict[str, dict[str, float]]) -> Column:
    """Probability that a candidate with these votes is personal data."""
    out = F.lit(0.0)
    for kind, r in rates.items():
        side = [_product([F.lit(r["share"] if y else 1 - r["share"]), *(F.when(F.col(v) == 1, r[f"{v}_{y}"]).otherwise(1 - r[f"{v}_{y}"]) for v in VOTES)]) for y in (0, 1)]
        out = F.when(F.col("kind") == kind, side[1] / (side[0] + side[1])).otherwise(out)
    return out


def span_classifier(patterns: DataFrame, rates: dict[str, dict[str, float]]) -> dict[str, dict[str, float]]:
    """Log-odds weights of each vote and shape, by kind, from the believed counts."""
    flags = VOTES + SHAPES
    p = patterns.withColumn("p", belief(rates))
    yes, no = F.col("p") * F.col("n"), (1 - F.col("p")) * F.col("n")
    odds = lambda a, b: F.log((F.sum(a) + 0.5) / (F.sum(yes) + 1)) - F.log((F.sum(b) + 0.5) / (F.sum(no) + 1))
    on = [odds(yes * F.col(f), no * F.col(f)).alias(f"{f}_1") for f in flags]
    off = [odds(yes * (1 - F.col(f)), no * (1 - F.col(f))).alias(f"{f}_0") for f in flags]
    prior = (F.log(F.sum(yes) + 0.5) - F.log(F.sum(no) + 0.5)).alias("prior")
    return {row.kind: row.asDict() for row in p.groupBy("kind").agg(prior, *on, *off).collect()}


def _accepted(kind: str, weights: dict[str, float] | None, taken: Column) -> Column:
    """Candidates that the classifier accepts and that touch no firm span."""
    if weights is None:
        return F.array().cast(f"array<{SPAN}>")

    def score(s: Column) -> Column:
        f = _flags(kind, s)
        return reduce(lambda a, b: a + b, [F.when(f[x] == 1, weights[f"{x}_1"]).otherwise(weights[f"{x}_0"]) for x in VOTES + SHAPES], F.lit(weights["prior"]))

    free = lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    return F.filter(kind, lambda s: (score(s) > 0) & free(s))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` plus one array of spans (start, end, value, before) for each of ``KINDS``.

    Null texts have none.  The labelers' reliabilities come from the candidates
    of all ``documents``; firm spans do not depend on them.
    """
    found = with_firm_spans(documents)
    patterns = cut_lineage(vote_patterns(with_firm_spans(documents.select("text"))))
    weights = span_classifier(patterns, reliabilities(patterns))
    firm = F.concat("email", "ip", "card", "phone")
    out = found.withColumn("account", _accepted("account", weights.get("account"), firm))
    return out.withColumn("secret", _accepted("secret", weights.get("secret"), F.concat(firm, "account")))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in brackets, such as ``[EMAIL]``; same columns.

    Where spans overlap, the one that begins first (the longer one, if several
    do) names the gap, and the rest of the others goes too.
    """
    marked = find_personal_data(documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "text"))
    kinds = [each(kind, lambda k, s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), F.lit(f"[{k.upper()}]").alias("name"))) for kind in KINDS]
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        inside = s["start"] < done["at"]
        return F.struct(F.greatest(done["at"], -s["end"]).alias("at"), F.when(inside, done["text"]).otherwise(F.concat(done["text"], kept, s["name"])).alias("text"))

    masked = F.aggregate(F.array_sort(F.concat(*kinds)), start, step, lambda x: F.concat(x["text"], F.substring(F.col("text"), (x["at"] + 1).cast("int"), F.length("text"))))
    clean = F.when(reduce(lambda a, b: a + b, [F.size(k) for k in KINDS]) > 0, masked).otherwise(F.col("text"))
    return marked.withColumn("row", F.col("row").withField("text", clean)).select("row.*")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of ``folder``."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    listed = lambda kinds: F.array_join(F.concat(*(each(kind, lambda k, s: F.concat_ws(":", F.lit(k), s["start"], s["end"])) for kind in kinds)), ",")
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(listed(KINDS[:4]), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
    )
