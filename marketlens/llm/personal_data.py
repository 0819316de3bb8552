"""Personal data in texts, by weak supervision.

Strict patterns find spans that always count.  Looser patterns propose more,
such as spelled-out addresses, numbers without a country code and secrets.
Five labelers vote on every span, strict or loose: its form, two word lists,
the words before it, and signs of a placeholder.  Expectation maximisation
estimates from the agreement of the votes how reliable each labeler is, and
a logistic regression trained on the resulting probabilities decides on the
loose spans.

Texts are searched once.  Votes are counted over all documents, and only the
counts of distinct vote patterns leave the cluster: at most 3 to the power of
5 for each kind of span.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Interim, positional, restored
from marketlens.sources.tables import scan_table

KINDS = ["email", "ip", "card", "phone", "secret"]

#: Strict patterns: (kind, quick test of a text, pattern, test of a match).
#: A text with a match always passes the quick test.  That looks for a rare character first and only then around it, and
#: so rules out most texts at a fraction of the pattern's cost.
#: Possessive repeats and the looks behind keep the search linear in the length of a text.
_DIGITS = r"[^0-9]"
STRICT = [
    ("email", lambda t: t.contains("@"), r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True)),
    ("ip", lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]"), r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    ("card", lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){11}"), r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", lambda v: _passes_luhn(F.regexp_replace(v, _DIGITS, ""))),
    ("phone", lambda t: t.contains("+"), r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(F.regexp_replace(v, _DIGITS, "")).between(9, 15)),
]

#: Secrets known by their own form: cloud, code host, chat and payment keys, signed tokens, private keys, logins in addresses.
KNOWN_SECRET = (
    r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{22,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+"
    r"|[sr]k_live_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
    r"|-----BEGIN (?:[A-Z]{2,9} ){0,2}PRIVATE KEY-----|(?:https?|ftp|postgres|mysql|mongodb|redis)://[^\s/:@]{1,64}:[^\s/:@]{1,128}@"
)
#: ... or by the word that they are assigned to.
SECRET = (
    r"(?<![A-Za-z0-9])(?:(?i:api[_-]?key|access[_-]?key|secret[_-]?key|private[_-]?key|client[_-]?secret|auth[_-]?token|password|passwd|pwd|secret|token)"
    r"[ \"']{0,2}[:=][ \"']{0,2}[A-Za-z0-9+/_.-]{8,}+|" + KNOWN_SECRET + ")"
)
#: Every secret has one of these characters right after one of these beginnings, or a login's two colons.
SECRET_SIGN = (
    r"[:=_KzJ-](?:(?<=(?i:key|secret|token|password|passwd|pwd)[ \"']{0,2}[:=]"
    r"|AK|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|k_live_|AIz|eyJ|-----)|(?<=:)//[^\s/:@]{1,64}:)"
)
#: Loose patterns of the same form; their matches count only if the classifier accepts them.
LOOSE = [
    ("email", lambda t: t.rlike(r"[(\[](?i:at)[)\]]"), r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[(\[]at[)\]] ?[a-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]++)++", lambda v: F.lit(True)),
    ("phone", lambda t: t.rlike(r"0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3}"), r"(?<![0-9+.-])(?<!\+[0-9]{1,3} )\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3,5}(?![0-9.-])", lambda v: F.lit(True)),
    ("secret", lambda t: t.rlike(SECRET_SIGN), SECRET, lambda v: F.lit(True)),
]

#: Word lists of the labelers, by kind: endings or beginnings that real data have ...
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|pl|ru|br|in|jp|cn)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0)",
    "secret": r"^(?i:api|access|secret|private|client|auth|password|passwd|pwd|token)|^(?:" + KNOWN_SECRET + ")",
}
#: ... and cues in the words before a span.
CUES = {
    "email": r"(?i)mail|contact|write to|address",
    "ip": r"(?i)\bip\b|host|server|address|client",
    "card": r"(?i)card|visa|master|amex|pay|account",
    "phone": r"(?i)tel|phone|call|fax|mobile|contact",
    "secret": r"(?i)login|auth|config|export|credential",
}
#: The full form of each kind.
FORM = {
    "email": r"^[^@]+@[^@]+\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^(?:[0-9]{13,16}|[0-9]{4}(?:[ -][0-9]{4}){3})$",
    "phone": r"^\+?[0-9 ]*\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,5}){2,4}$",
    "secret": r"^(?=.{16})(?:[^:=]*+[:=])?+(?=.*[0-9])(?=.*[A-Za-z])|^-----BEGIN|^[a-z]+://",
}
#: Words that announce a number of another sort, and marks of placeholders.
OTHER_NUMBER = r"(?i)\b(?:version|isbn|issn|section|figure|page|article|chapter|release)\W{0,3}$"
PLACEHOLDER = r"(?i)x{4,}|\*{3,}|your[_-]|changeme|placeholder|(.)\1{7,}|12345678"

CONTEXT_CHARS = 30
EM_STEPS = 50


def _passes_luhn(digits: Column) -> Column:
    from_right = F.reverse(digits)
    doubled = lambda i: F.substr(from_right, i, F.lit(1)).cast("int") * (F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda s, i: s + F.when(doubled(i) > 9, doubled(i) - 9).otherwise(doubled(i)))
    return total % 10 == 0


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One character per labeler: + for personal data, - against, 0 for no opinion."""
    vote = lambda test, yes, no: F.when(test, yes).otherwise(no)
    return F.concat(
        vote(value.rlike(FORM[kind]), "+", "-"), vote(value.rlike(GAZETTEER[kind]), "+", "-"), vote(before.rlike(CUES[kind]), "+", "0"),
        vote(before.rlike(OTHER_NUMBER), "-", "0"), vote(value.rlike(PLACEHOLDER), "-", "0"))


def _matches(text: Column, kind: str, may_match, pattern: str, valid) -> Column:
    """Spans of one pattern: start and end in characters, kind and votes.

    Starts are the running lengths of the pieces between matches.
    """
    span = "struct<start: int, kind: int, end: int, votes: string>"
    nothing = F.array().cast(f"array<{span}>")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        before = F.substr(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), _votes(kind, part["value"], before).alias("votes"))
        return F.when(part["value"].isNull(), state).otherwise(F.struct(
            end.alias("at"),
            F.when(valid(part["value"]), F.concat(state["found"], F.array(one.cast(span)))).otherwise(state["found"]).alias("found")))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda s: s["found"])
    return F.when(may_match(text) & text.rlike(pattern), found).otherwise(nothing)


def estimate_reliability(patterns: list[tuple[int, str, int]], steps: int = EM_STEPS) -> list[float]:
    """Probability that a span with each (kind, votes, count) is personal data.

    Labelers are taken as independent given the truth.  The estimate starts
    from the balance of votes; a smoothing of one span keeps it defined for
    votes that are rare or unanimous.
    """
    balance = [v.count("+") - v.count("-") for _, v, _ in patterns]
    truth = [1 / (1 + math.exp(-b)) for b in balance]
    for _ in range(steps):
        side = []
        for weight in (truth, [1 - t for t in truth]):
            total = sum(w * n for w, (_, _, n) in zip(weight, patterns))
            prior, like = {}, {}
            for w, (kind, votes, n) in zip(weight, patterns):
                prior[kind] = prior.get(kind, 1.0) + w * n
                for vote in enumerate(votes):
                    like[vote] = like.get(vote, 1.0) + w * n
            side.append([math.log(prior[k]) + sum(math.log(like[x] / (total + 3)) for x in enumerate(v)) for k, v, _ in patterns])
        truth = [1 / (1 + math.exp(min(700.0, no - yes))) for yes, no in zip(*side)]
    return truth


def _features(kind: Column, votes: Column) -> list[Column]:
    """What the classifier sees of a span: its kind, and each vote as 1, 0 or -1."""
    vote = lambda i: F.when(F.substring(votes, i, 1) == "+", 1.0).when(F.substring(votes, i, 1) == "-", -1.0).otherwise(0.0)
    return [(kind == k).cast("double") for k in range(len(KINDS))] + [vote(i) for i in range(1, 6)]


def _train(spark: SparkSession, patterns: list[tuple[int, str, int]]) -> tuple[list[float], float]:
    """Weights of the classifier, trained on every pattern as both classes, weighted by probability and count."""
    rows = [(k, v, label, n * p) for (k, v, n), t in zip(patterns, estimate_reliability(patterns)) for label, p in ((1.0, t), (0.0, 1 - t))]
    table = spark.createDataFrame(rows, "kind int, votes string, label double, weight double")
    table = table.select("label", "weight", array_to_vector(F.array(*_features(F.col("kind"), F.col("votes")))).alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(table)
    return [float(c) for c in model.coefficients], float(model.intercept)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus ``spans``, which replaces a column of that name.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    ``strict``, and spans are in the order of start, then of ``KINDS``.  All
    matches of the strict patterns are there; loose ones if the classifier
    accepts them and they overlap no strict one.  So the password in
    ``ftp://user:password@host.example`` is reported as part of an email.

    A NULL or empty text has no spans.  Without any span nothing is trained.
    Repeated rows are searched one by one and count as often in training.
    """
    spark = docs.sparkSession
    rows, names = positional(docs)
    text = names.pop(text_col)
    search = lambda patterns: F.coalesce(F.concat(*[_matches(F.col(text), *p) for p in patterns]), F.array().cast("array<struct<start: int, kind: int, end: int, votes: string>>"))
    found = Interim(spark, "personal").keep(
        rows.select(*names.values(), search(STRICT).alias("strict"), search(LOOSE).alias("loose")), "found")
    counts = found.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n"))
    patterns = sorted((r.kind, r.votes, r.n) for r in counts.collect())

    apart = lambda s: ~F.exists("strict", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    if patterns:
        weights, intercept = _train(spark, patterns)
        score = lambda s: sum((w * f for w, f in zip(weights, _features(s["kind"], s["votes"]))), F.lit(intercept))
        accepted = F.filter("loose", lambda s: (score(s) > 0) & apart(s))
    else:
        accepted = F.col("loose")
    public = lambda strict: lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("order"), s["end"].alias("end"), F.lit(strict).alias("strict"))
    spans = F.array_sort(F.concat(F.transform("strict", public(True)), F.transform(accepted, public(False))))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select(*restored(names, ("spans",)), F.transform(spans, lambda s: F.struct(
        s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"), F.get(kinds, s["order"]).alias("kind"), s["strict"].alias("strict"))).alias("spans"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: strict spans counted by kind, all spans as kind:start:end, and how many spans and secrets they are."""
    found = find_personal_data(scan_table(spark, root, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ["email", "ip", "card", "phone"]), F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"), F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("long").alias("n_secret"))
