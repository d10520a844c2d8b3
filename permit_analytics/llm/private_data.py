"""Personal data in texts: patterns, word lists and context vote on candidate spans, and a model weighs the votes.

Everything runs as DataFrame expressions. Each document gets an array of candidate spans with three votes:

* form: the span passes its kind's pattern and checks (see ``KINDS``); such spans always count as personal data;
* list: the value begins or ends as the word lists say that real ones do (card issuers, calling and area codes,
  domain endings, networks in public use);
* context: a telling word stands shortly before it.

Expectation-maximisation estimates how far each vote can be trusted from how often the votes agree; it works on the
counts per vote pattern, a table of a few rows at any corpus size. A logistic regression is then trained on the
patterns, weighted by the estimated probabilities, and decides on spans whose form alone doesn't settle the matter:
spelled-out addresses, national phone numbers and card numbers with a wrong digit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of personal data in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
LABELS = {kind: f"<{kind.upper()}>" for kind in KINDS}
VOTES = ("form", "list", "context")

# Possessive and anchored forms, so that long runs of matching characters are read once. ``\G`` lets a match begin
# right where the last one ended.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = (r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+"
                 r"(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63}+)++")
NATIONAL_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])"

CONTEXT_CHARS = 40
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write to|courriel|correo)\b",
    "ip": r"(?i)\b(ip|address|host|server|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono)\b",
}
# Word lists of what real values begin or end with.
# Generic top-level domains; those of countries have two letters.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "pro", "aero", "coop", "museum",
                  "jobs", "mobi", "travel", "app", "dev", "online", "site", "shop", "store", "tech", "cloud", "xyz",
                  "[a-z]{2}")
# Networks that lead to no one: private, local, documentation, multicast and reserved ones.
RESERVED_NETWORKS = ("0", "10", "127", r"169\.254", r"172\.(?:1[6-9]|2[0-9]|3[01])", r"192\.0\.[02]", r"192\.168",
                     r"198\.1[89]", r"198\.51\.100", r"203\.0\.113", "22[4-9]", "2[3-5][0-9]")
# First digits and lengths of the numbers that card issuers give out.
CARD_ISSUERS = {
    "American Express": "3[47][0-9]{13}",
    "China UnionPay": "62[0-9]{14,17}",
    "Diners Club": "3(?:0[0-5]|[689][0-9])[0-9]{11,16}",
    "Discover": "6(?:011|4[4-9][0-9]|5[0-9]{2})[0-9]{12,15}",
    "JCB": "35(?:2[89]|[3-8][0-9])[0-9]{12,15}",
    "Maestro": "(?:5[0678]|6[0-9])[0-9]{12,17}",
    "Mastercard": "(?:5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)[0-9]{12}",
    "Visa": "4[0-9]{15}(?:[0-9]{3})?",
}
# Beginnings that no country's calling code has.
UNUSED_CALLING_CODES = ("0", "21[0459]", "28", "83", "89")
# National numbers: area code and exchange begin with 2 to 9, and no area code ends in 11.
AREA_CODE = "[2-9](?!11)[0-9]{2}[2-9]"
LISTED = {
    "email": rf"(?i)[.)\]] ?(?:{'|'.join(DOMAIN_ENDINGS)})$",
    "ip": rf"^(?!(?:{'|'.join(RESERVED_NETWORKS)})\.)",
    "card": f"^(?:{'|'.join(CARD_ISSUERS.values())})$",
    "phone": rf"^(?:\+(?!{'|'.join(UNUSED_CALLING_CODES)})|{AREA_CODE})",
}
# Lengths are added up in blocks, which keeps the work near the number of matches even in texts full of them.
BLOCK = 256


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often the result mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of card numbers: from the right, every second digit counts twice."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?"
        return value.rlike(rf"^(?=[0-9]){part}(?:\.(?=[0-9]){part}){{3}}$")
    if kind == "card":
        return F.when(digits.between(14, 19), passes_luhn(_digits(value))).otherwise(False)
    return digits.between(10, 15) if kind == "phone" else F.lit(True)


def is_listed(kind: str, value: Column) -> Column:
    """Whether the word lists know the beginning or end of a value; numbers are compared without their separators."""
    plain = F.regexp_replace(value, "[^+0-9]", "") if kind in ("card", "phone") else value
    return plain.rlike(LISTED[kind])


def _candidates(text: Column, kind: str, pattern: str, loose: bool = False) -> Column:
    """All matches of a pattern as spans with votes. Starts are sums over the text between and in the matches."""
    def spans(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda _, i: F.length(F.get(gaps, i)) + F.coalesce(
            F.length(F.get(found, i - 1)), F.lit(0)))

        def located(steps: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")),
                                 lambda b: _total(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))))
            return _bind(blocks, lambda blocks: F.transform(found, lambda value, i: _bind(
                _total(F.slice(blocks, F.lit(1), F.floor(i / BLOCK).cast("int")))
                + _total(F.slice(steps, (F.floor(i / BLOCK) * BLOCK + 1).cast("int"), i % BLOCK + 1)),
                lambda start: F.struct(
                    F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"),
                    (start + F.length(value)).alias("end"),
                    (F.lit(False) if loose else _valid(kind, value)).alias("form"),
                    is_listed(kind, value).alias("list"),
                    F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).rlike(CONTEXT[kind]).alias("context"),
                    _digits(value).alias("digits"), value.startswith("+").alias("plus")))))

        return _bind(steps, located)

    matched = _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _bind(F.split(text, pattern, -1), lambda gaps: spans(found, gaps))))
    if loose and kind == "phone":
        matched = F.filter(matched, lambda s: ~s["plus"])  # international numbers are found by their own pattern
    elif kind == "card":
        matched = F.filter(matched, lambda s: F.length(s["digits"]).between(14, 19))
    elif not loose:
        matched = F.filter(matched, lambda s: s["form"])
    return F.coalesce(F.transform(matched, lambda s: s.dropFields("digits", "plus")), F.array())


def candidates(text: Column) -> Column:
    """An array of candidate spans (kind number, start, end in code points, votes), by start and kind."""
    rules = [("email", EMAIL, "@"), ("ip", IP, "."), ("card", CARD, None), ("phone", PHONE, "+")]
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,form:boolean,list:boolean,context:boolean>>")
    parts = [F.when(F.contains(text, F.lit(sign)), _candidates(text, kind, pattern)).otherwise(empty) if sign
             else _candidates(text, kind, pattern) for kind, pattern, sign in rules]
    parts += [_candidates(text, "email", SPELLED_EMAIL, True), _candidates(text, "phone", NATIONAL_PHONE, True)]
    return F.when(text.rlike("[0-9@]|(?i)[(\\[]at[)\\]]"), F.array_sort(F.concat(
        *parts), lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
        .otherwise(F.signum(a["kind"] - b["kind"]).cast("int")))).otherwise(empty)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the votes; a span counts as personal data where their sum is above zero."""

    intercept: float
    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        total = sum((F.when(span[v], w).otherwise(0.0) for v, w in zip(VOTES, self.weights)), F.lit(self.intercept))
        return span["form"] | (total > 0)


def estimate_reliability(patterns: dict[tuple[bool, ...], int], turns: int = 50) -> dict[tuple[bool, ...], float]:
    """How probable personal data is behind each vote pattern, by expectation-maximisation.

    Votes are taken as independent given the truth; counts start from one half, so no vote is trusted blindly. The
    first guess is the majority of the votes.
    """
    belief = {votes: 0.9 if 2 * sum(votes) > len(votes) else 0.1 for votes in patterns}
    for _ in range(turns):
        mass = [sum(n * (belief[v] if truth else 1 - belief[v]) for v, n in patterns.items()) + 1 for truth in (0, 1)]
        agree = [[(sum(n * (belief[v] if truth else 1 - belief[v]) for v, n in patterns.items() if v[i]) + 0.5)
                  / mass[truth] for i in range(len(VOTES))] for truth in (0, 1)]
        for votes in patterns:
            odds = [mass[truth] * prod(p if vote else 1 - p for p, vote in zip(agree[truth], votes))
                    for truth in (0, 1)]
            belief[votes] = odds[1] / sum(odds)
    return belief


def train(spans: DataFrame) -> SpanModel:
    """Fit the span model on every candidate in the ``candidates`` column; without any, only the form counts."""
    votes = [F.col(f"span.{v}").alias(v) for v in VOTES]
    patterns = spans.select(F.explode("candidates").alias("span")).select(*votes).groupBy(*VOTES).count().collect()
    if not patterns:
        return SpanModel(-1.0, (0.0,) * len(VOTES))
    counts = {tuple(row[v] for v in VOTES): row["count"] for row in patterns}
    belief = estimate_reliability(counts)
    rows = [(*map(float, v), float(truth), max(n * (belief[v] if truth else 1 - belief[v]), 1e-9))
            for v, n in counts.items() for truth in (0, 1)]
    values = ", ".join(str(tuple(f"{x!r}D" for x in row)).replace("'", "") for row in rows)
    table = spans.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(VOTES)}, label, weight)")
    features = VectorAssembler(inputCols=list(VOTES), outputCol="features").transform(table)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(features)
    return SpanModel(fitted.intercept, tuple(fitted.coefficients.toArray().tolist()))


def find_private_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind number, start, end, form, ...) of every whole text.

    Null and empty texts have no spans; repeated rows give repeated rows; other columns are ignored. The candidates
    are stored once in the shared checkpoint folder, without the texts.
    """
    spans = docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("candidates")).checkpoint()
    return spans.select("doc_id", F.filter("candidates", train(spans).accepts).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind; spans that overlap are replaced as one."""
    def rebuilt(spans: Column) -> Column:
        def reach(count: Column) -> Column:
            return F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), count), lambda s: s["end"])), F.lit(0))

        labels = F.array(*[F.lit(LABELS[k]) for k in KINDS])
        pieces = F.transform(spans, lambda s, i: _bind(reach(i), lambda done: F.when(
            s["start"] >= done, F.concat(F.substring(text, done + 1, s["start"] - done), F.get(labels, s["kind"])))
            .otherwise("")))
        return F.concat(F.array_join(pieces, ""), F.substring(text, reach(F.size(spans)) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _bind(spans, rebuilt)).otherwise(text)
