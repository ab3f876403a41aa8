"""Find personal data by rules, and by a classifier trained without hand-made labels.

Strict patterns find email addresses, IP addresses, card numbers and phone
numbers; those spans always count. Looser patterns propose more candidates. Three
labelers vote on every candidate: its form, a gazetteer (top-level domains, card
issuers, dialling codes) and the words before it. Expectation-maximisation estimates
from their agreement how reliable each labeler is, and so how likely each pattern
of votes means personal data. A logistic regression trained on those
probabilities then decides on the loose candidates.

Everything over texts is DataFrame expressions. Only counts per vote pattern, at
most a few dozen rows, reach the driver.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.texts import read_documents, stage, whole_text

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
#: Strict forms. Possessive repeats and the conditions on what comes before keep the search linear
#: on long runs; they find the same spans as the plain forms.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose forms: a spelled-out address and a national phone number. Card-like numbers with a wrong
#: check digit are candidates too.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
#: What a gazetteer knows of each kind (top-level domains, public addresses, issuers, dialling codes).
KNOWN = {
    "email": r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ch|at)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+[1-9]|\(?[2-9][0-9]{2})",
}
#: Words that announce each kind.
CUES = {
    "email": r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b",
}
#: Loose candidates that are still well formed.
WELL_FORMED = {"email": r"(?i)[(\[]dot[)\]]", "phone": r"^(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$"}
CONTEXT_CHARS = 40
EM_ROUNDS = 50
#: A loose candidate counts from this probability on.
ACCEPTED = 0.8
VOTES = ("form", "known", "cue")
FEATURES = (*VOTES, "is_email", "is_card")
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _with_spans(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add all matches in ``text`` as an array of (start, end, value, before), in code points.

    Places follow from the lengths of the matches and of the text between them.
    """
    found = rows.withColumn("__m", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    cut = found.withColumn("__g", F.when(F.size("__m") > 0, F.split("text", pattern, -1)))
    none = F.array().cast(_SPANS)

    def add(spans: Column, i: Column) -> Column:
        gap, value = F.get("__g", i), F.get("__m", i)
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + F.length(gap)
        return F.concat(spans, F.array(F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))).cast(_SPANS))

    spans = F.when(F.size("__m") > 0, F.aggregate(F.sequence(F.lit(0), F.size("__m") - 1), none, add))
    return cut.withColumn(name, F.coalesce(spans, none)).drop("__m", "__g")


def _voted(kind: str, spans: Column, form) -> Column:
    """Spans with the labelers' votes (1 for personal data, otherwise 0)."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        form(s["value"]).cast("int").alias("form"),
        s["value"].rlike(KNOWN[kind]).cast("int").alias("known"),
        s["before"].rlike(CUES[kind]).cast("int").alias("cue"),
        F.lit(int(kind == "email")).alias("is_email"), F.lit(int(kind == "card")).alias("is_card")))


def _checked(kind: str, valid: bool) -> Column:
    """The strict matches of a kind that pass its check, or those that fail it."""
    return F.filter(f"__{kind}", lambda s: _is_valid(kind, s["value"]) == F.lit(valid))


def _matches(pattern: str):
    return lambda value: value.rlike(pattern)


def propose_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``strict`` (spans that count) and ``loose`` (candidates beside them), with their votes."""
    rows = docs.select(*keep, whole_text().alias("text"))
    for kind in KINDS:
        rows = _with_spans(rows, f"__{kind}", STRICT[kind])
    for kind in WELL_FORMED:
        rows = _with_spans(rows, f"__loose_{kind}", LOOSE[kind])
    strict = [_voted(kind, _checked(kind, True), lambda value: F.lit(True)) for kind in KINDS]
    loose = [_voted(kind, F.col(f"__loose_{kind}"), _matches(form)) for kind, form in WELL_FORMED.items()]
    loose.append(_voted("card", _checked("card", False), lambda value: F.lit(False)))
    found = rows.select(*keep, F.concat(*strict).alias("strict"), F.concat(*loose).alias("loose"))
    apart = F.filter("loose", lambda c: ~F.exists("strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return found.withColumn("loose", apart)


def vote_reliability(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of personal data per pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. They start out right four
    times in five; that belief keeps the weight of a tenth of the candidates, which
    settles which of the two classes is which.
    """
    prior = 5 + sum(counts.values()) / 10
    share, hit, false = 0.5, [0.8] * len(VOTES), [0.2] * len(VOTES)

    def chance(votes: tuple[int, ...]) -> float:
        yes = share * prod(h if v else 1 - h for v, h in zip(votes, hit))
        no = (1 - share) * prod(f if v else 1 - f for v, f in zip(votes, false))
        return yes / (yes + no)

    for _ in range(EM_ROUNDS):
        belief = {votes: (n * (p := chance(votes)), n * (1 - p)) for votes, n in counts.items()}
        positive, negative = (sum(b[i] for b in belief.values()) for i in (0, 1))
        share = (positive + 1) / (positive + negative + 2)
        hit, false = ([(sum(b[i] for v, b in belief.items() if v[j]) + prior * start) / (size + prior)
                       for j in range(len(VOTES))] for i, size, start in ((0, positive, 0.8), (1, negative, 0.2)))
    return {votes: chance(votes) for votes in counts}


def train_span_classifier(proposed: DataFrame) -> tuple[float, list[float]] | None:
    """Intercept and weights (by FEATURES) of the classifier, or None if there is no candidate."""
    spark = proposed.sparkSession
    groups = (proposed.select(F.explode(F.concat("strict", "loose")).alias("c"))
              .groupBy(*[F.col(f"c.{name}").alias(name) for name in FEATURES]).count().collect())
    counts: dict[tuple[int, ...], int] = {}
    for row in groups:
        votes = tuple(row[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + row["count"]
    if not counts:
        return None
    likely = vote_reliability(counts)
    examples = [(*map(float, row[:-1]), label, row["count"] * abs(1 - label - likely[tuple(row[v] for v in VOTES)]))
                for row in groups for label in (0.0, 1.0)]
    table = spark.createDataFrame(examples, [*FEATURES, "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table))
    return model.intercept, list(model.coefficients)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``base`` and ``spans`` to the ``keep`` columns: kind:start:end, by kind and start, comma-joined.

    ``base`` has the spans of strict form, ``spans`` also those that the classifier
    adds; neither overlaps a strict span. Further columns count the strict spans of
    each kind. A text without personal data has empty strings.
    """
    proposed = stage(propose_spans(docs, keep))
    trained = train_span_classifier(proposed)

    def accepted(span: Column) -> Column:
        intercept, weights = trained
        odds = sum((span[name] * F.lit(float(w)) for name, w in zip(FEATURES, weights)), F.lit(float(intercept)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds)) >= ACCEPTED

    every = F.concat("strict", F.filter("loose", accepted)) if trained else F.col("strict")
    number = [F.size(F.array_remove(F.transform("strict", lambda s: s["kind"] == F.lit(i)), False))
              .cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return proposed.select(*keep, *number, _joined(F.col("strict")).alias("base"), _joined(every).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document."""
    found = find_personal_data(read_documents(spark, data_dir), ["doc_id"])
    return found.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans")
