"""Finding personal data and secrets in texts, with DataFrame expressions only.

Four kinds have an exact form and are found by rule.  Beyond them, every other
word with a digit or an ``@`` is a candidate.  Labelers vote on candidates: by
their form (regular expressions), by known beginnings and words (gazetteer) and
by the words in front (context).  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is; the resulting
probabilities train a naive Bayes classifier on the candidates' features, and
candidates that it finds more likely private than not are added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stage

LOCAL = "[A-Za-z0-9._%+-]"
#: The kinds found by rule.  Possessive repeats and fixed starts keep the search linear on long runs;
#: \G lets a match begin where the last one ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
ADDED = "private"
#: A word from its first digit or ``@`` on (what stands before that is taken from the text in front), or any
#: longer word that a text assigns to a password or the like.
ASSIGNED = r"(?<=[\s:=])(?<=(?i:password|passwd|pwd|passphrase|secret|token)[\"']?\s{0,2}[:=]\s{0,2})\S{8,}+"
CANDIDATE = rf"[0-9@]\S*+|{ASSIGNED}"

SECRET_STARTS = "(?i)^[\"'(]*(akia|asia|ghp_|sk-|xox|eyj|password|passwd|pwd|secret|token|key|iban)"
PRIVATE_WORDS = r"(?i)(password|passwd|secret|token|key|login|account|iban|ssn|passport|phone|tel|call|mail|contact|card)\W{0,4}$"
PUBLIC_WORDS = r"(?i)(version|license|licence|chapter|section|page|figure|table|year|by|cc|vol|no)\W{0,4}[A-Za-z-]{0,6}\W{0,2}$"


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The card checksum: every second digit from the right counts double, with its digits added up."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = digits_of(match)
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(match)).between(8, 15)
    return F.lit(True)


def with_matches(docs: DataFrame, text: str, pattern: str, name: str, needed: str | None = None) -> DataFrame:
    """Append ``name``: the matches of ``pattern`` with start and end, in code points, and the text since the last one.

    Positions are sums of the lengths of all matches and gaps before.  The sums
    are taken over blocks of about the square root of their number, so that
    long texts with many matches stay cheap.
    """
    value = F.col(text)
    if needed:
        value = F.when(value.contains(needed), value)
    found = docs.withColumn("_matches", F.coalesce(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), F.array().cast("array<string>")))
    found = found.withColumn("_gaps", F.when(F.size("_matches") > 0, F.split(text, pattern, -1)))
    found = found.withColumn(
        "_widths", F.zip_with("_gaps", "_matches", lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
    ).withColumn("_block", F.ceil(F.sqrt(F.size("_matches") + 1)).cast("int"))

    def total(widths: Column) -> Column:
        return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

    found = found.withColumn("_sums", F.when(F.size("_matches") > 0, F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_matches") / F.col("_block")).cast("int")),
        lambda b: total(F.slice("_widths", b * F.col("_block") + 1, F.col("_block"))),
    )))

    def place(match: Column, i: Column) -> Column:
        whole = F.floor(i / F.col("_block")).cast("int")
        start = (
            total(F.slice("_sums", F.lit(1), whole))
            + total(F.slice("_widths", whole * F.col("_block") + 1, i - whole * F.col("_block")))
            + F.length(F.get("_gaps", i))
        )
        return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("text"),
                        F.get("_gaps", i).alias("gap"))

    return found.withColumn(name, F.transform("_matches", place)).drop("_matches", "_gaps", "_widths", "_block", "_sums")


def whole_word(match: Column) -> Column:
    """The match with all of its word that stands in front of it, and the 40 characters before the word."""
    gap = match["gap"]
    head = F.substring_index(F.translate(gap, "\t\n\x0b\f\r", " " * 5), " ", -1)
    before = F.length(gap) - F.length(head)
    return F.struct(
        (match["start"] - F.length(head)).alias("start"), match["end"].alias("end"), F.concat(head, match["text"]).alias("text"),
        F.substring(gap, F.greatest(before - 39, F.lit(1)), F.least(before, F.lit(40))).alias("front"),
        (~match["text"].rlike("^[0-9@]")).alias("assigned"),
    )


def votes(word: Column, front: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 private, 0 not, null for no opinion."""
    digits, size = F.length(digits_of(word)), F.length(word)
    mixed = word.rlike("[A-Za-z]") & (digits >= 3) & (size >= 16)
    return {
        "form": F.when(mixed | word.rlike("^[\"'(]*[0-9]{9,}[\"').,]*$") | word.contains("@"), 1).when(digits <= 4, 0),
        "gazetteer": F.when(word.rlike(SECRET_STARTS), 1).when(word.rlike(r"^[0-9]{1,3}([.,:][0-9]{1,3})?[.,;:)]*$"), 0),
        "context": F.when(front.rlike(PRIVATE_WORDS), 1).when(front.rlike(PUBLIC_WORDS), 0),
        "spread": F.when((digits >= 6) & (digits * 5 >= size), 1).when(size <= 6, 0),
    }


def features(word: Column, front: Column) -> dict[str, Column]:
    """What the final classifier sees: a few small categories."""
    digits = F.length(digits_of(word))
    return {
        "length": F.least(F.floor(F.log2(F.length(word))), F.lit(7)).cast("string"),
        "digits": F.least(F.floor(F.log2(digits + 1)), F.lit(5)).cast("string"),
        "letters": F.concat(word.rlike("[a-z]").cast("string"), word.rlike("[A-Z]").cast("string")),
        "sign": F.regexp_extract(word, "([=@\"+/:_-])", 1),
        "start": word.rlike(SECRET_STARTS).cast("string"),
        "front": F.when(front.rlike(PRIVATE_WORDS), "private").when(front.rlike(PUBLIC_WORDS), "public").otherwise(""),
    }


LABELERS = ("form", "gazetteer", "context", "spread")
FEATURES = ("length", "digits", "letters", "sign", "start", "front")


def label_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``_base`` (spans found by rule) and ``_candidates`` (other spans with votes and features)."""
    out = docs
    for kind, pattern in PATTERNS.items():
        out = with_matches(out, text, pattern, f"_{kind}", NEEDED.get(kind))
        out = out.withColumn(f"_{kind}", F.transform(
            F.filter(f"_{kind}", lambda m: is_valid(kind, m["text"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
        ))
    out = out.withColumn("_base", F.concat(*(f"_{k}" for k in PATTERNS))).drop(*(f"_{k}" for k in PATTERNS))
    out = with_matches(out, text, CANDIDATE, "_words").withColumn("_words", F.transform("_words", whole_word))
    other = F.filter("_words", lambda w: ~F.exists("_base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return out.withColumn("_candidates", F.transform(other, lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["assigned"].alias("assigned"),
        F.struct(*(v.alias(k) for k, v in votes(w["text"], w["front"]).items())).alias("votes"),
        F.struct(*(v.alias(k) for k, v in features(w["text"], w["front"]).items())).alias("features"),
    ))).drop("_words")


@dataclass
class SpanModel:
    """Log-odds that a candidate is private: a base and one weight per feature value."""

    base: float
    weights: dict[str, dict[str, float]]

    def log_odds(self, of: Column) -> Column:
        total = F.lit(self.base)
        for name, own in self.weights.items():
            if own:
                table = F.create_map(*[F.lit(x) for pair in sorted(own.items()) for x in pair])
                total = total + F.coalesce(F.try_element_at(table, of[name]), F.lit(0.0))
        return total


def fit_span_model(labelled: DataFrame, rounds: int = 12) -> SpanModel:
    """Estimate the labelers' reliabilities, then train the classifier on what they imply.

    All candidates count, as sums over their vote patterns and feature values,
    of which there are few whatever the size of the data.  Without candidates
    the model adds nothing.
    """
    seen = stage(
        labelled.select(F.explode("_candidates").alias("c")).groupBy("c.votes", "c.features").count(), "span-patterns"
    )
    rate = {k: (0.8, 0.2) for k in LABELERS}  # how often a vote is 1 on private and on other candidates
    prior = 0.5

    def private() -> Column:
        odds = F.lit(math.log(prior / (1 - prior)))
        for k, (a, b) in rate.items():
            vote = F.col("votes")[k]
            odds = odds + F.when(vote == 1, math.log(a / b)).when(vote == 0, math.log((1 - a) / (1 - b))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    for _ in range(rounds):
        p, n = private(), F.col("count")
        sums = [F.sum(n).alias("n"), F.sum(n * p).alias("p")]
        for k in LABELERS:
            vote = F.col("votes")[k]
            sums += [F.sum(F.when(vote.isNotNull(), n * p)).alias(f"{k}_p"), F.sum(F.when(vote == 1, n * p)).alias(f"{k}_p1"),
                     F.sum(F.when(vote.isNotNull(), n * (1 - p))).alias(f"{k}_o"), F.sum(F.when(vote == 1, n * (1 - p))).alias(f"{k}_o1")]
        r = seen.agg(*sums).first()
        if not r.n:
            return SpanModel(-20.0, {})
        prior = (r.p + 1) / (r.n + 2)
        # A labeler is taken to be right more often than not, which fixes what the two classes mean.
        rate = {k: (max(0.55, ((r[f"{k}_p1"] or 0) + 4) / ((r[f"{k}_p"] or 0) + 5)),
                    min(0.45, ((r[f"{k}_o1"] or 0) + 1) / ((r[f"{k}_o"] or 0) + 5))) for k in LABELERS}
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("name"), F.col("features")[f].alias("value")) for f in FEATURES)))
    p, n = private(), F.col("count")
    table = (
        seen.select((n * p).alias("p"), (n * (1 - p)).alias("o"), values.alias("f"))
        .groupBy("f.name", "f.value").agg(F.sum("p").alias("p"), F.sum("o").alias("o")).collect()
    )
    weights: dict[str, dict[str, float]] = {f: {} for f in FEATURES}
    total_p, total_o = prior * r.n, (1 - prior) * r.n
    for t in table:
        weights[t.name][t.value] = math.log((t.p + 1) / (total_p + 2)) - math.log((t.o + 1) / (total_o + 2))
    return SpanModel(math.log(prior / (1 - prior)), weights)


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``spans``: kind, start and end (code points, end exclusive) of all personal data in each text.

    Kinds are email, ip, card and phone, found by rule, then private, added by
    the classifier; spans are ordered by kind as listed, then start.  What a text
    assigns to a password, secret or token is private in any case.  Null and
    empty texts have none.  Rows are judged one by one.  Columns named like
    ``spans`` are replaced; ``keep_text=False`` leaves the text out.
    """
    labelled = label_spans(docs.drop("spans"), text)
    labelled = stage(labelled if keep_text else labelled.drop(text), "labelled-spans")
    model = fit_span_model(labelled)
    added = F.transform(
        F.filter("_candidates", lambda c: c["assigned"] | (model.log_odds(c["features"]) > 0)),
        lambda c: F.struct(F.lit(ADDED).alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    return labelled.withColumn("spans", F.concat("_base", added)).drop("_base", "_candidates")


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace each of the ``spans`` in the text by its kind in brackets, e.g. ``[email]``; overlapping spans by the first."""
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rows = found.withColumn("_spans", by_start)
    before = F.transform("_spans", lambda s, i: F.coalesce(F.array_max(F.slice("_spans", F.lit(1), i)["end"]), F.lit(0)))
    rows = rows.withColumn("_done", before)
    pieces = F.transform("_spans", lambda s, i: F.when(
        s["start"] >= F.get("_done", i),
        F.concat(F.substring(F.col(text), F.get("_done", i) + 1, s["start"] - F.get("_done", i)), F.lit("["), s["kind"], F.lit("]")),
    ).otherwise(""))
    rest = F.substring(F.col(text), F.array_max(F.col("_spans")["end"]) + 1, F.length(text))
    masked = F.when(F.size("_spans") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col(text))
    return rows.withColumn(text, masked).drop("_spans", "_done")
