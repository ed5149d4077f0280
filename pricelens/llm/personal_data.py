"""Find personal data: fixed patterns, and looser ones that a trained classifier accepts.

Patterns propose spans. Labelers then vote on each: its shape, a gazetteer of
name endings and reserved numbers, and the words before and after it. No span
is labelled by hand. Expectation-maximisation estimates how reliable each
labeler is from how they agree, and its posteriors train the classifier that
decides on the looser spans. All passes over text and spans are SQL
expressions; only counts of vote patterns, at most a few thousand rows,
come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kind, cheap test that a text may have it, and pattern. A match starts where a run of its first
#: characters starts, or where the last match ended, which finds the same spans without retrying inside runs.
_PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    "masked_email": (r"(?i)[\[( ]at[\]) ]", r"(?i)[a-z0-9._-]{1,64}(?: at |\x20?[\[(]at[\])]\x20?)[a-z0-9-]{1,63}(?: dot |\x20?[\[(]dot[\])]\x20?|\.)[a-z]{2,12}\b"),
    "local_phone": (r"[0-9][ .-][0-9]{4}", r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[ -])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9-])"),
    "id_number": (r"[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
KINDS = tuple(_PATTERNS)
_CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|call|tel|phone|mobile|fax|ssn|social security|card|visa|account|ip|address|write to|reach)\b"
_AGAINST = r"(?i)\b(?:version|isbn|part|order|page|chapter|figure|table|serial|build|release|section)\b"
_ENDINGS = r"(?i)(?:\.|dot[\])]?\x20?)(?:com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu)$"
_RESERVED = r"^(?:0\.|127\.|255\.|000|666|9[0-9]{2}-)|555.?01[0-9]{2}$"
LABELERS = ("shape", "listed", "before", "after")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, read from the right with every second one doubled, sum to a multiple of ten."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("s"), F.lit(1).alias("f")),
        lambda a, d: F.struct(
            (a["s"] + F.floor(d.cast("int") * a["f"] / 10).cast("int") + (d.cast("int") * a["f"]) % 10).alias("s"),
            (3 - a["f"]).alias("f")),
        lambda a: a["s"],
    )
    return total % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """The check that a match of the kind must pass."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(match)).between(12, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Spans of one kind as an array of (start, kind number, end, match).

    Each piece runs from the end of the last match to the end of the next,
    so the lengths before give the positions. \\G keeps the search from starting again inside a piece.
    """
    test, pattern = _PATTERNS[kind]
    whole = rf"(?s)\G(.*?)({pattern})"
    span = "start int, kind int, end int, match string"
    empty = F.array().cast(f"array<struct<{span}>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(whole), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("match"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        made = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        x["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(a["out"], F.array(made)).alias("out"))

    spans = F.aggregate(pairs, state, step, lambda a: a["out"])
    return F.when(text.rlike(test), F.filter(spans, lambda s: _holds(kind, s["match"]))).otherwise(empty)


def _is(kind: int):
    return lambda k: F.when(k == kind, 1)


def _votes(text: Column, span: Column) -> Column:
    """What each labeler says of a span: 1 for personal data, -1 against, 0 for no opinion."""
    before = F.substring(text, F.greatest(F.lit(1), span["start"] - 29), F.least(span["start"], F.lit(30)))
    after = F.substring(text, span["end"] + 1, F.lit(20))
    match, digits = span["match"], F.length(_digits(span["match"]))
    shape = F.when(span["kind"].isin(0, 4), F.when(F.length(match).between(8, 60), 1).otherwise(-1)).otherwise(
        F.when(digits.between(7, 16), 1).otherwise(-1))
    listed = F.when(match.rlike(_RESERVED), -1).when(match.rlike(_ENDINGS) | (digits >= 9), 1).otherwise(0)
    near = [F.when(x.rlike(_AGAINST), -1).when(x.rlike(_CONTEXT), 1).otherwise(0) for x in (before, after)]
    return F.struct(*(v.alias(n) for v, n in zip((shape, listed, *near), LABELERS)))


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 25) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of true spans, and each labeler's chance of each vote for true and for false spans.

    ``patterns`` counts how often each combination of votes occurs. Starts
    from majority votes, and adds one imagined vote of each kind so that no
    chance is 0.
    """
    true = {p: 0.9 if sum(p) > 0 else 0.5 if sum(p) == 0 else 0.1 for p in patterns}
    share, chances = 0.5, []
    for _ in range(rounds):
        total, yes = sum(patterns.values()) + 2, sum(n * true[p] for p, n in patterns.items()) + 1
        share = yes / total
        chances = []
        for i in range(len(LABELERS)):
            counts = {v: [1 + 2 * (v > 0), 1 + 2 * (v < 0)] for v in (-1, 0, 1)}
            for p, n in patterns.items():
                counts[p[i]][0] += n * true[p]
                counts[p[i]][1] += n * (1 - true[p])
            sums = [sum(c[k] for c in counts.values()) for k in (0, 1)]
            chances.append({v: (c[0] / sums[0], c[1] / sums[1]) for v, c in counts.items()})
        for p in patterns:
            log = math.log(share / (1 - share)) + sum(math.log(chances[i][v][0] / chances[i][v][1]) for i, v in enumerate(p))
            true[p] = 1 / (1 + math.exp(-max(-50.0, min(50.0, log))))
    return share, chances


def train_classifier(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 200, rate: float = 0.5) -> list[float]:
    """Weights of a logistic model (last: the constant) for (features, soft label, count) rows."""
    size = len(rows[0][0]) if rows else 0
    weights, total = [0.0] * (size + 1), sum(n for *_, n in rows) or 1
    for _ in range(rounds):
        slope = [0.002 * w for w in weights]
        for features, label, n in rows:
            x = (*features, 1)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - label
            for i, v in enumerate(x):
                slope[i] += error * v * n / total
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = 0.5) -> DataFrame:
    """Personal data in every text.

    Returns per row the id; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    the counts of spans that match these fixed patterns; ``base_sha256``, the
    hash of these spans; and ``spans``, which also has the looser kinds that
    the classifier accepts, as kind:start:end in code points.

    A null text is an empty one. Without any span there is nothing to train
    and the result is empty strings. Repeated rows get equal results.
    Columns other than the two named are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    spans = F.concat(*(_found(F.col("text"), k) for k in KINDS))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("found", spans)
    found = materialize(found.select("id", F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        _votes(F.col("text"), s).alias("votes"))).alias("found")))

    votes = [F.col(f"s.votes.{n}").alias(n) for n in LABELERS]
    loose = (F.col("s.kind") >= len(BASE_KINDS)).cast("int").alias("loose")
    counted = found.select(F.explode("found").alias("s")).groupBy(*votes, loose).count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in counted:
        patterns[tuple(r)[:-2]] = patterns.get(tuple(r)[:-2], 0) + r["count"]
    share, chances = estimate_reliability(patterns)

    def posterior(p: tuple[int, ...]) -> float:
        log = math.log(share / (1 - share)) + sum(math.log(chances[i][v][0] / chances[i][v][1]) for i, v in enumerate(p))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, log))))

    *weights, constant = train_classifier([(tuple(r)[:-1], posterior(tuple(r)[:-2]), r["count"]) for r in counted]) or [0.0]
    weights = weights or [0.0] * (len(LABELERS) + 1)

    def accepted(s: Column) -> Column:
        score = F.lit(constant + weights[-1])
        for n, w in zip(LABELERS, weights):
            score = score + s["votes"][n] * w
        return (s["kind"] < len(BASE_KINDS)) | (score >= math.log(accept / (1 - accept)))

    names = F.array(*map(F.lit, KINDS))
    named = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return found.withColumn("found", F.array_sort("found")).select(
        F.col("id").alias(id_col),
        *(F.size(F.array_compact(F.transform("found.kind", _is(k)))).cast("long").alias(f"n_{n}")
          for k, n in enumerate(BASE_KINDS)),
        F.sha2(named(base), 256).alias("base_sha256"),
        named(F.filter("found", accepted)).alias("spans"),
    )
