"""Find personal data in whole texts: exact base rules, and spans chosen by boosted trees.

Generous patterns propose overlapping candidates.  Gradient-boosted trees score each by
its form and by the text before it, and those above a calibrated threshold join the spans
of the base rules, as do all secrets that the text itself announces.  The trees are fitted on
the candidates of all documents and then written out as one
SQL expression, so the search runs inside each row, without a join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.session import checkpoint_root

# Runs of the leading class are taken whole, from their start or from the previous match,
# so that a long run without a match is read once.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])",
    "secret": r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{16,}+",
}
KINDS = (*PATTERNS, *CANDIDATES)

FEATURES = ("length", "digits", "uppers", "lowers", "marks", "turns", "is_secret", "before_letter", "before_mark")
CONTEXT = 24
"""Characters before a candidate that labels and features see."""
TREES, DEPTH = 8, 3
PRECISION = 0.98
"""Share of right spans among those chosen that the threshold must reach on candidates that trees have not seen."""

_OPEN, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002"
_ASSIGNED = r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?$"
_ISSUED = r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-)"


BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of 0 and all values before each element, and of all values at the end.

    Arrays grow by copying, so this works in blocks, and then over the blocks.
    """
    grow = lambda done, value: F.concat(done, F.array(combine(F.element_at(done, -1), value)))
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: F.aggregate(F.slice(v, b * BLOCK + 1, BLOCK), F.array(F.lit(0)), grow))
    before = lambda parts: F.slice(F.aggregate(parts, F.array(F.lit(0)), lambda done, p: grow(done, F.element_at(p, -1))), 1, F.size(parts))
    joined = lambda parts: F.flatten(F.zip_with(parts, before(parts), lambda p, first: F.transform(F.slice(p, 1, BLOCK), lambda x: combine(first, x))))
    return _let(values, lambda v: _let(blocks(v), joined))


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut before each match, with a mark after it; null without a match.

    The marks are private-use characters, which are replaced by another where the text has them.
    """
    held = text.contains(_OPEN) | text.contains(_CLOSE)
    plain = F.when(held, F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text)
    marked = F.regexp_replace(plain, F.lit(f"({pattern})"), F.lit(f"{_OPEN}$1{_CLOSE}"))
    return F.when(text.rlike(pattern), F.split(marked, _OPEN))


def _spans(pieces: Column, kind: str) -> Column:
    """Array of matches: start and end in code points, the kind's order, what was found and what is before it."""
    lengths = F.transform(pieces, lambda p, i: F.char_length(p) - F.when(i > 0, 1).otherwise(0))
    matches = lambda starts: F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda p, i: F.struct(
            F.get(starts, i + 1).alias("start"),
            (F.get(starts, i + 1) + F.char_length(F.substring_index(p, _CLOSE, 1))).alias("end"),
            F.lit(KINDS.index(kind)).alias("kind"),
            F.substring_index(p, _CLOSE, 1).alias("found"),
            F.right(F.substring_index(F.get(pieces, i), _CLOSE, -1), F.lit(CONTEXT)).alias("before"),
        ),
    )
    matches = F.when(pieces.isNotNull(), _let(_running(lengths, lambda a, b: a + b), matches))
    return F.coalesce(matches, F.array().cast("array<struct<start:int,end:int,kind:int,found:string,before:string>>"))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit fits."""
    size = F.char_length(digits)
    value = lambda i: digits.substr(size - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, 2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.char_length(_digits(found))
    if kind == "card":
        return F.when(size.between(12, 19), passes_luhn(_digits(found))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _count(found: Column, kept: str) -> Column:
    return F.char_length(F.regexp_replace(found, f"[^{kept}]", "")).cast("double")


def _features(span: Column) -> dict[str, Column]:
    found = span["found"]
    return {
        "length": F.char_length(found).cast("double"),
        "digits": _count(found, "0-9"),
        "uppers": _count(found, "A-Z"),
        "lowers": _count(found, "a-z"),
        "marks": _count(found, r"\x20().+_-"),
        "turns": F.char_length(F.regexp_replace(F.regexp_replace(found, "[0-9]+", "0"), "[^0]+", "")).cast("double"),
        "is_secret": (span["kind"] == KINDS.index("secret")).cast("double"),
        "before_letter": span["before"].rlike(r"[A-Za-z]\s?$").cast("double"),
        "before_mark": span["before"].rlike(r"[=:\"'(]\s?$").cast("double"),
    }


def _announced(span: Column) -> Column:
    """Whether a candidate is a secret by its name or by the start of an issued key."""
    return (span["kind"] == KINDS.index("secret")) & (span["before"].rlike(_ASSIGNED) | span["found"].rlike(_ISSUED))


def with_matches(docs: DataFrame) -> DataFrame:
    """The row as ``row``, its ``text``, valid ``base`` spans and all ``candidates``."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", *[_pieces(F.col("text"), p).alias(k) for k, p in {**PATTERNS, **CANDIDATES}.items()])
    rows = rows.select("row", "text", *[_spans(F.col(k), k).alias(k) for k in KINDS])
    base = F.concat(*[F.filter(k, partial(_valid, k)) for k in PATTERNS])
    return rows.select("row", "text", base.alias("base"), F.concat(*CANDIDATES).alias("candidates"))


def _reached(base: Column, spans: Column, key: str, base_first: bool) -> Column:
    """Each of ``spans`` as ``span`` with ``reach``, the greatest end of base spans that start before its ``key``.

    ``base_first`` includes those that start at it.  Both arrays are merged in order, so a text with
    many spans of both kinds takes no comparison of all pairs.
    """
    event = lambda is_base: lambda s: F.struct(
        s["start" if is_base else key].alias("at"), F.lit(is_base != base_first).alias("later"), F.lit(is_base).alias("is_base"), s.alias("span"))
    events = F.array_sort(F.concat(F.transform(base, event(True)), F.transform(spans, event(False))))
    ends = lambda e: F.transform(e, lambda x: F.when(x["is_base"], x["span"]["end"]).otherwise(0))
    with_reach = lambda e: lambda reach: F.filter(F.transform(e, lambda x, i: F.struct(x["is_base"], x["span"], F.get(reach, i).alias("reach"))), lambda x: ~x["is_base"])
    return _let(events, lambda e: _let(_running(ends(e), F.greatest), with_reach(e)))


class SpanModel:
    """Boosted trees over a candidate's features, as a SQL expression."""

    def __init__(self, model: GBTClassificationModel | None, threshold: float):
        self.model, self.threshold = model, threshold

    def chosen(self, span: Column) -> Column:
        """Whether a candidate with ``features`` reaches the threshold."""
        if self.model is None:
            return F.lit(False)
        score = sum((self._tree(t._call_java("rootNode"), span["features"]) * w for t, w in zip(self.model.trees, self.model.treeWeights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * score)) >= self.threshold

    def _tree(self, node, features: Column) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        low, high = (self._tree(n, features) for n in (node.leftChild(), node.rightChild()))
        return F.when(features[FEATURES[split.featureIndex()]] <= float(split.threshold()), low).otherwise(high)


def labelled_candidates(docs: DataFrame) -> DataFrame:
    """Features, ``label``, ``weight`` and ``held`` of the candidates of all documents.

    Candidates with equal features and label are one row in each half, whose ``weight`` is their
    number.  Single ones are ``held`` in turn, so that kinds found only a few times are in both halves.
    """
    span = F.col("span")
    reached = F.when(F.size("candidates") > 0, _reached(F.col("base"), F.col("candidates"), "end", base_first=False))
    spans = with_matches(docs.select("text")).select(F.explode(reached).alias("found")).select("found.span", "found.reach")
    right = F.when(span["kind"] == KINDS.index("secret"), _announced(span)).otherwise(F.col("reach") > span["start"])
    rows = spans.select(*[v.alias(k) for k, v in _features(span).items()], right.cast("double").alias("label"))
    rows = rows.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight"))
    rows = rows.withColumn("second", F.row_number().over(Window.partitionBy("is_secret", "label").orderBy(*FEATURES)) % 2 == 0)
    half = lambda held, weight: F.struct(weight(F.col("weight") / 2).cast("double").alias("weight"), held.alias("held"))
    halves = F.array(half(F.col("second"), F.ceil), half(~F.col("second"), F.floor))
    return rows.select(*FEATURES, "label", F.inline(halves)).where("weight > 0")


def _trees(rows: int) -> GBTClassifier:
    """Trees that choose their splits among the values of all ``rows``.

    Spark looks for split values in 10,000 rows, or in the square of ``maxBins`` if that is more.
    """
    bins = 32 if rows <= 10_000 else math.isqrt(rows) + 1
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, seed=1, weightCol="weight")


def fit_spans(docs: DataFrame) -> SpanModel:
    """Trees fitted on the candidates of all documents.

    A number is right if a base rule confirms it, a secret if it is assigned to a name such
    as ``password`` or starts like an issued key.  The threshold is set on all candidates too: each half
    is scored by trees that were fitted on the other.  Without both right and wrong candidates the
    trees add nothing.
    """
    checkpoint_root(docs.sparkSession)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled_candidates(docs)).select("features", "label", "weight", "held").checkpoint()
    if rows.select("label").distinct().count() < 2:
        return SpanModel(None, 1.0)
    trees = _trees(rows.count())
    halves = [(rows.where("not held"), rows.where("held")), (rows.where("held"), rows.where("not held"))]
    scored = [trees.fit(seen).transform(unseen) for seen, unseen in halves if not seen.isEmpty()]
    scored = reduce(DataFrame.unionByName, scored).select(F.round(vector_to_array("probability")[1], 2).alias("p"), "label", "weight")
    sums = scored.groupBy("p").agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).collect()
    sums = sorted(((r.p, r.n, r.right) for r in sums), reverse=True)
    threshold, n, good = 1.01, 0.0, 0.0
    for (p, more, right_ones), (lower, *_) in zip(sums, [*sums[1:], (0.0,)]):
        n, good = n + more, good + right_ones
        if p >= 0.5 and good >= PRECISION * n:
            # halfway to the next score, as the final trees score slightly differently
            threshold = max(0.5, (p + lower) / 2)
    return SpanModel(trees.fit(rows), threshold)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``row``, ``text``, ``base`` and ``spans`` of each document, spans in order of start and kind.

    Null and empty texts have none; repeated rows are treated alike.  Added spans are
    announced secrets and those that the trees choose, if they do not lie within a base span.
    """
    model = fit_spans(docs) if model is None else model
    place = lambda s: F.struct(s["start"], s["kind"], s["end"])
    featured = F.transform("candidates", lambda s: F.struct(s["start"], s["end"], s["kind"], F.struct(*[v.alias(k) for k, v in _features(s).items()]).alias("features"), _announced(s).alias("announced")))
    rows = with_matches(docs)
    rows = rows.select("row", "text", "base", F.when(F.size("candidates") > 0, featured).alias("candidates"))
    chosen = F.transform(F.filter("candidates", lambda s: s["announced"] | model.chosen(s)), place)
    rows = rows.select("row", "text", F.array_sort(F.transform("base", place)).alias("base"), chosen.alias("chosen"))
    outside = F.filter(_reached(F.col("base"), F.col("chosen"), "start", base_first=True), lambda x: x["reach"] < x["span"]["end"])
    spans = F.when(F.size("chosen") > 0, F.array_sort(F.concat("base", F.transform(outside, lambda x: x["span"])))).otherwise(F.col("base"))
    return rows.select("row", "text", "base", spans.alias("spans"))


def _written(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together.  Null texts stay null.
    """
    rows = find_personal_data(docs, model)
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    part = lambda chars, start, end: F.array_join(F.slice(chars, start + 1, end - start), "")
    # a span that an earlier one reaches into adds nothing but its own end
    shown = lambda chars, reach: F.transform("spans", lambda s, i: F.when(
        s["start"] >= F.get(reach, i), F.concat(part(chars, F.get(reach, i), s["start"]), F.get(names, s["kind"]))).otherwise(""))
    whole = lambda chars: lambda reach: F.concat(F.array_join(shown(chars, reach), ""), part(chars, F.element_at(reach, -1), F.size(chars)))
    ends = F.transform("spans", lambda s: s["end"])
    clean = _let(F.split("text", ""), lambda chars: _let(_running(ends, F.greatest), whole(chars)))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return rows.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    rows = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    of_kind = lambda i: F.filter("base", lambda s: s["kind"] == i)
    counts = [F.size(of_kind(i)).cast("bigint").alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    return rows.select("row.doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
