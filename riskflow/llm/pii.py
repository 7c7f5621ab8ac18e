"""Personal data: strict patterns, wide candidate generators and boosted trees.

Four strict patterns (``BASE``) always count.  Beyond them, wide generators propose spans
that only look like an email address or a phone number, such as one written without its
plus sign.  Boosted trees score each proposal from its format and the text before it, and
a threshold calibrated on held-back proposals picks those worth redacting.

The trees learn from the corpus itself.  A proposal that a strict pattern confirms is a
positive.  Negatives are proposals known to be something else: parts of serial numbers and
hex runs, dates, decimals, card numbers and IP addresses, calls in program code.  All others
may well be personal data written in another way, so nothing is learned from them.  What
tells the two classes apart by definition (the plus sign, the way an at sign is written, the
characters next to the span) is kept out of the features.  The trees are fitted with MLlib on the proposals of
all texts and become one Spark expression, so whole texts are read in two passes of DataFrame
functions, without a shuffle.

Defined results: a null text reads as empty and has no spans; repeated rows get the same
spans; without proposals of both classes nothing is added to the strict spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.links import stored
from riskflow.llm.spans import (SPAN, apart, count_kind, cut, find_spans, in_blocks, joined, let, meeting,
                                running)

PRECISION = 0.98

# The guard before a pattern keeps a long run of its characters from being retried at every
# offset: a run is entered at its first character or right after the previous match.
# Possessive loops (++) need no stack, however long the match.
_MAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
BASE = {
    "email": _MAIL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": _MAIL + r"\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,14}+(?![0-9])",
}

_DATE = (r"^(?:(?:19|20)[0-9]{2}([-.\x20]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
         r"|(?:0?[1-9]|[12][0-9]|3[01])([-.\x20])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?:\x20[0-9]{1,2})?$")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _byte(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


_CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), _byte),
    "card": lambda m: F.when(F.length(_digits(m)) <= 19, luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks."""
    def checked(rank: int, kind: str) -> Column:
        return F.filter(find_spans(text, BASE[kind], kind, rank), lambda s: _CHECKS[kind](s["found"]))
    return F.array_sort(F.concat(*(checked(rank, kind) for rank, kind in enumerate(BASE))))


def proposals(text: Column) -> Column:
    """Overlapping spans of the wide generators; their ranks follow those of ``BASE``."""
    return F.concat(*(find_spans(text, pattern, kind, rank)
                      for rank, (kind, pattern) in enumerate(PROPOSED.items(), len(BASE))))


def something_else(blocks: Column, span: Column) -> Column:
    """Whether a proposal is known not to be personal data, from its form or the characters beside it.

    ``blocks`` is the text as divided by ``in_blocks``.
    """
    before, after = cut(blocks, span["start"] - 2, span["start"]), cut(blocks, span["end"], span["end"] + 2)
    part = F.regexp_like(before, F.lit(r"[A-Za-z_#$]$|[A-Za-z0-9][-.]$")) | F.regexp_like(after, F.lit(r"^(?:[A-Za-z_%]|[-.][A-Za-z0-9])"))
    dated = F.regexp_like(span["found"], F.lit(_DATE)) | F.regexp_like(span["found"], F.lit(r"^[0-9]+\.[0-9]+$"))
    return F.when(span["kind"] == "phone", part | dated).otherwise(F.regexp_like(after, F.lit(r"^[(\[=]")))


def features(blocks: Column, span: Column) -> list[Column]:
    """Format and context of a proposal; nothing that decides its class by itself."""
    found = F.regexp_replace(span["found"], r"\x20?(?:@|\(at\)|\[at\])\x20?", "@")
    found = F.regexp_replace(found, r"\x20?(?:\(dot\)|\[dot\])", ".")
    before = F.rtrim(F.regexp_replace(cut(blocks, span["start"] - 16, span["start"]), r"\+$", ""))
    count = lambda chars: F.length(F.regexp_replace(found, f"[^{chars}]", ""))
    flag = lambda pattern: F.regexp_like(before, F.lit(pattern)).cast("int")
    values = [F.length(found), count("0-9"), count("A-Za-z"), count(r"\x20"), count("()"), count(r"."), count("-"),
              F.size(F.split(found, "[^0-9]+")), flag("[\"'=:/]$"), flag("[0-9]"),
              flag("(?i:phone|tel|call|mobile|fax|mail|contact|write)"), (span["kind"] == "phone").cast("int")]
    return [v.cast("double") for v in values]


def fit(texts: DataFrame, trees: int = 8, depth: int = 3, precision: float = PRECISION) -> Callable[[Column, Column], Column]:
    """Learn which proposals to redact; returns ``(blocks, span) -> boolean column``.

    Every text with a digit or an at sign is read.  The threshold is the lowest score at which a held-back third of the proposals of known class reaches ``precision``.
    """
    never = lambda blocks, span: F.lit(False)
    text = F.col("text")
    read = texts.select(F.coalesce("text", F.lit("")).alias("text")).where("text rlike '[0-9@]|[(\\\\[]at[)\\\\]]'")
    strict, proposed = F.col("strict"), F.col("proposed")
    rest = F.col("rest")

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    same = [(of_kind(proposed, kind), of_kind(strict, kind)) for kind in PROPOSED]

    def examples(spans: Column, label: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.array(*features(F.col("blocks"), s)).alias("values"), F.lit(label).alias("label"),
            (F.xxhash64("id", s["start"]) % 3 == 0).alias("held")))

    wrong = F.concat(meeting(rest, strict),
                     F.filter(apart(rest, strict), lambda s: something_else(F.col("blocks"), s)))
    rows = (read
            .select(F.xxhash64("text").alias("id"), in_blocks(text).alias("blocks"), base_spans(text).alias("strict"),
                    proposals(text).alias("proposed"))
            .withColumn("confirmed", F.concat(*(meeting(*pair) for pair in same)))
            .withColumn("rest", F.concat(*(apart(*pair) for pair in same)))
            .select(F.explode(F.concat(examples(F.col("confirmed"), 1), examples(wrong, 0))).alias("example"))
            .select("example.*"))
    rows = stored(rows, "pii-proposals").withColumn("features", array_to_vector("values"))
    used = rows.where("not held")
    if used.select("label").distinct().count() < 2:
        return never
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=11, maxBins=16).fit(used)
    margins = [(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]

    def margin(values: Column) -> Column:
        return sum((_tree(root, values) * F.lit(weight) for root, weight in margins), F.lit(0.0))

    levels = (rows.where("held").groupBy(margin(F.col("values")).alias("margin"))
              .agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect())
    hits = n = 0
    threshold = None
    for level in levels:  # one row per distinct sum of leaves
        hits, n = hits + level["hits"], n + level["n"]
        if hits >= precision * n:
            threshold = level["margin"]
    if threshold is None:
        return never
    return lambda blocks, span: (~something_else(blocks, span)
                                 & let(F.array(*features(blocks, span)), lambda values: margin(values) >= threshold))


def _tree(node, values: Column) -> Column:
    """A fitted MLlib tree as nested conditions on an array of features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values))
            .otherwise(_tree(node.rightChild(), values)))


def detect(documents: DataFrame, redacts: Callable[[Column, Column], Column], text: str = "text",
           output: str = "pii") -> DataFrame:
    """Append ``output``, the sorted spans to redact, in place of any column of that name."""
    content = F.coalesce(F.col(text), F.lit(""))
    found = documents.drop(output).withColumn(output, base_spans(content))
    extra = let(in_blocks(content), lambda blocks: F.filter(apart(proposals(content), F.col(output)),
                                                            lambda s: redacts(blocks, s)))
    return found.withColumn(output, F.array_sort(F.concat(output, extra)).cast(f"array<{SPAN}>"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge."""
    def clean(blocks: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            piece = F.concat(cut(blocks, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))
            return F.greatest(at, s["end"]), F.when(s["start"] >= at, piece)
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(running(spans, F.lit(0), step, "string"), ""), cut(blocks, last, F.length(text)))
    return F.when(F.size(spans) > 0, let(in_blocks(text), clean)).otherwise(text)


def detect_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by kind and position.

    ``n_*`` and ``base_sha256`` cover the strict patterns, ``spans`` also what the trees add.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = detect(documents, fit(documents)).withColumn("base", F.filter("pii", lambda s: s["rank"] < len(BASE)))
    return found.select("doc_id", *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE),
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))
