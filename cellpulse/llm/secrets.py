"""Secret scans that read every distinct text once.

Texts are addressed by their content. A ledger holds the findings of each
text under each version of the rules, so a scan only reads texts that the
ledger lacks, and findings are joined back to every document, old version or
copy that holds the text. All functions build Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.session import materialize


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Access keys and hexadecimal runs carry their least length in the pattern, so
# that ordinary words are passed over quickly; runs are matched whole either way.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    return sha256(repr(rules).encode()).hexdigest()[:16]


def _gather(steps: Column, nothing: Column, add) -> Column:
    """What ``add`` finds over all steps, walked from place 0: the state is (at, found).

    Long arrays are walked in runs of the square root of their length, so that
    adding one find copies those of its run and not all found so far.
    """
    def walk(state, run):
        return F.aggregate(run, F.struct(state["at"].alias("at"), nothing.alias("found")), add, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["found"], s["found"]).alias("found")))

    def walk_all(steps):
        size = F.greatest(F.size(steps), F.lit(1))
        width = F.ceil(F.sqrt(size)).cast("int")
        runs = F.transform(F.sequence(F.lit(1), size, width), lambda i: F.slice(steps, i, width))
        return F.aggregate(runs, F.struct(F.lit(0).alias("at"), nothing.alias("found")), walk)

    # As the only element of an array the steps are computed once, not again for each run.
    return F.transform(F.array(steps), walk_all)[0]


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Places of one rule's matches, in code points: (start, order, kind, end)."""
    pattern = F.lit(rule.pattern)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(state, step):
        start = state["at"] + step["gap"]
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                                 (start + step["whole"]).alias("end")))
        return F.struct((start + F.coalesce(step["whole"], F.lit(0))).alias("at"),
                        F.when(step["value"] >= rule.least, F.concat(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(rule.pattern), _gather(steps, none, add)["found"]).otherwise(none)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text by start, then in the order of the rules."""
    return F.sort_array(F.concat(*[_matches(text, rule, i) for i, rule in enumerate(rules)]))


def address(text: str) -> Column:
    """The digest of a text; a null text has that of an empty one."""
    return F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rules, spans) for texts not yet scanned under these rules.

    Append the result to the ledger. Copies of a text are scanned once; texts
    without findings get a row too, so that they are not read again.
    """
    blobs = docs.select(F.col(f"`{text}`").alias("text"), address(text).alias("blob"))
    if ledger is not None:
        known = ledger.where(F.col("rules") == rules_version(rules)).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")
    once = blobs.groupBy("blob").agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
    return once.select("blob", F.lit(rules_version(rules)).alias("rules"),
                       find_secrets(F.col("text"), rules).alias("spans"))


def with_findings(docs: DataFrame, ledger: DataFrame, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with the ``spans`` that the ledger has for its text.

    A column that was named ``spans`` is replaced; all others stay as they are.
    """
    seen = ledger.where(F.col("rules") == rules_version(rules)).where(F.size("spans") > 0)
    seen = seen.dropDuplicates(["blob"]).select(F.col("blob").alias("scanned blob"), "spans")
    # The digest is a column of its own, so that a query without the text doesn't shuffle it.
    found = docs.drop("spans").withColumn("scanned blob", address(text)).join(seen, "scanned blob", "left")
    found = found.drop("scanned blob")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(seen.schema["spans"].dataType)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans as one."""
    def cut(state, span):
        fresh = span["start"] >= state["at"]
        kept = F.concat(state["found"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                        F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, kept).otherwise(state["found"]).alias("found"))

    def rest(state):
        return F.concat(state["found"], F.substring(text, state["at"] + 1, F.length(text)))

    # One step over a single state, so that the walk isn't repeated for each of its fields.
    whole = F.transform(F.array(_gather(spans, F.lit(""), cut)), rest)
    return F.when(F.size(spans) == 0, text).otherwise(whole[0])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in the documents table: counts by kind and the places found, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ledger = materialize(scan_unseen(docs), "secret-ledger")
    found = with_findings(docs, ledger)
    counts = [count_kind(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("spans")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
