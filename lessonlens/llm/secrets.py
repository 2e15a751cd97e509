"""Secret scanning: credentials in texts, and weak parts of them that only count together.

Everything here is a DataFrame operation; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_dir

_ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What is a secret by itself, by kind. A run too short to count is also used up by its match, so
#: the shortest lengths of access and hex can stand in the pattern; that of assign can't.
SECRETS = {"assign": _ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Parts of credentials that are too common to report alone: who signs in, with what, and where.
PARTS = {
    "identifier": r"(?i:\b(?:user(?:name)?|login|account|client_?id)\b)\x20*[:=]\x20*[^\s,;]+|ASIA[A-Z0-9]{16,}",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"(?:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\s\"'<>]+",
}
KINDS = [*SECRETS, *PARTS]


def _matches(kind: str, pattern: str) -> Column:
    """The matches of a pattern, each with the number of characters since the previous one."""
    text = F.coalesce("text", F.lit(""))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    return F.when(F.size(found) > 0, F.struct(F.lit(kind).alias("kind"), F.arrays_zip(found.alias("match"), gaps.alias("gap")).alias("found")))


def find_spans(documents: DataFrame) -> DataFrame:
    """Every match of SECRETS and PARTS: doc_id, kind, start, end (in characters, end exclusive).

    Functions return what matches but not where. Splitting a text at the same matches gives the
    stretches between them, so sums of lengths up to a match are its place.
    """
    kinds = F.array_compact(F.array(*(_matches(k, p) for k, p in (SECRETS | PARTS).items())))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(kinds).alias("k"))
    rows = rows.select("doc_id", "row", "k.kind", F.posexplode("k.found").alias("n", "m")).where("m.match is not null")
    size = F.length("m.match")
    before = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + size).over(before)
    spans = rows.select("doc_id", "kind", "m.match", (end - size).alias("start"), end.alias("end"))
    counts = (F.col("kind") != "assign") | (F.length(F.regexp_extract("match", SECRETS["assign"], 2)) >= 6)
    return spans.where(counts).select("doc_id", "kind", "start", "end").distinct()


def link_parts(spans: DataFrame, reach: int = 300) -> DataFrame:
    """The spans that count: all secrets, and parts within `reach` characters of what completes them.

    An identifier or endpoint is completed by a key or secret, a key by an identifier, an
    endpoint or an access id. Texts are divided into scopes of `reach` characters; a span is
    joined with those of all scopes it covers and the two beside them, and the gap from the end of
    one to the start of the other decides.
    """
    whole, part = F.col("kind").isin(*SECRETS), F.col("kind").isin(*PARTS)
    first, last = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    opens = F.col("kind").isin("identifier", "endpoint", "access")
    other = spans.select("doc_id", "start", "end", opens.alias("opens"), F.explode(F.sequence(first - 1, last + 1)).alias("scope"))
    near = ((F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.scope") == F.col("b.scope"))
            & (F.greatest(F.col("a.start") - F.col("b.end"), F.col("b.start") - F.col("a.end")) <= reach) & (F.col("b.opens") == (F.col("a.kind") == "key")))
    linked = spans.where(part).withColumn("scope", F.explode(F.sequence(first, last))).alias("a").join(other.alias("b"), near, "left_semi")
    return spans.where(whole).unionByName(linked.select("doc_id", "kind", "start", "end").distinct())


def scan(documents: DataFrame) -> DataFrame:
    """The spans of secrets in every text: doc_id and spans, an array of (start, order, kind, end).

    `documents` needs doc_id and text. Only texts with a span give a row; spans are sorted by
    start, then kind as listed in KINDS. Null and empty texts have none, rows without doc_id are
    left out, rows that repeat a doc_id with its text count once. Texts are read once; the few
    spans are kept with checkpoint() for the join of their parts.
    """
    checkpoint_dir(documents.sparkSession)
    spans = link_parts(find_spans(documents.where("doc_id is not null")).checkpoint())
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", "end")
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _with_spans(documents: DataFrame) -> DataFrame:
    found = scan(documents).select(F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans"))
    return documents.join(found, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each stretch of overlapping spans in `text` replaced by `mask`.

    All columns and rows stay; texts without secrets are unchanged. So are rows without doc_id,
    which are not searched: give every row one before texts are passed on.
    """
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        inside = span["start"] < done["end"]
        between = F.substring("text", (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.when(inside, done["text"]).otherwise(F.concat(done["text"], between, F.lit(mask))).alias("text"))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring("text", (done["end"] + 1).cast("int"), F.length("text")))

    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.aggregate("__spans", start, add, finish))
    return _with_spans(documents).withColumn("text", text).select(documents.columns)


def secrets_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each kind, a digest of their places, and all spans as text."""
    spans = F.coalesce("__spans", F.array().cast("array<struct<start:bigint,order:bigint,kind:string,end:bigint>>"))
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    text = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return _with_spans(documents.select("doc_id", "text")).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in SECRETS),
        F.sha2(text(of(*SECRETS)).cast("binary"), 256).alias("base_sha256"), text(spans).alias("spans"))
